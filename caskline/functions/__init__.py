"""Column expressions that turn raw text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from caskline.functions.parsing import (
    decimal_valid,
    decimal_value,
    geojson_to_wkt,
    integer_valid,
    integer_value,
    is_blank_or_null,
    sale_date,
    utc_date,
    utc_month,
)

__all__ = [
    "decimal_valid",
    "decimal_value",
    "geojson_to_wkt",
    "integer_valid",
    "integer_value",
    "is_blank_or_null",
    "sale_date",
    "utc_date",
    "utc_month",
]
