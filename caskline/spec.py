"""The sales table described as data.

Every operator that touches raw records or the stored table reads its column
names, types, limits and update policy from here, so the same operators work
for another table by passing another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Conversions applied to raw text.
TEXT = "text"
INTEGER = "integer"
DECIMAL = "decimal"
DATE = "date"
GEOJSON = "geojson"

# What an upsert does to a stored row whose key is in the batch.
KEY = "key"
UPDATE = "update"
KEEP = "keep"


@dataclass(frozen=True)
class Column:
    source: str          # raw field name as delivered
    target: str          # stored column name
    conversion: str      # TEXT, INTEGER, DECIMAL, DATE or GEOJSON
    on_match: str        # KEY, UPDATE or KEEP
    max_length: int | None = None   # declared VARCHAR length
    precision: int | None = None    # NUMBER(precision, scale)
    scale: int = 0

    @property
    def spark_type(self) -> T.DataType:
        if self.conversion == INTEGER:
            return T.LongType()
        if self.conversion == DECIMAL:
            return T.DecimalType(self.precision, self.scale)
        if self.conversion == DATE:
            return T.DateType()
        return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[Column, ...]
    stamp_column: str = "_loaded_at"
    arrival_column: str = "landed_at"
    partition_column: str = "sale_month"

    @property
    def key(self) -> Column:
        return next(c for c in self.columns if c.on_match == KEY)

    @property
    def date(self) -> Column:
        return next(c for c in self.columns if c.conversion == DATE)

    @property
    def raw_fields(self) -> list[str]:
        return [c.source for c in self.columns]

    @property
    def targets(self) -> list[str]:
        return [c.target for c in self.columns]

    @property
    def stored_columns(self) -> list[str]:
        return self.targets + [self.stamp_column]

    @property
    def updated(self) -> list[Column]:
        return [c for c in self.columns if c.on_match == UPDATE]

    @property
    def kept(self) -> list[Column]:
        return [c for c in self.columns if c.on_match == KEEP]

    def with_fields(self, names: list[str]) -> TableSpec:
        """This table with further text columns, named like their fields, that a matching record updates."""
        return replace(self, columns=(*self.columns, *(Column(name, name, TEXT, UPDATE) for name in names)))

    def keeping(self, fields: list[str]) -> TableSpec:
        """This table, but a matching record leaves the columns of ``fields`` alone."""
        return replace(self, columns=tuple(replace(c, on_match=KEEP) if c.source in fields else c for c in self.columns))

    def by_source(self, name: str) -> Column:
        return next(c for c in self.columns if c.source == name)

    def by_target(self, name: str) -> Column:
        return next(c for c in self.columns if c.target == name)

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.source, T.StringType()) for c in self.columns])

    @property
    def stored_schema(self) -> T.StructType:
        fields = [T.StructField(c.target, c.spark_type, c.on_match != KEY) for c in self.columns]
        fields.append(T.StructField(self.stamp_column, T.TimestampNTZType(), False))
        return T.StructType(fields)


# The retail liquor sales table: raw field, stored column, conversion, upsert
# policy and declared limits, in the order the source delivers them.
SALES = TableSpec(columns=(
    Column("invoice_line_no", "invoice_item_number", TEXT, KEY, max_length=50),
    Column("date", "sale_date", DATE, UPDATE),
    Column("store", "store_number", TEXT, KEEP, max_length=20),
    Column("name", "store_name", TEXT, UPDATE, max_length=255),
    Column("address", "address", TEXT, KEEP, max_length=500),
    Column("city", "city", TEXT, KEEP, max_length=100),
    Column("zipcode", "zip_code", TEXT, KEEP, max_length=20),
    Column("store_location", "store_location", GEOJSON, KEEP, max_length=255),
    Column("county_number", "county_number", TEXT, KEEP, max_length=20),
    Column("county", "county", TEXT, KEEP, max_length=100),
    Column("category", "category", TEXT, KEEP, max_length=20),
    Column("category_name", "category_name", TEXT, KEEP, max_length=255),
    Column("vendor_no", "vendor_number", TEXT, KEEP, max_length=20),
    Column("vendor_name", "vendor_name", TEXT, KEEP, max_length=255),
    Column("itemno", "item_number", TEXT, KEEP, max_length=20),
    Column("im_desc", "item_description", TEXT, KEEP, max_length=500),
    Column("pack", "pack", INTEGER, KEEP, precision=10),
    Column("bottle_volume_ml", "bottle_volume_ml", INTEGER, KEEP, precision=10),
    Column("state_bottle_cost", "state_bottle_cost", DECIMAL, KEEP, precision=10, scale=2),
    Column("state_bottle_retail", "state_bottle_retail", DECIMAL, KEEP, precision=10, scale=2),
    Column("sale_bottles", "bottles_sold", INTEGER, UPDATE, precision=10),
    Column("sale_dollars", "sale_dollars", DECIMAL, UPDATE, precision=12, scale=2),
    Column("sale_liters", "volume_sold_liters", DECIMAL, UPDATE, precision=10, scale=2),
    Column("sale_gallons", "volume_sold_gallons", DECIMAL, UPDATE, precision=10, scale=2),
))

# Bookmark table: one row per pipeline name.
BOOKMARK_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("last_loaded_date", T.DateType()),
    T.StructField("last_run_at", T.TimestampNTZType()),
    T.StructField("records_loaded", T.LongType()),
])

# First date a pipeline without a bookmark loads from.
DATASET_EPOCH = "2012-01-01"
DEFAULT_PIPELINE = "retail_liquor_daily"
