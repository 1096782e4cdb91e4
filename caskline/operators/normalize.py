"""Selecting, filtering and typing raw records.

Raw records are all text. ``normalize_records`` turns them into the stored
table's typed columns in one projection driven by the table spec, so Catalyst
sees plain expressions it can prune and code-generate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions import parsing as P


_COORDS = "_coords"
_PARTS = ("_x", "_y", "_ok")


def typed_column(col: S.Column, raw: Column | None = None, parts: tuple | None = None) -> Column:
    """The stored value of one raw field.

    For the GeoJSON field, ``parts`` may name already computed coordinate
    parts (x text, y text, ok), so the JSON text is parsed once per row.
    """
    raw = F.col(col.source) if raw is None else raw
    if col.conversion == S.INTEGER:
        value = P.integer_value(raw)
    elif col.conversion == S.DECIMAL:
        value = P.decimal_value(raw, col.precision, col.scale)
    elif col.conversion == S.DATE:
        value = P.sale_date(raw)
    elif col.conversion == S.GEOJSON:
        value = P.wkt_from_parts(raw, *parts) if parts is not None else P.geojson_to_wkt(raw)
    else:
        value = raw
    return value.cast(col.spark_type).alias(col.target)


def typed_columns(table: S.TableSpec = S.SALES, parts: tuple | None = None) -> list[Column]:
    """One typed expression per spec column, reading the raw fields."""
    return [typed_column(c, parts=parts) for c in table.columns]


def to_typed(raw: DataFrame, extra: list[Column] | None = None, table: S.TableSpec = S.SALES) -> DataFrame:
    """Raw rows typed into the stored columns, plus ``extra`` columns.

    Three projections: the first parses the GeoJSON field once, the second
    formats its two numbers once each, the third builds every typed column.
    The optimizer keeps them apart because merging would repeat the parse.
    """
    geo = [c for c in table.columns if c.conversion == S.GEOJSON]
    if not geo:
        return raw.select(*typed_columns(table), *(extra or []))
    parsed = raw.select("*", P.geojson_coordinates(geo[0].source).alias(_COORDS))
    x, y, ok = P.point_parts(F.col(_COORDS))
    parts = parsed.select("*", x.alias(_PARTS[0]), y.alias(_PARTS[1]))
    parts = parts.select("*", ((F.size(_COORDS) == 2) & F.col(_PARTS[0]).isNotNull()
                               & F.col(_PARTS[1]).isNotNull()).alias(_PARTS[2]))
    cols = typed_columns(table, parts=tuple(F.col(p) for p in _PARTS))
    return parts.select(*cols, *(extra or []))


def stamp(run_ts: dt.datetime) -> Column:
    """The load time written into every inserted or matched row, as wall-clock time."""
    return F.lit(run_ts.replace(tzinfo=None)).cast("timestamp_ntz")


def normalize_records(raw: DataFrame, run_ts: dt.datetime, table: S.TableSpec = S.SALES) -> DataFrame:
    """Rename and type the raw fields; text is copied unchanged, repeats are kept."""
    return to_typed(raw, [stamp(run_ts).alias(table.stamp_column)], table)


def date_window_filter(raw: DataFrame, since: dt.date | None, until: dt.date,
                       table: S.TableSpec = S.SALES) -> DataFrame:
    """Raw records whose parsed date lies in the inclusive window [since, until]; from the first date without ``since``.

    The parsed-date test cannot reach the Parquet reader, so a looser test on
    the text goes with it: a date that parses starts with its four-digit year,
    so its text sorts between the first year and the year after the last.
    That test is pushed to the scan and skips row groups by their min/max.
    """
    text = F.col(table.date.source)
    d = P.sale_date(text)
    up_to = raw.where((text < F.lit(f"{until.year + 1:04d}")) & (d <= F.lit(until)))
    return up_to if since is None else up_to.where((text >= F.lit(f"{since.year:04d}")) & (d >= F.lit(since)))


def with_sale_month(df: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """Add the yyyy-MM partition column derived from the sale date."""
    return df.withColumn(table.partition_column, P.month_of(table.date.target))
