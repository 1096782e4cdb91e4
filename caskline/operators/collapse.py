"""One row per key from a batch that delivers some keys more than once.

Rows of a key are ordered by arrival (``landed_at``), ties broken by the raw
fields compared as text in column order with nulls first. Columns the upsert
updates come from the last row, all others from the first, so a correction
replaces the measures but not the descriptive fields first loaded.

The reduction is two aggregates, the largest and the smallest record, which
Spark combines map-side: a key delivered a million times still leaves each
map task as one partial row, so a hot key cannot overload one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators.checks import missing_key
from caskline.operators.normalize import stamp, to_typed


def arrival_order(table: S.TableSpec = S.SALES) -> Column:
    """Arrival time, then every raw field as text (struct ordering puts nulls first)."""
    return F.struct(F.col(table.arrival_column), *[F.col(f) for f in table.raw_fields])


def collapse_raw(raw: DataFrame, order: Column | None = None, table: S.TableSpec = S.SALES,
                 extra: list[Column] | None = None) -> DataFrame:
    """Raw fields reduced to one row per non-missing key, still as text.

    ``order`` ranks a key's rows (default: arrival order); ``extra`` adds
    aggregates to the same pass, such as the latest arrival time.
    """
    key = table.key.source
    # The fields are part of the record's rank, so its largest and smallest carry them along.
    record = arrival_order(table) if order is None else F.struct(order.alias("_order"), *table.raw_fields)
    reduced = (raw.where(~missing_key(table))
               .groupBy(key)
               .agg(F.max(record).alias("_last"), F.min(record).alias("_first"), *(extra or [])))
    cols = []
    for c in table.columns:
        if c.on_match == S.KEY:
            cols.append(F.col(key))
        elif c.on_match == S.UPDATE:
            cols.append(F.col(f"_last.{c.source}").alias(c.source))
        else:
            cols.append(F.col(f"_first.{c.source}").alias(c.source))
    extra_names = [e for e in reduced.columns if e not in (key, "_last", "_first")]
    return reduced.select(*cols, *extra_names)


def collapse_duplicate_keys(raw: DataFrame, run_ts: dt.datetime, order: Column | None = None,
                            table: S.TableSpec = S.SALES) -> DataFrame:
    """Typed rows, one per key, stamped with the run time."""
    collapsed = collapse_raw(raw, order, table)
    return to_typed(collapsed, [stamp(run_ts).alias(table.stamp_column)], table)
