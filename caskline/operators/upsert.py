"""Keyed upsert of a collapsed batch into a stored table.

Semantics: a batch key found in the target takes the updated columns from the
batch (a null overwrites) and keeps every other stored column, nulls included;
its stamp becomes the run time. A new key inserts the whole batch row. Target
rows without a batch key are untouched and nothing is ever deleted.

The target is on the outer side of a left join with the batch, so a batch that Spark measures
as small is broadcast and the target isn't shuffled. New keys come from an anti join of the
batch with the keys it has in common with the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions.parsing import month_of
from caskline.operators.normalize import typed_column

INSERT = "insert"
UPDATE = "update"
KEEP = "keep"


def _merged_columns(table: S.TableSpec, matched, t: str, b: str):
    cols = []
    for c in table.columns:
        name = c.target
        if c.on_match == S.KEY:
            cols.append(F.coalesce(F.col(f"{t}.{name}"), F.col(f"{b}.{name}")).alias(name))
        elif c.on_match == S.UPDATE:
            cols.append(F.when(F.col(f"{b}._present"), F.col(f"{b}.{name}"))
                        .otherwise(F.col(f"{t}.{name}")).alias(name))
        else:
            cols.append(F.when(F.col(f"{t}._present"), F.col(f"{t}.{name}"))
                        .otherwise(F.col(f"{b}.{name}")).alias(name))
    st = table.stamp_column
    cols.append(F.when(F.col(f"{b}._present"), F.col(f"{b}.{st}"))
                .otherwise(F.col(f"{t}.{st}")).alias(st))
    action = (F.when(F.col(f"{t}._present") & F.col(f"{b}._present"), F.lit(UPDATE))
              .when(F.col(f"{b}._present"), F.lit(INSERT)).otherwise(F.lit(KEEP)))
    cols.append(action.alias("_action"))
    return cols


def upsert(target: DataFrame, batch: DataFrame, table: S.TableSpec = S.SALES,
           matched_keys: DataFrame | None = None) -> DataFrame:
    """Merged rows with an ``_action`` tag (insert, update or keep).

    ``target`` and ``batch`` both carry the stored columns, ``batch`` one row
    per key. The target is on the outer side of its join, so Spark may broadcast
    the batch when its measured size allows that, and shuffles both otherwise.
    ``matched_keys`` (batch keys present in the target) may be supplied when
    already known, saving a pass over the target.
    """
    key = table.key.target
    cols = table.stored_columns
    t = target.select(*cols).withColumn("_present", F.lit(True)).alias("t")
    b = batch.select(*cols).withColumn("_present", F.lit(True)).alias("b")
    kept_or_updated = (t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "left")
                       .select(*_merged_columns(table, None, "t", "b")))
    if matched_keys is None:
        matched_keys = target.select(key).join(batch.select(key), key, "left_semi")
    inserted = batch.select(*cols).join(matched_keys.select(key), key, "left_anti").withColumn("_action", F.lit(INSERT))
    return kept_or_updated.unionByName(inserted)


def out_of_date(raw: DataFrame, target: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """Collapsed raw records whose key the target lacks or holds with other values in the updated columns.

    Only those columns are typed for the comparison.
    """
    stored = target.select(F.col(table.key.target).alias("_key"), F.struct(*(c.target for c in table.updated)).alias("_stored"))
    same = F.col("_stored").isNotNull() & F.struct(*map(typed_column, table.updated)).eqNullSafe(F.col("_stored"))
    return raw.join(stored, F.col(table.key.source) == F.col("_key"), "left").where(~same).select(*raw.columns)


def upsert_rows(target: DataFrame, batch: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """The stored table after the upsert: one row per key, stored columns only."""
    return upsert(target, batch, table).drop("_action")


def matched_key_months(target_keys: DataFrame, batch: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """(key, stored month) of batch keys present in the target.

    Only the key and month columns of the target are read.
    """
    key = table.key.target
    return target_keys.select(key, table.partition_column).join(batch.select(key), key, "left_semi")


def affected_months(target_keys: DataFrame, batch: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """Months the upsert rewrites: the batch's months plus the months its keys live in now."""
    part = table.partition_column
    in_batch = batch.select(month_of(table.date.target).alias(part)).distinct() \
        .withColumn("in_batch", F.lit(True))
    in_target = matched_key_months(target_keys, batch, table).select(part).distinct() \
        .withColumn("in_target", F.lit(True))
    return (in_batch.join(in_target, in_batch[part].eqNullSafe(in_target[part]), "full_outer")
            .select(F.coalesce(in_batch[part], in_target[part]).alias(part),
                    F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
                    F.coalesce("in_target", F.lit(False)).alias("in_target")))


def merge_metrics(target_keys: DataFrame, batch: DataFrame, source_rows: int,
                  table: S.TableSpec = S.SALES) -> DataFrame:
    """One row: batch keys inserted, batch keys updated, and source rows read."""
    key = table.key.target
    matched = matched_key_months(target_keys, batch, table).select(key)
    flagged = batch.select(key).join(matched.withColumn("_m", F.lit(True)), key, "left")
    counts = flagged.agg(F.count_if(F.col("_m").isNull()).alias("inserted"),
                         F.count_if(F.col("_m")).alias("updated"))
    return counts.withColumn("source_rows", F.lit(source_rows).cast("bigint"))


def moved_keys(target: DataFrame, batch: DataFrame, table: S.TableSpec = S.SALES) -> DataFrame:
    """Batch keys whose stored month differs from the month of their new sale date."""
    key = table.key.target
    part = table.partition_column
    old = matched_key_months(target.select(key, month_of(table.date.target).alias(part)),
                             batch, table)
    new = batch.select(key, month_of(table.date.target).alias("new_month"))
    return (old.join(new, key)
            .where(~F.col(part).eqNullSafe(F.col("new_month")))
            .select(key, F.col(part).alias("old_month"), "new_month"))
