"""Load bookmarks: per pipeline, the last date loaded, when, and how many rows.

A load commits its bookmark only after its table write has been published, so
a failed or stopped run leaves the bookmark where it was. The table holds one
row per pipeline name and is stored as immutable versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.sources.versioned import VersionedTable


def upsert_bookmark(bookmarks: DataFrame, pipeline: str, loaded_date: dt.date, records: int,
                    run_ts: dt.datetime) -> DataFrame:
    """Bookmarks with one pipeline's row set (or inserted); other rows unchanged.

    Names match exactly, case and blanks included. The date may move backwards.
    """
    spark = bookmarks.sparkSession
    new = spark.createDataFrame(
        [(pipeline, loaded_date, run_ts.replace(tzinfo=None), int(records))], S.BOOKMARK_SCHEMA)
    others = bookmarks.where(~F.col("pipeline_name").eqNullSafe(F.lit(pipeline)))
    return others.select(*S.BOOKMARK_SCHEMA.names).unionByName(new)


class BookmarkStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/_bookmarks", S.BOOKMARK_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def get(self, pipeline: str) -> dt.date | None:
        """A pipeline's last loaded date, or None (no row, or no table yet)."""
        rows = self.read().where(F.col("pipeline_name") == F.lit(pipeline)) \
            .select("last_loaded_date").collect()
        return rows[0][0] if rows else None

    def set(self, pipeline: str, loaded_date: dt.date, records: int, run_ts: dt.datetime) -> None:
        self.table.write(upsert_bookmark(self.read(), pipeline, loaded_date, records, run_ts))

    def seed(self, rows: DataFrame) -> None:
        self.table.write(rows.select(*S.BOOKMARK_SCHEMA.names))
