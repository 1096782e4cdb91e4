"""Small tables kept as a series of immutable versions.

Each write adds folder ``v=<n>`` holding the whole new content in one file and
never touches earlier versions, so a reader sees either the old or the new
content. A version counts once its ``_SUCCESS`` mark is there, so a write that dies
half-way, and the folder it leaves behind, change nothing.
Only for tables whose size is bounded independently of the data (manifests,
bookmarks): the content passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.sources.workspace import list_names, modified_times, path_exists

_MARK = "_row"   # 'data' rows carry content; one 'marker' row makes empty versions visible


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _stored_schema(self) -> T.StructType:
        fields = [T.StructField(f.name, f.dataType, True) for f in self.schema.fields] + [T.StructField(_MARK, T.StringType()),
                                             T.StructField("v", T.LongType())]
        return T.StructType(fields)

    def _versions(self) -> list[int]:
        """Every version begun, newest first, finished or not."""
        return sorted((int(n[2:]) for n in list_names(self.spark, self.path)
                       if n.startswith("v=") and n[2:].isdigit()), reverse=True)

    def latest_version(self) -> int | None:
        """Highest version whose write finished (no data is read)."""
        return next((v for v in self._versions() if path_exists(self.spark, f"{self.path}/v={v}/_SUCCESS")), None)

    def published(self) -> dict[int, int]:
        """{version: when its write finished, in milliseconds since 1970}, oldest first."""
        found = modified_times(self.spark, f"{self.path}/v=*/_SUCCESS")
        return dict(sorted((int(path.split("/")[-2][2:]), at) for path, at in found.items()))

    def read(self, version: int | None = None) -> DataFrame:
        """The content of a version, by default the current one (empty before the first write)."""
        v = self.latest_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in self.schema.fields]
                             + [T.StructField(_MARK, T.StringType())])
        df = self.spark.read.schema(loose).parquet(f"{self.path}/v={v}")
        return df.where(F.col(_MARK) == F.lit("data")).select(*self.schema.names)

    def write(self, content: DataFrame) -> int:
        """Store ``content`` (same columns as the schema) as the next version."""
        v = max(self._versions(), default=0) + 1
        data = content.select(*self.schema.names).withColumn(_MARK, F.lit("data"))
        loose = T.StructType([T.StructField(f.name, f.dataType, True) for f in self.schema.fields])
        marker = self.spark.createDataFrame([(None,) * len(self.schema.names)], loose) \
            .withColumn(_MARK, F.lit("marker"))
        out = data.unionByName(marker)
        out.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/v={v}")
        return v
