"""A growing table to which every micro-batch of a stream adds its rows once.

A batch may be repeated after a stop. Each attempt writes a folder of its own, which
counts once its ``_SUCCESS`` mark is there; a batch that is already stored is not written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caskline.sources.workspace import finished_writes


class BatchStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self) -> dict[int, str]:
        """The folder of each stored batch."""
        return {int(name.split("-")[1]): name for name in finished_writes(self.spark, self.path)}

    def is_empty(self) -> bool:
        """Whether no batch is stored yet."""
        return not self._stored()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, unless an earlier attempt has done so."""
        if batch_id not in self._stored():
            rows.write.parquet(f"{self.path}/batch-{batch_id}-{uuid.uuid4().hex[:8]}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The rows of one stored batch, or of all."""
        stored = self._stored()
        names = stored.values() if batch_id is None else [stored[batch_id]]
        return self.spark.read.parquet(*(f"{self.path}/{name}" for name in names))
