"""A data source that stages a batch as Parquet files, whole or not at all.

Each task writes one file under a name that no other attempt uses and reports it.
Once every task has ended, the names are published in one manifest; files that the
manifest doesn't name, as those of a lost executor or a repeated task, are never read.
A failed write removes the files of its tasks, which all carry the write's own number.
The folder may lie on any file system that pyarrow can open.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

MANIFEST = "delivered.json"


@dataclass
class StagedFile(WriterCommitMessage):
    """What a task wrote; no name if it had no rows."""

    name: str | None
    rows: int


class StageWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path, self.number = path, uuid.uuid4().hex

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFile:
        files, folder = self._folder()
        name, writer, rows = f"{self.number}-{uuid.uuid4().hex}.parquet", None, 0
        for batch in iterator:
            if batch.num_rows:
                if writer is None:
                    files.create_dir(folder, recursive=True)
                    writer = pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=files)
                writer.write_batch(batch)
                rows += batch.num_rows
        if writer is not None:
            writer.close()
        return StagedFile(name if rows else None, rows)

    def commit(self, messages: list[StagedFile | None]) -> None:
        files, folder = self._folder()
        files.create_dir(folder, recursive=True)
        done = [m for m in messages if m is not None and m.name]
        draft = f"{folder}/{uuid.uuid4().hex}.draft"
        with files.open_output_stream(draft) as out:
            out.write(json.dumps({"files": sorted(m.name for m in done), "rows": sum(m.rows for m in done)}).encode())
        files.move(draft, f"{folder}/{MANIFEST}")

    def abort(self, messages: list[StagedFile | None]) -> None:
        files, folder = self._folder()
        for found in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if found.base_name.startswith(self.number):
                files.delete_file(found.path)


class StagedFilesDataSource(DataSource):
    """Write only. Option: path, the folder of one delivery."""

    @classmethod
    def name(cls) -> str:
        return "caskline_staged_files"

    def writer(self, schema: StructType, overwrite: bool) -> StageWriter:
        return StageWriter(self.options["path"])


def stage_files(batch: DataFrame, path: str) -> None:
    """Write ``batch`` to the new folder ``path`` and publish it once it is complete."""
    batch.sparkSession.dataSource.register(StagedFilesDataSource)
    batch.write.format(StagedFilesDataSource.name()).mode("append").option("path", path).save()


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a complete delivery; raises ``FileNotFoundError`` if ``path`` holds none."""
    files, folder = fs.FileSystem.from_uri(path)
    with files.open_input_stream(f"{folder}/{MANIFEST}") as manifest:
        names = json.loads(manifest.read())["files"]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path.rstrip('/')}/{name}" for name in names))
