"""Deliveries to a warehouse table: whole or not at all. All rows are made up."""

import datetime as dt
import os

import pytest

from caskline.operators.normalize import to_typed
from caskline.sources.staged_files import read_staged, stage_files
from caskline.sources.workspace import new_workspace


def _rows(table):
    return {(r.invoice_item_number, str(r.sale_date), float(r.sale_dollars), r._loaded_at) for r in table.read().collect()}


def test_files_outside_the_manifest_are_never_read(spark):
    """A lost executor may leave the file of an attempt that was made again elsewhere."""
    path, batch = f"{new_workspace(spark, 't-orphan')}/batch", spark.range(10).repartition(3)
    stage_files(batch, path)
    batch.toPandas().to_parquet(f"{path.removeprefix('file:')}/orphan.parquet")
    assert sorted(r.id for r in read_staged(spark, path, batch.schema).collect()) == list(range(10))
