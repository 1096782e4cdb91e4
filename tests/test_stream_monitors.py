"""Streaming monitors over several landed files, and pages deep in a window. All rows are made up."""

import datetime as dt
from pathlib import Path
from caskline.sources.batches import BatchStore
from caskline.sources.workspace import new_workspace


def test_a_repeated_batch_is_stored_once(spark):
    store = BatchStore(spark, new_workspace(spark, "t-batches"))
    assert store.is_empty()
    for _ in range(2):
        store.write(spark.range(3), 0)
    store.write(spark.range(2), 1)
    assert store.read().count() == 5 and store.read(1).count() == 2
