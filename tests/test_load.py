"""Load job scenarios on the smallest tables: resume, skip, reject, stop and rerun, backfill."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators.checks import BatchRejected
from caskline.plans import load as L
from caskline.plans.jobs import seeded
from caskline.plans.tables import read

TODAY = dt.date(2025, 7, 10)
RUN = dt.datetime(2025, 7, 10, 6, 0)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _snapshot(table):
    return sorted(tuple(r) for r in table.read().select(*S.SALES.stored_columns).collect())


def _feed(spark, small):
    return read(spark, small, "sale_records")


def test_resume_then_skip(spark, small):
    table, marks = seeded(spark, small, "t-resume")
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)
    s = L.load_window(spark, _feed(spark, small), table, marks, today=TODAY, run_ts=RUN)
    assert (s["status"], s["since_date"], s["until_date"]) == ("success", "2025-07-01", "2025-07-09")
    window = _feed(spark, small).where(F.col("date").isNotNull())
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 7, 9)
    before = _snapshot(table)
    again = L.load_window(spark, _feed(spark, small), table, marks, today=TODAY, run_ts=RUN)
    assert again["status"] == "skipped" and again["records_loaded"] == 0
    assert _snapshot(table) == before
    assert window.count() > 0


def test_bad_key_rejects_before_any_write(spark, small):
    table, marks = seeded(spark, small, "t-reject")
    before, live = _snapshot(table), table.live()
    # a made-up record with an empty key, dated inside the window
    bad = spark.createDataFrame([("", "2025-07-02") + (None,) * 22 + (dt.datetime(2025, 7, 3, 6, 0),)],
                                _feed(spark, small).schema)
    with pytest.raises(BatchRejected, match="of .* records are missing invoice_line_no"):
        L.load_window(spark, _feed(spark, small).unionByName(bad), table, marks, today=TODAY, run_ts=RUN)
    assert table.live() == live and _snapshot(table) == before
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)


@pytest.mark.parametrize("stop", [L.BEFORE_WRITE, L.DURING_WRITE, L.BEFORE_BOOKMARK])
def test_stop_then_rerun_equals_clean_run(spark, small, stop):
    clean, clean_marks = seeded(spark, small, "t-clean")
    L.load_window(spark, _feed(spark, small), clean, clean_marks, today=TODAY, run_ts=RUN)
    table, marks = seeded(spark, small, "t-stop")
    before = _snapshot(table)
    with pytest.raises(L.StoppedRun):
        L.load_window(spark, _feed(spark, small), table, marks, today=TODAY, run_ts=RUN, stop_at=stop)
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)
    if stop != L.BEFORE_BOOKMARK:
        assert _snapshot(table) == before
    L.load_window(spark, _feed(spark, small), table, marks, today=TODAY, run_ts=RUN)
    assert _snapshot(table) == _snapshot(clean)
    assert marks.get(S.DEFAULT_PIPELINE) == clean_marks.get(S.DEFAULT_PIPELINE)


def test_backfill_moves_bookmark_back_and_replay_is_idempotent(spark, small):
    table, marks = seeded(spark, small, "t-backfill")
    kw = dict(since=dt.date(2025, 4, 1), until=dt.date(2025, 6, 30), read_bookmark=False)
    first = L.load_window(spark, _feed(spark, small), table, marks, run_ts=RUN, **kw)
    snap = _snapshot(table)
    marks.set(S.DEFAULT_PIPELINE, dt.date(2025, 7, 9), 1, RUN)
    second = L.load_window(spark, _feed(spark, small), table, marks, run_ts=RUN, **kw)
    assert second["inserted"] == 0 and second["updated"] == first["inserted"] + first["updated"]
    assert _snapshot(table) == snap
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)


def test_emptied_month_drops_out(spark, small):
    """A key whose only month moves away leaves that month out of the table."""
    from caskline.sources.month_table import MonthTable
    from caskline.sources.workspace import new_workspace
    from caskline.operators.normalize import stamp

    table = MonthTable(spark, new_workspace(spark, "t-empty") + "/sales")
    raw = _feed(spark, small).limit(0)
    made_up = [("K1", "2019-01-31") + (None,) * 22 + (dt.datetime(2019, 2, 1),)]
    table.create(L.to_typed(spark.createDataFrame(made_up, raw.schema), [stamp(RUN).alias("_loaded_at")]))
    assert set(table.live()) == {"2019-01"}
    moved = [("K1", "2019-02-01") + (None,) * 22 + (dt.datetime(2019, 2, 2),)]
    ws = new_workspace(spark, "t-empty-ws")
    L.merge_batch(spark, spark.createDataFrame(moved, raw.schema), table, RUN, ws)
    assert set(table.live()) == {"2019-02"}
    rows = table.read().collect()
    assert [(r.invoice_item_number, r.sale_month) for r in rows] == [("K1", "2019-02")]


def test_forward_only_policy(spark, small):
    table, marks = seeded(spark, small, "t-forward")
    with pytest.raises(L.GapRejected):
        L.load_window(spark, _feed(spark, small), table, marks, since=dt.date(2025, 7, 5),
                      until=dt.date(2025, 7, 9), run_ts=RUN, policy=L.FORWARD_ONLY)
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)
    L.load_window(spark, _feed(spark, small), table, marks, since=dt.date(2025, 6, 1),
                  until=dt.date(2025, 6, 10), run_ts=RUN, policy=L.FORWARD_ONLY)
    assert marks.get(S.DEFAULT_PIPELINE) == dt.date(2025, 6, 30)
