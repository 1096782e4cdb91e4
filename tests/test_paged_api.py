"""The paged API source against recorded responses (no network)."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caskline.plans import load as L
from caskline.sources import paged_api as A
from caskline.sources.bookmarks import BookmarkStore
from caskline.sources.month_table import MonthTable
from caskline.sources.workspace import new_workspace


def _record(folder, day, offset, attempt, status, body):
    d = os.path.join(folder, day, str(offset))
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{attempt}.json"), "w") as f:
        json.dump({"status": status, "body": body}, f)


def _recs(n, start=0):
    return [{"invoice_line_no": f"K{start + i}", "date": "2019-01-07", "pack": 6,
             "store_location": {"type": "Point", "coordinates": [-93.5, 41.5]}} for i in range(n)]


class Calls:
    def __init__(self, transport):
        self.transport, self.calls, self.waits = transport, [], []

    def __call__(self, day, offset, limit, attempt):
        self.calls.append((offset, attempt))
        return self.transport(day, offset, limit, attempt)


@pytest.mark.parametrize("n,offsets", [(0, [0]), (3, [0, 2]), (4, [0, 2, 4])])
def test_paging_stops_at_short_page(n, offsets):
    folder = tempfile.mkdtemp()
    for k, off in enumerate(offsets):
        _record(folder, "2019-01-07", off, 1, 200, _recs(min(2, max(0, n - off)), off))
    t = Calls(A.RecordedTransport(folder))
    got = list(A.fetch_day(t, "2019-01-07", 2, sleep=lambda s: None))
    assert [p for p, _ in got] == list(range(n))
    assert [o for o, _ in t.calls] == offsets


def test_retries_then_success_and_waits():
    folder = tempfile.mkdtemp()
    _record(folder, "2019-01-07", 0, 1, 500, None)
    _record(folder, "2019-01-07", 0, 2, 429, None)
    _record(folder, "2019-01-07", 0, 3, 200, _recs(1))
    waits = []
    got = list(A.fetch_day(A.RecordedTransport(folder), "2019-01-07", 2, 3, 5.0, waits.append))
    assert len(got) == 1 and waits == [5.0, 10.0]


def test_three_timeouts_fail_after_two_waits():
    folder = tempfile.mkdtemp()
    for a in (1, 2, 3):
        _record(folder, "2019-01-07", 0, a, None, None)
    waits = []
    with pytest.raises(A.FetchFailed):
        list(A.fetch_day(A.RecordedTransport(folder), "2019-01-07", 2, 3, 5.0, waits.append))
    assert waits == [5.0, 10.0]


@pytest.mark.parametrize("status", [400, 404])
def test_client_error_fails_at_once(status):
    folder = tempfile.mkdtemp()
    _record(folder, "2019-01-07", 0, 1, status, None)
    waits = []
    with pytest.raises(A.FetchFailed):
        list(A.fetch_day(A.RecordedTransport(folder), "2019-01-07", 2, 3, 5.0, waits.append))
    assert waits == []


def test_data_source_reads_days_in_parallel(spark):
    folder = tempfile.mkdtemp()
    _record(folder, "2019-01-07", 0, 1, 200, _recs(2))
    _record(folder, "2019-01-07", 2, 1, 200, _recs(1, 2))
    _record(folder, "2019-01-08", 0, 1, 200, [])
    _record(folder, "2019-01-09", 0, 1, 200, _recs(1, 10))
    df = A.read_paged_api(spark, dt.date(2019, 1, 7), dt.date(2019, 1, 9), transport=f"recorded:{folder}",
                          page_size=2, sleep="none")
    rows = sorted((str(r.slice_date), r.record_pos, r.invoice_line_no, r.pack, r.store_location)
                  for r in df.collect())
    loc = '{"type":"Point","coordinates":[-93.5,41.5]}'
    assert rows == [("2019-01-07", 0, "K0", "6", loc), ("2019-01-07", 1, "K1", "6", loc),
                    ("2019-01-07", 2, "K2", "6", loc), ("2019-01-09", 0, "K10", "6", loc)]
    assert df.rdd.getNumPartitions() == 3


def test_load_from_the_api_and_a_page_that_fails(spark):
    """Made-up answers: the first window loads; the next one fails on its second day and changes nothing."""
    folder, root = tempfile.mkdtemp(), new_workspace(spark, "t-api")
    table, marks = MonthTable(spark, f"{root}/sales"), BookmarkStore(spark, root)
    table.publish({})
    marks.set("p", dt.date(2019, 1, 6), 1, dt.datetime(2019, 1, 7))
    _record(folder, "2019-01-07", 0, 1, 200, _recs(2))
    _record(folder, "2019-01-07", 2, 1, 503, None)
    _record(folder, "2019-01-07", 2, 2, 200, _recs(1, 2))
    _record(folder, "2019-01-08", 0, 1, 200, _recs(1, 10))
    _record(folder, "2019-01-09", 0, 1, 404, None)

    def fetch(since, until):
        return A.read_paged_api(spark, since, until, transport=f"recorded:{folder}", page_size=2, sleep="none")

    summary = L.load_from_api(spark, fetch, table, marks, "p", today=dt.date(2019, 1, 8))
    assert (summary["status"], summary["since_date"], summary["records_loaded"]) == ("success", "2019-01-07", 3)
    assert marks.get("p") == dt.date(2019, 1, 7)
    with pytest.raises(Exception, match="status 404"):
        L.load_from_api(spark, fetch, table, marks, "p", today=dt.date(2019, 1, 10))
    assert {r.invoice_item_number for r in table.read().collect()} == {"K0", "K1", "K2"}
    assert marks.get("p") == dt.date(2019, 1, 7)


def test_date_filters_limit_the_days_requested(spark):
    """Only three days are recorded; a request for any other fails."""
    folder = tempfile.mkdtemp()
    for day in (7, 8, 9):
        _record(folder, f"2019-01-{day:02}", 0, 1, 200, _recs(2, day * 10))
    records = A.read_paged_api(spark, transport=f"recorded:{folder}", page_size=5, sleep="none")
    day = F.col("slice_date")
    for allowed, days in ((day.between(dt.date(2019, 1, 7), dt.date(2019, 1, 8)), {7, 8}), (day == dt.date(2019, 1, 9), {9}),
                          ((day > dt.date(2019, 1, 7)) & (day < dt.date(2019, 1, 10)) & (F.col("invoice_line_no") != "K80"), {8, 9}),
                          (day.isin(dt.date(2019, 1, 7), dt.date(2019, 1, 9)) & (day >= dt.date(2019, 1, 8)), {9}),
                          ((day == dt.date(2019, 1, 7)) & (day == dt.date(2019, 1, 8)), set())):
        assert {r.slice_date.day for r in records.where(allowed).collect()} == days
    with pytest.raises(Exception, match="404"):
        records.where("invoice_line_no = 'K70'").collect()
