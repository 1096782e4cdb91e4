"""Run requests replayed in parallel agree with going through them one by one. All requests are made up."""

import datetime as dt
import random

from caskline.operators import bookmarks

FIRST = bookmarks.EPOCH


def _one_by_one(requests, mark):
    out = {}
    for number, at, mode, since, until in sorted(requests, key=lambda r: (r[1], r[0])):
        before, status = mark, "status"
        if mode == "status":
            since = until = None
        else:
            if mode == "run":
                since = since or (mark + dt.timedelta(days=1) if mark else FIRST)
                until = until or at.date() - dt.timedelta(days=1)
            status = "success" if since <= until else "skipped"
            mark = until if status == "success" else mark
        out[number] = (status, since, until, before, mark)
    return out


def test_replay_agrees_with_one_by_one(spark):
    draw, rows, want = random.Random(4), [], {}
    marks = {"a": FIRST + dt.timedelta(days=3), "b": None, "c": FIRST - dt.timedelta(days=1)}
    for name, mark in marks.items():
        own = []
        for _ in range(300):
            day = lambda: FIRST + dt.timedelta(days=draw.randint(-6, 12))
            mode = draw.choice(["status", "run", "run", "run", "backfill"])
            since, until = (day() if mode == "backfill" or draw.random() < 0.2 else None for _ in range(2))
            at = dt.datetime.combine(day(), dt.time(draw.randint(0, 23)), dt.timezone.utc)
            own.append((len(rows) + len(own), at, mode, *((since, until) if mode != "status" else (None, None))))
        want |= _one_by_one(own, mark)
        rows += [(number, name, *rest) for number, *rest in own]
    requests = spark.createDataFrame(rows, "request_id long, pipeline_name string, requested_at timestamp, mode string, since_date date, until_date date")
    stored = spark.createDataFrame([(n, m) for n, m in marks.items() if m], "pipeline_name string, last_loaded_date date")
    got = {r.request_id: tuple(r)[2:] for r in bookmarks.run_request_replay(requests, stored).collect()}
    assert got == want
