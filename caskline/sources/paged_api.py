"""A paged JSON API as a Spark data source.

The API returns the records of one date window page by page (``limit`` and
``offset``, ordered by date then key). The source cuts the window into one
partition per day, so executors fetch days in parallel; each task pages
through its day until a short page, retrying transient failures.

Rules of one day's scan:

* a filter on ``slice_date`` keeps the scan to the days it allows;
* each request carries the day, the page size, the offset and the order;
* a page shorter than the page size (an empty one included) ends the scan;
* status 429, 5xx and transport errors are retried; any other 4xx fails the
  task at once;
* ``max_attempts`` counts all attempts (default 3), waiting
  ``retry_delay * 2 ** (attempt - 1)`` seconds between them and never after
  the last.

How a request is made is pluggable (option ``transport``): ``http`` (the
default) calls the URL; ``recorded:<folder>`` replays responses recorded as
``<folder>/<yyyy-mm-dd>/<offset>/<attempt>.json`` files holding
``{"status": 200, "body": [...]}`` (status null for a timeout).

Spark may retry a failed task, so the two retry counts multiply. Reads
should be staged once (see ``caskline.plans.load.stage``) so later passes do
not call the API again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, IsNotNull, LessThan, LessThanOrEqual)

from caskline import spec as S

RETRY_STATUSES = frozenset({429})


class FetchFailed(RuntimeError):
    """A page request failed for good."""


class _Day(InputPartition):
    def __init__(self, day: str):
        self.day = day


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


class HttpTransport:
    def __init__(self, url: str, token: str | None = None, timeout: float = 60.0):
        self.url, self.token, self.timeout = url, token, timeout

    def __call__(self, day: str, offset: int, limit: int, attempt: int):
        query = urllib.parse.urlencode({
            "$where": f"date >= '{day}' AND date < '{(dt.date.fromisoformat(day) + dt.timedelta(days=1))}'",
            "$limit": limit, "$offset": offset, "$order": "date, invoice_line_no"})
        req = urllib.request.Request(f"{self.url}?{query}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


class RecordedTransport:
    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, day: str, offset: int, limit: int, attempt: int):
        path = os.path.join(self.folder, day, str(offset), f"{attempt}.json")
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as f:
            rec = json.load(f)
        return rec.get("status"), rec.get("body")


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind.startswith("recorded:"):
        return RecordedTransport(kind.split(":", 1)[1])
    return HttpTransport(options["url"], options.get("token"), float(options.get("timeout", 60)))


def fetch_day(transport, day: str, limit: int, max_attempts: int = 3, retry_delay: float = 5.0,
              sleep=time.sleep):
    """Yield (record_pos, record) for every record of one day, paging to the first short page."""
    offset = 0
    while True:
        page = None
        for attempt in range(1, max_attempts + 1):
            status, body = transport(day, offset, limit, attempt)
            if status == 200:
                page = body
                break
            if status is not None and 400 <= status < 500 and status not in RETRY_STATUSES:
                raise FetchFailed(f"{day} offset {offset}: status {status}")
            if attempt < max_attempts:
                sleep(retry_delay * 2 ** (attempt - 1))
        if page is None:
            raise FetchFailed(f"{day} offset {offset}: no answer after {max_attempts} attempts")
        if not isinstance(page, list):
            raise FetchFailed(f"{day} offset {offset}: body is not a JSON array")
        for i, rec in enumerate(page):
            yield offset + i, rec
        if len(page) < limit:
            return
        offset += limit


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.since = dt.date.fromisoformat(self.options.get("since", S.DATASET_EPOCH))
        until = self.options.get("until")
        self.until = dt.date.fromisoformat(until) if until else dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
        self.chosen: frozenset[dt.date] | None = None      # days that a filter names one by one

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Keep to the days that filters on ``slice_date`` allow; other filters are left to Spark."""
        one_day = dt.timedelta(days=1)
        for condition in filters:
            value = getattr(condition, "value", None)
            if getattr(condition, "attribute", None) != ("slice_date",):
                yield condition
            elif isinstance(condition, (EqualTo, In)):
                days = frozenset(value if isinstance(condition, In) else [value])
                self.chosen = days if self.chosen is None else self.chosen & days
            elif isinstance(condition, (GreaterThan, GreaterThanOrEqual)):
                self.since = max(self.since, value + one_day * isinstance(condition, GreaterThan))
            elif isinstance(condition, (LessThan, LessThanOrEqual)):
                self.until = min(self.until, value - one_day * isinstance(condition, LessThan))
            elif not isinstance(condition, IsNotNull):      # a day is never null
                yield condition

    def partitions(self):
        days = (self.since + dt.timedelta(days=i) for i in range((self.until - self.since).days + 1))
        return [_Day(day.isoformat()) for day in days if self.chosen is None or day in self.chosen]

    def read(self, partition):
        opts = self.options
        transport = make_transport(opts)
        sleep = (lambda s: None) if opts.get("sleep") == "none" else time.sleep
        day = dt.date.fromisoformat(partition.day)
        for pos, rec in fetch_day(transport, partition.day, int(opts.get("page_size", 10000)),
                                  int(opts.get("max_attempts", 3)), float(opts.get("retry_delay", 5)), sleep):
            rec = rec if isinstance(rec, dict) else {}
            yield (day, pos, *[_text(rec.get(f)) for f in S.SALES.raw_fields])


class PagedApiDataSource(DataSource):
    """Options: since, until (yyyy-MM-dd, inclusive; by default all days up to yesterday), url or
    transport, page_size, max_attempts, retry_delay, token, timeout."""

    @classmethod
    def name(cls):
        return "caskline_paged_api"

    def schema(self):
        return "slice_date date, record_pos bigint, " + ", ".join(f"`{f}` string" for f in S.SALES.raw_fields)

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_paged_api(spark, since: dt.date | None = None, until: dt.date | None = None, **options):
    """The records of every day in [since, until] as a DataFrame (one partition per day).

    Filters on ``slice_date`` limit the days that are requested. Spark passes filters to
    Python sources only with ``spark.sql.python.filterPushdown.enabled``, which this sets.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format(PagedApiDataSource.name())
    for name, value in (("since", since and since.isoformat()), ("until", until and until.isoformat()), *options.items()):
        if value is not None:
            reader = reader.option(name, str(value))
    return reader.load()
