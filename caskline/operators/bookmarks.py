"""Bookmark reports and the replay of run requests.

A run request names a pipeline and a mode: ``status`` reads the bookmark,
``run`` loads from the day after it (or explicit dates) up to yesterday, and
``backfill`` loads explicit dates. A request's bookmark depends on every earlier one.

Explicit dates set the bookmark to a day, an open run raises it to one. The requests of a
day therefore act like a single one: set to the last such day, if any, then raise. These
are put together first, a window over the days gives the bookmark each starts with, and
the requests of all days are then resolved in parallel.

Under the forward-only policy a request may be rejected, which no such rule sums up. There
Spark sorts each pipeline's requests, spilling to disk if need be, and a fold passes over
them batch by batch, remembering nothing but the bookmark. Pipelines replay in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions.parsing import utc_date

EPOCH = dt.date.fromisoformat(S.DATASET_EPOCH)


def watermark_status(bookmarks: DataFrame) -> DataFrame:
    return bookmarks.select("pipeline_name", "last_loaded_date",
                            F.date_add("last_loaded_date", 1).alias("next_since"))


def status_of(requests: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """``requests`` with the last loaded date of each ``pipeline_name`` and where its next run starts.

    A name without a bookmark, compared exactly, has no date and starts at the first day of the data.
    """
    marks = bookmarks.select("pipeline_name", "last_loaded_date")
    return requests.join(marks, "pipeline_name", "left").withColumn(
        "next_since", F.coalesce(F.date_add("last_loaded_date", 1), F.lit(EPOCH)))


def watermark_lag(bookmarks: DataFrame, today: dt.date) -> DataFrame:
    behind = F.datediff(F.date_sub(F.lit(today), 1), F.col("last_loaded_date")).cast("int")
    state = F.when(behind == 0, "current").when(behind > 0, "behind").otherwise("ahead")
    return bookmarks.select("pipeline_name", "last_loaded_date", behind.alias("days_behind"),
                            state.alias("state"))


def pending_window(requests: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Per run or backfill request: the window it would load against the current bookmarks.

    Bookmarks are one row per pipeline, so the join broadcasts them.
    """
    today = utc_date("requested_at")
    marks = F.broadcast(bookmarks.select("pipeline_name", F.col("last_loaded_date").alias("_mark")))
    r = requests.where(F.col("mode").isin("run", "backfill")).join(marks, "pipeline_name", "left")
    is_run = F.col("mode") == "run"
    since = F.when(is_run, F.coalesce("since_date", F.date_add("_mark", 1), F.lit(EPOCH))) \
        .otherwise(F.col("since_date"))
    until = F.when(is_run, F.coalesce("until_date", F.date_sub(today, 1))).otherwise(F.col("until_date"))
    return (r.select("request_id", since.alias("since"), until.alias("until"))
            .withColumn("action", F.when(F.col("since") > F.col("until"), "skip").otherwise("load")))


REPLAY_SCHEMA = ("request_id bigint, pipeline_name string, status string, since date, until date, "
                 "bookmark_before date, bookmark_after date")


def _resolved(r, mark: dt.date | None) -> tuple[str, dt.date | None, dt.date | None, dt.date | None]:
    """(status, since, until, new bookmark) of one request made when the bookmark was ``mark``."""
    if r.mode == "status":
        return "status", None, None, mark
    since, until = (None if pd.isna(d) else d for d in (r.since_date, r.until_date))
    if r.mode == "run":
        since = since or (mark + dt.timedelta(days=1) if mark else EPOCH)
        until = until or r.today - dt.timedelta(days=1)
    if since is None or until is None or since > until:
        return "skipped", since, until, mark
    base = mark or EPOCH - dt.timedelta(days=1)
    if since > base + dt.timedelta(days=1):
        return "rejected", since, until, mark
    return "success", since, until, max(base, until)


# Bookmarks as numbers in order: a date is twice its day number; none lies between the eve of the data and its first day.
_NO_MARK = 2 * (EPOCH - dt.date(1970, 1, 1)).days - 1


def _level(date: Column | str) -> Column:
    return 2 * F.unix_date(date)


def _date(level: str) -> Column:
    return F.when(F.col(level) % 2 == 0, F.date_from_unix_date((F.col(level) / 2).cast("int")))


def _levels_after(steps: DataFrame, group: list[str], order: list[str], start: str) -> DataFrame:
    """``steps`` (sets, level) with ``before`` and ``after``: each group's bookmark around each step, from ``start`` on."""
    in_order = Window.partitionBy(*group).orderBy(*order)
    since_set = Window.partitionBy(*group, "_set").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raised = F.max("level").over(since_set)
    return (steps.withColumn("_set", F.count_if("sets").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("after", F.when(F.col("_set") > 0, raised).otherwise(F.greatest(start, raised)))
            .withColumn("before", F.coalesce(F.lag("after").over(in_order), start)))


def run_request_replay(requests: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Every request in order per pipeline: resolved window, status, bookmark before and after."""
    marks = bookmarks.select(F.col("pipeline_name").alias("_name"), F.coalesce(_level("last_loaded_date"), F.lit(_NO_MARK)).alias("_mark"))
    today, is_run, open_run = utc_date("requested_at"), F.col("mode") == "run", (F.col("mode") == "run") & F.col("since_date").isNull()
    until = F.when(is_run, F.coalesce("until_date", F.date_sub(today, 1))).otherwise(F.col("until_date"))
    sets = F.coalesce((F.col("mode") != "status") & ~open_run & (F.col("since_date") <= until), F.lit(False))
    steps = requests.select("request_id", "pipeline_name", "requested_at", "mode", "since_date", "until_date", today.alias("day"),
                            until.alias("until"), sets.alias("sets"), F.when(open_run | sets, _level(until)).alias("level"))
    order = ["requested_at", "request_id", "mode", "since_date", "until_date"]

    of_day = ["pipeline_name", "day"]
    so_far = Window.partitionBy(*of_day).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (steps.withColumn("_set", F.count_if("sets").over(so_far)).groupBy(*of_day, "_set").agg(F.max("level").alias("level"))
            .groupBy(*of_day).agg(F.max_by("level", "_set").alias("level"), (F.max("_set") > 0).alias("sets")))
    days = days.join(marks, days["pipeline_name"] == marks["_name"], "left").withColumn("_mark", F.coalesce("_mark", F.lit(_NO_MARK)))
    starts = _levels_after(days, ["pipeline_name"], ["day"], "_mark").select(
        F.col("pipeline_name").alias("_name"), F.col("day").alias("_day"), F.col("before").alias("start"))

    started = steps.join(starts, steps["pipeline_name"].eqNullSafe(starts["_name"]) & steps["day"].eqNullSafe(starts["_day"]))
    replayed = _levels_after(started, of_day, order, "start").withColumn("bookmark_before", _date("before"))
    asked = F.col("mode") != "status"
    since = F.when(open_run, F.coalesce(F.date_add("bookmark_before", 1), F.lit(EPOCH))).otherwise(F.col("since_date"))
    return (replayed.withColumn("since", F.when(asked, since)).withColumn("until", F.when(asked, F.col("until")))
            .select("request_id", "pipeline_name",
                    F.when(~asked, "status").when(F.col("since") <= F.col("until"), "success").otherwise("skipped").alias("status"),
                    "since", "until", "bookmark_before", _date("after").alias("bookmark_after")))


def forward_only_replay(requests: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """As ``run_request_replay``, but bookmarks never move back, and requests that would skip days are rejected."""
    marks = bookmarks.select("pipeline_name", F.col("last_loaded_date").alias("bookmark"))
    ordered = (requests.join(marks, "pipeline_name", "left")
               .select("request_id", "pipeline_name", "requested_at", "mode", "since_date", "until_date",
                       utc_date("requested_at").alias("today"), "bookmark")
               .repartition("pipeline_name").sortWithinPartitions("pipeline_name", "requested_at", "request_id"))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pipeline = mark = None
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                if r.pipeline_name != pipeline:
                    pipeline, mark = r.pipeline_name, None if pd.isna(r.bookmark) else r.bookmark
                before = mark
                status, since, until, mark = _resolved(r, mark)
                out.append((r.request_id, pipeline, status, since, until, before, mark))
            yield pd.DataFrame(out, columns=["request_id", "pipeline_name", "status", "since", "until",
                                             "bookmark_before", "bookmark_after"])

    return ordered.mapInPandas(replay, REPLAY_SCHEMA)
