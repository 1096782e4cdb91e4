"""The load job: stage a batch, check it whole, collapse, upsert, then bookmark.

Order of work, and why:

1. **Stage.** The batch's raw rows are written once to the job's workspace and
   read back, so the checks and the merge see the same rows even if the source
   changes between Spark's lazy re-evaluations; the write also cuts lineage.
2. **Check.** One aggregate pass counts missing keys and contract breaches;
   any breach fails the job before a single table file is written.
3. **Collapse and type.** One row per key (largest and smallest record with
   map-side combine), then the typed projection. Written to the workspace,
   because the merge reads it three times.
4. **Find affected months.** Batch keys are semi-joined against the key column
   of the whole table (broadcast when the batch is small, so the table is
   scanned without a shuffle); the months list is bounded by the calendar.
5. **Merge and write.** Only the affected months are read and merged; they are
   written under a fresh commit and published in one manifest write.
6. **Bookmark.** Committed only after the table write is published.

A job can be asked to stop at a named point (``stop_at``), which exercises the
recovery rules: a stop before publishing leaves the table unchanged, and a
rerun of the same call completes it.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators import checks
from caskline.operators.collapse import collapse_raw
from caskline.operators.feed import audit_days
from caskline.operators.normalize import date_window_filter, stamp, to_typed
from caskline.operators.upsert import matched_key_months, out_of_date, upsert
from caskline.plans.window import EPOCH, Window, resolve
from caskline.sources.bookmarks import BookmarkStore
from caskline.sources.month_table import MonthTable, new_commit_id
from caskline.sources.pages import new_fields, page_records
from caskline.sources.staged_files import read_staged, stage_files
from caskline.sources.workspace import new_workspace

log = logging.getLogger(__name__)

# Points at which a run can be told to stop (see restart tests).
BEFORE_WRITE = "before_write"
DURING_WRITE = "during_write"
BEFORE_BOOKMARK = "before_bookmark"


class StoppedRun(RuntimeError):
    """The run was told to stop at a given point."""


class AuditFailed(ValueError):
    """Days of the window look unusual; nothing was published."""


class RepeatedKeys(ValueError):
    """A batch holds several rows for a key, so a merge could not tell which one to keep."""


class GapRejected(ValueError):
    """A forward-only pipeline was asked to load a window that would skip days."""


# Bookmark policies: "overwrite" sets the bookmark to the window's end, even
# backwards; "forward_only" refuses a window starting after the day following
# the bookmark and never moves the bookmark backwards.
OVERWRITE = "overwrite"
FORWARD_ONLY = "forward_only"


def _stop(stop_at: str | None, point: str) -> None:
    if stop_at == point:
        raise StoppedRun(point)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: one materialisation, no lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_batch(spark: SparkSession, raw_batch: DataFrame, table: MonthTable, run_ts: dt.datetime,
                workspace: str, order: Column | None = None, stop_at: str | None = None) -> dict:
    """Collapse, type and upsert checked raw rows into the table; publish a new version.

    Returns counts observed while writing: inserted and updated keys, months
    rewritten and the commit id.
    """
    # Columns the table has gained and this source doesn't deliver stay as they are.
    absent = [field for field in table.table.raw_fields if field not in raw_batch.columns]
    spec = table.table.keeping(absent)
    raw_batch = raw_batch.withColumns({field: F.lit(None).cast("string") for field in absent})
    collapsed = collapse_raw(raw_batch, order, spec)
    typed = to_typed(collapsed, [stamp(run_ts).alias(spec.stamp_column)], spec)
    return merge_typed(spark, typed, table, workspace, stop_at, spec)


def merge_typed(spark: SparkSession, typed: DataFrame, table: MonthTable, workspace: str, stop_at: str | None = None,
                spec: S.TableSpec | None = None) -> dict:
    """Upsert typed rows, one for each key, into the table; publish a new version unless there are none."""
    spec = spec or table.table
    batch = stage(spark, typed, f"{workspace}/batch")

    live = table.live()
    keys = table.keys(live)
    matched = stage(spark, matched_key_months(keys, batch, spec), f"{workspace}/matched")
    part = spec.partition_column
    # Both month lists in one small job; bounded by the number of months.
    months = (batch.select(F.date_format(spec.date.target, "yyyy-MM").alias(part))
              .unionByName(matched.select(part)).distinct().collect())
    affected = {r[0] for r in months}

    _stop(stop_at, BEFORE_WRITE)
    if not affected:    # an empty batch changes nothing
        return {"inserted": 0, "updated": 0, "months_rewritten": 0, "affected_months": [], "commit": None}
    target = table.read(months=affected, live=live)
    merged = upsert(target, batch, spec, matched_keys=matched)
    commit = new_commit_id()
    got = table.write_months(merged, commit)
    _stop(stop_at, DURING_WRITE)

    new_live = {m: c for m, c in live.items() if m not in affected}
    new_live.update({m: commit for m in got["months"]})
    table.publish(new_live)
    return {"inserted": got.get("inserted", 0), "updated": got.get("updated", 0),
            "months_rewritten": len(affected), "affected_months": sorted(affected, key=lambda m: m or ""),
            "commit": commit}


def upsert_window(spark: SparkSession, feed: DataFrame, table: MonthTable, since: dt.date, until: dt.date,
                  run_ts: dt.datetime) -> dict:
    """Upsert the feed's records dated in the window; those without a key are left out.

    Unlike ``load_window`` it neither refuses records nor keeps a bookmark.
    """
    workspace = new_workspace(spark, "upsert")
    return merge_batch(spark, _stage_window(spark, feed, table, since, until, workspace), table, run_ts, workspace)


def _stage_window(spark: SparkSession, feed: DataFrame, table: MonthTable, since: dt.date, until: dt.date, workspace: str) -> DataFrame:
    fields = [field for field in table.table.raw_fields if field in feed.columns]
    return stage(spark, date_window_filter(feed.select(*fields, table.table.arrival_column), since, until, table.table),
                 f"{workspace}/raw")


def load_window(spark: SparkSession, feed: DataFrame, table: MonthTable, bookmarks: BookmarkStore,
                pipeline: str = S.DEFAULT_PIPELINE, since: dt.date | None = None,
                until: dt.date | None = None, today: dt.date | None = None,
                run_ts: dt.datetime | None = None, read_bookmark: bool = True,
                overlap_days: int = 0, stop_at: str | None = None, policy: str = OVERWRITE,
                audit: Callable[[Window], None] | None = None) -> dict:
    """Load the raw feed's records dated inside the resolved window; returns the run summary.

    ``read_bookmark=False`` is a backfill: the window must be explicit and the
    bookmark is set to its end whatever it was. With ``policy=FORWARD_ONLY``
    the bookmark is always read, a window that would leave a gap after it is
    rejected before anything is read, and the bookmark only moves forwards.
    ``audit`` is called with the window once the batch has passed its checks; if it
    raises, table and bookmark stay as they are.
    """
    t0 = time.monotonic()
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    today = today or dt.datetime.now(dt.timezone.utc).date()
    forward = policy == FORWARD_ONLY
    mark = bookmarks.get(pipeline) if forward or (read_bookmark and since is None) else None
    window: Window = resolve(mark if since is None else None, today, since, until, overlap_days)
    summary = {"status": "skipped", "since_date": window.since.isoformat(),
               "until_date": window.until.isoformat(), "records_loaded": 0}
    if window.skip:
        log.info("nothing to load: %s > %s", window.since, window.until)
        summary["elapsed_seconds"] = time.monotonic() - t0
        return summary

    new_mark = window.until
    if forward:
        base = mark if mark is not None else EPOCH - dt.timedelta(days=1)
        if window.since > base + dt.timedelta(days=1):
            raise GapRejected(f"{pipeline}: {window.since} starts after {base + dt.timedelta(days=1)}")
        new_mark = max(base, window.until)

    workspace = new_workspace(spark, "load")
    raw = _stage_window(spark, feed, table, window.since, window.until, workspace)
    health = checks.batch_health(raw, window.since, window.until, table.table)
    checks.gate(health, table.table)
    if health.get("outside"):
        log.warning("%d records are outside the requested window (%s to %s)",
                    health["outside"], window.since, window.until)
    if audit is not None:
        audit(window)
    result = merge_batch(spark, raw, table, run_ts, workspace, stop_at=stop_at)
    _stop(stop_at, BEFORE_BOOKMARK)
    bookmarks.set(pipeline, new_mark, health["total"], run_ts)
    summary.update(status="success", records_loaded=health["total"], **result)
    summary["elapsed_seconds"] = time.monotonic() - t0
    return summary


def load_records(spark: SparkSession, records: DataFrame, table: MonthTable, bookmarks: BookmarkStore,
                 pipeline: str, until: dt.date, order: Column, run_ts: dt.datetime | None = None,
                 stop_at: str | None = None) -> dict:
    """Load already-selected raw records (any dates) in the given arrival ``order``.

    Used for records that came from landed API pages: the pages were chosen by
    the day they asked for, and records dated elsewhere still load. The
    bookmark moves to ``until`` after the table write.
    """
    t0 = time.monotonic()
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    workspace = new_workspace(spark, "load-records")
    fields = [field for field in table.table.raw_fields if field in records.columns]
    raw = stage(spark, records.select(*fields, order.alias("_order")), f"{workspace}/raw")
    health = checks.batch_health(raw, table=table.table)
    checks.gate(health, table.table)
    result = merge_batch(spark, raw, table, run_ts, workspace, order=F.col("_order"), stop_at=stop_at)
    _stop(stop_at, BEFORE_BOOKMARK)
    bookmarks.set(pipeline, until, health["total"], run_ts)
    return {"status": "success", "records_loaded": health["total"],
            "elapsed_seconds": time.monotonic() - t0, **result}


def load_from_api(spark: SparkSession, fetch: Callable[[dt.date, dt.date], DataFrame], table: MonthTable,
                  bookmarks: BookmarkStore, pipeline: str = S.DEFAULT_PIPELINE, since: dt.date | None = None,
                  until: dt.date | None = None, today: dt.date | None = None, run_ts: dt.datetime | None = None) -> dict:
    """Load the pending window from the sales API, then move the bookmark; returns the run summary.

    ``fetch(since, until)`` gives the records of these days (slice_date, record_pos and the raw
    fields), as ``read_paged_api`` does. It is read once. If a page fails for good or a record
    fails the checks, the table and the bookmark stay as they are.
    """
    today = today or dt.datetime.now(dt.timezone.utc).date()
    window = resolve(bookmarks.get(pipeline) if since is None else None, today, since, until)
    summary = {"status": "skipped", "since_date": window.since.isoformat(), "until_date": window.until.isoformat(),
               "records_loaded": 0, "elapsed_seconds": 0.0}
    if window.skip:
        return summary
    return summary | load_records(spark, fetch(window.since, window.until), table, bookmarks, pipeline, window.until,
                                  F.struct("slice_date", "record_pos"), run_ts)


def load_audited(spark: SparkSession, feed: DataFrame, table: MonthTable, bookmarks: BookmarkStore,
                 null_limit: float = 0.05, **options) -> tuple[dict | None, DataFrame | None]:
    """Load a window only if each of its days looks normal: (run summary, days).

    ``days`` tells for every day of the batch whether it passed (see ``audit_days``). If one
    failed there is no summary, and table and bookmark are as before. A skipped window has
    no days. ``options`` are those of ``load_window``.
    """
    audited: list[DataFrame] = []

    def audit(window: Window) -> None:
        days = stage(spark, audit_days(feed, window.since, window.until, null_limit, table=table.table), f"{new_workspace(spark, 'audit')}/days")
        audited.append(days)
        failed = [str(row.sale_date) for row in days.where(~F.col("passed")).orderBy("sale_date").collect()]
        if failed:
            raise AuditFailed(f"unusual row counts or too many missing dollars: {', '.join(failed)}")

    try:
        summary = load_window(spark, feed, table, bookmarks, audit=audit, **options)
    except AuditFailed as failure:
        log.error("nothing published: %s", failure)
        summary = None
    return summary, audited[0] if audited else None


def load_pages(spark: SparkSession, landed: DataFrame, table: MonthTable, bookmarks: BookmarkStore, pipeline: str,
               until: dt.date, run_ts: dt.datetime | None = None) -> dict:
    """Load landed API pages whose records may carry new fields: each becomes a text column of the table.

    Raises ``FieldsChanged`` before any write if the fields have changed in another way.
    """
    table.add_fields(new_fields(spark, landed, table.table))
    records = page_records(landed, table.table, keep=("fetched_at",))
    return load_records(spark, records, table, bookmarks, pipeline, until, F.struct("fetched_at", "page_id", "record_pos"), run_ts)


def sweep_corrections(spark: SparkSession, feed: DataFrame, table: MonthTable, bookmarks: BookmarkStore, quarantine: str,
                      pipeline: str = S.DEFAULT_PIPELINE, run_ts: dt.datetime | None = None) -> dict:
    """Bring the table in line with all deliveries dated up to the bookmark; returns counts of keys.

    Only keys that the table lacks, or whose updated columns differ from the latest delivery,
    are merged, so a second sweep writes nothing. Records that break the key or contract
    rules go to ``quarantine`` with their reasons. The bookmark stays where it is.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    mark, spec = bookmarks.get(pipeline), table.table
    if mark is None:
        return {"inserted": 0, "updated": 0, "months_rewritten": 0}
    absent = [field for field in spec.raw_fields if field not in feed.columns]
    raw = feed.withColumns({field: F.lit(None).cast("string") for field in absent}).select(*spec.raw_fields, spec.arrival_column)
    clean, flagged = checks.quarantine_split(date_window_filter(raw, None, mark, spec), spec)
    flagged.write.parquet(quarantine)
    changed = out_of_date(collapse_raw(clean, table=spec), table.read(), spec.keeping(absent))
    return merge_typed(spark, to_typed(changed, [stamp(run_ts).alias(spec.stamp_column)], spec), table, new_workspace(spark, "sweep"),
                       spec=spec.keeping(absent))


def export_batch(spark: SparkSession, batch: DataFrame, warehouse: MonthTable, delivery: str) -> dict:
    """Deliver a typed batch to a warehouse table: stage it whole in the new folder ``delivery``, then merge it once.

    Until all of the batch is staged and merged, readers see the warehouse as it was. If
    only the merge failed, ``merge_delivery`` completes it from the staged files.
    """
    stage_files(batch.select(*warehouse.table.stored_columns), delivery)
    return merge_delivery(spark, warehouse, delivery)


def merge_delivery(spark: SparkSession, warehouse: MonthTable, delivery: str) -> dict:
    """Merge a staged delivery into the warehouse table by key; doing so again changes no row. Returns counts of keys.

    Like a SQL MERGE, it refuses a batch with several rows for a key. Rows without a key match
    nothing, so they are refused too.
    """
    spec = warehouse.table
    staged, key = read_staged(spark, delivery, warehouse.read().select(*spec.stored_columns).schema), spec.key.target
    refused = staged.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(5).collect()
    if refused:
        raise RepeatedKeys(f"several rows for a key, or none given: {', '.join(str(row[0]) for row in refused)}")
    return merge_typed(spark, staged, warehouse, new_workspace(spark, "delivery"))


def summary_frame(spark: SparkSession, summary: dict) -> DataFrame:
    """The run summary as a one-row DataFrame."""
    return spark.createDataFrame(
        [(summary["status"], summary["since_date"], summary["until_date"],
          int(summary["records_loaded"]), float(summary["elapsed_seconds"]))],
        "status string, since_date string, until_date string, records_loaded bigint, elapsed_seconds double")
