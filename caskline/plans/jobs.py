"""Named queries that run a load job end to end and return the stored result.

Each one sets up a fresh table under the shared workspace, seeded from the
given stored sales table and bookmarks, runs the job exactly as a scheduled
run would, and returns what the table holds afterwards.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.functions.parsing import month_of, sale_date
from caskline.operators import checks as C
from caskline.operators.collapse import collapse_duplicate_keys, collapse_raw
from caskline.operators.normalize import date_window_filter, stamp, to_typed
from caskline.plans import load as L
from caskline.plans import params, sales_sql
from caskline.plans.tables import read
from caskline.plans.views import register_views
from caskline.sources import maintenance
from caskline.sources.bookmarks import BookmarkStore
from caskline.sources.month_table import MonthTable
from caskline.sources.workspace import new_workspace


log = logging.getLogger(__name__)


def seeded(spark: SparkSession, tables_dir: str, label: str, with_history: bool = True):
    """(table, bookmarks) in a fresh workspace, seeded from the given tables."""
    root = new_workspace(spark, label)
    table = MonthTable(spark, f"{root}/sales")
    if with_history:
        table.adopt(f"{tables_dir.rstrip('/')}/sales_history.parquet")
    else:
        table.publish({})
    marks = BookmarkStore(spark, root)
    marks.seed(read(spark, tables_dir, "load_watermarks"))
    return table, marks


def _rows(table: MonthTable) -> DataFrame:
    return table.read().select(*S.SALES.stored_columns)


def month_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table by sale month and read it back."""
    root = new_workspace(spark, "month-write")
    table = MonthTable(spark, f"{root}/sales")
    table.create(read(spark, tables_dir, "sales_history"))
    return table.read()


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, marks = seeded(spark, tables_dir, "incremental")
    L.load_window(spark, read(spark, tables_dir, "sale_records"), table, marks,
                  today=params.TODAY, run_ts=params.RUN_TS)
    return _rows(table)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, marks = seeded(spark, tables_dir, "summary")
    summary = L.load_window(spark, read(spark, tables_dir, "sale_records"), table, marks,
                            today=params.TODAY, run_ts=params.RUN_TS)
    return L.summary_frame(spark, summary)


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, marks = seeded(spark, tables_dir, "backfill")
    L.load_window(spark, read(spark, tables_dir, "sale_records"), table, marks,
                  since=params.WINDOW_SINCE, until=dt.date(2025, 6, 30), run_ts=params.RUN_TS,
                  read_bookmark=False)
    return _rows(table)


def overlap_window_reload(spark: SparkSession, tables_dir: str, overlap_days: int = 7) -> DataFrame:
    table, marks = seeded(spark, tables_dir, "overlap")
    L.load_window(spark, read(spark, tables_dir, "sale_records"), table, marks,
                  today=params.TODAY, run_ts=params.RUN_TS, overlap_days=overlap_days)
    return _rows(table)


def nightly_refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled job: load the pending window, then the daily report of the new table."""
    table, marks = seeded(spark, tables_dir, "nightly")
    L.load_window(spark, read(spark, tables_dir, "sale_records"), table, marks,
                  today=params.TODAY, run_ts=params.RUN_TS)
    register_views(spark, table.read().select(*S.SALES.stored_columns))
    return spark.table("v_daily_sales")


def replay_window_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a window at t1, again at t2; report the second run and what changed.

    Months the second run did not rewrite are the same folders in both
    versions, so only the rewritten months are compared.
    """
    table, marks = seeded(spark, tables_dir, "replay")
    feed = read(spark, tables_dir, "sale_records")
    kw = dict(since=params.WINDOW_SINCE, until=params.WINDOW_UNTIL, read_bookmark=False)
    L.load_window(spark, feed, table, marks, run_ts=params.RUN_TS, **kw)
    first_live = table.live()
    second = L.load_window(spark, feed, table, marks, run_ts=params.SECOND_RUN_TS, **kw)
    months = set(second.get("affected_months", []))
    after = table.read(months=months)
    key = S.SALES.key.target
    compared = [c for c in S.SALES.targets if c != key]
    before = table.read(months=months, live=first_live).alias("a")
    diff = after.alias("b").join(before, key, "full_outer")
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    changed = diff.agg(F.count_if(differs).alias("changed_rows"))
    return changed.select(F.lit(second["inserted"]).cast("bigint").alias("inserted"),
                          F.lit(second["updated"]).cast("bigint").alias("updated"),
                          F.lit(second["records_loaded"]).cast("bigint").alias("source_rows"),
                          "changed_rows")


def restart_after_failure(spark: SparkSession, tables_dir: str,
                          stop_at: str = L.BEFORE_BOOKMARK) -> DataFrame:
    """Stop a run at ``stop_at``, rerun the same call, return the table."""
    table, marks = seeded(spark, tables_dir, "restart")
    feed = read(spark, tables_dir, "sale_records")
    kw = dict(until=params.WINDOW_UNTIL, today=params.TODAY, run_ts=params.RUN_TS)
    try:
        L.load_window(spark, feed, table, marks, stop_at=stop_at, **kw)
    except L.StoppedRun:
        pass
    L.load_window(spark, feed, table, marks, **kw)
    return _rows(table)


def full_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First bulk load of the whole feed into an empty table, quarantining flagged rows."""
    root = new_workspace(spark, "full-history")
    table = MonthTable(spark, f"{root}/sales")
    marks = BookmarkStore(spark, root)
    marks.seed(read(spark, tables_dir, "load_watermarks"))
    full_load(spark, read(spark, tables_dir, "sale_records"), table, marks, f"{root}/quarantine",
              today=params.TODAY, run_ts=params.RUN_TS)
    return _rows(table)


def full_load(spark: SparkSession, feed: DataFrame, table: MonthTable, marks: BookmarkStore,
              quarantine_path: str, today: dt.date, run_ts: dt.datetime,
              pipeline: str = S.DEFAULT_PIPELINE) -> dict:
    """Bulk-load every feed row: flagged rows to the quarantine, the rest collapsed into the table.

    The batch is the whole history, so the collapse is a shuffle aggregate and
    the table is written in one commit; no upsert join is needed because the
    target starts empty. Records are arranged by month while they are still text:
    finding the ranges takes a pass of its own, which then doesn't type them.
    """
    raw = feed.select(*S.SALES.raw_fields, S.SALES.arrival_column)
    clean, flagged = C.quarantine_split(raw)
    flagged.write.mode("errorifexists").parquet(quarantine_path)
    source_rows = raw.count()
    day = sale_date(S.SALES.date.source)
    arranged = collapse_raw(clean).repartitionByRange(month_of(day), day, S.SALES.key.source)
    got = table.create(to_typed(arranged, [stamp(run_ts).alias(S.SALES.stamp_column)]), arranged=True)
    marks.set(pipeline, today - dt.timedelta(days=1), source_rows, run_ts)
    return {**got, "source_rows": source_rows}


# Overlapping loads, so that months are rewritten and rows replaced more than once.
REPEATED_LOADS = [(dt.date(2025, 4, 1), dt.date(2025, 5, 31), params.RUN_TS),
                  (dt.date(2025, 5, 20), dt.date(2025, 6, 30), params.SECOND_RUN_TS),
                  (dt.date(2025, 6, 25), params.WINDOW_UNTIL, params.SECOND_RUN_TS + dt.timedelta(days=1))]


def compact_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after several loads and the maintenance that follows them; nobody reads older versions."""
    table, _ = seeded(spark, tables_dir, "compact")
    for since, until, run_ts in REPEATED_LOADS:
        L.upsert_window(spark, read(spark, tables_dir, "sale_records"), table, since, until, run_ts)
    report = maintenance.maintain(table, retention=dt.timedelta(0))
    log.info("%s", report)
    return _rows(table)


def audited_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day of the pending window, whether it passed its audit, and whether the load was published."""
    table, marks = seeded(spark, tables_dir, "audited")
    summary, days = L.load_audited(spark, read(spark, tables_dir, "sale_records"), table, marks, today=params.TODAY, run_ts=params.RUN_TS)
    if days is None:
        days = spark.createDataFrame([], "sale_date date, records bigint, avg_prior double, null_share double, passed boolean")
    return days.withColumn("published", F.lit(summary is not None))


def correction_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table in line with every delivery up to the bookmark."""
    table, marks = seeded(spark, tables_dir, "sweep")
    counts = L.sweep_corrections(spark, read(spark, tables_dir, "sale_records"), table, marks,
                                 f"{new_workspace(spark, 'sweep')}/quarantine", run_ts=params.RUN_TS)
    log.info("%s keys inserted, %s corrected", counts["inserted"], counts["updated"])
    return _rows(table)


def warehouse_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's sales table after the window's batch was staged and merged."""
    warehouse, _ = seeded(spark, tables_dir, "warehouse")
    raw = date_window_filter(read(spark, tables_dir, "sale_records"), params.WINDOW_SINCE, params.WINDOW_UNTIL)
    clean = raw.where(~C.is_flagged())
    counts = L.export_batch(spark, collapse_duplicate_keys(clean, params.RUN_TS), warehouse, f"{new_workspace(spark, 'export')}/batch")
    log.info("%s keys inserted, %s updated", counts["inserted"], counts["updated"])
    return _rows(warehouse)


def _loaded_sql(since: dt.date, until: dt.date) -> str:
    return sales_sql.upserted(sales_sql.collapsed(sales_sql.window_rows(since, until), params.RUN_TS),
                              params.RUN_TS)


MONTH_PARTITIONED_WRITE_SQL = """
SELECT * EXCLUDE (sale_month), strftime(sale_date, '%Y-%m') AS sale_month FROM sales_history
"""

INCREMENTAL_LOAD_SQL = _loaded_sql(dt.date(2025, 7, 1), params.WINDOW_UNTIL)

COMPACT_SALES_TABLE_SQL = "SELECT * EXCLUDE (sale_month) FROM sales_history"
for _since, _until, _run_ts in REPEATED_LOADS:
    COMPACT_SALES_TABLE_SQL = sales_sql.upserted(sales_sql.collapsed(sales_sql.window_rows(_since, _until), _run_ts), _run_ts,
                                                 target=f"({COMPACT_SALES_TABLE_SQL})")

BACKFILL_RANGE_SQL = _loaded_sql(params.WINDOW_SINCE, dt.date(2025, 6, 30))

OVERLAP_WINDOW_RELOAD_SQL = _loaded_sql(dt.date(2025, 6, 24), params.WINDOW_UNTIL)

RESTART_AFTER_FAILURE_SQL = INCREMENTAL_LOAD_SQL

NIGHTLY_REFRESH_REPORTS_SQL = f"""
SELECT sale_date,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS total_sale_dollars,
       CAST(sum(bottles_sold) AS BIGINT) AS total_bottles_sold,
       CAST(sum(volume_sold_liters) AS DECIMAL(20,2)) AS total_volume_liters,
       count(*) AS transaction_count
FROM ({INCREMENTAL_LOAD_SQL}) GROUP BY sale_date ORDER BY sale_date DESC NULLS LAST
"""

FULL_HISTORY_LOAD_SQL = sales_sql.collapsed(f"(SELECT * FROM sale_records WHERE NOT {sales_sql.flagged()})",
                                            params.RUN_TS)

REPLAY_WINDOW_LOAD_SQL = f"""
SELECT CAST(0 AS BIGINT) AS inserted,
       (SELECT count(*) FROM ({sales_sql.collapsed(sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL),
                                                    params.RUN_TS)})) AS updated,
       (SELECT count(*) FROM {sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL)}) AS source_rows,
       CAST(0 AS BIGINT) AS changed_rows
"""

AUDITED_LOAD_SQL = f"""
WITH r AS (SELECT {sales_sql.sale_date('date')} AS d, coalesce(sale_dollars, '') = '' AS gone FROM sale_records),
c AS (SELECT d, count(*) AS n, count(*) FILTER (WHERE gone) AS gone FROM r WHERE d IS NOT NULL GROUP BY d),
a AS (SELECT c.d, c.n, c.gone / c.n AS share, (SELECT avg(p.n) FROM c p WHERE p.d BETWEEN c.d - 30 AND c.d - 1) AS prior
      FROM c WHERE c.d BETWEEN DATE '2025-07-01' AND DATE '{params.WINDOW_UNTIL}'),
p AS (SELECT *, NOT coalesce(n > 3 * prior, false) AND share <= 0.05 AS passed FROM a)
SELECT d AS sale_date, n AS records, prior AS avg_prior, share AS null_share, passed, (SELECT bool_and(passed) FROM p) AS published FROM p
"""

WAREHOUSE_EXPORT_SQL = sales_sql.upserted(sales_sql.collapsed(
    f"(SELECT * FROM {sales_sql.window_rows(params.WINDOW_SINCE, params.WINDOW_UNTIL)} WHERE NOT {sales_sql.flagged()})",
    params.RUN_TS), params.RUN_TS)

_DELIVERED = sales_sql.collapsed(f"""(SELECT * FROM sale_records WHERE NOT {sales_sql.flagged()}
    AND {sales_sql.sale_date('date')} <= (SELECT last_loaded_date FROM load_watermarks WHERE pipeline_name = '{S.DEFAULT_PIPELINE}'))""",
                                 params.RUN_TS)
CORRECTION_SWEEP_SQL = sales_sql.upserted(f"""
SELECT n.* FROM ({_DELIVERED}) n LEFT JOIN sales_history o USING (invoice_item_number)
WHERE o.invoice_item_number IS NULL OR {" OR ".join(f"n.{c.target} IS DISTINCT FROM o.{c.target}" for c in S.SALES.updated)}
""", params.RUN_TS)
