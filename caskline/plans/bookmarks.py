"""Named queries over load bookmarks and run requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline import spec as S
from caskline.operators import bookmarks as B
from caskline.plans import params
from caskline.plans.tables import read
from caskline.sources.bookmarks import upsert_bookmark
from caskline.sources.workspace import path_exists


def _bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bookmark table, empty before the first load has made one."""
    if path_exists(spark, f"{tables_dir.rstrip('/')}/load_watermarks.parquet"):
        return read(spark, tables_dir, "load_watermarks")
    return spark.createDataFrame([], S.BOOKMARK_SCHEMA)


def watermark_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.watermark_status(_bookmarks(spark, tables_dir))


def status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to every status request: the pipeline's bookmark, if any, and its next start."""
    asked = read(spark, tables_dir, "run_requests").where(F.col("mode") == "status")
    return B.status_of(asked, _bookmarks(spark, tables_dir)).select(
        "request_id", "pipeline_name", "last_loaded_date", "next_since")


STATUS_REQUESTS_SQL = """
SELECT request_id, r.pipeline_name, last_loaded_date,
       CAST(coalesce(last_loaded_date + INTERVAL 1 DAY, DATE '2012-01-01') AS DATE) AS next_since
FROM run_requests r LEFT JOIN load_watermarks USING (pipeline_name) WHERE mode = 'status'
"""


WATERMARK_STATUS_SQL = """
SELECT pipeline_name, last_loaded_date, CAST(last_loaded_date + INTERVAL 1 DAY AS DATE) AS next_since
FROM load_watermarks
"""


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.watermark_lag(read(spark, tables_dir, "load_watermarks"), params.TODAY)


WATERMARK_LAG_SQL = """
SELECT pipeline_name, last_loaded_date,
       CAST(DATE '2025-07-09' - last_loaded_date AS INTEGER) AS days_behind,
       CASE WHEN DATE '2025-07-09' - last_loaded_date = 0 THEN 'current'
            WHEN DATE '2025-07-09' - last_loaded_date > 0 THEN 'behind' ELSE 'ahead' END AS state
FROM load_watermarks
"""


def pending_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.pending_window(read(spark, tables_dir, "run_requests"), read(spark, tables_dir, "load_watermarks"))


PENDING_WINDOW_SQL = """
WITH r AS (
  SELECT q.*, w.last_loaded_date AS mark, CAST(timezone('UTC', q.requested_at) AS DATE) AS today
  FROM run_requests q LEFT JOIN load_watermarks w USING (pipeline_name)
  WHERE q.mode IN ('run', 'backfill')),
s AS (
  SELECT request_id,
         CASE WHEN mode = 'run' THEN coalesce(since_date, CAST(mark + INTERVAL 1 DAY AS DATE), DATE '2012-01-01')
              ELSE since_date END AS since,
         CASE WHEN mode = 'run' THEN coalesce(until_date, CAST(today - INTERVAL 1 DAY AS DATE))
              ELSE until_date END AS until
  FROM r)
SELECT request_id, since, until, CASE WHEN since > until THEN 'skip' ELSE 'load' END AS action FROM s
"""


def upsert_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the daily pipeline's bookmark to the default window's end, counting its feed rows."""
    return upsert_bookmark(read(spark, tables_dir, "load_watermarks"), S.DEFAULT_PIPELINE,
                           params.TODAY - dt.timedelta(days=1), UPSERT_WATERMARK_RECORDS, params.RUN_TS)


UPSERT_WATERMARK_RECORDS = 1234

UPSERT_WATERMARK_SQL = """
SELECT pipeline_name, last_loaded_date, last_run_at, records_loaded FROM load_watermarks
WHERE pipeline_name IS DISTINCT FROM 'retail_liquor_daily'
UNION ALL
SELECT 'retail_liquor_daily', DATE '2025-07-09', TIMESTAMP '2025-07-10 06:00:00', 1234
"""


def run_request_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.run_request_replay(read(spark, tables_dir, "run_requests"),
                                read(spark, tables_dir, "load_watermarks"))


def forward_only_bookmark_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.forward_only_replay(read(spark, tables_dir, "run_requests"), read(spark, tables_dir, "load_watermarks"))


def _replay_sql(forward_only: bool) -> str:
    since = ("CASE WHEN r.mode = 'run' THEN coalesce(r.since_date, CAST(m.mark + INTERVAL 1 DAY AS DATE), "
             "DATE '2012-01-01') WHEN r.mode = 'backfill' THEN r.since_date END")
    until = ("CASE WHEN r.mode = 'run' THEN coalesce(r.until_date, CAST(r.today - INTERVAL 1 DAY AS DATE)) "
             "WHEN r.mode = 'backfill' THEN r.until_date END")
    base = "coalesce(m.mark, DATE '2011-12-31')"
    if forward_only:
        status = (f"CASE WHEN r.mode = 'status' THEN 'status' WHEN x.since IS NULL OR x.until IS NULL "
                  f"OR x.since > x.until THEN 'skipped' WHEN x.since > CAST({base} + INTERVAL 1 DAY AS DATE) "
                  f"THEN 'rejected' ELSE 'success' END")
        after = f"CASE WHEN {status} = 'success' THEN greatest({base}, x.until) ELSE m.mark END"
    else:
        status = ("CASE WHEN r.mode = 'status' THEN 'status' WHEN x.since IS NULL OR x.until IS NULL "
                  "OR x.since > x.until THEN 'skipped' ELSE 'success' END")
        after = f"CASE WHEN {status} = 'success' THEN x.until ELSE m.mark END"
    step = f"""
      SELECT r.pipeline_name, r.n, r.request_id, {status} AS status, x.since, x.until,
             m.mark AS bookmark_before, {after} AS bookmark_after
      FROM r JOIN m ON r.pipeline_name = m.pipeline_name AND r.n = m.n
      CROSS JOIN LATERAL (SELECT {since} AS since, {until} AS until) x"""
    return f"""
WITH RECURSIVE r AS (
  SELECT q.*, CAST(timezone('UTC', q.requested_at) AS DATE) AS today,
         row_number() OVER (PARTITION BY q.pipeline_name ORDER BY q.requested_at, q.request_id) AS n
  FROM run_requests q),
s AS (
  SELECT * FROM (
    WITH m AS (SELECT r.pipeline_name, 1 AS n, w.last_loaded_date AS mark
               FROM r LEFT JOIN load_watermarks w USING (pipeline_name) WHERE r.n = 1)
    {step})
  UNION ALL
  SELECT * FROM (
    WITH m AS (SELECT pipeline_name, n + 1 AS n, bookmark_after AS mark FROM s)
    {step})
)
SELECT request_id, pipeline_name, status,
       CASE WHEN status = 'status' THEN NULL ELSE since END AS since,
       CASE WHEN status = 'status' THEN NULL ELSE until END AS until,
       bookmark_before, bookmark_after
FROM s
"""


RUN_REQUEST_REPLAY_SQL = _replay_sql(False)

FORWARD_ONLY_BOOKMARK_REPLAY_SQL = _replay_sql(True)
