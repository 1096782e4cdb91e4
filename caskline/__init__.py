"""caskline: incremental ingestion and sales analytics on Spark.

Raw sales records arrive as text (landed files or paged JSON API responses).
caskline checks and types them with native column expressions, upserts them by
key into a month-partitioned Parquet table, keeps a per-pipeline load bookmark
so that loads resume, replay and backfill safely, and serves sales reports.

Subpackages:

* ``functions``  - column expressions that parse raw text (numbers, dates, GeoJSON).
* ``operators``  - DataFrame -> DataFrame operators: checks, normalisation,
  per-key collapse, keyed upsert, reports and analytics.
* ``sources``    - readers and writers: the versioned month table, bookmark
  store, landed JSON pages and the paged API source.
* ``plans``      - whole jobs composed from operators: incremental load,
  backfill, replay, restart, request replay.
* ``streaming``  - Structured Streaming versions of the loads and monitors.
"""

__version__ = "0.1.0"
