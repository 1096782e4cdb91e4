"""The sales table as month-partitioned Parquet with atomic, delete-free commits.

Layout under the table root::

    data/sale_month=<yyyy-MM>/commit=<id>/part-*.parquet   rows of one month, one commit
    _manifest/v=<n>/                                       which commit holds each live month

A load writes the months it rewrites under a fresh commit id, then publishes a
new manifest version naming, for every live month, the commit that holds it.
Readers list only the folders the latest manifest names, so

* a load that stops before publishing leaves the table exactly as it was (its
  files are never referenced, so nothing has to be cleaned up first);
* a month whose last row moved away simply drops out of the manifest;
* a table that exists already can be adopted where it lies: the manifest then
  names its path instead of a commit for the months no load has rewritten;
* a rerun writes a new commit id and never mixes with a stopped run's files.

The table can grow by text columns. Their names are stored beside the manifest, so every
later load keeps them; files written before read as null there.

Rows are range-partitioned on (month, date) before the write, so a large month
spreads over many tasks and every file is sorted by sale date, which lets
Parquet row-group statistics prune date predicates inside a month.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline import spec as S
from caskline.functions.parsing import month_of
from caskline.sources.versioned import VersionedTable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST = T.StructType([T.StructField("sale_month", T.StringType()),
                          T.StructField("commit", T.StringType())])

_COLUMNS = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType())])

# Target rows per write task when the caller knows the row count; otherwise
# the write uses spark.sql.shuffle.partitions tasks. Range partitioning on
# (month, date, key) lets one huge month or date spread over many tasks.
ROWS_PER_FILE = 2_000_000


class MonthTable:
    def __init__(self, spark: SparkSession, root: str, table: S.TableSpec = S.SALES):
        self.spark = spark
        self.root = root.rstrip("/")
        self._added = VersionedTable(spark, f"{self.root}/_columns", _COLUMNS)
        self._fields = [] if self._added.latest_version() is None else [
            row["name"] for row in self._added.read().orderBy("position").collect()]
        self._fields_stored = len(self._fields)
        self.table = table.with_fields(self._fields)
        self.manifest = VersionedTable(spark, f"{self.root}/_manifest", _MANIFEST)
        self.commits: set[str] = set()      # written through this object

    def add_fields(self, names: list[str]) -> None:
        """Further text columns, null in all rows so far. They are stored when the next version is published."""
        self._fields = [*self._fields, *names]
        self.table = self.table.with_fields(names)

    # ----- reading -------------------------------------------------------
    def live(self) -> dict:
        """{month or None: commit id} of the current version (bounded by the month count)."""
        return {r["sale_month"]: r["commit"] for r in self.manifest.read().collect()}

    def _schema(self) -> T.StructType:
        fields = list(self.table.stored_schema.fields)
        fields.append(T.StructField(self.table.partition_column, T.StringType()))
        fields.append(T.StructField("commit", T.StringType()))
        return T.StructType(fields)

    def _path(self, month, commit: str) -> str:
        m = _NULL_PARTITION if month is None else month
        return f"{self.root}/data/{self.table.partition_column}={m}/commit={commit}"

    def read(self, months=None, live: dict | None = None) -> DataFrame:
        """Current rows (stored columns plus the month), optionally only some months.

        Only the named month folders are listed, so a month filter costs no
        scan of other months.
        """
        live = self.live() if live is None else live
        chosen = [(m, c) for m, c in live.items() if months is None or m in months]
        cols = self.table.stored_columns + [self.table.partition_column]
        if not chosen:
            return self.spark.createDataFrame([], self._schema()).select(*cols)
        rows = [self._adopted_rows(path, [m for m, c in chosen if c == path])
                for path in sorted({c for _, c in chosen if "/" in c})]
        if paths := [self._path(m, c) for m, c in chosen if "/" not in c]:
            rows.append(self.spark.read.schema(self._schema()).option("basePath", f"{self.root}/data").parquet(*paths))
        return reduce(DataFrame.unionByName, (df.select(*cols) for df in rows))

    def _adopted_rows(self, path: str, months: list) -> DataFrame:
        """Rows of an adopted table that still count: those of the months no load has rewritten."""
        part = F.col(self.table.partition_column)
        named = part.isin([m for m in months if m is not None])
        rows = self.spark.read.parquet(path)
        rows = rows.withColumns({c.target: F.lit(None).cast(c.spark_type) for c in self.table.columns if c.target not in rows.columns})
        return rows.where(named | part.isNull() if None in months else named)

    def keys(self, live: dict | None = None) -> DataFrame:
        """(key, month) of every current row; Parquet reads only the key column."""
        return self.read(live=live).select(self.table.key.target, self.table.partition_column)

    # ----- writing -------------------------------------------------------
    def write_months(self, rows: DataFrame, commit: str, expected_rows: int | None = None, arranged: bool = False) -> dict:
        """Write rows (stored columns, optional ``_action`` tag) under ``commit``.

        ``arranged`` rows are range-partitioned by month, date and key already.

        Returns what the write observed in the same pass: the months written
        and, when rows carry an ``_action`` tag, how many were inserted and
        updated. The month column is derived from the sale date here, so it
        can never disagree with it.
        """
        part = self.table.partition_column
        date = self.table.date.target
        key = self.table.key.target
        tagged = "_action" in rows.columns
        cols = self.table.stored_columns + (["_action"] if tagged else [])
        out = rows.select(*cols).withColumn(part, month_of(date)).withColumn("commit", F.lit(commit))
        if arranged:
            pass
        elif expected_rows is not None:
            out = out.repartitionByRange(max(1, -(-expected_rows // ROWS_PER_FILE)), part, date, key)
        else:
            # Range boundaries come from a sample, so a large month (or date)
            # spreads over several tasks and small months share one.
            out = out.repartitionByRange(part, date, key)
        # Observed after the exchange, so the range-sampling pass is not counted.
        obs = Observation(f"write-{commit}")
        metrics = [F.collect_set(F.coalesce(F.col(part), F.lit(_NULL_PARTITION))).alias("months"),
                   F.count(F.lit(1)).alias("rows")]
        if tagged:
            metrics += [F.count_if(F.col("_action") == F.lit("insert")).alias("inserted"),
                        F.count_if(F.col("_action") == F.lit("update")).alias("updated")]
        out = out.observe(obs, *metrics)
        if tagged:
            out = out.drop("_action")
        self._save(out, commit)
        got = dict(obs.get)
        got["months"] = [None if m == _NULL_PARTITION else m for m in got["months"]]
        return got

    def _save(self, rows: DataFrame, commit: str) -> None:
        part = self.table.partition_column
        self.commits.add(commit)
        (rows.sortWithinPartitions(part, "commit", self.table.date.target)
         .write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy(part, "commit").parquet(f"{self.root}/data"))

    def rewrite_months(self, months: dict, live: dict, commit: str) -> None:
        """Copy ``months`` ({month: files wanted}) as ``live`` names them to ``commit``, unchanged.

        A month that is to have one file goes to one task. Larger ones are cut by date
        and key, so a month can end up with a file or two more than wanted.
        """
        part, spec = self.table.partition_column, self.table
        for several in (False, True):
            chosen = {m: n for m, n in months.items() if (n > 1) == several}
            if not chosen:
                continue
            rows = self.read(chosen, live).withColumn("commit", F.lit(commit))
            self._save(rows.repartitionByRange(sum(chosen.values()), part, spec.date.target, spec.key.target) if several
                       else rows.repartition(part), commit)

    def publish(self, live: dict) -> int:
        """Make ``live`` ({month: commit}) the current version."""
        if len(self._fields) > self._fields_stored:
            self._added.write(self.spark.createDataFrame(list(enumerate(self._fields)), _COLUMNS))
            self._fields_stored = len(self._fields)
        items = sorted(live.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))
        return self.manifest.write(self.spark.createDataFrame(items, _MANIFEST))

    def adopt(self, path: str) -> None:
        """Start from the stored table at ``path``, which carries the month column, without copying it.

        The manifest names that table for every month it holds. A load then writes only
        the months it changes; the adopted files are never altered.
        """
        months = self.spark.read.parquet(path).select(self.table.partition_column).distinct().collect()
        self.publish({row[0]: _absolute(path) for row in months})

    def create(self, rows: DataFrame, expected_rows: int | None = None, arranged: bool = False) -> dict:
        """First write: all rows in one commit, then publish their months."""
        commit = new_commit_id()
        got = self.write_months(rows, commit, expected_rows, arranged)
        self.publish({m: commit for m in got["months"]})
        return got


def _absolute(path: str) -> str:
    return path if "/" in path else f"./{path}"


def new_commit_id() -> str:
    return "c" + uuid.uuid4().hex[:16]
