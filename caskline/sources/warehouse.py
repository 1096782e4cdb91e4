"""Delivering a typed batch to an external SQL warehouse over JDBC.

The batch is written in parallel into a stage table (``df.write.jdbc`` with a
batch size, one connection per task), then one keyed ``MERGE`` statement
applies it to the target: matched keys take the updated columns and a new
load time, new keys insert every column. The statement runs once, from the
Spark driver, through the JDBC driver already on Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caskline import spec as S


def merge_statement(target: str, stage: str, table: S.TableSpec = S.SALES) -> str:
    """The keyed MERGE applying ``stage`` to ``target`` (standard SQL)."""
    key = table.key.target
    cols = table.stored_columns
    sets = ", ".join(f"{c.target} = s.{c.target}" for c in table.updated)
    sets += f", {table.stamp_column} = s.{table.stamp_column}"
    return (f"MERGE INTO {target} t USING {stage} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def export(batch: DataFrame, url: str, target: str, stage: str, properties: dict | None = None,
           batch_size: int = 10_000, table: S.TableSpec = S.SALES) -> None:
    """Replace ``stage`` with ``batch`` (one row per key), then merge it into ``target``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    batch.select(*table.stored_columns).write.jdbc(url, stage, mode="overwrite", properties=props)
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(merge_statement(target, stage, table))
        finally:
            stmt.close()
    finally:
        conn.close()
