"""Named queries that build reporting models from the stored table and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline import spec as S
from caskline.functions.parsing import month_of
from caskline.operators import analytics as A
from caskline.operators.baskets import bought_together
from caskline.operators.restatement import restated_months as restated
from caskline.operators.star import sales_facts
from caskline.plans import analytics, sales_sql
from caskline.plans.tables import read
from caskline.sources.workspace import new_workspace


def write_star(sales: DataFrame, path: str) -> DataFrame:
    """Write ``stores``, ``prices`` and, by sale month, ``facts`` under ``path``; returns the stored facts."""
    spark, part = sales.sparkSession, S.SALES.partition_column
    A.store_name_history(sales).write.parquet(f"{path}/stores")
    A.retail_price_intervals(sales).write.parquet(f"{path}/prices")
    facts = sales_facts(sales, spark.read.parquet(f"{path}/stores"), spark.read.parquet(f"{path}/prices"))
    (facts.withColumn(part, month_of("sale_date")).repartitionByRange(part, "sale_date", S.SALES.key.target)
     .sortWithinPartitions(part, "sale_date").write.partitionBy(part).parquet(f"{path}/facts"))
    return spark.read.schema(facts.schema).parquet(f"{path}/facts").drop(part)


def sales_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of the star schema built from the stored sales."""
    return write_star(read(spark, tables_dir, "sales_history"), new_workspace(spark, "star"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that stores often buy on the same day."""
    return bought_together(read(spark, tables_dir, "sales_history"))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollars of each month at its closing and now."""
    return restated(read(spark, tables_dir, "sale_records"))


SALES_STAR_SCHEMA_SQL = f"""
WITH s AS ({analytics.STORE_NAME_HISTORY_SQL}), p AS ({analytics.RETAIL_PRICE_INTERVALS_SQL})
SELECT invoice_item_number, sale_date, f.store_number, s.version AS store_version, f.item_number, p.version AS price_version,
       bottles_sold, sale_dollars, volume_sold_liters
FROM sales_history f
ASOF LEFT JOIN s ON f.store_number = s.store_number AND f.sale_date >= s.valid_from
ASOF LEFT JOIN p ON f.item_number = p.item_number AND f.sale_date >= p.valid_from
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT store_number, sale_date, item_number AS i FROM sales_history
           WHERE store_number IS NOT NULL AND sale_date IS NOT NULL AND item_number IS NOT NULL AND bottles_sold > 0),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_number, sale_date FROM b)),
c AS (SELECT i, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.i AS item_a, y.i AS item_b, count(*) AS baskets
      FROM b x JOIN b y ON x.store_number = y.store_number AND x.sale_date = y.sale_date AND x.i < y.i GROUP BY 1, 2)
SELECT item_a, item_b, baskets, baskets / t.n AS support, baskets / a.n AS confidence_ab, baskets / z.n AS confidence_ba,
       (baskets / t.n) / ((a.n / t.n) * (z.n / t.n)) AS lift
FROM p, t, c a, c z WHERE a.i = item_a AND z.i = item_b AND 1000 * baskets >= t.n
"""

# Each month's own state of the feed at its closing, then the state after the last arrival.
RESTATED_MONTHS_SQL = f"""
WITH r AS (SELECT invoice_line_no AS k, landed_at, {sales_sql.sale_date('date')} AS d, {sales_sql.decimal('sale_dollars', 12)} AS v,
                  row_number() OVER (PARTITION BY invoice_line_no ORDER BY {', '.join(f'{f} NULLS FIRST' for f in ['landed_at', *S.SALES.raw_fields])}) AS n
           FROM sale_records WHERE invoice_line_no <> ''),
m AS (SELECT DISTINCT date_trunc('month', d) AS m, CAST(date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closing
      FROM r WHERE d IS NOT NULL),
keys AS (SELECT DISTINCT k, date_trunc('month', d) AS m FROM r WHERE d IS NOT NULL),
c AS (SELECT keys.k, keys.m, arg_max(r.n, r.n) AS n FROM keys JOIN m USING (m) JOIN r ON r.k = keys.k AND r.landed_at <= m.closing GROUP BY 1, 2),
a AS (SELECT c.k, c.m, r.v FROM c JOIN r ON r.k = c.k AND r.n = c.n WHERE date_trunc('month', r.d) = c.m),
z AS (SELECT k, date_trunc('month', d) AS m, v FROM r WHERE d IS NOT NULL AND (k, n) IN (SELECT (k, max(n)) FROM r GROUP BY k))
SELECT strftime(coalesce(a.m, z.m), '%Y-%m') AS sale_month, CAST(coalesce(sum(a.v), 0) AS DECIMAL(22,2)) AS dollars_at_close,
       CAST(coalesce(sum(z.v), 0) AS DECIMAL(22,2)) AS dollars_now,
       count(*) FILTER (WHERE a.k IS NULL OR z.k IS NULL OR a.v IS DISTINCT FROM z.v) AS restated_lines
FROM a FULL OUTER JOIN z ON a.k = z.k AND a.m = z.m GROUP BY 1
"""
