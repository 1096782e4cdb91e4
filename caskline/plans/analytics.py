"""Named analytics queries over the stored sales table (``sales_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskline import spec as S
from caskline.operators import analytics as A
from caskline.operators import sketches as K
from caskline.plans.tables import read
from caskline.sources.workspace import shared_root

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "sales_history")


def store_rank_in_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_rank_in_county(_sales(spark, tables_dir))


def rolling_7day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rolling_7day_sales(_sales(spark, tables_dir))


def category_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_yoy_growth(_sales(spark, tables_dir))


def sales_rollup_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sales_rollup_cube(_sales(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_profile(_sales(spark, tables_dir))


def returns_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.returns_by_store(_sales(spark, tables_dir))


def item_markup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.item_markup_stats(_sales(spark, tables_dir))


def store_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_directory(_sales(spark, tables_dir))


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.item_catalog(_sales(spark, tables_dir))


def store_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_name_history(_sales(spark, tables_dir))


def retail_price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.retail_price_intervals(_sales(spark, tables_dir))


def store_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.store_activity_monthly(_sales(spark, tables_dir))


def new_item_launches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.new_item_launches(_sales(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coverage_gaps(_sales(spark, tables_dir))


def volume_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.volume_consistency_check(_sales(spark, tables_dir))


def approx_distinct_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_monthly(_sales(spark, tables_dir))


def approx_sale_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_sale_quantiles(_sales(spark, tables_dir))


def median_sale_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.exact_median_p90(_sales(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.heavy_items(read(spark, tables_dir, "sale_records"))


def category_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    sample = K.stratified_sample(_sales(spark, tables_dir), "category", "invoice_item_number",
                                 SAMPLE_FRACTION, SAMPLE_SEED)
    return sample.select(*S.SALES.stored_columns)


_COUNTY = "regexp_replace(county_number, '^0+(.)', '\\1')"

STORE_RANK_IN_COUNTY_SQL = f"""
WITH per AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, {_COUNTY} AS county_number, store_number,
         CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars
  FROM sales_history WHERE sale_date IS NOT NULL AND store_number IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(row_number() OVER (PARTITION BY sale_year, county_number ORDER BY dollars DESC, store_number) AS INTEGER) AS rank
FROM per
"""

ROLLING_7DAY_SALES_SQL = """
WITH per AS (SELECT sale_date, CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars
             FROM sales_history WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT a.sale_date, a.dollars,
       CAST((SELECT sum(b.dollars) FROM per b WHERE b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date) AS DECIMAL(32,2)) AS dollars_7d,
       CAST((SELECT sum(b.dollars) FROM per b WHERE b.sale_date BETWEEN a.sale_date - 29 AND a.sale_date) AS DECIMAL(32,2)) AS dollars_30d
FROM per a
"""

CATEGORY_YOY_GROWTH_SQL = """
WITH per AS (SELECT category, CAST(year(sale_date) AS INTEGER) AS sale_year,
                    CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars
             FROM sales_history WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.sale_year, a.dollars, b.dollars AS prior_dollars,
       CASE WHEN b.dollars <> 0 THEN CAST(a.dollars - b.dollars AS DOUBLE) / CAST(b.dollars AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON a.category IS NOT DISTINCT FROM b.category AND b.sale_year = a.sale_year - 1
"""

SALES_ROLLUP_CUBE_SQL = f"""
SELECT CAST(grouping(sale_year) + grouping(county_number) + grouping(category) AS INTEGER) AS level,
       sale_year, county_number, category,
       CAST(sum(sale_dollars) AS DECIMAL(22,2)) AS dollars, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       count(*) AS lines
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS sale_year, {_COUNTY} AS county_number, category,
             sale_dollars, bottles_sold FROM sales_history)
GROUP BY ROLLUP (sale_year, county_number, category)
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT {_COUNTY} AS county_number, CAST(isodow(sale_date) AS INTEGER) AS weekday, count(*) AS lines,
       CAST(coalesce(sum(sale_dollars), 0) AS DECIMAL(22,2)) AS dollars, count(DISTINCT sale_date) AS days,
       CAST(coalesce(sum(sale_dollars), 0) AS DOUBLE) / count(DISTINCT sale_date) AS dollars_per_day
FROM sales_history WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""

RETURNS_BY_STORE_SQL = """
SELECT store_number,
       count(*) FILTER (WHERE bottles_sold < 0 OR sale_dollars < 0) AS return_lines,
       CAST(sum(CASE WHEN bottles_sold < 0 THEN -bottles_sold END) AS BIGINT) AS returned_bottles,
       CAST(coalesce(sum(CASE WHEN sale_dollars < 0 THEN -sale_dollars END), 0) AS DECIMAL(22,2)) AS returned_dollars,
       count(*) FILTER (WHERE bottles_sold < 0 OR sale_dollars < 0) / count(*) AS return_rate
FROM sales_history GROUP BY store_number
HAVING count(*) FILTER (WHERE bottles_sold < 0 OR sale_dollars < 0) > 0
"""

ITEM_MARKUP_STATS_SQL = """
WITH m AS (SELECT item_number, state_bottle_retail,
                  CAST(state_bottle_retail AS DOUBLE) / CAST(state_bottle_cost AS DOUBLE) AS markup
           FROM sales_history
           WHERE state_bottle_retail IS NOT NULL AND state_bottle_cost IS NOT NULL AND state_bottle_cost > 0)
SELECT item_number, count(*) AS lines, min(markup) AS min_markup, max(markup) AS max_markup,
       avg(markup) AS avg_markup, count(DISTINCT state_bottle_retail) AS distinct_retail
FROM m GROUP BY item_number
"""

_CURRENT_ORDER = ("sale_date IS NOT NULL DESC, sale_date DESC NULLS LAST, _loaded_at DESC NULLS LAST, "
                  "invoice_item_number DESC")

STORE_DIRECTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_number ORDER BY {_CURRENT_ORDER}) AS rn,
                  min(sale_date) OVER (PARTITION BY store_number) AS first_sale,
                  max(sale_date) OVER (PARTITION BY store_number) AS last_sale,
                  count(*) OVER (PARTITION BY store_number) AS lines
           FROM sales_history WHERE store_number IS NOT NULL)
SELECT store_number, store_name, address, city, zip_code, store_location, county_number, county,
       first_sale, last_sale, lines
FROM r WHERE rn = 1
"""

ITEM_CATALOG_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY item_number ORDER BY {_CURRENT_ORDER}) AS rn,
                  count(*) OVER (PARTITION BY item_number) AS lines
           FROM sales_history WHERE item_number IS NOT NULL),
s AS (SELECT item_number, count(DISTINCT store_number) AS stores FROM sales_history
      WHERE item_number IS NOT NULL GROUP BY 1)
SELECT r.item_number, item_description, category, category_name, vendor_number, vendor_name, pack,
       bottle_volume_ml, state_bottle_retail, lines, stores
FROM r JOIN s USING (item_number) WHERE rn = 1
"""


def _versions_sql(entity: str, value: str, value_order: str, extra_filter: str = "") -> str:
    return f"""
WITH c AS (SELECT {entity}, sale_date, {value}, count(*) AS n FROM sales_history
           WHERE {entity} IS NOT NULL AND sale_date IS NOT NULL {extra_filter} GROUP BY 1, 2, 3),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {entity}, sale_date ORDER BY n DESC, {value_order}) AS rn
                     FROM c) WHERE rn = 1),
g AS (SELECT *, CASE WHEN lag(sale_date) OVER w IS NULL OR lag({value}) OVER w IS DISTINCT FROM {value}
                     THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY {entity} ORDER BY sale_date)),
v AS (SELECT *, CAST(sum(new) OVER (PARTITION BY {entity} ORDER BY sale_date) AS INTEGER) AS version FROM g)
SELECT {entity}, version, any_value({value}) AS {value}, min(sale_date) AS valid_from, max(sale_date) AS valid_to,
       count(*) AS days
FROM v GROUP BY {entity}, version
"""


STORE_NAME_HISTORY_SQL = _versions_sql("store_number", "store_name", "store_name ASC NULLS LAST")

RETAIL_PRICE_INTERVALS_SQL = _versions_sql("item_number", "state_bottle_retail", "state_bottle_retail ASC",
                                           "AND state_bottle_retail IS NOT NULL")

STORE_ACTIVITY_MONTHLY_SQL = """
WITH r AS (SELECT store_number, strftime(sale_date, '%Y-%m') AS m FROM sales_history
           WHERE sale_date IS NOT NULL AND store_number IS NOT NULL),
s AS (SELECT store_number, min(m) AS f, max(m) AS l FROM r GROUP BY 1),
pm AS (SELECT DISTINCT m, store_number FROM r)
SELECT m AS sale_month, count(*) AS active_stores, count(*) FILTER (WHERE m = f) AS first_seen,
       count(*) FILTER (WHERE m = l) AS last_seen
FROM pm JOIN s USING (store_number) GROUP BY m
"""

NEW_ITEM_LAUNCHES_SQL = """
WITH r AS (SELECT * FROM sales_history WHERE item_number IS NOT NULL AND sale_date IS NOT NULL),
l AS (SELECT item_number, min(sale_date) AS launch FROM r GROUP BY 1),
d AS (SELECT l.item_number, l.launch, sum(r.sale_dollars) FILTER (WHERE r.sale_date <= l.launch + 89) AS dollars
      FROM l JOIN r USING (item_number) GROUP BY 1, 2)
SELECT strftime(launch, '%Y-%m') AS launch_month, count(*) AS new_items,
       CAST(coalesce(sum(dollars), 0) AS DECIMAL(22,2)) AS dollars_first_90d
FROM d GROUP BY 1
"""

COVERAGE_GAPS_SQL = """
WITH present AS (SELECT DISTINCT sale_date FROM sales_history WHERE sale_date IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(sale_date) FROM present),
                                               (SELECT max(sale_date) FROM present) + INTERVAL 1 DAY,
                                               INTERVAL 1 DAY) t(d)),
miss AS (SELECT d FROM cal WHERE isodow(d) <= 5 AND d NOT IN (SELECT sale_date FROM present)),
idx AS (SELECT d, row_number() OVER (ORDER BY d) AS rn,
               (SELECT count(*) FROM cal c WHERE isodow(c.d) <= 5 AND c.d <= miss.d) AS wd FROM miss)
SELECT min(d) AS gap_start, max(d) AS gap_end, count(*) AS weekdays FROM idx GROUP BY wd - rn
"""

VOLUME_CONSISTENCY_CHECK_SQL = """
SELECT invoice_item_number, volume_sold_liters,
       CAST(bottles_sold AS DOUBLE) * CAST(bottle_volume_ml AS DOUBLE) / 1000.0 AS liters_expected,
       volume_sold_gallons, CAST(volume_sold_liters AS DOUBLE) * 0.264172 AS gallons_expected
FROM sales_history
WHERE coalesce(abs(CAST(volume_sold_liters AS DOUBLE) - CAST(bottles_sold AS DOUBLE) * CAST(bottle_volume_ml AS DOUBLE) / 1000.0) > 0.01, false)
   OR coalesce(abs(CAST(volume_sold_gallons AS DOUBLE) - CAST(volume_sold_liters AS DOUBLE) * 0.264172) > 0.01, false)
"""

MEDIAN_SALE_PER_CATEGORY_SQL = """
SELECT category, count(sale_dollars) AS lines, median(CAST(sale_dollars AS DOUBLE)) AS median_dollars,
       CAST(quantile_disc(sale_dollars, 0.9) AS DECIMAL(12,2)) AS p90_dollars
FROM sales_history WHERE sale_dollars IS NOT NULL GROUP BY category
"""


def store_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    from caskline.operators.graph import store_identity_groups as groups
    shared_root(spark)
    return groups(_sales(spark, tables_dir))


def category_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    from caskline.operators.learning import category_from_description as infer
    return infer(_sales(spark, tables_dir))


def store_clusters_by_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from caskline.operators.learning import category_mix_clusters
    return category_mix_clusters(_sales(spark, tables_dir))


def store_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from caskline.operators.learning import store_demand_forecast as forecast
    return forecast(_sales(spark, tables_dir))

APPROX_TOP_ITEMS_SQL = """
WITH n AS (SELECT count(*) AS n FROM sale_records WHERE itemno IS NOT NULL)
SELECT itemno, count(*) AS est_rows, count(*) / any_value(n.n) AS est_share
FROM sale_records, n WHERE itemno IS NOT NULL GROUP BY itemno HAVING count(*) >= 0.005 * any_value(n.n)
"""
