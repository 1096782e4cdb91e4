"""Analytics over the stored sales table: rankings, rolling sums, cubes,
profiles, current-record directories and version histories.

Hot groups (one store holds about a tenth of all lines) are reduced by
aggregation before any window runs, so every window sorts per-date or
per-group totals rather than raw sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.parsing import month_of, strip_leading_zeros


def _dollars0(col: str = "sale_dollars"):
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)"))


def store_rank_in_county(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("sale_date").isNotNull() & F.col("store_number").isNotNull())
           .groupBy(F.year("sale_date").alias("sale_year"),
                    strip_leading_zeros("county_number").alias("county_number"), "store_number")
           .agg(_dollars0().alias("dollars")))
    w = Window.partitionBy("sale_year", "county_number").orderBy(F.desc("dollars"), F.asc("store_number"))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def rolling_7day_sales(sales: DataFrame) -> DataFrame:
    """Trailing 7- and 30-day calendar sums over per-day totals (one row per date)."""
    per = (sales.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
           .agg(_dollars0().alias("dollars")))
    day = F.unix_date("sale_date")
    w7 = Window.orderBy(day).rangeBetween(-6, 0)
    w30 = Window.orderBy(day).rangeBetween(-29, 0)
    return per.select("sale_date", "dollars",
                      F.sum("dollars").over(w7).cast("decimal(32,2)").alias("dollars_7d"),
                      F.sum("dollars").over(w30).cast("decimal(32,2)").alias("dollars_30d"))


def category_yoy_growth(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("sale_date").isNotNull())
           .groupBy("category", F.year("sale_date").alias("sale_year")).agg(_dollars0().alias("dollars")))
    prior = per.select(F.col("category").alias("p_category"), (F.col("sale_year") + 1).alias("p_year"),
                       F.col("dollars").alias("prior_dollars"))
    j = per.join(prior, per["category"].eqNullSafe(prior["p_category"]) & (per["sale_year"] == prior["p_year"]),
                 "left")
    growth = F.when(F.col("prior_dollars") != 0,
                    (F.col("dollars") - F.col("prior_dollars")).cast("double") / F.col("prior_dollars").cast("double"))
    return j.select("category", F.col("sale_year").cast("int").alias("sale_year"), "dollars",
                    "prior_dollars", growth.alias("growth"))


def sales_rollup_cube(sales: DataFrame) -> DataFrame:
    """Rollup over (year, county, category) with a level column telling subtotals from nulls."""
    dims = sales.select(F.year("sale_date").alias("sale_year"),
                        strip_leading_zeros("county_number").alias("county_number"), "category",
                        "sale_dollars", "bottles_sold")
    g = (dims.rollup("sale_year", "county_number", "category")
         .agg(F.sum("sale_dollars").alias("dollars"), F.sum("bottles_sold").alias("bottles"),
              F.count(F.lit(1)).alias("lines"),
              (F.grouping("sale_year") + F.grouping("county_number") + F.grouping("category")).alias("level")))
    return g.select(F.col("level").cast("int").alias("level"), F.col("sale_year").cast("int").alias("sale_year"),
                    "county_number", "category", "dollars", "bottles", "lines")


def weekday_profile(sales: DataFrame) -> DataFrame:
    per = (sales.where(F.col("sale_date").isNotNull())
           .groupBy(strip_leading_zeros("county_number").alias("county_number"),
                    (F.weekday("sale_date") + 1).cast("int").alias("weekday"))
           .agg(F.count(F.lit(1)).alias("lines"), _dollars0().alias("dollars"),
                F.count_distinct("sale_date").alias("days")))
    return per.withColumn("dollars_per_day", F.col("dollars").cast("double") / F.col("days"))


def returns_by_store(sales: DataFrame) -> DataFrame:
    neg_b = F.col("bottles_sold") < 0
    neg_d = F.col("sale_dollars") < 0
    is_return = F.coalesce(neg_b, F.lit(False)) | F.coalesce(neg_d, F.lit(False))
    per = sales.groupBy("store_number").agg(
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(neg_b, -F.col("bottles_sold"))).alias("returned_bottles"),
        F.coalesce(F.sum(F.when(neg_d, -F.col("sale_dollars"))), F.lit(0).cast("decimal(22,2)"))
        .cast("decimal(22,2)").alias("returned_dollars"),
        F.count(F.lit(1)).alias("lines"))
    return (per.where(F.col("return_lines") > 0)
            .select("store_number", "return_lines", "returned_bottles", "returned_dollars",
                    (F.col("return_lines") / F.col("lines")).alias("return_rate")))


def item_markup_stats(sales: DataFrame) -> DataFrame:
    defined = F.col("state_bottle_retail").isNotNull() & F.col("state_bottle_cost").isNotNull() \
        & (F.col("state_bottle_cost") > 0)
    m = sales.where(defined).select(
        "item_number", "state_bottle_retail",
        (F.col("state_bottle_retail").cast("double") / F.col("state_bottle_cost").cast("double")).alias("markup"))
    return m.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("lines"), F.min("markup").alias("min_markup"),
        F.max("markup").alias("max_markup"), F.avg("markup").alias("avg_markup"),
        F.count_distinct("state_bottle_retail").alias("distinct_retail"))


def _current(cols: list[str]):
    """Latest dated row (null-dated rows only without a dated one), then latest load, then greatest key."""
    order = F.struct(F.col("sale_date").isNotNull(), F.col("sale_date"), F.col("_loaded_at"),
                     F.col("invoice_item_number"))
    return F.max_by(F.struct(*cols), order).alias("cur")


def store_directory(sales: DataFrame) -> DataFrame:
    cols = ["store_name", "address", "city", "zip_code", "store_location", "county_number", "county"]
    per = (sales.where(F.col("store_number").isNotNull()).groupBy("store_number")
           .agg(_current(cols), F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
                F.count(F.lit(1)).alias("lines")))
    return per.select("store_number", *[F.col(f"cur.{c}").alias(c) for c in cols],
                      "first_sale", "last_sale", "lines")


def item_catalog(sales: DataFrame) -> DataFrame:
    cols = ["item_description", "category", "category_name", "vendor_number", "vendor_name", "pack",
            "bottle_volume_ml", "state_bottle_retail"]
    per = (sales.where(F.col("item_number").isNotNull()).groupBy("item_number")
           .agg(_current(cols), F.count(F.lit(1)).alias("lines"), F.count_distinct("store_number").alias("stores")))
    return per.select("item_number", *[F.col(f"cur.{c}").alias(c) for c in cols], "lines", "stores")


def _versions(daily: DataFrame, entity: str, value: str) -> DataFrame:
    """Runs of consecutive dates (gaps allowed) with one value: gaps-and-islands per entity.

    ``daily`` holds one row per (entity, date), so the windows sort dates,
    never sale lines.
    """
    w = Window.partitionBy(entity).orderBy("sale_date")
    changed = ~F.lag(value).over(w).eqNullSafe(F.col(value)) | F.lag("sale_date").over(w).isNull()
    numbered = daily.withColumn("_new", changed.cast("int")) \
        .withColumn("version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy(entity, "version")
            .agg(F.first(value, ignorenulls=False).alias(value), F.min("sale_date").alias("valid_from"),
                 F.max("sale_date").alias("valid_to"), F.count(F.lit(1)).alias("days"))
            .select(entity, "version", value, "valid_from", "valid_to", "days"))


def store_name_history(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("store_number").isNotNull() & F.col("sale_date").isNotNull())
    counts = rows.groupBy("store_number", "sale_date", "store_name").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("store_number", "sale_date").orderBy(F.desc("n"), F.asc_nulls_last("store_name"))
    daily = counts.withColumn("_r", F.row_number().over(pick)).where("_r = 1").drop("_r", "n")
    return _versions(daily, "store_number", "store_name")


def retail_price_intervals(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("item_number").isNotNull() & F.col("sale_date").isNotNull()
                       & F.col("state_bottle_retail").isNotNull())
    counts = rows.groupBy("item_number", "sale_date", "state_bottle_retail").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("item_number", "sale_date").orderBy(F.desc("n"), F.asc("state_bottle_retail"))
    daily = counts.withColumn("_r", F.row_number().over(pick)).where("_r = 1").drop("_r", "n")
    return _versions(daily, "item_number", "state_bottle_retail")


def store_activity_monthly(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("sale_date").isNotNull() & F.col("store_number").isNotNull())
    per_month = rows.select(month_of("sale_date").alias("sale_month"), "store_number").distinct()
    span = rows.groupBy("store_number").agg(month_of(F.min("sale_date")).alias("first_month"),
                                            month_of(F.max("sale_date")).alias("last_month"))
    j = per_month.join(span, "store_number")
    return j.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("active_stores"),
        F.count_if(F.col("sale_month") == F.col("first_month")).alias("first_seen"),
        F.count_if(F.col("sale_month") == F.col("last_month")).alias("last_seen"))


def new_item_launches(sales: DataFrame, days: int = 90) -> DataFrame:
    rows = sales.where(F.col("item_number").isNotNull() & F.col("sale_date").isNotNull())
    launch = rows.groupBy("item_number").agg(F.min("sale_date").alias("launch"))
    early = (rows.join(launch, "item_number")
             .where(F.col("sale_date") <= F.date_add("launch", days - 1))
             .groupBy("item_number").agg(F.sum("sale_dollars").alias("d")))
    per_item = launch.join(early, "item_number", "left")
    return (per_item.groupBy(month_of("launch").alias("launch_month"))
            .agg(F.count(F.lit(1)).alias("new_items"),
                 F.coalesce(F.sum("d"), F.lit(0)).cast("decimal(22,2)").alias("dollars_first_90d")))


def coverage_gaps(sales: DataFrame) -> DataFrame:
    """Runs of weekdays without sales between the first and last sale date.

    The calendar between the two dates is generated as rows (one per day), so
    this scales with the number of days, not sale lines.
    """
    present = sales.where(F.col("sale_date").isNotNull()).select("sale_date").distinct()
    bounds = present.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    dow = F.weekday("sale_date")   # 0 Monday .. 6 Sunday
    missing = (days.join(present, "sale_date", "left_anti").where(dow < 5)
               .withColumn("wd", F.floor((F.unix_date("sale_date") + 3) / 7) * 5 + F.weekday("sale_date")))
    w = Window.orderBy("wd")
    grouped = missing.withColumn("grp", F.col("wd") - F.row_number().over(w))
    return (grouped.groupBy("grp").agg(F.min("sale_date").alias("gap_start"), F.max("sale_date").alias("gap_end"),
                                       F.count(F.lit(1)).alias("weekdays"))
            .select("gap_start", "gap_end", "weekdays"))


def volume_consistency_check(sales: DataFrame, tolerance: float = 0.01) -> DataFrame:
    liters = F.col("volume_sold_liters").cast("double")
    gallons = F.col("volume_sold_gallons").cast("double")
    liters_expected = F.col("bottles_sold").cast("double") * F.col("bottle_volume_ml").cast("double") / 1000.0
    gallons_expected = liters * 0.264172
    bad_l = F.coalesce(F.abs(liters - liters_expected) > tolerance, F.lit(False))
    bad_g = F.coalesce(F.abs(gallons - gallons_expected) > tolerance, F.lit(False))
    return (sales.select("invoice_item_number", "volume_sold_liters", liters_expected.alias("liters_expected"),
                         "volume_sold_gallons", gallons_expected.alias("gallons_expected"),
                         (bad_l | bad_g).alias("_bad"))
            .where("_bad").drop("_bad"))
