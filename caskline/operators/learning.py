"""Learning from the sales table: category inference, store clusters and demand forecasts.

Models are Spark MLlib estimators fitted on DataFrames, or closed-form
aggregates; scoring joins predictions back to rows by a key, so predicting is
done once per distinct description or store, not once per sale line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_label():
    return F.lower(F.trim("category_name"))


def description_labels(labelled: DataFrame) -> DataFrame:
    """One row per distinct description with its most frequent label (ties: smallest label).

    Training on distinct descriptions keeps a few very popular products from
    outweighing the many descriptions of the other categories.
    """
    counts = labelled.groupBy("item_description", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("item_description").agg(
        F.max_by("label", F.struct(F.col("n"), F.lit(0) - F.length("label"), F.col("label"))).alias("label"))


def fit_category_model(labelled: DataFrame, features: int = 1 << 18, smoothing: float = 1.0):
    """Complement naive Bayes on description words -> category label.

    ``labelled`` has ``item_description`` and ``label``. The complement form
    estimates each class from all other classes' words, which suits the very
    uneven class sizes of a product catalogue.
    """
    labelled = description_labels(labelled)
    tok = RegexTokenizer(inputCol="item_description", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                         toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=features)
    idx = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=smoothing, modelType="complement")
    model = Pipeline(stages=[tok, tf, idx, nb]).fit(labelled)
    labels = model.stages[2].labels
    return model, labels


def predict_categories(model, labels, descriptions: DataFrame) -> DataFrame:
    """(item_description, predicted_category) for distinct descriptions."""
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return back.transform(model.transform(descriptions)).select("item_description", "predicted_category")


def category_from_description(sales: DataFrame) -> DataFrame:
    """Fill in the category of lines without one from their item description."""
    known = (sales.where(F.col("category_name").isNotNull() & F.col("item_description").isNotNull())
             .select("item_description", category_label().alias("label")))
    model, labels = fit_category_model(known)
    todo = sales.where(F.col("category_name").isNull() & F.col("item_description").isNotNull())
    preds = predict_categories(model, labels, todo.select("item_description").distinct())
    return todo.join(preds, "item_description").select("invoice_item_number", "predicted_category")


def category_mix_clusters(sales: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster stores by the share of their dollars in each category code (k-means).

    Each store's shares become a dense vector indexed by category code; the
    codes are a small code table numbered once. Returns are clipped to
    zero so a share is never negative.
    """
    per = (sales.where(F.col("store_number").isNotNull())
           .groupBy("store_number", F.coalesce("category", F.lit("(none)")).alias("cat"))
           .agg(F.greatest(F.coalesce(F.sum("sale_dollars"), F.lit(0)), F.lit(0)).cast("double").alias("d")))
    codes = per.select("cat").distinct()
    codes = codes.withColumn("idx", (F.row_number().over(Window.orderBy("cat")) - 1).cast("int"))
    n_codes = codes.count()
    shares = (per.join(F.broadcast(codes), "cat")
              .withColumn("total", F.sum("d").over(Window.partitionBy("store_number")))
              .withColumn("share", F.when(F.col("total") > 0, F.col("d") / F.col("total")).otherwise(0.0)))
    stores = shares.groupBy("store_number").agg(
        F.first("total").alias("total_dollars"),
        F.map_from_entries(F.collect_list(F.struct("idx", "share"))).alias("m"),
        F.max_by(F.struct("share", "cat"), F.struct("share", F.lit(0) - F.col("idx"))).alias("top"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n_codes - 1)),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    vec = stores.select("store_number", "total_dollars", "top", array_to_vector(dense).alias("features"))
    km = KMeans(k=min(k, max(1, vec.count())), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = km.transform(vec)
    return out.select("store_number", F.col("cluster").cast("int").alias("cluster"), "total_dollars",
                      F.col("top.cat").alias("top_category"), F.col("top.share").alias("top_share"))


def weekly_store_dollars(sales: DataFrame) -> DataFrame:
    """Dollars per store and week (weeks start on Monday)."""
    return (sales.where(F.col("store_number").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("store_number", F.date_trunc("week", "sale_date").cast("date").alias("week_start"))
            .agg(F.coalesce(F.sum("sale_dollars"), F.lit(0)).cast("double").alias("dollars")))


def last_full_week(day: dt.date) -> dt.date:
    """Monday of the newest week whose working days are over by ``day``."""
    monday = day - dt.timedelta(days=day.weekday())
    return monday if day.weekday() >= 4 else monday - dt.timedelta(weeks=1)


def forecast_weekly(weekly: DataFrame, last: dt.date | None, horizon: int = 4,
                    half_life_weeks: float = 104) -> DataFrame:
    """Per store, a linear trend over its whole history up to week ``last``, projected ``horizon`` weeks on.

    A week counts half as much as one ``half_life_weeks`` later. Weeks without sales since
    the store's first week count as zero. The fit is closed-form least squares from five
    sums per store. A store that has only sold after ``last`` is forecast from those weeks.
    Forecasts are floored at zero.
    """
    if last is None:
        return weekly.sparkSession.createDataFrame(
            [], "store_number string, week_start date, horizon int, forecast_dollars double")
    first = weekly.groupBy("store_number").agg(F.min("week_start").alias("first"))
    grid = first.select("store_number", F.explode(F.sequence("first", F.greatest("first", F.lit(last)),
                                                             F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = grid.join(weekly, ["store_number", "week_start"], "left").fillna({"dollars": 0.0})
    x = (F.datediff("week_start", F.lit(last)) / 7).cast("double")
    w = F.pow(F.lit(0.5), -x / half_life_weeks)
    fit = filled.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("s"), F.sum(w * x).alias("sx"), F.sum(w * F.col("dollars")).alias("sy"),
        F.sum(w * x * F.col("dollars")).alias("sxy"), F.sum(w * x * x).alias("sxx"))
    slope = F.when(F.col("n") > 1, (F.col("s") * F.col("sxy") - F.col("sx") * F.col("sy"))
                   / F.nullif(F.col("s") * F.col("sxx") - F.col("sx") * F.col("sx"), F.lit(0.0))).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("s"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return fit.select("store_number", "slope", "intercept", steps).select(
        "store_number", F.date_add(F.lit(last), F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.col("intercept") + F.col("slope") * F.col("horizon"), F.lit(0.0)).alias("forecast_dollars"))


def store_demand_forecast(sales: DataFrame, horizon: int = 4) -> DataFrame:
    """Weekly dollars of every store for the weeks after the newest full week."""
    newest = sales.agg(F.max("sale_date")).first()[0]
    return forecast_weekly(weekly_store_dollars(sales), newest and last_full_week(newest), horizon)
