"""Queries without a SQL statement: checked by brute force, exact recomputation or held-out accuracy."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caskline.operators import graph as G
from caskline.operators import learning as ML
from caskline.operators import sketches as K
from caskline.operators import bookmarks as B
from caskline.plans import analytics, bookmarks
from caskline.plans.tables import read
from caskline.sources.workspace import shared_root


def _union_find_groups(pdf):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s in pdf.store_number.dropna():
        parent.setdefault(s, s)
    sites = defaultdict(list)
    for r in pdf.itertuples():
        if r.store_number is not None and r.address is not None and r.zip_code is not None:
            sites[(r.address.strip().lower(), r.zip_code[:5])].append(r.store_number)
    for members in sites.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    return {s: (min(g), len(g)) for g in groups.values() for s in g}


def test_identity_groups_match_union_find(spark, tables):
    shared_root(spark)
    sales = read(spark, tables, "sales_history")
    got = {r.store_number: (r.group_id, r.group_size) for r in G.store_identity_groups(sales).collect()}
    want = _union_find_groups(sales.select("store_number", "address", "zip_code").toPandas()
                              .astype(object).where(lambda d: d.notna(), None))
    assert got == want


def test_identity_groups_chain(spark):
    """Made-up stores linked in a chain through three shared addresses."""
    shared_root(spark)
    rows = [("9", "1 A St", "50001"), ("5", " 1 a st ", "50001-123"), ("5", "2 B St", "50002"),
            ("3", "2 B ST", "50002"), ("3", "3 C St", "50003"), ("1", "3 C St", "50003"), ("7", "4 D St", "50004"),
            ("8", None, "50001")]
    sales = spark.createDataFrame(rows, "store_number string, address string, zip_code string")
    got = {r.store_number: (r.group_id, r.group_size) for r in G.store_identity_groups(sales).collect()}
    assert got == {"1": ("1", 4), "3": ("1", 4), "5": ("1", 4), "9": ("1", 4), "7": ("7", 1), "8": ("8", 1)}


def test_category_model_held_out_accuracy(spark, tables):
    sales = read(spark, tables, "sales_history")
    known = (sales.where(F.col("category_name").isNotNull() & F.col("item_description").isNotNull())
             .select("item_description", ML.category_label().alias("label")))
    descs = known.select("item_description").distinct()
    held = descs.sample(fraction=0.2, seed=7)
    train = known.join(held, "item_description", "left_anti")
    model, labels = ML.fit_category_model(train)
    truth = (known.join(held, "item_description").groupBy("item_description", "label").count()
             .groupBy("item_description").agg(F.max_by("label", F.struct("count", F.col("label"))).alias("truth")))
    preds = ML.predict_categories(model, labels, held)
    scored = preds.join(truth, "item_description")
    acc = scored.where(F.col("predicted_category") == F.col("truth")).count() / scored.count()
    assert acc >= 0.9


def test_exact_quantiles_and_approximations(spark, tables):
    sales = read(spark, tables, "sales_history")
    pdf = sales.select("category", "sale_dollars", "store_number", "item_number", "sale_date").toPandas()
    exact = {r.category: r for r in K.exact_median_p90(sales).collect()}
    approx = {r.category: r for r in K.approx_sale_quantiles(sales).collect()}
    for cat, grp in pdf[pdf.sale_dollars.notna()].groupby("category", dropna=False):
        vals = sorted(float(v) for v in grp.sale_dollars)
        n = len(vals)
        key = None if (isinstance(cat, float) and math.isnan(cat)) else cat
        med = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert abs(exact[key].median_dollars - med) < 1e-9
        assert float(exact[key].p90_dollars) == vals[math.ceil(0.9 * n) - 1]
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, approx[key].p50), (0.9, approx[key].p90), (0.99, approx[key].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_distinct_estimates_within_tolerance(spark, tables):
    sales = read(spark, tables, "sales_history")
    est = {r.sale_month: r for r in K.approx_distinct_monthly(sales).collect()}
    exact = (sales.where(F.col("sale_date").isNotNull())
             .groupBy(F.date_format("sale_date", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("store_number").alias("s"), F.count_distinct("item_number").alias("i")).collect())
    close = 0
    for r in exact:
        e = est[r.m]
        assert abs(e.stores_est - r.s) <= 0.15 * r.s and abs(e.items_est - r.i) <= 0.15 * r.i
        close += abs(e.stores_est - r.s) <= 0.05 * r.s and abs(e.items_est - r.i) <= 0.05 * r.i
    assert close >= 0.95 * len(exact)


def test_heavy_items_exact(spark, tables):
    raw = read(spark, tables, "sale_records")
    pdf = raw.select("itemno").toPandas()
    counts = Counter(x for x in pdf.itemno if x is not None)
    n = sum(counts.values())
    got = {r.itemno: r.est_rows for r in K.heavy_items(raw).collect()}
    assert {k for k, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert all(counts[k] >= 0.004 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_stratified_sample_exact_counts_and_reproducible(spark, tables):
    sales = read(spark, tables, "sales_history")
    a = K.stratified_sample(sales, "category", "invoice_item_number", 0.01, 42)
    b = K.stratified_sample(sales, "category", "invoice_item_number", 0.01, 42)
    sizes = {r.category: r["count"] for r in sales.groupBy("category").count().collect()}
    got = {r.category: r["count"] for r in a.groupBy("category").count().collect()}
    assert got == {c: math.ceil(n * 0.01) for c, n in sizes.items()}
    assert sorted(r[0] for r in a.select("invoice_item_number").collect()) == \
        sorted(r[0] for r in b.select("invoice_item_number").collect())
    assert a.count() == a.select("invoice_item_number").distinct().count()


@pytest.mark.parametrize("fraction", [0.001, 0.3, 1.0])
def test_a_sample_moves_only_the_rows_around_its_cut(spark, fraction):
    """Made-up rows: with joins by shuffle as the default, the rows still stay where they are."""
    rows = spark.range(3000).select(F.col("id").cast("string").alias("key"), F.when(F.col("id") % 7 > 0, F.col("id") % 3).alias("kind"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = K.stratified_sample(rows, "kind", "key", fraction, 7, buckets=16)
        got = sample.collect()
        assert "SortMergeJoin" not in sample._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    sizes = Counter(r.kind for r in rows.collect())
    assert Counter(r.kind for r in got) == {kind: math.ceil(n * fraction) for kind, n in sizes.items()} and len({r.key for r in got}) == len(got)


def test_forecast_follows_a_linear_trend(spark):
    """Made-up weekly sales rising by 10 a week are extended exactly."""
    start = dt.date(2024, 1, 1)
    rows = [("S1", start + dt.timedelta(weeks=i), float(100 + 10 * i)) for i in range(30)]
    weekly = spark.createDataFrame(rows, "store_number string, week_start date, dollars double")
    out = {r.horizon: r.forecast_dollars for r in ML.forecast_weekly(weekly, start + dt.timedelta(weeks=29), horizon=2).collect()}
    assert abs(out[1] - 400.0) < 1e-6 and abs(out[2] - 410.0) < 1e-6


def test_clusters_cover_every_store(spark, tables):
    out = analytics.store_clusters_by_mix(spark, tables)
    stores = read(spark, tables, "sales_history").where(F.col("store_number").isNotNull()) \
        .select("store_number").distinct().count()
    assert out.count() == stores == out.select("store_number").distinct().count()
    assert out.where((F.col("top_share") < 0) | (F.col("top_share") > 1)).count() == 0


def _replay_rows(spark, requests, marks):
    req = spark.createDataFrame(requests, "request_id bigint, pipeline_name string, requested_at timestamp, "
                                          "mode string, since_date date, until_date date")
    wm = spark.createDataFrame(marks, "pipeline_name string, last_loaded_date date, last_run_at timestamp_ntz, "
                                      "records_loaded bigint")
    return req, wm


def test_request_replay(spark):
    d = dt.date
    def t(day):
        return dt.datetime(2020, 1, day, 6, 0, tzinfo=dt.timezone.utc)
    requests = [(1, "p", t(5), "run", None, None), (2, "p", t(6), "run", None, None),
                (3, "p", t(6), "status", None, None), (4, "p", t(7), "backfill", d(2019, 12, 1), d(2019, 12, 2)),
                (5, "p", t(8), "run", d(2020, 1, 5), None), (6, "q", t(8), "run", None, None),
                (7, "p", t(9), "backfill", d(2020, 1, 9), d(2020, 1, 1))]
    req, wm = _replay_rows(spark, requests, [("p", d(2020, 1, 2), dt.datetime(2020, 1, 3), 1)])
    got = {r.request_id: (r.status, r.since, r.until, r.bookmark_before, r.bookmark_after)
           for r in B.run_request_replay(req, wm).collect()}
    assert got[1] == ("success", d(2020, 1, 3), d(2020, 1, 4), d(2020, 1, 2), d(2020, 1, 4))
    assert got[2] == ("success", d(2020, 1, 5), d(2020, 1, 5), d(2020, 1, 4), d(2020, 1, 5))
    assert got[3] == ("status", None, None, d(2020, 1, 5), d(2020, 1, 5))
    assert got[4] == ("success", d(2019, 12, 1), d(2019, 12, 2), d(2020, 1, 5), d(2019, 12, 2))
    assert got[5] == ("success", d(2020, 1, 5), d(2020, 1, 7), d(2019, 12, 2), d(2020, 1, 7))
    assert got[6] == ("success", d(2012, 1, 1), d(2020, 1, 7), None, d(2020, 1, 7))
    assert got[7] == ("skipped", d(2020, 1, 9), d(2020, 1, 1), d(2020, 1, 7), d(2020, 1, 7))
    fwd = {r.request_id: (r.status, r.bookmark_after) for r in B.forward_only_replay(req, wm).collect()}
    assert fwd[4] == ("success", d(2020, 1, 5))
    assert fwd[5] == ("success", d(2020, 1, 7))
    assert fwd[6] == ("success", d(2020, 1, 7))


def test_identity_groups_follow_a_long_chain(spark):
    """150 made-up stores, each sharing one address with the next."""
    rows = [(f"{i:03}", f"{i + side} Main St", "50001") for i in range(150) for side in (0, 1)]
    sales = spark.createDataFrame(rows, "store_number string, address string, zip_code string")
    assert {(r.group_id, r.group_size) for r in G.store_identity_groups(sales).collect()} == {("000", 150)}


def test_forecast_beats_the_recent_mean(spark, tables):
    """Four held-out weeks, forecast from everything before them."""
    sales = read(spark, tables, "sales_history")
    weekly = ML.weekly_store_dollars(sales).cache()
    last = dt.date(2025, 5, 26)
    before = weekly.where(F.col("week_start") <= F.lit(last))
    ours = ML.forecast_weekly(before, last)
    recent = before.where(F.col("week_start") > F.lit(last - dt.timedelta(weeks=4))).groupBy("store_number") \
        .agg((F.sum("dollars") / 4).alias("mean"))
    both = (ours.join(weekly, ["store_number", "week_start"], "left").join(recent, "store_number", "left")
            .fillna(0.0, ["dollars", "mean"]))
    error = both.agg(F.avg((F.col("forecast_dollars") - F.col("dollars")) ** 2).alias("ours"),
                     F.avg((F.col("mean") - F.col("dollars")) ** 2).alias("recent")).first()
    assert error.ours < error.recent
    stores = sales.where("store_number IS NOT NULL AND sale_date IS NOT NULL").select("store_number").distinct().count()
    assert ML.store_demand_forecast(sales).select("store_number").distinct().count() == stores


def test_status_of_a_missing_bookmark_table(spark, tmp_path):
    assert bookmarks.watermark_status(spark, str(tmp_path)).count() == 0
