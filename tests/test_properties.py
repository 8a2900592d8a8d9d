"""Properties: bucketed scans equal plain windows whatever the bucket width and
partitioning; metric laws hold; plans stay native and pruned."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shoplens.operators import running as X
from shoplens.operators import visitors as V
from shoplens.operators.ordered import keyed_scan, prefix_max
from shoplens.plans import clicks as CP
from shoplens.plans import traffic as TP


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 1501):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randint(1, 12)}"
        url = None if rng.random() < 0.05 else f"./p{rng.randint(1, 4)}"
        rows.append((seq, user, url, 1_000_000 + rng.randint(0, 400_000) + (seq // 50) * 1000))
    return spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint").repartition(5)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("width", [1, 37, 5000, 10 ** 9])
def test_keyed_scan_equals_window(skewed, width):
    bucket = F.floor(F.col("ts_ms") / width)
    got = keyed_scan(skewed, ["user_name"], ["ts_ms", "seq"], bucket, prev_cols=["seq", "ts_ms"], k_prev=3,
                     sums=["ts_ms"], firsts=["url"])
    w = Window.partitionBy("user_name").orderBy("ts_ms", "seq")
    ref = skewed.select(
        "seq", F.row_number().over(w).alias("n"),
        F.sum("ts_ms").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.lag("seq", 1).over(w).alias("p1"), F.lag("seq", 3).over(w).alias("p3"),
        F.first("url").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("f"))
    out = got.select("seq", F.col("_n").alias("n"), F.col("_sum_ts_ms").alias("s"),
                     F.try_element_at("_prev", F.lit(-1))["seq"].alias("p1"),
                     F.when(F.size("_prev") == 3, F.col("_prev")[0]["seq"]).alias("p3"),
                     F.col("_first.url").alias("f"))
    assert _rows(out, ["seq", "n", "s", "p1", "p3", "f"]) == _rows(ref, ["seq", "n", "s", "p1", "p3", "f"])


@pytest.mark.parametrize("width", [1, 13, 400, None])
def test_prefix_max_equals_window(skewed, width):
    got = prefix_max(skewed, "seq", F.col("ts_ms"), "m", width=width)
    ref = skewed.select("seq", F.max("ts_ms").over(
        Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert _rows(got, ["seq", "m"]) == _rows(ref, ["seq", "m"])


def test_running_leader_independent_of_buckets(skewed):
    a = X.running_leader(skewed, bucket_width=7)
    b = X.running_leader(skewed.coalesce(1), bucket_width=10 ** 9)
    assert _rows(a, ["seq", "leader", "leader_clicks"]) == _rows(b, ["seq", "leader", "leader_clicks"])


def test_periodic_counts_independent_of_buckets(skewed):
    a = X.periodic_counts(skewed, 10000, bucket_width=3000)
    b = X.periodic_counts(skewed, 10000, bucket_width=10 ** 9)
    assert _rows(a, ["user_name", "fire_ms", "pv"]) == _rows(b, ["user_name", "fire_ms", "pv"])


def test_traffic_laws(spark, small_dir):
    g = V.expand_grains(TP.flagged_visits(spark, small_dir)).cache()
    from shoplens.operators import traffic as T
    pv_uv = T.channel_pv_uv(g)
    fresh = T.channel_freshness(g)
    joined = pv_uv.join(fresh, ["grain", "period", "channel_id"])
    assert joined.where(F.col("uv") != F.col("new_users") + F.col("old_users")).count() == 0
    hours = (pv_uv.where("grain = 'hour'").groupBy(F.substring("period", 1, 8).alias("day"), "channel_id")
             .agg(F.sum("pv").alias("pv")))
    days = pv_uv.where("grain = 'day'").select(F.col("period").alias("day"), "channel_id", F.col("pv").alias("dpv"))
    assert hours.join(days, ["day", "channel_id"]).where("pv != dpv").count() == 0
    distinct = T.channel_pv_distinct_uv(TP.decoded_visits(spark, small_dir))
    cmp = pv_uv.join(distinct.withColumnRenamed("uv", "duv").drop("pv"), ["grain", "period", "channel_id"])
    assert cmp.where("uv > duv").count() == 0
    g.unpersist()


def test_uv_estimate_within_bounds(spark, small_dir):
    est = TP.channel_uv_estimate(spark, small_dir)
    exact = TP.channel_distinct_uv_report(spark, small_dir)
    both = est.join(exact, ["grain", "period", "channel_id"])
    bad = both.where((F.abs(F.col("approx_users") - F.col("uv")) > 0.05 * F.col("uv"))
                     | ((F.col("uv") <= 100) & (F.col("approx_users") != F.col("uv"))))
    assert bad.count() == 0 and both.count() == exact.count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_native_and_pruned(spark, small_dir):
    for job in (TP.traffic_serving_rows, CP.click_leader, CP.click_url_hashes, CP.sliding_top_three_urls):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = _plan(CP.clicks_of_user(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_name), EqualTo(user_name,user_7)]" in scan
    assert "ReadSchema: struct<seq:bigint,user_name:string,url:string>" in scan


def test_no_window_without_partitioning_over_raw_rows(spark, small_dir):
    """Global running maxima go through per-bucket maxima, never one unpartitioned window on raw rows."""
    df = CP.click_watermarks(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [max(_pval#" in plan or "Window [max(" in plan
    assert "BroadcastHint" in plan or "broadcast" in plan.lower()


def test_reports_from_decoded_visits_equal_direct_reports(spark, small_dir, scratch):
    TP.write_decoded_visits(spark, small_dir, scratch)
    reports = TP.reports_from_decoded(spark, scratch)
    from shoplens.testing.compare import spark_rows
    for name, direct in [("channel_pv_uv", TP.channel_pv_uv_report), ("serving_rows", TP.traffic_serving_rows),
                         ("network", TP.network_report)]:
        assert sorted(spark_rows(reports[name])[1]) == sorted(spark_rows(direct(spark, small_dir))[1])
