"""Ordered scans stay balanced with one far-off time and a busy user."""

from pyspark.sql import functions as F

from shoplens.operators import ordered


def test_one_extreme_time_leaves_buckets_even(spark):
    clicks = spark.range(4000).select(F.col("id").alias("seq"), F.when(F.col("id") == 7, 0).otherwise(1_700_000_000_000 + F.col("id")).alias("ts_ms"),
                                      F.when(F.col("id") % 3 > 0, "busy").otherwise(F.concat(F.lit("u"), F.col("id"))).alias("user_name"))
    bucket = ordered.auto_bucket(clicks, "ts_ms")
    sizes = [r["count"] for r in clicks.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) >= spark.sparkContext.defaultParallelism and max(sizes) <= 2 * 4000 / len(sizes)
    scanned = ordered.keyed_scan(clicks, ["user_name"], ["ts_ms", "seq"], bucket)
    busy = sorted((r["ts_ms"], r["_n"]) for r in scanned.where("user_name = 'busy'").collect())
    assert [n for _, n in busy] == list(range(1, len(busy) + 1))
    highest = ordered.prefix_max(clicks, "seq", F.col("ts_ms"), "before").orderBy("seq").collect()
    assert highest[0]["before"] is None and all(r["before"] == 1_700_000_000_000 + (r["seq"] - 1 if r["seq"] != 8 else 6) for r in highest[1:])


def test_window_counts_split_into_tasks_of_bounded_size(spark, monkeypatch):
    from shoplens.operators import windows
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    clicks = spark.range(1000).selectExpr("concat('u', id) AS user_name", "id * 5000 AS ts_ms")
    counts = windows.window_counts(clicks, ["user_name"], "10 seconds", "5 seconds")
    assert counts.rdd.getNumPartitions() == 100 and counts.count() == 2000


def test_buckets_of_the_whole_table_are_small(spark, monkeypatch):
    from shoplens.operators import ordered
    asked = []
    monkeypatch.setattr(ordered, "bucket_bounds", lambda df, order, rows: asked.append(rows) or [50])
    rows = ordered.prefix_max(spark.range(100), "id", ordered.F.col("id"), "m", inclusive=True)
    assert rows.where("m = id").count() == 100 and asked == [1 << 18]
