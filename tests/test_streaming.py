"""Streams equal the batch jobs, across several micro-batches, shuffled arrival
and a restart from the checkpoint."""

import os

from pyspark.sql import functions as F

from shoplens.plans import traffic as TP
from shoplens.sources.tables import read_table
from shoplens.streaming.traffic import TrafficStreamJob, moved_credits
from shoplens.testing.compare import spark_rows


def test_traffic_stream_equals_batch(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "browse_messages")
    landing = os.path.join(scratch, "landing")
    staged = raw.withColumn("_part", F.pmod(F.col("kafka_offset"), F.lit(4)))
    job = TrafficStreamJob(spark, os.path.join(scratch, "out"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for i in range(4):
        staged.where(F.col("_part") == (3 - i)).drop("_part").coalesce(1).write.parquet(
            os.path.join(landing, f"part-{i}"))
        if i in (1, 3):
            q = job.start(os.path.join(landing, "*"), checkpoint, available_now=True, max_files_per_trigger=1)
            q.awaitTermination()
    expected = TP.traffic_serving_rows(spark, small_dir)
    got = job.totals().select("metric", "row_key", "measure", F.col("value").cast("bigint").alias("value"))
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(expected)[1])


def test_records_that_land_again_in_a_later_batch_count_once(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "browse_messages").where("kafka_offset % 5 = 0")
    for i in range(2):
        raw.coalesce(1).write.parquet(os.path.join(scratch, "landing", f"part-{i}"))
    job = TrafficStreamJob(spark, os.path.join(scratch, "out"))
    job.start(os.path.join(scratch, "landing", "*"), os.path.join(scratch, "checkpoint"), available_now=True,
              max_files_per_trigger=1).awaitTermination()
    raw.write.parquet(os.path.join(scratch, "tables", "browse_messages.parquet"))
    expected = TP.traffic_serving_rows(spark, os.path.join(scratch, "tables"))
    got = job.totals().select("metric", "row_key", "measure", F.col("value").cast("bigint").alias("value"))
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(expected)[1])


def test_traffic_batch_replay_is_idempotent(spark, small_dir, scratch):
    """Every batch is stored twice, as after a failure between storing it and committing it."""
    raw = read_table(spark, small_dir, "browse_messages")
    job = TrafficStreamJob(spark, os.path.join(scratch, "out"))
    once = job.process

    def twice(changes, batch_id):
        once(changes, batch_id)
        once(changes, batch_id)

    job.process = twice
    for k in (1, 0):
        raw.where(F.col("kafka_offset") % 2 == k).write.parquet(os.path.join(scratch, "landing", f"part-{k}"))
        job.start(os.path.join(scratch, "landing", "*"), os.path.join(scratch, "checkpoint"), available_now=True).awaitTermination()
    got = job.totals().select("metric", "row_key", "measure", F.col("value").cast("bigint").alias("value"))
    assert sorted(spark_rows(got)[1]) == sorted(spark_rows(TP.traffic_serving_rows(spark, small_dir))[1])
    assert sorted(spark_rows(job.visitors())[1]) == sorted(spark_rows(TP.visitor_first_last(spark, small_dir))[1])
    bad = sorted((r["kafka_partition"], r["kafka_offset"]) for r in job.quarantine.read().collect())
    assert bad == sorted((r["kafka_partition"], r["kafka_offset"]) for r in TP.browse_quarantine(spark, small_dir).collect())


def test_credit_moves_to_an_earlier_visit():
    first, late = (5, 0, 1, "a"), (3, 0, 2, "b")
    grains = {"h": "hour"}
    assert moved_credits({}, {"": first, "h": first}, grains) == [("gained", "hour", True, first)]
    assert moved_credits({"": first, "h": first}, {"": late, "h": late}, grains) == [("lost", "hour", True, first), ("gained", "hour", True, late)]
    assert moved_credits({"": first, "h": first}, {"": late, "h": first}, grains) == [("lost", "hour", True, first), ("gained", "hour", False, first)]


def test_click_streams(spark, scratch):
    from shoplens.streaming import clicks as SC
    rows = [(i + 1, f"u{i % 3}", f"./p{i % 4}", 1000 * (i // 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")
    landing = os.path.join(scratch, "clicks")
    for k in range(3):
        df.where((F.col("seq") > 20 * k) & (F.col("seq") <= 20 * (k + 1))).coalesce(1).write.parquet(
            os.path.join(landing, f"f{k}"))
    stream = SC.read_clicks(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    counts = SC.LatestPerKey(spark, os.path.join(scratch, "counts"), "user_name")
    q = (SC.user_counts(stream).writeStream.outputMode("update").foreachBatch(counts.process)
         .option("checkpointLocation", os.path.join(scratch, "ck1")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert {r["user_name"]: r["clicks"] for r in counts.read().collect()} == {"u0": 20, "u1": 20, "u2": 20}
    q = (SC.closed_window_counts(stream).writeStream.outputMode("append").format("memory")
         .queryName("closed_windows").option("checkpointLocation", os.path.join(scratch, "ck2"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    released = spark.table("closed_windows")
    assert released.count() > 0
    assert released.where(F.col("window_end") > F.timestamp_millis(F.lit(29000 - 1000))).count() == 0
    ranking = SC.ClosedWindowRanking(spark, os.path.join(scratch, "rank"))
    q = (SC.hop_url_counts(stream).writeStream.outputMode("append").foreachBatch(ranking.process)
         .option("checkpointLocation", os.path.join(scratch, "ck3")).trigger(availableNow=True).start())
    q.awaitTermination()
    ranked = ranking.read()
    assert ranked.groupBy("window_start").count().where("count != 3").count() == 0


def test_running_word_counts_stream(spark, small_dir, scratch):
    from shoplens.plans import lines as LP
    from shoplens.streaming.clicks import RunningWordCounts
    lines = read_table(spark, small_dir, "text_lines")
    job = RunningWordCounts(spark, os.path.join(scratch, "words"))
    bounds = lines.agg(F.max("line_id")).first()[0]
    cut = [0, bounds // 3, 2 * bounds // 3, bounds]
    for i in range(3):
        job.process(lines.where((F.col("line_id") > cut[i]) & (F.col("line_id") <= cut[i + 1])), i)
    job.process(lines.where((F.col("line_id") > cut[1]) & (F.col("line_id") <= cut[2])), 1)
    expected = LP.running_word_occurrences(spark, small_dir).where(F.col("line_id") > 0)
    assert sorted(spark_rows(job.read())[1]) == sorted(spark_rows(expected)[1])


def test_topic_copy_resumes_without_repeats(spark, small_dir, scratch):
    from shoplens.streaming.state import copy_topic
    from shoplens.streaming.traffic import LANDING_SCHEMA
    raw = read_table(spark, small_dir, "browse_messages")
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    halves = [raw.where(F.col("kafka_offset") % 2 == k) for k in (0, 1)]
    halves[0].coalesce(1).write.parquet(os.path.join(landing, "a"))
    copy_topic(spark, os.path.join(landing, "*"), LANDING_SCHEMA, out, ck).awaitTermination()
    halves[1].coalesce(1).write.parquet(os.path.join(landing, "b"))
    copy_topic(spark, os.path.join(landing, "*"), LANDING_SCHEMA, out, ck).awaitTermination()
    copied = spark.read.parquet(out)
    assert copied.count() == raw.count()
    from shoplens.sources.topics import landing_records
    assert landing_records(copied).count() == raw.select("kafka_partition", "kafka_offset").distinct().count()


def _stream_of(spark, df, folder, parts=2, far=10 ** 7):
    """Write ``df`` as ``parts`` files, rows at or after ``far`` in a last file, and
    return a file stream over them in that order."""
    time_col = [c for c in df.columns if c.endswith("_ms")][0]
    last = F.col(time_col) >= far
    staged = df.where(~last).withColumn("_p", F.pmod(F.col(df.columns[0]), F.lit(parts)))
    for k in range(parts):
        staged.where(F.col("_p") == k).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"f{k}"))
    df.where(last).coalesce(1).write.parquet(os.path.join(folder, f"f{parts}"))
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def _run_to_memory(df, name, checkpoint):
    q = (df.writeStream.outputMode("append").format("memory").queryName(name)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def test_payment_that_arrives_before_its_order_counts(spark, scratch):
    from shoplens.streaming.patterns import payment_timeouts
    base, schema = 10 ** 9, "seq bigint, user_id string, order_id string, event_type string, ts_ms bigint"
    batches = [[(1, "u1", "o1", "pay", base + 50000)], [(2, "u1", "o1", "create", base + 1000), (3, "u2", "o2", "create", base + 2000)],
               [(4, "z", "end", "modify", base + 10 ** 10)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, "orders", f"f{i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "orders", "*"))
    _run_to_memory(payment_timeouts(stream), "early_payments", os.path.join(scratch, "ck"))
    got = sorted((r["order_id"], r["status"], r["pay_ms"]) for r in spark.table("early_payments").collect())
    assert got == [("o1", "paid", base + 50000), ("o2", "timeout", None)]


def test_sliding_unique_users_stream(spark, scratch):
    from shoplens.operators import windows as W
    from shoplens.streaming import clicks as SC
    base = 10 ** 9
    rows = [(i + 1, f"u{i % 4}", "./p", base + 700 * i) for i in range(80)]
    rows.append((999, "end", "./p", base + 10 ** 7))
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")
    landing = os.path.join(scratch, "clicks")
    for k, (lo, hi) in enumerate([(0, 40), (40, 80), (80, 1000)]):
        df.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(os.path.join(landing, f"f{k}"))
    stream = SC.read_clicks(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    _run_to_memory(SC.sliding_unique_users(stream), "suv", os.path.join(scratch, "ck"))
    got = {(r["window_start"], r["uv"]) for r in spark.table("suv").collect()}
    batch = W.window_distinct(df.where("user_name != 'end'"), "user_name", "10 seconds", "5 seconds")
    expected = {(r["window_start"], r["uv"]) for r in batch.collect()}
    assert got == expected


def test_cumulate_counts_stream(spark, scratch):
    from shoplens.operators import windows as W
    from shoplens.streaming import clicks as SC
    base = 10 ** 9
    rows = [(i + 1, f"u{i % 3}", "./p", base + 1300 * i) for i in range(60)]
    rows.append((999, "end", "./p", base + 10 ** 7))
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")
    landing = os.path.join(scratch, "clicks")
    for k, (lo, hi) in enumerate([(0, 30), (30, 60), (60, 1000)]):
        df.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(os.path.join(landing, f"f{k}"))
    stream = SC.read_clicks(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    _run_to_memory(SC.cumulate_counts(stream), "cum", os.path.join(scratch, "ck"))
    got = sorted(tuple(r) for r in spark.table("cum").collect())
    expected = sorted(tuple(r) for r in W.cumulate_counts(df.where("user_name != 'end'"), ["user_name"]).collect())
    assert got == expected


def test_window_counts_on_a_stream(spark, scratch):
    from shoplens.operators import windows as W
    base = 10 ** 9
    rows = [(i + 1, f"u{i % 3}", "./p", base + 900 * i) for i in range(60)]
    rows.append((999, "end", "./p", base + 10 ** 7))
    df = spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")
    landing = os.path.join(scratch, "clicks")
    for k, (lo, hi) in enumerate([(0, 30), (30, 60), (60, 1000)]):
        df.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(os.path.join(landing, f"f{k}"))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(landing, "*"))
    for name, slide in (("tumble", None), ("hop", "5 seconds")):
        _run_to_memory(W.window_counts(stream, ["user_name"], "10 seconds", slide, watermark="2 seconds"), name,
                       os.path.join(scratch, f"ck_{name}"))
        got = sorted(tuple(r) for r in spark.table(name).collect() if r["user_name"] != "end")
        expected = sorted(tuple(r) for r in W.window_counts(df.where("user_name != 'end'"), ["user_name"],
                                                            "10 seconds", slide).collect())
        assert got == expected
