"""Records that don't fit their format go to quarantine, and exact results at the edges."""

import json

from pyspark.sql import functions as F

from shoplens.operators import envelope, parsing, running
from shoplens.sinks.counters import CounterStore
from shoplens.sources.cells import ORDER_COLUMNS, assemble_rows

EVENT = {wire: 1 if kind != "text" else "x" for wire, _, kind in envelope.BROWSE_FIELDS}


def test_click_time_beyond_the_number_range(spark):
    lines = spark.createDataFrame([("a, /x, 12345678901234567890",), ("b, /y, 5",)], "value string")
    ok, bad = parsing.parse_click_lines(lines)
    assert [r["user_name"] for r in ok.collect()] == ["b"]
    assert [r["reason"] for r in bad.collect()] == ["time is out of range"]


def test_envelopes_of_wrong_types(spark):
    good = {"count": 1, "message": json.dumps(EVENT), "timeStamp": 1_700_000_000_000}
    values = [json.dumps(good), json.dumps(good) + " tail", json.dumps({**good, "count": "1"}), json.dumps({**good, "message": EVENT}),
              json.dumps({**good, "timeStamp": 2**63 - 1}), json.dumps({**good, "message": json.dumps({**EVENT, "entryTime": 2**62})}),
              json.dumps(good) + ' {"x":1}', json.dumps({**good, "count": "1", "other": {"count": 3}}), json.dumps({"other": {"message": "x"}, **good, "message": EVENT}),
              json.dumps(good) + "]", json.dumps({**good, "message": json.dumps(EVENT) + ', {"x":1}'}), json.dumps({"other": {"message": 1}, **good}), "", "7"]
    raw = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string").withColumn("kafka_ts", F.current_timestamp())
    reasons = {r["kafka_offset"]: r["reason"] for r in envelope.parse_envelopes(raw).collect()}
    assert reasons == {0: None, 1: "undecodable envelope", 2: "count is not an integer", 3: "undecodable message", 4: "missing or bad envelope time", 5: "bad entryTime",
                       6: "undecodable envelope", 7: "count is not an integer", 8: "undecodable message", 9: "undecodable envelope", 10: "undecodable message", 11: None,
                       12: "undecodable envelope", 13: "undecodable envelope"}


def test_cells_that_only_look_like_numbers(spark):
    cells = spark.createDataFrame([(str(i), "info", "orderAmount", v) for i, v in enumerate(["12d", "0x1p3", " 1.5 ", "2e1"])], "row_key string, family string, qualifier string, value string")
    column = next(name for qualifier, name, _ in ORDER_COLUMNS if qualifier == "orderAmount")
    assert [r[column] for r in assemble_rows(cells).orderBy("row_key").collect()] == [None, None, 1.5, 20.0]


def test_average_of_millions_of_clicks_is_exact(spark):
    # The mean lies just below the next whole number.
    clicks = spark.range(2_500_000).select(F.lit("u").alias("user_name"), F.when(F.col("id") == 0, 1_700_000_000_000).otherwise(1_700_000_000_001).alias("ts_ms"))
    assert running.weighted_average(clicks, "user_name", "ts_ms", 1).first()["avg_ts_ms"] == 1_700_000_000_000


def test_first_delivery_after_a_compaction_counts(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters", ["k"], ["n"])
    one = spark.createDataFrame([("a", 1)], "k string, n long")
    store.write(one, 5)
    store.compact(5)
    store.write(one, 3)
    store.write(one, 5)
    assert store.totals().first()["n"] == 2
    store.compact(6)
    store.write(one, 3)
    assert store.totals().first()["n"] == 2
