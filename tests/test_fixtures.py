"""Small hand-made cases with known answers, one per operator family."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplens.functions.strings import java_string_hash
from shoplens.operators import envelope as E
from shoplens.operators import orders as O
from shoplens.operators import ranking as R
from shoplens.operators import routing as P
from shoplens.operators import running as X
from shoplens.operators import text as TX
from shoplens.operators import traffic as T
from shoplens.operators import visitors as V
from shoplens.operators import windows as W

CLICK_ROWS = [  # (user, time in s, url), in arrival order
    ("Mary", 1, "./home"), ("Alice", 2, "./cart"), ("Bob", 3, "./prod?id=100"), ("Alice", 4, "./cart"),
    ("Bob", 5, "./home"), ("Mary", 6, "./home"), ("Bob", 7, "./home"), ("Alice", 8, "./home"),
    ("Bob", 9, "./prod?id=10"), ("Mary", 11, "./home"), ("Alice", 13, "./cart"), ("Bob", 15, "./cart"),
]


@pytest.fixture()
def clicks(spark):
    rows = [(i + 1, u, url, t * 1000) for i, (u, t, url) in enumerate(CLICK_ROWS)]
    return spark.createDataFrame(rows, "seq bigint, user_name string, url string, ts_ms bigint")


def by_user(df, col):
    return {r["user_name"]: r[col] for r in df.collect()}


def test_group_counts_and_changelog(clicks):
    assert by_user(clicks.groupBy("user_name").count(), "count") == {"Alice": 4, "Bob": 5, "Mary": 3}
    log = X.count_changelog(clicks).groupBy("op").count().collect()
    assert {r["op"]: r["count"] for r in log} == {"+I": 3, "-U": 9, "+U": 9}


def test_running_leader(clicks):
    got = [(r["leader"], r["leader_clicks"]) for r in X.running_leader(clicks).orderBy("seq").collect()]
    assert got == [("Mary", 1), ("Alice", 1), ("Bob", 1), ("Alice", 2), ("Bob", 2), ("Mary", 2),
                   ("Bob", 3), ("Alice", 3), ("Bob", 4), ("Bob", 4), ("Alice", 4), ("Bob", 5)]


def test_conditional_emit(clicks):
    out = P.emit_by_user(clicks, "Mary", "Bob")
    assert out.count() == 13
    assert by_user(out.groupBy("user_name").count(), "count") == {"Mary": 3, "Bob": 10}


def _triples(df, col="clicks"):
    return {(r["window_end"].second + 60 * r["window_end"].minute, r["user_name"]): r[col] for r in df.collect()}


def test_tumbling_hopping_and_cumulating_counts(clicks):
    tumble = _triples(W.window_counts(clicks, ["user_name"], "10 seconds"))
    assert tumble == {(10, "Alice"): 3, (10, "Bob"): 4, (10, "Mary"): 2,
                      (20, "Alice"): 1, (20, "Bob"): 1, (20, "Mary"): 1}
    hop = _triples(W.window_counts(clicks, ["user_name"], "10 seconds", "5 seconds"))
    assert hop[(5, "Alice")] == 2 and hop[(15, "Bob")] == 3 and hop[(25, "Bob")] == 1
    assert (25, "Alice") not in hop
    cum = _triples(W.cumulate_counts(clicks, ["user_name"], 10000, 5000))
    assert cum == {(5, "Alice"): 2, (5, "Bob"): 1, (5, "Mary"): 1, (10, "Alice"): 3, (10, "Bob"): 4,
                   (10, "Mary"): 2, (15, "Alice"): 1, (15, "Mary"): 1, (20, "Alice"): 1, (20, "Bob"): 1,
                   (20, "Mary"): 1}


def test_sliding_unique_users(clicks):
    uv = {r["window_end"].second: r["uv"] for r in
          W.window_distinct(clicks, "user_name", "10 seconds", "5 seconds").collect()}
    assert uv == {5: 3, 10: 3, 15: 3, 20: 3, 25: 1}


def test_moving_average_and_fifth_click(clicks):
    avg = X.moving_average(clicks, 3).orderBy("user_name", "ts_ms").collect()
    assert [r["avg_ts_ms"] for r in avg if r["user_name"] == "Alice"] == [2000, 3000, 4666, 6750]
    assert [r["avg_ts_ms"] for r in avg if r["user_name"] == "Bob"] == [3000, 4000, 5000, 6000, 9000]
    fifth = X.every_nth_average(clicks, 5).collect()
    assert [(r["user_name"], r["avg_ts_ms"]) for r in fifth] == [("Bob", 7800)]
    assert by_user(X.weighted_average(clicks, "user_name", "ts_ms", 1), "avg_ts_ms") == \
        {"Alice": 6750, "Bob": 7800, "Mary": 6000}


def test_rankings(clicks):
    counts = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))
    top = R.top_by_count(counts, "user_name", "clicks", 2).orderBy("row_num").collect()
    assert [(r["user_name"], r["clicks"]) for r in top] == [("Bob", 5), ("Alice", 4)]
    per_window = W.window_counts(clicks, ["user_name"], "10 seconds")
    top2 = R.top_per_group(per_window, ["window_end"], [F.desc("clicks"), F.asc("user_name")], 2, "row_num")
    got = sorted((r["window_end"].second, r["row_num"], r["user_name"]) for r in top2.collect())
    assert got == [(10, 1, "Bob"), (10, 2, "Alice"), (20, 1, "Alice"), (20, 2, "Bob")]
    values = R.top_values_per_window(per_window, "window_end", "clicks", 2)
    assert sorted((r["window_end"].second, r["value"], r["rank"]) for r in values.collect()) == \
        [(10, 3, 2), (10, 4, 1), (20, 1, 1), (20, 1, 2)]
    urls = W.window_counts(clicks, ["url"], "10 seconds", "5 seconds", out="views")
    full = R.full_top_n(urls, ["window_start", "window_end"], "url", "views", 3)
    assert full.count() == 9
    assert {r["window_end"].second for r in full.collect()} == {5, 10, 15}


def test_periodic_counts(clicks):
    got = sorted((r["user_name"], r["fire_ms"], r["pv"]) for r in X.periodic_counts(clicks, 10000).collect())
    assert got == [("Alice", 12000, 3), ("Alice", 23000, 4), ("Bob", 13000, 4), ("Bob", 25000, 5),
                   ("Mary", 11000, 3)]


def test_string_hash_and_url_pieces(spark, clicks):
    names = spark.createDataFrame([("Alice",), ("Bob",), ("Mary",), ("",), (None,), ("a😀b",)], "s string")
    got = [r["h"] for r in names.select(java_string_hash(F.col("s")).alias("h")).collect()]
    # 'a😀b': units a, D83D, DE00, b
    expected_emoji = ((((97 * 31 + 0xD83D) * 31 + 0xDE00) * 31 + 98) + 2**31) % 2**32 - 2**31
    assert got == [63350368, 66965, 2390779, 0, None, expected_emoji]
    pieces = TX.url_pieces(clicks)
    assert pieces.count() == 14
    prod = {(r["piece"], r["length"]) for r in pieces.join(clicks.where("url = './prod?id=100'"), "seq").collect()}
    assert prod == {("./prod", 6), ("id=100", 6)}


def test_java_split_edges(spark):
    df = spark.createDataFrame([(1, ""), (2, "a?"), (3, "?"), (4, "?a??b??"), (5, None)], "seq bigint, url string")
    got = {}
    for r in TX.url_pieces(df).collect():
        got.setdefault(r["seq"], []).append(r["piece"])
    assert got == {1: [""], 2: ["a"], 4: ["", "a", "", "b"]}


def test_latest_url_per_user(clicks):
    latest = clicks.where(F.col("url").isNotNull()).groupBy("user_name").agg(F.max_by("url", "seq").alias("url"))
    assert by_user(latest, "url") == {"Alice": "./cart", "Bob": "./cart", "Mary": "./home"}


def test_words(spark):
    text = ["hello world scala", "hello flink how", "are you world are", "hello java how hello",
            "java flink", "flink how"]
    lines = spark.createDataFrame(list(enumerate(text)), "line_id bigint, value string")
    counts = {r["word"]: r["occurrences"] for r in TX.word_counts(lines).collect()}
    assert counts == {"hello": 4, "flink": 3, "how": 3, "are": 2, "java": 2, "world": 2, "scala": 1, "you": 1}
    running = TX.running_word_counts(lines)
    assert running.count() == 18
    assert running.groupBy("word").agg(F.max("running").alias("m")).where("word = 'hello'").first()["m"] == 4
    odd = spark.createDataFrame([(0, ""), (1, "a  b "), (2, " a\tb")], "line_id bigint, value string")
    got = sorted((r["word"], r["occurrences"]) for r in TX.word_counts(odd).collect())
    assert got == [("", 3), ("a", 1), ("a\tb", 1), ("b", 1)]


def _logins(spark, rows):
    data = [(i + 1, u, None, t, s * 1000) for i, (u, t, s) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, user_id string, ip_address string, event_type string, ts_ms bigint")


def _envelope(user, channel, when, count=1):
    ms = int(when.replace(tzinfo=timezone.utc).timestamp() * 1000)
    body = {"channelID": channel, "categoryID": 1, "produceID": 1, "userID": user, "country": "C",
            "province": "P", "city": "c", "network": "n", "source": "s", "browserType": "b",
            "entryTime": ms, "leaveTime": ms}
    return json.dumps({"count": count, "message": json.dumps(body), "timeStamp": ms})


@pytest.fixture()
def browse(spark):
    rows = [(1, 1, datetime(2024, 1, 31, 1, 10)), (1, 2, datetime(2024, 1, 31, 1, 20)),
            (2, 2, datetime(2024, 1, 31, 1, 30)), (1, 1, datetime(2024, 1, 31, 13, 10)),
            (1, 2, datetime(2024, 2, 1, 0, 5))]
    data = [(0, seq + 1, datetime(2024, 3, 1, tzinfo=timezone.utc), "t", _envelope(u, c, w))
            for seq, (u, c, w) in enumerate(rows)]
    return spark.createDataFrame(data, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                                       "topic string, value string")


def test_channel_pv_uv_and_freshness(browse):
    visits, quarantine = E.decode_envelopes(browse)
    assert quarantine.count() == 0
    g = V.expand_grains(V.visitor_flags(visits))
    pv_uv = {(r["period"], r["channel_id"]): (r["pv"], r["uv"]) for r in T.channel_pv_uv(g).collect()}
    fresh = {(r["period"], r["channel_id"]): (r["new_users"], r["old_users"]) for r in T.channel_freshness(g).collect()}
    expected = {("2024013101", 1): (1, 1, 1, 0), ("2024013101", 2): (2, 1, 1, 0), ("2024013113", 1): (1, 1, 0, 1),
                ("2024020100", 2): (1, 1, 0, 1), ("20240131", 1): (2, 1, 1, 0), ("20240131", 2): (2, 1, 1, 0),
                ("20240201", 2): (1, 1, 0, 1), ("202401", 1): (2, 1, 1, 0), ("202401", 2): (2, 1, 1, 0),
                ("202402", 2): (1, 1, 0, 1)}
    assert {k: pv_uv[k] + fresh[k] for k in pv_uv} == expected
    per_channel = {(r["period"], r["channel_id"]): r["uv"] for r in T.channel_pv_distinct_uv(visits).collect()}
    assert per_channel[("2024013101", 2)] == 2 and per_channel[("202401", 2)] == 2


def test_envelope_count_weights_pv_only(spark, browse):
    extra = spark.createDataFrame(
        [(0, 99, datetime(2024, 3, 1, tzinfo=timezone.utc), "t", _envelope(3, 1, datetime(2024, 1, 31, 1, 40), 3))],
        browse.schema)
    visits, _ = E.decode_envelopes(browse.unionByName(extra))
    g = V.expand_grains(V.visitor_flags(visits))
    hot = {r["channel_id"]: r["hot"] for r in T.channel_hot(visits).collect()}
    assert hot[1] == 2 + 3
    pv = {(r["period"], r["channel_id"]): r["pv"] for r in T.channel_pv_uv(g).collect()}
    assert pv[("2024013101", 1)] == 1 + 3
    region = {(r["period"], r["channel_id"]): r["pv"] for r in T.channel_region(g).collect()}
    assert region[("2024013101", 1)] == 2


def test_envelope_quarantine_and_round_trip(spark, browse):
    # Deliberately broken records made up for the test: null, truncated, no message, old time key.
    bad = spark.createDataFrame(
        [(1, 1, datetime(2024, 3, 1, tzinfo=timezone.utc), "t", None),
         (1, 2, datetime(2024, 3, 1, tzinfo=timezone.utc), "t", '{"count":1,"mess'),
         (1, 3, datetime(2024, 3, 1, tzinfo=timezone.utc), "t", '{"count":1,"timeStamp":5}'),
         (1, 4, datetime(2024, 3, 1, tzinfo=timezone.utc), "t",
          _envelope("7", 1, datetime(2024, 1, 31)).replace('"timeStamp"', '"timestemp"'))],
        browse.schema)
    visits, quarantine = E.decode_envelopes(browse.unionByName(bad).unionByName(browse))
    assert visits.count() == 6
    assert {r["kafka_offset"] for r in quarantine.collect()} == {1, 2, 3}
    wrapped = E.wrap_envelopes(visits).withColumnRenamed("envelope", "value").withColumn(
        "kafka_ts", F.lit(datetime(2024, 3, 1, tzinfo=timezone.utc)))
    again, q2 = E.decode_envelopes(wrapped)
    assert q2.count() == 0
    cols = [c for c in E.VISIT_COLUMNS if c not in ("event_time", "count")]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, visits.select(*cols).collect()))
    assert again.where("count != 1").count() == 0


def test_commodity_days(spark):
    orders = spark.createDataFrame(
        [("2024-03-05 09:00:00", "2024-03-06 10:00:00", 1), ("2024-03-05 11:00:00", None, 1),
         ("2024-03-05 11:00:00", "", 1), ("2024-03-05 11:00:00", "\t　", 1), ("2024-03-05", "x", 1)],
        "create_time string, pay_time string, commodity_id int")
    got = {(r["day"], r["paid"], r["unpaid"]) for r in O.conversion_counts(orders).collect()}
    assert got == {("20240305", 1, 3), ("0000", 1, 0)}


def _line(offset, op, cols):
    body = ", ".join(f"[{n}, {v}, {'true' if f else 'false'}]" for n, v, f in cols)
    return f"bin.000002#CS#{offset}#CS#shop#CS#item#CS#{op}#CS#[{body}]4"


def test_sql_functions_agree_with_column_forms(spark, clicks):
    from shoplens.functions.strings import register_sql_functions
    register_sql_functions(spark)
    odd = spark.createDataFrame([(100, ""), (101, "a??b?"), (102, "?"), (103, None), (104, "x😀?y")],
                                "seq bigint, url string")
    both = clicks.select("seq", "url").unionByName(odd)
    both.createOrReplaceTempView("fn_clicks")
    by_sql = spark.sql("SELECT seq, string_hash(url) AS h, utf16_length(url) AS n FROM fn_clicks")
    by_col = both.select("seq", java_string_hash(F.col("url")).alias("h"))
    assert sorted((r["seq"], r["h"]) for r in by_sql.collect()) == sorted(tuple(r) for r in by_col.collect())
    pieces_sql = spark.sql("SELECT seq, CAST(i AS INT) AS piece_index, piece FROM "
                           "(SELECT seq, url_pieces(url) AS ps FROM fn_clicks) "
                           "LATERAL VIEW posexplode(ps) p AS i, piece")
    pieces_col = TX.url_pieces(both).select("seq", "piece_index", "piece")
    assert sorted(map(tuple, pieces_sql.collect())) == sorted(map(tuple, pieces_col.collect()))
