"""Sinks: replay-safe counters, commit markers, rolling files, CSV round trips and
per-partition writers with fake clients."""

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F
from shoplens.sinks import stores as SS
from shoplens.sinks import topics as ST
from shoplens.sinks.counters import CounterStore

# The fake clients below run inside Spark tasks; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_counter_store_replay_and_compaction(spark, scratch):
    store = CounterStore(spark, scratch, ["k"], ["v"])
    b1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    b2 = spark.createDataFrame([("a", 5)], "k string, v bigint")
    store.write(b1, 1)
    store.write(b2, 2)
    store.write(b2, 2)
    assert {r["k"]: r["v"] for r in store.totals().collect()} == {"a": 6, "b": 2}
    store.compact(1)
    store.write(spark.createDataFrame([("b", 1)], "k string, v bigint"), 3)
    assert {r["k"]: r["v"] for r in store.totals().collect()} == {"a": 6, "b": 3}


class FakeHashClient:
    """In-memory stand-in for a key-value store, shared through a file per test."""

    def __init__(self, path):
        self.path = path

    def hset_many(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as fh:
            for k, v in mapping.items():
                fh.write(f"{name}\t{k}\t{v}\n")


def test_hash_fields_last_write_wins(spark, scratch):
    path = os.path.join(scratch, "kv.tsv")
    df = spark.createDataFrame([("a", "./x"), ("b", "./y")], "user_name string, url string").coalesce(1)
    SS.write_hash_fields(df, "clicks", "user_name", "url", lambda: FakeHashClient(path))
    SS.write_hash_fields(df, "clicks", "user_name", "url", lambda: FakeHashClient(path))
    state = {}
    for line in open(path, encoding="utf-8"):
        name, k, v = line.rstrip("\n").split("\t")
        state[(name, k)] = v
    assert state == {("clicks", "a"): "./x", ("clicks", "b"): "./y"}


class FakeIndex:
    def __init__(self, path):
        self.path = path

    def bulk_index(self, index, docs):
        with open(self.path, "a", encoding="utf-8") as fh:
            for doc_id, body in docs:
                fh.write(f"{index}\t{doc_id}\t{body}\n")


def test_index_replay_replaces_documents(spark, scratch):
    path = os.path.join(scratch, "index.tsv")
    docs = spark.createDataFrame([("1", '{"u":"./a"}'), ("2", '{"u":null}')], "doc_id string, document string")
    for _ in range(2):
        SS.index_documents(docs, "clicks", lambda: FakeIndex(path))
    by_id = {}
    for line in open(path, encoding="utf-8"):
        _, doc_id, body = line.rstrip("\n").split("\t")
        by_id[doc_id] = body
    assert by_id == {"1": '{"u":"./a"}', "2": '{"u":null}'}


def test_buffered_delivery_groups_and_retries():
    sent, failures = [], [1]

    def send(rows):
        if failures:
            failures.pop()
            raise IOError("transient")
        sent.append(list(rows))

    buf = SS.BufferedDelivery(send, threshold=10)
    for i in range(25):
        buf.add(i)
    buf.flush()
    assert [len(g) for g in sent] == [10, 10, 5]
    assert [x for g in sent for x in g] == list(range(25))


def test_compacted_topic_view(spark):
    current = spark.createDataFrame([("A", 3, 2)], "country string, pv bigint, uv bigint")
    before = spark.createDataFrame([("A",), ("B",)], "country string")
    records = ST.upsert_records(current, "country", ["pv", "uv"], before)
    got = {r["key"]: r["value"] for r in records.collect()}
    assert got == {"A": '{"pv":3,"uv":2}', "B": None}
    log = records.withColumn("offset", F.monotonically_increasing_id())
    view = ST.compacted_view(log, "pv BIGINT, uv BIGINT").collect()
    assert [(r["key"], r["pv"], r["uv"]) for r in view] == [("A", 3, 2)]
