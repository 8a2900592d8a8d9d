"""Delivery in groups: whole groups, failed runs, repeated attempts, and every click once."""

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from shoplens.session import work_path
from shoplens.sinks.groups import GroupWriter, deliver_groups, read_groups


def folder(spark):
    return work_path(spark, "groups-test", unique=True)


def test_rows_arrive_once_in_full_groups(spark):
    path = folder(spark)
    rows = spark.range(0, 95, 1, 3).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("id"), F.lit("é").alias("text"))
    deliver_groups(rows.limit(0), path)
    assert read_groups(spark, path, "id BIGINT, text STRING").isEmpty()
    deliver_groups(rows, path)
    groups = read_groups(spark, path, "id BIGINT, text STRING").collect()
    for task in {g["task"] for g in groups}:
        own = sorted((g for g in groups if g["task"] == task), key=lambda g: g["group_no"])
        assert [g["group_no"] for g in own] == list(range(len(own)))
        assert all(len(g["rows"]) == 10 for g in own[:-1]) and 1 <= len(own[-1]["rows"]) <= 10
    found = [(r["id"], r["text"]) for g in groups for r in g["rows"]]
    assert sorted(found, key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_a_failed_run_delivers_nothing_and_can_be_repeated(spark):
    path = folder(spark)
    deliver_groups(spark.range(5), path)
    broken = spark.range(0, 60, 1, 3).select(F.when(F.col("id") == 59, F.raise_error(F.lit("made up for the test")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        deliver_groups(broken, path)
    assert sum(len(g["rows"]) for g in read_groups(spark, path, "id BIGINT").collect()) == 5
    deliver_groups(spark.range(5, 60), path)
    assert sorted(r["id"] for g in read_groups(spark, path, "id BIGINT").collect() for r in g["rows"]) == list(range(60))


def test_a_lost_attempt_is_not_read(spark):
    """The first attempt dies with five rows in its buffer; the second one delivers them all."""
    path = folder(spark)
    writer = GroupWriter(path, 10)
    batches = [pa.record_batch({"id": list(range(i, i + 15))}) for i in (0, 15)]

    def lost():
        yield batches[0]
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        writer.write(lost())
    # A torn file, as a killed executor leaves it, made up for the test.
    store, root = fs.FileSystem.from_uri(path)
    with store.open_output_stream(f"{root}/groups/{writer.run}-0-torn.parquet") as out:
        out.write(b"PAR1")
    writer.commit([writer.write(iter(batches)), None])
    groups = sorted(read_groups(spark, path, "id BIGINT").collect(), key=lambda g: g["group_no"])
    assert [[r["id"] for r in g["rows"]] for g in groups] == [list(range(i, i + 10)) for i in (0, 10, 20)]
