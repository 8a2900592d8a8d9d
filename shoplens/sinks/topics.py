"""Topic sinks: plain and keyed records, rotation over partitions, and compacted
upsert topics where a null value deletes a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(records: DataFrame, servers: str, topic: str, key: str | None = None,
            value: str = "value", partition: str | None = None) -> None:
    """Publish rows to a topic (at-least-once); key and partition are optional columns."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    if partition:
        cols.append(F.col(partition).cast("int").alias("partition"))
    (records.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def stream_publish(records: DataFrame, servers: str, topic: str, checkpoint: str,
                   key: str | None = None, value: str = "value"):
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    return (records.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def upsert_records(current: DataFrame, key: str, value_cols: Sequence[str],
                   previous_keys: DataFrame | None = None) -> DataFrame:
    """Keyed records for a compacted topic: one JSON value per current key and a null
    value (a delete) for every previously published key that is gone."""
    updates = current.select(F.col(key).alias("key"),
                             F.to_json(F.struct(*[F.col(c) for c in value_cols])).alias("value"))
    if previous_keys is None:
        return updates
    gone = previous_keys.select(F.col(key).alias("key")).join(updates.select("key"), "key", "left_anti")
    return updates.unionByName(gone.withColumn("value", F.lit(None).cast("string")))


def compacted_view(records: DataFrame, schema: str, key: str = "key", value: str = "value",
                   order: str = "offset") -> DataFrame:
    """Read a keyed topic as a table: the latest value per key, deleted keys dropped."""
    latest = records.groupBy(key).agg(F.max_by(F.col(value), F.col(order)).alias("_v"))
    return (latest.where(F.col("_v").isNotNull())
            .select(F.col(key), F.from_json("_v", schema).alias("_r")).select(key, "_r.*"))
