"""Relational sinks: per-batch appends and keyed upserts through a staging table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Insert rows in parallel, one connection per task (at-least-once on retries)."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def stream_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                  properties: dict[str, str] | None = None):
    """Append each micro-batch; a batch replayed after a failure may be inserted again."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _id: append_rows(batch, url, table, properties)).start())


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The last row per key by ``order``; replays of the same input give the same rows."""
    w = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def merge_statement(target: str, staging: str, key: str, columns: Sequence[str]) -> str:
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c != key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_rows(spark: SparkSession, df: DataFrame, url: str, target: str, staging: str, key: str,
                properties: dict[str, str] | None = None) -> None:
    """Write rows to ``staging`` in parallel, then run one database-side MERGE by key.

    Rows must already be unique per key (see ``latest_per_key``), which makes
    the upsert idempotent: re-running it leaves the target unchanged.
    """
    props = dict(properties or {})
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, df.columns))
        stmt.close()
    finally:
        conn.close()
