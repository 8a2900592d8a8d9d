"""Rows streamed into hourly partitions, which readers of the catalog see once they are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.files import hour_start, mark_committed, register_partitions
from .state import BatchTable


class HourlyPartitionJob:
    """Writes rows with ``create_ms``, ``dt`` and ``hr`` below ``root`` and registers complete hours in ``table``.

    An hour is complete once a row was created at least ``commit_delay_ms`` after its
    start.  It then gets a marker file.  Each batch has its own folder in every hour, so
    a batch that runs again replaces its rows, and rows that come after the commit join
    the hour with their batch.  What is registered follows from the log of folders, so a
    catalog that has lost the table gets it back with the next batch.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, columns: str, commit_delay_ms: int = 3600000):
        self.spark, self.root, self.table, self.commit_delay_ms = spark, root.rstrip("/"), table, commit_delay_ms
        self.columns = columns
        self.names = [c.split()[0] for c in columns.split(", ")]
        self.log = BatchTable(spark, f"{self.root}-log")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, dt STRING, hr STRING, batch STRING) "
                  f"USING parquet PARTITIONED BY (dt, hr, batch) LOCATION '{self.root}'")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()
        (rows.select(*self.names, "dt", "hr", F.lit(str(batch_id)).alias("batch")).hint("rebalance", "dt", "hr").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "hr", "batch").parquet(self.root))
        self.log.write(rows.groupBy("dt", "hr").agg(F.max("create_ms").alias("latest_ms")), batch_id)
        rows.unpersist()
        self.commit()

    def commit(self) -> None:
        """Mark and register all folders of complete hours that are not registered yet."""
        folders = self.log.read()
        latest = folders.agg(F.max("latest_ms")).first()[0]
        due = folders.where(hour_start("dt", "hr") + self.commit_delay_ms <= F.lit(latest)).select("dt", "hr", F.col("batch_id").cast("string").alias("batch"))
        known = self.spark.sql(f"SHOW PARTITIONS {self.table}")
        new = due.join(known, F.format_string("dt=%s/hr=%s/batch=%s", "dt", "hr", "batch") == known["partition"], "left_anti")
        new = [r.asDict() for r in new.collect()]  # one row per hour and batch
        mark_committed(self.spark, sorted({f"{self.root}/dt={p['dt']}/hr={p['hr']}" for p in new}))
        register_partitions(self.spark, self.table, new)

    def start(self, folder: str, checkpoint: str, available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
        reader = self.spark.readStream.schema(f"{self.columns}, create_ms BIGINT, dt STRING, hr STRING").option("pathGlobFilter", "*.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(folder).writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
