"""Change-topic stream into keyed replicas, replay-safe and order-independent.

Each batch's set cells and delete markers are stored under its batch id; a
replica is their fold.  Because only log positions decide, repeated lines,
replayed batches and changes arriving out of order give the same replica.
``compact`` folds stored batches into a snapshot that keeps the delete markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc as C
from ..sources.topics import stream_landing
from .state import BatchTable

LANDING_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, msg_key STRING, value STRING"


class ReplicaStreamJob:
    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = spark
        root = output_root.rstrip("/")
        self.root = root
        self.cells = BatchTable(spark, f"{root}/cells")
        self.deletes = BatchTable(spark, f"{root}/deletes")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes, bad = C.decode_change_lines(batch)
        changes = changes.persist()
        cells, deletes = C.replica_cells(changes)
        self.quarantine.write(bad, batch_id)
        self.cells.write(cells, batch_id)
        self.deletes.write(deletes, batch_id)
        changes.unpersist()

    def _stored(self):
        cells = self.cells.read()
        deletes = self.deletes.read()
        if cells is None:
            raise FileNotFoundError(f"no changes under {self.root}")
        if deletes is None:
            deletes = self.spark.createDataFrame([], "table_name string, row_key string, pos struct<file_no:bigint,offset:bigint>")
        return cells.drop("batch_id"), deletes.drop("batch_id")

    def replicas(self) -> DataFrame:
        return C.fold_replica(*self._stored())

    def write_replicas(self, path: str) -> None:
        """One replica table per source table (a ``table_name=`` folder each)."""
        self.replicas().write.mode("overwrite").partitionBy("table_name").parquet(path)

    def compact(self, path: str) -> tuple[DataFrame, DataFrame]:
        """Write the compacted cells and delete markers to ``path`` and return them."""
        cells, deletes = C.compact_replica(*self._stored())
        cells.write.mode("overwrite").parquet(f"{path}/cells")
        deletes.write.mode("overwrite").parquet(f"{path}/deletes")
        return self.spark.read.parquet(f"{path}/cells"), self.spark.read.parquet(f"{path}/deletes")

    def start(self, landing_folder: str, checkpoint: str, available_now: bool = False,
              trigger_seconds: int | None = 5, max_files_per_trigger: int | None = None):
        source = stream_landing(self.spark, landing_folder, LANDING_SCHEMA, max_files_per_trigger,
                                dedupe_within=None)
        writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{trigger_seconds} seconds")
        return writer.start()


def replica_rows_equal(a: DataFrame, b: DataFrame) -> bool:
    key = ["table_name", "row_key"]
    ja = a.select(*key, F.to_json("columns").alias("c"))
    jb = b.select(*key, F.to_json("columns").alias("c"))
    return ja.join(jb, key + ["c"], "full_outer").where(F.col("c").isNull()).count() == 0 and \
        ja.count() == jb.count() == ja.join(jb, key + ["c"]).count()
