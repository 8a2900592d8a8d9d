"""Per-batch state and output tables on shared storage.

``BatchTable`` stores each micro-batch's rows in its own ``batch_id=N``
partition (dynamic partition overwrite), so writing a batch again replaces it.
Reading "before batch N" gives exactly the state the batch saw the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self, before: int | None = None) -> DataFrame | None:
        if not self.exists():
            return None
        df = self.spark.read.parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df


def copy_topic(spark: SparkSession, landing_folder: str, schema: str, output: str, checkpoint: str,
               dedupe_within: str | None = None, max_files_per_trigger: int | None = None):
    """Copy a landing topic to a Parquet table; a restart never reads a file twice.

    File positions live in the checkpoint, so a restarted copy resumes after
    the last committed batch, and the file sink's metadata log keeps readers
    from seeing partial batches.  Landing copies of a record (same partition
    and offset) are collapsed by readers with ``sources.topics.landing_records``,
    which is exact and needs no state; ``dedupe_within`` drops them in the
    stream instead, but also drops records older than that watermark.
    Runs until the available files are consumed.
    """
    from ..sources.topics import stream_landing
    source = stream_landing(spark, landing_folder, schema, max_files_per_trigger, dedupe_within)
    return (source.select("kafka_partition", "kafka_offset", "kafka_ts",
                          F.col("value").cast("string").alias("value"))
            .writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
