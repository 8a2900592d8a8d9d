"""Topic sources: Kafka when its connector is on the classpath, and the landing
copies of topics (Parquet folders with partition, offset and timestamp columns).

Landing is at-least-once, so a record may appear more than once with the same
(partition, offset); readers collapse those copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = ["kafka_partition", "kafka_offset"]


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               stream: bool = True, group_id: str | None = None) -> DataFrame:
    """Topic records as landing rows (kafka_partition, kafka_offset, kafka_ts, key, value).

    On a stream, positions come from the query checkpoint after a restart, so
    ``starting`` applies only to the first run.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def landing_records(landing: DataFrame) -> DataFrame:
    """One row per distinct topic position; the value as UTF-8 text (null stays null)."""
    return (landing.select(*POSITION, "kafka_ts", F.col("value").cast("string").alias("value"))
            .dropDuplicates(POSITION))


def stream_landing(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                   dedupe_within: str | None = None) -> DataFrame:
    """A landing folder as a stream of new files.

    File positions are kept in the query checkpoint, so a restarted query reads
    each file once.  With ``dedupe_within``, copies of a record are dropped
    within a watermark on the broker time (bounded state), at the price of
    dropping records that land later than that; by default copies are kept
    and collapsed downstream by position.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if dedupe_within:
        df = df.withWatermark("kafka_ts", dedupe_within).dropDuplicatesWithinWatermark(POSITION)
    return df


def json_records(records: DataFrame, schema: str, value: str = "value",
                 broker_ts: str = "timestamp") -> DataFrame:
    """Parse JSON topic values with a declared schema and expose the broker timestamp.

    A missing or null field reads as null.
    """
    parsed = records.select(F.from_json(F.col(value).cast("string"), schema).alias("_r"),
                            F.col(broker_ts).alias("broker_ts"))
    return parsed.select("_r.*", "broker_ts")
