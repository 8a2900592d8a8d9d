"""Failed-login alerts on a stream, equal to the batch job.

Per micro-batch:

* each row's watermark is the largest earlier time (earlier batches' maximum,
  then a running maximum inside the batch) less the delay; rows behind it go
  to the late side table;
* on-time rows wait in a reorder buffer until the watermark passes them; no
  later on-time row can then sort before them, so released rows are final;
* released rows are appended, in (ts_ms, seq) order, after each user's last
  two released rows, and adjacent failure triples ending in a released row are
  emitted.

State (buffer, per-user tail, clock) is stored as one version per batch, so
replaying a batch recomputes it from the previous version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import keyed_scan, prefix_max

LOGIN_SCHEMA = "seq BIGINT, user_id STRING, ip_address STRING, event_type STRING, ts_ms BIGINT"
ROW_COLUMNS = ["seq", "user_id", "ip_address", "event_type", "ts_ms"]


class LoginAlertStreamJob:
    def __init__(self, spark: SparkSession, root: str, delay_ms: int = 3000, within_ms: int = 10000,
                 failure: str = "fail"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_ms = delay_ms
        self.within_ms = within_ms
        self.failure = failure

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/v={int(batch_id)}"

    def _read(self, name: str, batch_id: int | None, schema: str = LOGIN_SCHEMA) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name, batch_id))

    def _clock(self, before: int):
        try:
            clock = self.spark.read.schema("max_ts BIGINT, batch_id BIGINT").parquet(f"{self.root}/clock")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None, None
        clock = clock.where(F.col("batch_id") < before)
        row = clock.agg(F.max("batch_id").alias("b"), F.max("max_ts").alias("m")).first()
        return row["b"], row["m"]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_version, prev_max = self._clock(batch_id)
        rows = batch.select(*ROW_COLUMNS)
        seen = prefix_max(rows, "seq", F.col("ts_ms"), "_seen")
        if prev_max is not None:
            seen = seen.withColumn("_seen", F.greatest(F.col("_seen"), F.lit(prev_max)))
        tagged = seen.withColumn("watermark_ms", F.col("_seen") - F.lit(self.delay_ms)).drop("_seen")
        is_late = F.coalesce(F.col("ts_ms") < F.col("watermark_ms"), F.lit(False))
        tagged = tagged.persist()
        tagged.where(is_late).write.mode("overwrite").parquet(self._path("late", batch_id))
        on_time = tagged.where(~is_late).select(*ROW_COLUMNS)

        batch_max = rows.agg(F.max("ts_ms")).first()[0]
        new_max = max(x for x in (prev_max, batch_max) if x is not None) if (prev_max or batch_max) else None
        self._emit(self._read("buffer", prev_version).unionByName(on_time), prev_version, batch_id,
                   None if new_max is None else new_max - self.delay_ms)
        (self.spark.createDataFrame([(int(batch_id), new_max)], "batch_id bigint, max_ts bigint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.root}/clock"))
        tagged.unpersist()

    def _emit(self, pending: DataFrame, prev_version, batch_id: int, release_upto: int | None) -> None:
        pending = pending.persist()
        if release_upto is None:
            release, keep = pending, pending.limit(0)
        else:
            release = pending.where(F.col("ts_ms") <= release_upto)
            keep = pending.where(F.col("ts_ms") > release_upto)
        keep.write.mode("overwrite").parquet(self._path("buffer", batch_id))
        tail = self._read("tail", prev_version).withColumn("_new", F.lit(False))
        chain = tail.unionByName(release.withColumn("_new", F.lit(True)))
        chain = chain.withColumn("_hit", F.col("event_type") == self.failure)
        scanned = keyed_scan(chain, ["user_id"], ["ts_ms", "seq"], F.lit(0).cast("bigint"),
                             prev_cols=["seq", "ts_ms", "_hit"], k_prev=2)
        p1, p2 = F.try_element_at(F.col("_prev"), F.lit(-1)), F.try_element_at(F.col("_prev"), F.lit(-2))
        cond = (F.col("_new") & (F.size("_prev") == 2) & F.col("_hit") & p1["_hit"] & p2["_hit"]
                & ((F.col("ts_ms") - p2["ts_ms"]) < self.within_ms))
        (scanned.where(cond).select("user_id", p2["seq"].alias("first_seq"), p2["ts_ms"].alias("first_ms"),
                                    p1["ts_ms"].alias("second_ms"), F.col("ts_ms").alias("third_ms"))
         .write.mode("overwrite").parquet(self._path("alerts", batch_id)))
        last_two = Window.partitionBy("user_id").orderBy(F.desc("ts_ms"), F.desc("seq"))
        (chain.withColumn("_r", F.row_number().over(last_two)).where(F.col("_r") <= 2).select(*ROW_COLUMNS)
         .write.mode("overwrite").parquet(self._path("tail", batch_id)))
        pending.unpersist()

    def flush(self, batch_id: int) -> None:
        """End of input: release every buffered row as batch ``batch_id``."""
        prev_version, prev_max = self._clock(batch_id)
        self._emit(self._read("buffer", prev_version), prev_version, batch_id, None)
        (self.spark.createDataFrame([(int(batch_id), prev_max)], "batch_id bigint, max_ts bigint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.root}/clock"))

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts").drop("v")

    def late_rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/late").drop("v")

    def start(self, landing_folder: str, checkpoint: str, available_now: bool = False,
              max_files_per_trigger: int | None = None):
        reader = self.spark.readStream.schema(LOGIN_SCHEMA).option("pathGlobFilter", "*.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(landing_folder).writeStream.option("checkpointLocation", checkpoint) \
            .foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
        return writer.start()
