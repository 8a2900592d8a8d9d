"""Click streams: running per-user counts, closed event-time windows, windowed
rankings, and word counts that carry across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timekeys import millis_to_ts
from ..operators import ranking as R
from ..operators import text as TX
from .state import BatchTable

CLICK_SCHEMA = "seq BIGINT, user_name STRING, url STRING, ts_ms BIGINT"


def read_clicks(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CLICK_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumn("ts", millis_to_ts("ts_ms"))


def user_counts(clicks: DataFrame) -> DataFrame:
    """Per-user click counts; on a stream, run in update mode."""
    return clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))


class LatestPerKey:
    """Sink for update-mode results: rows per batch, the latest batch per key wins."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.table = BatchTable(spark, path)
        self.key = key

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def read(self) -> DataFrame:
        rows = self.table.read()
        cols = [c for c in rows.columns if c not in (self.key, "batch_id")]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        return latest.select(self.key, "_r.*")


def closed_window_counts(clicks: DataFrame, delay: str = "1 second", size: str = "10 seconds") -> DataFrame:
    """Per-user window counts released once, in append mode, when the watermark passes the end."""
    return (clicks.withWatermark("ts", delay).groupBy(F.window("ts", size).alias("w"), "user_name")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("user_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks"))


def hop_url_counts(clicks: DataFrame, delay: str = "2 seconds") -> DataFrame:
    return (clicks.where(F.col("url").isNotNull()).withWatermark("ts", delay)
            .groupBy(F.window("ts", "10 seconds", "5 seconds").alias("w"), "url")
            .agg(F.count(F.lit(1)).alias("views"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "url", "views"))


class ClosedWindowRanking:
    """Ranks each window once, in the batch where append mode releases it."""

    def __init__(self, spark: SparkSession, path: str, n: int = 3):
        self.table = BatchTable(spark, path)
        self.n = n

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ranked = R.full_top_n(batch, ["window_start", "window_end"], "url", "views", self.n)
        self.table.write(ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views"),
                         batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class RunningWordCounts:
    """Running word counts whose totals carry across micro-batches.

    Each batch stores its per-word counts under its batch id; a batch numbers
    its occurrences after the totals of all earlier batches, so lines must
    arrive in line order across batches.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.totals = BatchTable(spark, f"{root}/word_totals")
        self.out = BatchTable(spark, f"{root}/running")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        occ = TX.words(lines)
        w = Window.partitionBy("word").orderBy("line_id", "position")
        numbered = occ.withColumn("_rn", F.row_number().over(w))
        prior = self.totals.read(before=batch_id)
        if prior is not None:
            before = prior.groupBy("word").agg(F.sum("n").alias("_prior"))
            numbered = numbered.join(before, "word", "left")
        else:
            numbered = numbered.withColumn("_prior", F.lit(0).cast("bigint"))
        running = numbered.select("line_id", F.col("position").cast("int"), "word",
                                  (F.coalesce("_prior", F.lit(0)) + F.col("_rn")).cast("bigint").alias("running"))
        self.out.write(running, batch_id)
        self.totals.write(occ.groupBy("word").agg(F.count(F.lit(1)).alias("n")), batch_id)

    def read(self) -> DataFrame:
        return self.out.read().drop("batch_id")


def sliding_unique_users(clicks: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                         delay: str = "2 seconds") -> DataFrame:
    """Exact distinct users per sliding window on a stream, in append mode.

    Two chained aggregations: per (window, user), then per window.  Each level
    keeps bounded state and releases a window once the watermark passes it, so
    no set of users is ever held in one place.
    """
    per_user = (clicks.withWatermark("ts", delay)
                .groupBy(F.window("ts", size, slide).alias("w"), "user_name").agg(F.count(F.lit(1)).alias("_n")))
    return (per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv"))


def cumulate_counts(clicks: DataFrame, size_ms: int = 10000, step_ms: int = 5000,
                    delay: str = "2 seconds") -> DataFrame:
    """Cumulating window counts on a stream, in append mode.

    A computed window end would carry no watermark, so state could never be
    freed.  Instead the stream groups by the full-size window with one
    conditional count per step and expands the steps after aggregation; each
    full window is released once, with all its cumulative steps.
    """
    steps = list(range(step_ms, size_ms + 1, step_ms))
    start_ms = F.unix_millis(F.col("w.start"))
    aligned = F.floor(F.col("ts_ms") / size_ms) * size_ms
    flagged = clicks.withWatermark("ts", delay).select(
        "ts", "user_name", *[(F.col("ts_ms") < aligned + s).alias(f"_in{s}") for s in steps])
    counted = (flagged.groupBy(F.window("ts", f"{size_ms} milliseconds").alias("w"), "user_name")
               .agg(*[F.count_if(f"_in{s}").alias(f"_c{s}") for s in steps]))
    expanded = counted.select("user_name", "w", F.inline(F.array(*[
        F.struct(F.lit(s).alias("_step"), F.col(f"_c{s}").alias("clicks")) for s in steps])))
    return expanded.where(F.col("clicks") > 0).select(
        "user_name", F.col("w.start").alias("window_start"),
        F.timestamp_millis(start_ms + F.col("_step")).alias("window_end"), "clicks")
