"""Click timers and running means per user, as state of one stream job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .clicks import CLICK_SCHEMA
from .in_order import follow_in_order, stateful_session

OUTPUT_SCHEMA = "user_name STRING, kind STRING, clicks BIGINT, ms BIGINT"


def follow_clicks(memory: tuple | None, rows: list[tuple], until: int, interval_ms: int, every: int) -> tuple[tuple, list[tuple], int | None]:
    """Memory: clicks so far, the sum of their times and the pending timer.

    A click starts a timer of ``interval_ms`` if none is pending.  When it fires, the
    clicks so far are emitted.  Every ``every``-th click emits the mean time so far.
    """
    clicks, total, fires = memory or (0, 0, None)
    found = []
    for at, _ in rows:
        ms = at // 1000
        if fires is not None and ms > fires:
            found.append(("timer", clicks, fires))
            fires = None
        clicks, total = clicks + 1, total + ms
        if fires is None:
            fires = ms + interval_ms
        if clicks % every == 0:
            found.append(("average", clicks, total // clicks))
    if fires is not None and fires * 1000 <= until:
        found.append(("timer", clicks, fires))
        fires = None
    return (clicks, total, fires), found, None if fires is None else fires * 1000


class ClickStateJob:
    """Landing folder of clicks -> timer and mean rows.

    Clicks take effect by (ts_ms, seq), so they wait until none can come before them.
    ``delay`` therefore has to cover the latest clicks; the shop's come up to two hours late.
    """

    def __init__(self, spark: SparkSession, root: str, delay: str = "3 hours", interval_ms: int = 10000, every: int = 5):
        self.spark, self.root, self.delay = stateful_session(spark), root.rstrip("/"), delay
        self.follow = partial(follow_clicks, interval_ms=interval_ms, every=every)

    def start(self, folder: str, available_now: bool = False) -> StreamingQuery:
        clicks = self.spark.readStream.schema(CLICK_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(folder)
        timed = clicks.select("user_name", "seq", F.timestamp_millis("ts_ms").alias("ts"), (F.col("ts_ms") * 1000).alias("at"))
        rows = follow_in_order(timed.withWatermark("ts", self.delay), "user_name", "at BIGINT, seq BIGINT", 2, OUTPUT_SCHEMA, self.follow)
        writer = rows.writeStream.format("parquet").option("path", f"{self.root}/rows").option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")).start()

    def rows(self) -> DataFrame:
        return self.spark.read.schema(OUTPUT_SCHEMA).parquet(f"{self.root}/rows")
