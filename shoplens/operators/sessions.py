"""Click sessions per user, and the orders created in each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import auto_bucket, keyed_scan

GAP_MS = 3_600_000


def click_sessions(clicks: DataFrame, gap_ms: int = GAP_MS, bucket_width: int | None = None) -> DataFrame:
    """One row per session: user_name, start_ms, end_ms, clicks, entry_url and exit_url.

    A click at least ``gap_ms`` after the user's previous one starts a new session.
    Both scans split busy users by time, so a user who never pauses is spread
    over several tasks too.
    """
    bucket = auto_bucket(clicks, "ts_ms", bucket_width)
    order = ["ts_ms", "seq"]
    scanned = keyed_scan(clicks, ["user_name"], order, bucket, prev_cols=["ts_ms"], k_prev=1)
    before = F.try_element_at(F.col("_prev"), F.lit(1))["ts_ms"]
    starts = scanned.withColumn("_starts", F.when(F.col("ts_ms") - before < gap_ms, 0).otherwise(1)).drop("_n", "_prev")
    numbered = keyed_scan(starts, ["user_name"], order, bucket, sums=["_starts"])
    place = F.struct("ts_ms", "seq")
    return numbered.groupBy("user_name", "_sum__starts").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("clicks"),
        F.min_by("url", place).alias("entry_url"), F.max_by("url", place).alias("exit_url")).drop("_sum__starts")


def with_orders(sessions: DataFrame, created: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Add the number of distinct orders created from a session's start until ``gap_ms`` after its last click.

    Both sides meet on user and time slot, so a busy user's orders spread over their slots.
    """
    slots = F.sequence(F.floor(F.col("start_ms") / gap_ms), F.floor((F.col("end_ms") + gap_ms - 1) / gap_ms))
    slotted = sessions.select("user_name", "start_ms", "end_ms", F.explode(slots).alias("slot"))
    orders = created.select(F.col("user_id").alias("user_name"), "order_id", "ts_ms", F.floor(F.col("ts_ms") / gap_ms).alias("slot"))
    inside = slotted.join(orders, ["user_name", "slot"]).where(F.col("ts_ms").between(F.col("start_ms"), F.col("end_ms") + gap_ms - 1))
    counts = inside.select("user_name", "start_ms", "order_id").distinct().groupBy("user_name", "start_ms").agg(F.count("order_id").alias("orders"))
    return sessions.join(counts, ["user_name", "start_ms"], "left").select(
        "user_name", F.timestamp_millis("start_ms").alias("session_start"), F.timestamp_millis("end_ms").alias("session_end"),
        "clicks", "entry_url", "exit_url", F.coalesce("orders", F.lit(0)).alias("orders"))
