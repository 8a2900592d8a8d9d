"""Visitor flags: first visit ever and first visit in the hour, day and month.

Flags are site-wide (keyed by user only).  A visit is first in a period when no
earlier visit of the user, in (event_time, kafka_partition, kafka_offset)
order, falls in the same UTC period.

Plan: one partial aggregation per (user, hour) keeps the earliest visit of
each hour; windows over that small table (at most one row per user and hour)
decide the day, month and first-ever flags; one join on (user, hour) brings
the flags back (a broadcast when adaptive execution measures the table as
small, else a sort-merge join whose partitioning later steps reuse).  No
window runs over raw visits, so a very active user is spread over as many
tasks as it has active hours.  Both branches read the visits; jobs that run
many reports decode once into a visits table and read that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timekeys import GRAINS, period_key

FLAG_COLUMNS = ["is_new", "first_in_hour", "first_in_day", "first_in_month"]


def visitor_flags(visits: DataFrame, user: str = "user_id", time: str = "event_time",
                  tiebreak: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Add ``is_new``, ``first_in_hour/day/month``, ``first_visit`` and ``last_visit``.

    Also keeps ``_hour``: the output is partitioned by (user, ``_hour``), so a
    later de-duplication on (user, ``_hour``, position) needs no shuffle.
    Rows without a user are not flagged.
    """
    order_key = F.struct(F.col(time).alias("t"), *[F.col(c).alias(c) for c in tiebreak])
    staged = visits.withColumn("_hour", F.date_trunc("hour", F.col(time))).withColumn("_k", order_key)
    hours = staged.groupBy(user, "_hour").agg(
        F.min("_k").alias("_hk"), F.min(time).alias("_hmin"), F.max(time).alias("_hmax"))
    by_user = Window.partitionBy(user)
    by_day = Window.partitionBy(user, F.date_trunc("day", F.col("_hour")))
    by_month = Window.partitionBy(user, F.date_trunc("month", F.col("_hour")))
    hours = hours.select(
        F.col(user).alias("_fu"), F.col("_hour").alias("_fh"), "_hk",
        (F.col("_hk") == F.min("_hk").over(by_day)).alias("_day_first"),
        (F.col("_hk") == F.min("_hk").over(by_month)).alias("_month_first"),
        (F.col("_hk") == F.min("_hk").over(by_user)).alias("_user_first"),
        F.min("_hmin").over(by_user).alias("first_visit"),
        F.max("_hmax").over(by_user).alias("last_visit"))
    hours = hours.withColumnRenamed("_fu", user).withColumnRenamed("_fh", "_hour")
    joined = staged.join(hours, [user, "_hour"], "inner")
    first_hour = F.col("_k") == F.col("_hk")
    return (joined
            .withColumn("first_in_hour", first_hour)
            .withColumn("first_in_day", first_hour & F.col("_day_first"))
            .withColumn("first_in_month", first_hour & F.col("_month_first"))
            .withColumn("is_new", first_hour & F.col("_user_first"))
            .drop("_k", "_hk", "_day_first", "_month_first", "_user_first"))


def expand_grains(flagged: DataFrame, time: str = "event_time") -> DataFrame:
    """Three rows per visit: grain hour, day and month with its period key and first flag."""
    grains = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key(F.col(time), g).alias("period"),
                 F.col(f"first_in_{g}").alias("is_first"))
        for g in GRAINS])
    return flagged.select("*", F.inline(grains))


def period_keys(visits: DataFrame, time: str = "event_time") -> DataFrame:
    """Add ``hour_key``, ``day_key`` and ``month_key`` of ``time`` (UTC)."""
    return visits.select("*", *[period_key(F.col(time), g).alias(f"{g}_key") for g in GRAINS])
