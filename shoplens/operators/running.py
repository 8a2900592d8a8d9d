"""Keyed running state over ordered rows: counts, changelogs, leaders, previous
rows, moving and periodic aggregates.

All of these are per-key scans.  They go through ``ordered.keyed_scan`` so a
key holding a large share of the rows is split into order buckets instead of
landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import auto_bucket, keyed_scan, prefix_max


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "n",
                  bucket_width: int | None = None) -> DataFrame:
    """Per-key count of rows so far in ``order`` (this row included)."""
    bucket = auto_bucket(df, order[0], bucket_width)
    return keyed_scan(df, keys, order, bucket).withColumnRenamed("_n", out)


def count_changelog(clicks: DataFrame, key: str = "user_name", order: str = "seq",
                    bucket_width: int | None = None) -> DataFrame:
    """Changelog of a per-key count: '+I' for the first row, then '-U' (old) and '+U' (new)."""
    counted = running_count(clicks, [key], [order], "n", bucket_width)
    changes = F.when(F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("n").alias("clicks")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("n") - 1).alias("clicks")),
                           F.struct(F.lit("+U").alias("op"), F.col("n").alias("clicks"))))
    return counted.select(order, F.inline(changes), key).select(order, "op", key, "clicks")


def running_leader(clicks: DataFrame, key: str = "user_name", order: str = "seq",
                   bucket_width: int | None = None) -> DataFrame:
    """After each row, the key with the most rows so far; ties go to the newest row.

    A key's state after its latest row is (count, seq), so the leader is the
    row with the largest (count, seq, key) so far: a per-key running count
    followed by a global running maximum over arrival order.
    """
    counted = running_count(clicks, [key], [order], "n", bucket_width)
    best = F.struct(F.col("n").alias("n"), F.col(order).alias("s"), F.col(key).alias("k"))
    led = prefix_max(counted, order, best, "_best", inclusive=True, width=bucket_width,
                     source=clicks.select(order))
    return led.select(order, F.col("_best.k").alias("leader"),
                      F.col("_best.n").cast("bigint").alias("leader_clicks"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  k: int = 1, bucket_width: int | None = None, sums: Sequence[str] = (),
                  firsts: Sequence[str] = ()) -> DataFrame:
    """Add ``_prev`` (up to ``k`` previous rows per key, oldest first), ``_n`` and optional
    running sums and first values; see ``keyed_scan``."""
    bucket = auto_bucket(df, order[0], bucket_width)
    return keyed_scan(df, keys, order, bucket, prev_cols=cols, k_prev=k, sums=sums, firsts=firsts)


def running_profile(clicks: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Per user at each click: previous click, clicks so far and the first URL."""
    scanned = with_previous(clicks, ["user_name"], ["ts_ms", "seq"], ["seq", "url"], 1,
                            bucket_width, firsts=["url"])
    prev = F.try_element_at(F.col("_prev"), F.lit(-1))
    return scanned.select(
        "seq", "user_name", F.when(F.size("_prev") > 0, prev["seq"]).alias("prev_seq"),
        F.when(F.size("_prev") > 0, prev["url"]).alias("prev_url"),
        F.col("_n").cast("bigint").alias("clicks_so_far"), F.col("_first.url").alias("first_url"))


def expiring_previous(clicks: DataFrame, idle_ms: int = 3600000,
                      bucket_width: int | None = None) -> DataFrame:
    """The user's previous click, forgotten once ``idle_ms`` of event time has passed."""
    scanned = with_previous(clicks, ["user_name"], ["ts_ms", "seq"], ["seq", "ts_ms"], 1, bucket_width)
    prev = F.try_element_at(F.col("_prev"), F.lit(-1))
    alive = (F.size("_prev") > 0) & ((F.col("ts_ms") - prev["ts_ms"]) < F.lit(idle_ms))
    return scanned.select("seq", "user_name", F.when(alive, prev["seq"]).alias("prev_seq"),
                          F.when(alive, prev["ts_ms"]).alias("prev_ts_ms"))


def moving_average(clicks: DataFrame, preceding: int = 3, bucket_width: int | None = None) -> DataFrame:
    """Floor of the mean of ``ts_ms`` over the current and up to ``preceding`` earlier clicks."""
    scanned = with_previous(clicks, ["user_name"], ["ts_ms", "seq"], ["ts_ms"], preceding, bucket_width)
    total = F.aggregate(F.col("_prev"), F.col("ts_ms").cast("decimal(38,0)"),
                        lambda acc, r: acc + r["ts_ms"].cast("decimal(38,0)"))
    n = F.size("_prev") + 1
    return scanned.select("seq", "user_name", "ts_ms",
                          F.floor(total / n).cast("bigint").alias("avg_ts_ms"))


def floor_div(total: Column, n: Column) -> Column:
    """Exact floor of an integer quotient; plain decimal division rounds before the floor."""
    n = n.cast("decimal(38,0)")
    return F.call_function("div", total - F.pmod(total, n), n)


def every_nth_average(clicks: DataFrame, n: int = 5, bucket_width: int | None = None) -> DataFrame:
    """On every ``n``-th click of a user, the floor of the mean of all their click times so far.

    The running sum is kept as ``decimal(38,0)`` so millions of epoch
    milliseconds cannot overflow.
    """
    staged = clicks.withColumn("_ts_dec", F.col("ts_ms").cast("decimal(38,0)"))
    bucket = auto_bucket(staged, "ts_ms", bucket_width)
    scanned = keyed_scan(staged, ["user_name"], ["ts_ms", "seq"], bucket, sums=["_ts_dec"])
    return (scanned.where(F.pmod(F.col("_n"), F.lit(n)) == 0)
            .select("seq", "user_name",
                    floor_div(F.col("_sum__ts_dec"), F.col("_n")).alias("avg_ts_ms")))


def weighted_average(df: DataFrame, key: str, value: str, weight) -> DataFrame:
    """Floor of sum(value * weight) / sum(weight) per key; null when the weights sum to 0."""
    w = weight if not isinstance(weight, (int, float)) else F.lit(weight)
    total = F.sum(F.col(value).cast("decimal(38,0)") * w.cast("decimal(38,0)"))
    weights = F.sum(w.cast("decimal(38,0)"))
    return df.groupBy(key).agg(
        F.when(weights != 0, floor_div(total, F.nullif(weights, F.lit(0))))
        .alias("avg_ts_ms"))


# ---------------------------------------------------------------------------
# Periodic timers: a click starts a timer unless one is pending; the timer
# emits the key's count so far.

def _timer_fires(batches: Iterator[pd.DataFrame], interval_ms: int) -> Iterator[pd.DataFrame]:
    """Run the timer chain over rows sorted by (user, session, ts_ms, seq).

    Rows stream through in Arrow batches; only the pending timer of the
    current session is kept between rows.
    """
    cur_key = None
    fire = None
    last_n = None
    out_user, out_fire, out_pv = [], [], []

    def flush():
        if fire is not None:
            out_user.append(cur_key[0])
            out_fire.append(fire)
            out_pv.append(last_n)

    for pdf in batches:
        users = pdf["user_name"].tolist()
        sessions = pdf["_session"].tolist()
        times = pdf["ts_ms"].tolist()
        counts = pdf["_n"].tolist()
        for u, s, t, n in zip(users, sessions, times, counts):
            key = (u, s)
            if key != cur_key:
                flush()
                cur_key, fire, last_n = key, t + interval_ms, n
                continue
            if t > fire:
                flush()
                fire = t + interval_ms
            last_n = n
        if out_user:
            yield pd.DataFrame({"user_name": out_user, "fire_ms": out_fire, "pv": out_pv})
            out_user, out_fire, out_pv = [], [], []
    flush()
    if out_user:
        yield pd.DataFrame({"user_name": out_user, "fire_ms": out_fire, "pv": out_pv})


def periodic_counts(clicks: DataFrame, interval_ms: int = 10000,
                    bucket_width: int | None = None) -> DataFrame:
    """Per user, the first click starts a timer at ``t + interval_ms``; at each fire
    time emit the user's clicks with ``ts_ms <= fire``; the first later click
    starts the next timer.

    Clicks more than ``interval_ms`` apart can never share a timer, so the
    rows split into independent sessions (found with a bucketed previous-row
    scan).  Sessions are hash-partitioned, sorted, and streamed through a
    ``mapInPandas`` scan that holds one pending timer, never a whole group.
    The count at a fire is the running count of the last row at or before it.
    """
    scanned = with_previous(clicks, ["user_name"], ["ts_ms", "seq"], ["ts_ms"], 1, bucket_width)
    prev_ts = F.try_element_at(F.col("_prev"), F.lit(-1))["ts_ms"]
    starts = scanned.withColumn(
        "_starts", F.when((F.size("_prev") == 0) | (F.col("ts_ms") - prev_ts > interval_ms), 1).otherwise(0))
    # Session id: the running number of session starts, from a second bucketed scan.
    staged = starts.select("user_name", "ts_ms", "seq", "_n", "_starts")
    bucket = auto_bucket(staged, "ts_ms", bucket_width, source=clicks.select("ts_ms"))
    sess = keyed_scan(staged.withColumnRenamed("_n", "_count"), ["user_name"], ["ts_ms", "seq"],
                      bucket, sums=["_starts"])
    rows = sess.select("user_name", F.col("_sum__starts").alias("_session"), "ts_ms", "seq",
                       F.col("_count").alias("_n"))
    ordered = (rows.repartition("user_name", "_session")
               .sortWithinPartitions("user_name", "_session", "ts_ms", "seq"))
    return ordered.mapInPandas(lambda it: _timer_fires(it, interval_ms),
                               "user_name string, fire_ms bigint, pv bigint")
