"""Event-time windows: tumbling, hopping (sliding) and cumulating counts.

Windows are half-open ``[start, end)`` and aligned to the epoch, as Spark's
``window`` is.  Short windows hold few rows of a key, so combining before the shuffle
saves next to nothing and keeps a group in memory for almost every row.  Per-key counts
of stored tables therefore shuffle first, into tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import millis_to_ts


ROWS_PER_TASK = 1 << 20


def _with_ts(df: DataFrame, ts_ms: str) -> DataFrame:
    return df.withColumn("_ts", millis_to_ts(ts_ms))


def window_counts(df: DataFrame, keys: Sequence[str], size: str, slide: str | None = None,
                  ts_ms: str = "ts_ms", out: str = "clicks", watermark: str | None = None) -> DataFrame:
    """Rows per key and window of ``size`` (sliding by ``slide`` when given).

    On a stream, ``watermark`` is the out-of-order delay: each window is
    released once in append mode when the watermark passes its end.
    """
    w = F.window("_ts", size, slide) if slide else F.window("_ts", size)
    timed = _with_ts(df, ts_ms)
    if watermark:
        timed = timed.withWatermark("_ts", watermark)
    placed = timed.select(*keys, "_ts") if df.isStreaming else timed.select(*keys, w.alias("w"))
    if not df.isStreaming:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
        placed, w = placed.repartition(tasks, *keys, "w"), F.col("w")
    return (placed.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias(out))
            .select(*keys, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), out))


def cumulate_counts(df: DataFrame, keys: Sequence[str], size_ms: int = 10000, step_ms: int = 5000,
                    ts_ms: str = "ts_ms", out: str = "clicks") -> DataFrame:
    """Counts in windows that share an aligned start and grow by ``step_ms`` up to ``size_ms``.

    A row at ``t`` in the aligned window starting at ``S`` belongs to every
    cumulative window ``[S, S + k * step)`` whose end is after ``t``.
    """
    start = F.floor(F.col(ts_ms) / size_ms) * size_ms
    first_end = start + (F.floor((F.col(ts_ms) - start) / step_ms) + 1) * step_ms
    ends = F.sequence(first_end.cast("bigint"), (start + size_ms).cast("bigint"), F.lit(step_ms).cast("bigint"))
    exploded = df.select(*keys, start.cast("bigint").alias("_s"), F.explode(ends).alias("_e"))
    return (exploded.groupBy(*keys, "_s", "_e").agg(F.count(F.lit(1)).alias(out))
            .select(*keys, millis_to_ts("_s").alias("window_start"),
                    millis_to_ts("_e").alias("window_end"), out))


def window_distinct(df: DataFrame, distinct_col: str, size: str, slide: str | None = None,
                    ts_ms: str = "ts_ms") -> DataFrame:
    """Rows and exact distinct ``distinct_col`` per window.

    Two aggregations (per window and value, then per window) so that the
    distinct values are never gathered in one place.
    """
    w = F.window("_ts", size, slide) if slide else F.window("_ts", size)
    per_value = (_with_ts(df, ts_ms).groupBy(w.alias("w"), F.col(distinct_col).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    return per_value.groupBy("w").agg(F.sum("_n").alias("pv"), F.count("_v").alias("uv")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv", "uv")
