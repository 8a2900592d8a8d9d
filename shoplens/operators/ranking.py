"""Top-k rankings, overall and per window.

``row_number() <= k`` per window plans as a ``WindowGroupLimit`` before the
shuffle-side sort finishes, so only k rows per window survive each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_by_count(counts: DataFrame, key: str, count_col: str, n: int = 2) -> DataFrame:
    """The ``n`` keys with the largest counts, ties by key ascending, numbered from 1."""
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(key)))
                      .alias("row_num"), key, count_col)


def top_per_group(df: DataFrame, group: list[str], order: list, n: int, out: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def top_values_per_window(counts: DataFrame, window_col: str, value_col: str, n: int = 2) -> DataFrame:
    """The ``n`` largest values per window with ranks 1..n; equal values take separate ranks."""
    ranked = top_per_group(counts, [window_col], [F.desc(value_col)], n)
    return ranked.select(window_col, "rank", F.col(value_col).alias("value"))


def full_top_n(counts: DataFrame, window_cols: list[str], item: str, count_col: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per window by count (ties by item ascending), listing nothing
    for windows with fewer than ``n`` distinct items.

    A window has ``n`` items exactly when its ranking reaches rank ``n``, so the
    check runs on the at most ``n`` surviving rows per window.
    """
    ranked = top_per_group(counts, window_cols, [F.desc(count_col), F.asc(item)], n)
    deepest = F.max("rank").over(Window.partitionBy(*window_cols))
    return ranked.withColumn("_deepest", deepest).where(F.col("_deepest") >= n).drop("_deepest")
