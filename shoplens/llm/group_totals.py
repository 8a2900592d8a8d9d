"""Sums over groups, added to each of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 1000


def with_group_total(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with the same ``key``; null keys form one group.

    Keys with a thousandth of all rows or more number COMMON at most, so their sums are
    broadcast. Only rows of rarer keys are shuffled. ``rows`` is read three times.
    """
    totals = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_rows"))
    least = (rows.count() + COMMON - 1) // COMMON
    common, rare = (totals.filter(c).select("_key", "_total") for c in (F.col("_rows") >= least, F.col("_rows") < least))
    same = lambda side: F.col(key).eqNullSafe(side["_key"])
    marked = rows.join(F.broadcast(common.withColumn("_common", F.lit(True))), F.col(key).eqNullSafe(F.col("_key")), "left")
    shown = [*(F.col(f"`{c}`") for c in rows.columns if c != name), F.col("_total").alias(name)]
    others = marked.filter("_common is null").drop("_key", "_total", "_common")
    return marked.filter("_common").select(*shown).unionByName(others.join(rare, same(rare)).select(*shown))
