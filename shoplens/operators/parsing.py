"""Parsing delimited click and login lines into typed rows, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_click_lines(lines: DataFrame, value: str = "value", sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """``(clicks, quarantine)`` from lines 'user_name, url, ts_ms'.

    Each line is split on ``sep`` and the pieces are trimmed of spaces; a line
    parses when it has exactly three pieces and the third is digits.  Other
    lines keep their text and a reason.
    """
    parts = F.transform(F.split(F.col(value), sep, -1), lambda p: F.trim(p))
    staged = lines.withColumn("_p", parts)
    reason = (F.when(F.col(value).isNull(), F.lit("null line"))
              .when(F.size("_p") != 3, F.lit("expected three fields"))
              .when(~F.get("_p", 2).rlike("^[0-9]+$"), F.lit("time is not digits"))
              .when(F.get("_p", 2).try_cast("bigint").isNull(), F.lit("time is out of range")))
    staged = staged.withColumn("reason", reason)
    ok = staged.where(F.col("reason").isNull()).select(
        F.get("_p", 0).alias("user_name"), F.get("_p", 1).alias("url"),
        F.get("_p", 2).try_cast("bigint").alias("ts_ms"))
    bad = staged.where(F.col("reason").isNotNull()).select(value, "reason")
    return ok, bad
