"""Relational tables read in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                lower: int | None = None, upper: int | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``.

    Bounds only shape the ranges (rows outside them land in the first or last
    range), so every row is read exactly once whatever the bounds.  When they
    are not given they are read from the table first with one small query.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                                  properties=props).first())
        lower = int(bounds["LO"] if "LO" in bounds.asDict() else bounds["lo"] or 0)
        upper = int(bounds["HI"] if "HI" in bounds.asDict() else bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=partitions, properties=props)
