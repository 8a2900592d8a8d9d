"""Connected components by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per id that occurs in ``links`` (a, b): id and ``component``, the smallest id reachable.

    Each round takes the smallest label among the neighbours and then the label of
    that label, so long chains shrink fast. Labels are stored between rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        nearest = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("nearest")))
        lower = labels.join(nearest, F.col("id") == F.col("at")).select("id", F.col("component").alias("old"), F.least("component", "nearest").alias("low"))
        jump = labels.select(F.col("id").alias("at"), F.col("component").alias("further"))
        labels = stored(lower.join(jump, F.col("low") == F.col("at")).select("id", F.least("low", "further").alias("component"), "old"), "components")
        if labels.filter("component <> old").isEmpty():
            return labels.select("id", "component")
