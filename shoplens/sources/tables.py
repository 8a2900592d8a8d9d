"""Landing tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table; Catalyst pushes filters and column pruning into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy parsing.

    A file with one row group is read by one task; when an input has fewer
    partitions than the cluster has cores, a round-robin repartition lets the
    parsing run in parallel.  Large inputs already have many partitions and are
    left as they are, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
