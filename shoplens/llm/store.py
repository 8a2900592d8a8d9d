"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    and Spark knows the real size of the table when it plans a join.
    """
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
