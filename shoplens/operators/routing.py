"""Projection, filtering, fan-out and routing of click rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_user(clicks: DataFrame, user: str) -> DataFrame:
    """Rows of one user, renamed to (seq, name, page); the equality is exact."""
    return clicks.where(F.col("user_name") == F.lit(user)).select(
        "seq", F.col("user_name").alias("name"), F.col("url").alias("page"))


def emit_by_user(clicks: DataFrame, once_user: str, twice_user: str) -> DataFrame:
    """One row for ``once_user``, two (copy 1 and 2) for ``twice_user``, none for others."""
    copies = (F.when(F.col("user_name") == F.lit(once_user), F.lit(1))
              .when(F.col("user_name") == F.lit(twice_user), F.lit(2)).otherwise(F.lit(0)))
    return (clicks.select("seq", "user_name", copies.alias("_copies"))
            .where(F.col("_copies") > 0)
            .select("seq", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"),
                    "user_name"))


def branch_of(user: Column, first_user: str, second_user: str) -> Column:
    """'first' or 'second' for the two named users (first match wins), else 'main'."""
    return (F.when(user == F.lit(first_user), F.lit("first"))
            .when(user == F.lit(second_user), F.lit("second")).otherwise(F.lit("main")))


def split_by_user(clicks: DataFrame, first_user: str, second_user: str) -> DataFrame:
    return clicks.select("seq", "user_name", "url", "ts_ms",
                         branch_of(F.col("user_name"), first_user, second_user).alias("branch"))


def assign_shards(clicks: DataFrame, key_col: str = "ts_ms", order_col: str = "seq",
                  shards_by_key: int = 2, shards_in_rotation: int = 3) -> DataFrame:
    """Shard by key modulo and in rotation over arrival order.

    The rotation counts from the smallest ``order_col`` (a scalar subquery, so it
    stays inside the plan), matching a round-robin partitioner that starts at 0.
    """
    low = clicks.select(F.min(order_col)).scalar()
    return clicks.select(
        order_col,
        F.pmod(F.col(key_col), F.lit(shards_by_key)).cast("int").alias("key_shard"),
        F.pmod(F.col(order_col) - low, F.lit(shards_in_rotation)).cast("int").alias("round_robin_shard"))
