"""Order reports: paid and unpaid orders per product and creation day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timekeys import compact_day, is_blank

# Day key of orders whose creation time has no usable date part.
UNKNOWN_DAY = "0000"


def creation_day(create_time: Column) -> Column:
    """``yyyyMMdd`` from ``yyyy-MM-dd HH:mm:ss`` text, or '0000' when blank or without time."""
    return F.coalesce(compact_day(create_time), F.lit(UNKNOWN_DAY))


def is_paid(pay_time: Column) -> Column:
    return ~is_blank(pay_time)


def conversion_counts(orders: DataFrame, commodity: str = "commodity_id") -> DataFrame:
    """Paid and unpaid order counts per (day, commodity); orders without a product are left out."""
    staged = orders.where(F.col(commodity).isNotNull()).select(
        creation_day(F.col("create_time")).alias("day"), F.col(commodity).alias("commodity_id"),
        is_paid(F.col("pay_time")).alias("_paid"))
    return staged.groupBy("day", "commodity_id").agg(
        F.count_if(F.col("_paid")).alias("paid"), F.count_if(~F.col("_paid")).alias("unpaid"))
