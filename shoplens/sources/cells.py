"""The wide-column order store, scanned as one cell per row.

A cell frame has ``(row_key, family, qualifier, value)`` string columns.
Typed rows are assembled by column *name* with one conditional aggregation
per row key, so a missing cell gives null instead of shifting the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order columns: stored qualifier, typed column name, type.
ORDER_COLUMNS = [
    ("orderId", "order_id", "int"),
    ("userId", "user_id", "int"),
    ("merchantId", "merchant_id", "int"),
    ("commodityId", "commodity_id", "int"),
    ("activityNum", "activity_num", "int"),
    ("payMethod", "pay_method", "int"),
    ("orderAmount", "order_amount", "double"),
    ("payAmount", "pay_amount", "double"),
    ("benefitAmount", "benefit_amount", "double"),
    ("voucherAmount", "voucher_amount", "double"),
    ("createTime", "create_time", "string"),
    ("payTime", "pay_time", "string"),
]


# A cast alone would also accept forms such as 12d.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def assemble_rows(cells: DataFrame, family: str = "info", columns=ORDER_COLUMNS) -> DataFrame:
    """One typed row per row key having at least one cell of ``family``.

    Numbers are the trimmed text read as a number (null when it is not one);
    text columns are kept exactly.  Only ``family`` is read, so the scan
    prunes the other families' cells before the shuffle.
    """
    info = cells.where(F.col("family") == family)
    aggs = []
    for qualifier, name, kind in columns:
        raw = F.max(F.when(F.col("qualifier") == qualifier, F.col("value")))
        if kind == "string":
            aggs.append(raw.alias(name))
        else:
            text = F.trim(raw)
            aggs.append(F.when(text.rlike(NUMBER), text.try_cast(kind)).alias(name))
    return info.groupBy("row_key").agg(*aggs)


def cell_text(col, kind: str):
    """Text form of a typed value: integers as digits, doubles in round-trip form."""
    return F.col(col).cast("string")


def to_cells(rows: DataFrame, family: str = "info", columns=ORDER_COLUMNS) -> DataFrame:
    """Typed rows back to cells: one per non-null column, qualifier the stored name."""
    cells = F.array(*[
        F.struct(F.lit(qualifier).alias("qualifier"), cell_text(name, kind).alias("value"))
        for qualifier, name, kind in columns])
    return (rows.select("row_key", F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))
