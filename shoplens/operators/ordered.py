"""Ordered scans that stay parallel when one key holds a large share of rows.

Running counts, running sums, previous rows and first values per key are
usually written as a window partitioned by the key.  That puts every row of a
hot key (a crawler user, a very common word) into one task.  ``keyed_scan``
instead cuts each key's ordered rows into buckets of an order column that is
monotone in the ordering (a time or sequence range), scans each
``(key, bucket)`` partition on its own, and stitches buckets together with a
small per-bucket summary: prior counts and sums, and the last few rows of the
preceding buckets.  The summary has one row per non-empty ``(key, bucket)``.

``prefix_max`` does the same for an order over the whole table (arrival
order), where a plain window would have no partition at all: per-bucket maxima
form a table whose size is bounded by the bucket count, so it can be
broadcast back safely.

Buckets are cut at quantiles of the order column, so they hold near equal shares
of the table even if a few values lie far off, and a busy key spreads over many
of them. Only rows with one and the same order value can't be separated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 1 << 22
PREFIX_TARGET_ROWS = 1 << 18  # a bucket of the whole table is sorted in one task


KNOWN_BOUNDS = 1000
_known: dict[tuple, list[int]] = {}


def bucket_bounds(df: DataFrame, order_col: str, target_rows: int = DEFAULT_TARGET_ROWS) -> list[int]:
    """Values that cut ``order_col`` into buckets of near equal row counts.

    There are at least as many buckets as the cluster runs tasks at once, and
    enough for about ``target_rows`` rows each. The number of bounds is a power of
    two less one; bounds repeat where one value fills several buckets.

    The bounds of a table are found once and remembered. If it changes meanwhile,
    its buckets are less even, but results stay the same.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    key = (df.select(order_col).semanticHash(), order_col, target_rows, tasks)
    if key not in _known:
        while len(_known) >= KNOWN_BOUNDS:
            _known.pop(next(iter(_known)))
        _known[key] = _found_bounds(df, order_col, target_rows, tasks)
    return _known[key]


def _found_bounds(df: DataFrame, order_col: str, target_rows: int, tasks: int) -> list[int]:
    buckets = 1 << max(1, math.ceil(math.log2(max(tasks, df.count() / target_rows))))
    shares = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(order_col, shares, 1 / (4 * buckets))
    return [math.ceil(v) for v in found] or [0]


def bucket_of(order_col: str, bounds: Sequence[int]) -> Column:
    """Number of ``bounds`` at or below the value, by binary search; rows without a value come first."""
    steps, step = [], (len(bounds) + 1) // 2
    while step:
        steps.append(step)
        step //= 2
    # One text literal: a plan with a literal for each bound takes long to analyse.
    limits = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, by: at + F.when(F.col(order_col) >= F.element_at(limits, at + by), by).otherwise(0)).cast("bigint")


def auto_bucket(df: DataFrame, order_col: str, width: int | None = None,
                target_rows: int = DEFAULT_TARGET_ROWS, source: DataFrame | None = None) -> Column:
    """Bucket column for ``order_col``: a fixed ``width``, or cut at quantiles of the data.

    ``source`` is a cheaper frame with the same ``order_col`` values (usually
    the scanned table) to find the quantiles in, so a derived ``df`` is not
    computed twice.
    """
    if width:
        return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    return bucket_of(order_col, bucket_bounds(source if source is not None else df, order_col, target_rows))


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               *, prev_cols: Sequence[str] = (), k_prev: int = 0,
               sums: Sequence[str] = (), firsts: Sequence[str] = ()) -> DataFrame:
    """Per-key running scan in ``order``.

    Adds:
      ``_n``            running row count per key, this row included;
      ``_sum_<c>``      running sum of each column in ``sums``, this row included;
      ``_prev``         array of up to ``k_prev`` previous rows (oldest first) as
                        structs of ``prev_cols``;
      ``_first``        struct of ``firsts`` taken from the key's first row.

    ``bucket`` must never decrease along ``order`` within a key.
    """
    keys, order = list(keys), list(order)
    b = "_bkt"
    # Keys as plain columns (text plus a null flag): partitioning, summary and
    # join all use them with ordinary equality, so the join reuses the window's
    # partitioning and only the small summary is shuffled; null keys still match.
    key_cols = []
    base = df
    for i, k in enumerate(keys):
        base = (base.withColumn(f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
                .withColumn(f"_kn{i}", F.col(k).isNull()))
        key_cols += [f"_kv{i}", f"_kn{i}"]
    base = base.withColumn(b, bucket)
    keys = key_cols
    part = [*keys, b]
    w_in = Window.partitionBy(*part).orderBy(*order)
    w_run = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = base.withColumn("_rn", F.row_number().over(w_in))
    for c in sums:
        scanned = scanned.withColumn(f"_rs_{c}", F.sum(c).over(w_run))
    order_struct = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    if k_prev:
        rec = F.struct(*[F.col(c).alias(c) for c in prev_cols])
        lags = [F.lag(rec, i).over(w_in) for i in range(k_prev, 0, -1)]
        scanned = scanned.withColumn("_lag", F.filter(F.array(*lags), lambda x: x.isNotNull()))
        if k_prev > 1:
            scanned = scanned.withColumn("_cnt_in", F.count(F.lit(1)).over(Window.partitionBy(*part)))

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    aggs += [F.sum(c).alias(f"_bs_{c}") for c in sums]
    if firsts:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in firsts]), order_struct)
                    .alias("_bfirst"))
    tail_rec = F.struct(order_struct.alias("o"),
                        F.struct(*[F.col(c).alias(c) for c in prev_cols]).alias("r"))
    if k_prev > 1:
        # The last k rows of a bucket need the in-bucket ranking, so this summary
        # is taken from the scanned rows.
        aggs.append(F.sort_array(F.collect_list(
            F.when(F.col("_rn") > F.col("_cnt_in") - F.lit(k_prev), tail_rec)))
            .alias("_btail"))
        summary = scanned.groupBy(*part).agg(*aggs)
    else:
        # Counts, sums, first and last rows aggregate partially, so the summary
        # comes straight from the input: only partial aggregates are shuffled,
        # not the rows a second time.
        if k_prev:
            aggs.append(F.array(F.max_by(tail_rec, order_struct)).alias("_btail"))
        summary = base.groupBy(*part).agg(*aggs)

    w_b = Window.partitionBy(*keys).orderBy(b)
    w_prior = w_b.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prior_n", F.coalesce(F.sum("_cnt").over(w_prior), F.lit(0)))
    for c in sums:
        summary = summary.withColumn(f"_prior_{c}", F.sum(f"_bs_{c}").over(w_prior))
    if firsts:
        summary = summary.withColumn(
            "_first", F.first("_bfirst", ignorenulls=True).over(
                w_b.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    if k_prev:
        carried = F.flatten(F.collect_list("_btail").over(w_b.rowsBetween(-k_prev, -1)))
        summary = summary.withColumn(
            "_carry", _last_n(F.transform(carried, lambda t: t["r"]), k_prev))
    keep = [*part, "_prior_n"] + [f"_prior_{c}" for c in sums]
    keep += ["_first"] if firsts else []
    keep += ["_carry"] if k_prev else []
    out = scanned.join(summary.select(*keep), on=part, how="inner")
    out = out.withColumn("_n", F.col("_prior_n") + F.col("_rn"))
    for c in sums:
        out = out.withColumn(f"_sum_{c}", F.coalesce(F.col(f"_prior_{c}"), F.lit(0)) + F.col(f"_rs_{c}"))
    if k_prev:
        empty = F.filter(F.col("_lag"), lambda x: F.lit(False))
        out = out.withColumn("_prev", _last_n(
            F.concat(F.coalesce(F.col("_carry"), empty), F.col("_lag")), k_prev))
    drop = [*key_cols, "_prior_n", "_rn", b] + [f"_prior_{c}" for c in sums]
    drop += [f"_rs_{c}" for c in sums]
    drop += ["_lag", "_carry"] if k_prev else []
    drop += ["_cnt_in"] if k_prev > 1 else []
    return out.drop(*drop)


def prefix_max(df: DataFrame, order_col: str, value: Column, out_col: str, *,
               inclusive: bool = False, width: int | None = None,
               target_rows: int = PREFIX_TARGET_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value`` over all rows before this one in
    ``order_col`` order (this row too when ``inclusive``); null when there are none.

    ``value`` may be any orderable column, structs included.
    """
    b = "_pbkt"
    base = df.withColumn(b, auto_bucket(df, order_col, width, target_rows, source)).withColumn("_pval", value)
    per_bucket = base.groupBy(b).agg(F.max("_pval").alias("_bmax"))
    prior = per_bucket.select(
        F.col(b).alias("_pb"),
        F.max("_bmax").over(Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior"))
    end = Window.currentRow if inclusive else -1
    inner = F.max("_pval").over(
        Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end))
    scanned = base.withColumn("_inner", inner)
    out = scanned.join(F.broadcast(prior), scanned[b] == prior["_pb"], "left")
    return (out.withColumn(out_col, F.greatest(F.col("_inner"), F.col("_prior")))
            .drop(b, "_pb", "_pval", "_inner", "_prior"))
