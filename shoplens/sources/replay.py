"""Replay stored tables through a stream job, to backfill it or to compare it with a batch job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TIME = "2200-01-01 00:00:00"


def heartbeat(table: DataFrame, **times: str) -> DataFrame:
    """One row of the table's schema that holds nothing but the given columns.

    Jobs ignore it except for the time, so it moves the watermark of a source that has
    no more data and lets waiting results out.
    """
    return table.sparkSession.range(1).select(*[
        (F.lit(times[f.name]) if f.name in times else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])


def replay(tables: dict[str, DataFrame], order: str, run: Callable[[], None], batches: int, closing: dict[str, str]) -> None:
    """Append the tables to their landing folders slice by slice and call ``run`` after each.

    ``tables`` maps folders to tables.  All are cut at the same values of ``order``, an
    SQL expression, at quantiles of the first one.  Since each ``run`` starts the job
    anew, every slice also is a restart from the checkpoint.  At the end a heartbeat with
    the columns ``closing`` lets out what still waits.
    """
    first = next(iter(tables.values())).select(F.expr(order).cast("double").alias("at"))
    cuts = first.approxQuantile("at", [i / batches for i in range(1, batches)], 0.01)
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        for folder, table in tables.items():
            at = F.expr(order).cast("double")
            inside = (F.lit(True) if low is None else at > low) & (F.lit(True) if high is None else at <= high)
            table.where(inside).write.mode("append").parquet(folder)
        run()
    for folder, table in tables.items():
        heartbeat(table, **closing).write.mode("append").parquet(folder)
    run()
