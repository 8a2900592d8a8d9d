"""Replay-safe counter merge: per-batch deltas stored by batch id, folded into totals.

Each flush's deltas are appended with their batch id.  Totals are the sum over
*distinct* batch ids, so a batch delivered again after a restart replaces
itself instead of counting twice; a missing total counts as 0.  A compaction
folds the deltas up to a batch into a snapshot to keep reads short.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CounterStore:
    """Counter deltas under ``root`` as a Parquet table with a ``batch_id`` column."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/snapshot"

    def write(self, deltas: DataFrame, batch_id=None) -> None:
        """Append one or many batches; ``batch_id`` tags them all, otherwise the
        frame must already have a ``batch_id`` column."""
        if batch_id is not None:
            deltas = deltas.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (deltas.select("batch_id", *self.keys, *self.measures)
         .withColumn("_written", F.current_timestamp())
         .write.mode("append").parquet(self.deltas_path))

    def _read(self, path: str) -> DataFrame | None:
        """The table at ``path``, or None if nothing was written there yet."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _distinct_batches(self, deltas: DataFrame) -> DataFrame:
        """One delta per (batch, key): the latest write of a replayed batch wins."""
        latest = F.max_by(F.struct(*self.measures), F.col("_written"))
        return (deltas.groupBy("batch_id", *self.keys).agg(latest.alias("_m"))
                .select("batch_id", *self.keys, "_m.*"))

    def _open_parts(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Deltas of batches that no snapshot holds, and the snapshot."""
        deltas, snapshot = self._read(self.deltas_path), self._read(self.snapshot_path)
        if deltas is not None:
            deltas = self._distinct_batches(deltas)
            if snapshot is not None:
                folded = snapshot.where("folded_batch is not null").select(F.col("folded_batch").alias("batch_id"))
                deltas = deltas.join(folded, "batch_id", "left_anti")
        return deltas, snapshot

    def _sum(self, deltas: DataFrame | None, snapshot: DataFrame | None) -> DataFrame:
        parts = [deltas, snapshot if snapshot is None else snapshot.where("folded_batch is null")]
        rows = [part.select(*self.keys, *self.measures) for part in parts if part is not None]
        merged = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
        return merged.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])

    def totals(self) -> DataFrame:
        deltas, snapshot = self._open_parts()
        if deltas is None and snapshot is None:
            raise FileNotFoundError(f"no counters under {self.root}")
        return self._sum(deltas, snapshot)

    def compact(self, upto_batch: int) -> None:
        """Fold all batches up to ``upto_batch`` into a new snapshot.

        The snapshot names the batches it holds, in rows without keys, so a batch
        that arrives for the first time after the compaction still counts.
        """
        deltas, snapshot = self._open_parts()
        if deltas is None:
            return
        deltas = deltas.where(F.col("batch_id") <= upto_batch)
        folded = deltas.select(F.col("batch_id").alias("folded_batch")).distinct()
        if snapshot is not None:
            folded = folded.union(snapshot.where("folded_batch is not null").select("folded_batch"))
        totals = self._sum(deltas, snapshot).withColumn("folded_batch", F.lit(None).cast("bigint"))
        rows = totals.unionByName(folded, allowMissingColumns=True)
        tmp = f"{self.root}/snapshot-{upto_batch}-{uuid.uuid4().hex}"
        rows.write.parquet(tmp)
        self.spark.read.parquet(tmp).write.mode("overwrite").parquet(self.snapshot_path)
