"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned with Lloyd's rounds in integers, so every run gives the same
ones. The parts of all vectors live in partitions by (position, entry, salt). Each
round, the owner of an entry updates it from the members it holds. A member then
looks for its nearest entry again, and only members whose entry changes move to
another partition; the others stay where they are. The salt spreads a popular
entry over several owners, whose sums are added up. Members are kept on the
executors' disks; those lost with an executor are computed again.

Components count as floor(x * SCALE). Left out are vectors that are null or empty,
hold a null or non-finite component or one of LIMIT or more in size (distances would
not fit 64 bits), or differ in length from the first vector. Repeated rows count
each time. Without any vector there are no codebooks and no codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 4096
LIMIT = 32768
BLOCK_ROWS = 1 << 14

Key = tuple[int, int, int]  # position, entry, salt
Block = tuple[Key, np.ndarray]


@dataclass(frozen=True)
class Codebooks:
    entries: np.ndarray  # by position, entry and component

    @property
    def length(self) -> int:
        """Components of a vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def nearest(self, position: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each member and its squared distance; ties go to the lower entry."""
        members = members.astype(np.int64)
        best, distance = np.zeros(len(members), np.int64), np.full(len(members), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries[position]):
            away = members - entry
            away = np.einsum("ij,ij->i", away, away)
            closer = away < distance
            best[closer], distance[closer] = i, away[closer]
        return best, distance

    def updated(self, totals: np.ndarray) -> Codebooks:
        """Each entry moved to the floor of its members' mean; ``totals`` holds sums and, last, counts."""
        sums, counts = totals[..., :-1], totals[..., -1:]
        return Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), self.entries))


def usable(vector: Column) -> Column:
    """Whether all components are there and small enough; NaN compares as larger than any number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False))) & (F.size(vector) > 0), F.lit(False))


def components(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of integers."""
    return np.floor(column.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int32).reshape(-1, length)


def owner(key: Key) -> int:
    position, entry, salt = key
    return (salt * 31 + entry) * 8 + position


def in_blocks(members: Iterator[tuple[bool, Key, np.ndarray]]) -> Iterator[tuple[bool, Block]]:
    """Join small arrays that share flag and key to blocks of about BLOCK_ROWS members."""
    waiting: dict[tuple[bool, Key], list[np.ndarray]] = {}
    for moves, key, part in members:
        parts = waiting.setdefault((moves, key), [])
        parts.append(part)
        if sum(map(len, parts)) >= BLOCK_ROWS:
            yield moves, (key, np.concatenate(waiting.pop((moves, key))))
    for (moves, key), parts in waiting.items():
        yield moves, (key, np.concatenate(parts))


def reassigned(blocks: Iterator[Block], codebooks: Codebooks) -> Iterator[tuple[bool, Block]]:
    """Every member under its nearest entry, and whether it has to move there."""
    def members() -> Iterator[tuple[bool, Key, np.ndarray]]:
        for (position, entry, salt), held in blocks:
            nearest, _ = codebooks.nearest(position, held)
            for new in np.unique(nearest).tolist():
                yield new != entry, (position, new, salt), held[nearest == new]

    return in_blocks(members())


def add_members(totals: np.ndarray, block: Block) -> np.ndarray:
    (position, entry, _), held = block
    totals[position, entry, :-1] += held.sum(0, dtype=np.int64)
    totals[position, entry, -1] += len(held)
    return totals


def first_blocks(vectors: DataFrame, codebooks: Codebooks, salts: int) -> RDD:
    """Blocks of parts that have no entry yet, in the input's partitions."""
    positions, _, width = codebooks.entries.shape

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            rows = components(batch.column(0), codebooks.length)
            for start in range(0, len(rows), BLOCK_ROWS):
                salt += 1
                parts = [rows[start:start + BLOCK_ROWS, i * width:(i + 1) * width].tobytes() for i in range(positions)]
                yield pa.RecordBatch.from_pydict({"position": pa.array(range(positions), pa.int32()), "salt": pa.array([salt % salts] * positions, pa.int32()), "members": pa.array(parts, pa.binary())})

    blocks = vectors.mapInArrow(cut, "position int, salt int, members binary")
    return blocks.rdd.map(lambda b: ((b["position"], -1, b["salt"]), np.frombuffer(b["members"], np.int32).reshape(-1, width)))


def learn_codebooks(vectors: DataFrame, vector: str, order: str, positions: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks | None:
    """Learn the codebooks of column ``vector``; they start from the first ``entries`` vectors by ``order``.

    Vectors are cut into ``positions`` equal parts, so their length must be a multiple of it.
    """
    kept = vectors.filter(usable(F.col(vector))).select(F.col(vector).alias("vector"), F.col(order).alias("order"))
    first = kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(1).select(F.size("vector")).first()
    if first is None:
        return None
    if first[0] % positions:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {positions} equal parts")
    kept = kept.filter(F.size("vector") == first[0])
    start = [row["vector"] for row in kept.orderBy(F.col("order").asc_nulls_last(), "vector").limit(entries).collect()]
    start = np.floor(np.array(start, np.float64) * SCALE).astype(np.int64)
    codebooks = Codebooks(start.reshape(len(start), positions, -1).swapaxes(0, 1))

    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One entry holds all parts of its position at most.
    members, before = first_blocks(kept.select("vector"), codebooks, -(-partitions // positions)), None
    for _ in range(rounds):
        placed = members.mapPartitions(lambda blocks, now=codebooks: reassigned(blocks, now), preservesPartitioning=True).persist(StorageLevel.DISK_ONLY)
        moving = placed.filter(lambda b: b[0]).values().partitionBy(partitions, owner)
        # Both sides are partitioned alike, so the union leaves the residents in place.
        members = moving if before is None else placed.mapPartitions(lambda blocks: (block for moves, block in blocks if not moves), preservesPartitioning=True).union(moving)
        totals = members.treeAggregate(np.zeros((*codebooks.entries.shape[:2], codebooks.entries.shape[2] + 1), np.int64), add_members, np.add)
        codebooks = codebooks.updated(totals)
        if before is not None:
            before.unpersist()
        before = placed
    if before is not None:
        before.unpersist()
    return codebooks


def with_codes(vectors: DataFrame, vector: str, codebooks: Codebooks | None) -> DataFrame:
    """The vectors that have a code, with ``code`` (two hex digits for each part) and ``error``, the squared distance to it.

    Existing columns of these names are replaced.
    """
    others = vectors.drop("code", "error")
    schema = T.StructType(others.schema.fields).add("code", "string").add("error", "long")
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], schema)
    at, (positions, _, width) = others.columns.index(vector), codebooks.entries.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = components(batch.column(at), codebooks.length)
            found = [codebooks.nearest(i, rows[:, i * width:(i + 1) * width]) for i in range(positions)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(away for _, away in found), pa.int64())], names=schema.names)

    return others.filter(usable(F.col(vector)) & (F.size(vector) == codebooks.length)).mapInArrow(encode, schema)
