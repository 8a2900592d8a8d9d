"""Put documents into shards of near equal size, linked documents together.

Balanced label propagation: every document starts in a random shard. Each round,
linked documents ask to move to the shard that holds most of their link's bytes,
and as many go as the shards' capacities allow. At the end, small lots of
documents even out the shards, unlinked ones first.

What reaches the caller is bounded by the number of shards and lots, not by the
documents. A link that holds more than a shard's share of all bytes is spread
over several shards. Documents with a null link have no neighbours. Repeated
rows land in one lot. An empty table gives an empty result. Columns named shard
or slot are replaced, all others stay.
"""

from __future__ import annotations

import bisect

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

LOTS = 4096  # per shard, for evening out and for numbering
UNIT = 1 << 30


def chance(*columns: Column) -> Column:
    """A number below UNIT, the same in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(UNIT))


def accepted_shares(demand: np.ndarray, loads: np.ndarray, capacity: float) -> np.ndarray:
    """Share of each requested flow (from, to) that keeps every shard within its capacity."""
    shares = np.ones_like(demand)
    for _ in range(50):
        flow = demand * shares
        room = np.maximum(capacity - loads + flow.sum(1), 0)
        arriving = flow.sum(0)
        shares *= np.where(arriving > room, room / np.maximum(arriving, 1), 1)
    return shares


def evening_moves(lots: list[tuple[int, bool, int, int]], n_shards: int) -> list[tuple[int, bool, int, int]]:
    """Lots (shard, linked, lot, bytes) to move, as (shard, linked, lot, new shard).

    The fullest shard gives the emptiest one the lot closest to half their
    difference, until no lot brings them closer. Linked lots go only while the
    difference exceeds a hundredth of a shard.
    """
    loads = [0] * n_shards
    held: list[tuple[list, list]] = [([], []) for _ in range(n_shards)]  # unlinked, linked
    for i, (shard, linked, _, size) in enumerate(lots):
        loads[shard] += size
        bisect.insort(held[shard][linked], (size, i))
    place = [lot[0] for lot in lots]
    for _ in range(8 * len(lots)):
        full, bare = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[bare]
        movable = 2 if gap > 0.01 * sum(loads) / n_shards else 1
        for own, other in zip(held[full][:movable], held[bare][:movable], strict=True):
            at = bisect.bisect(own, (gap / 2,))
            near = [k for k in (at - 1, at) if 0 <= k < len(own) and 0 < own[k][0] < gap]
            if near:
                size, i = own.pop(min(near, key=lambda k: abs(own[k][0] - gap / 2)))
                bisect.insort(other, (size, i))
                loads[full] -= size
                loads[bare] += size
                place[i] = bare
                break
        else:
            break
        if gap <= 1e-6 * sum(loads):
            break
    return [(*lot[:3], shard) for lot, shard in zip(lots, place, strict=True) if lot[0] != shard]


def propagated(items: DataFrame, n_shards: int, rounds: int, slack: float) -> DataFrame:
    """Linked documents of ``items`` (doc_id, size, link, shard) with their shard after all rounds."""
    total = items.agg(F.sum("size")).first()[0] or 0
    shared = items.filter("link is not null").groupBy("link").agg(F.count("*").alias("n")).filter("n > 1").select("link")
    members = stored(items.join(shared, "link"), "linked")
    # Unlinked documents make way later, so linked ones may fill a shard almost alone.
    loads = np.zeros(n_shards)
    for row in members.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        loads[row["shard"]] = row["size"]
    capacity = total / n_shards * (1 - slack)
    for number in range(rounds):
        weights = members.groupBy("link", "shard").agg(F.sum("size").alias("weight"))
        best = weights.groupBy("link").agg(F.max(F.struct("weight", (-F.col("shard")).alias("low"))).alias("best"))
        wanted = members.join(best, "link").withColumn("wish", -F.col("best.low"))
        demand = np.zeros((n_shards, n_shards))
        for row in wanted.filter("wish <> shard").groupBy("shard", "wish").agg(F.sum("size").alias("size")).collect():
            demand[row["shard"], row["wish"]] = row["size"]
        shares = accepted_shares(demand, loads, capacity)
        flow = demand * shares
        if flow.sum() <= 1e-4 * total / n_shards:
            break
        # The documents of a link move together, unless the link is too large for that.
        large = F.col("best.weight") > capacity / 100
        draw = F.when(large, chance(F.col("doc_id"), F.lit(number))).otherwise(chance(F.col("link"), F.lit(number)))
        limits = F.array(*[F.array(*[F.lit(int(s * UNIT)) for s in row]) for row in shares])
        moves = draw < F.element_at(F.element_at(limits, F.col("shard") + 1), F.col("wish") + 1)
        members = stored(wanted.withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).select("link", "doc_id", "size", "shard"), "linked")
        loads = loads - flow.sum(1) + flow.sum(0)
    return members


def balanced_shards(docs: DataFrame, n_shards: int = 8, rounds: int = 6, slack: float = 0.05) -> DataFrame:
    """Add ``shard`` and ``slot``, its place in the shard from 0, to ``docs`` (doc_id, size, link and others)."""
    spark = docs.sparkSession
    # Other columns have neutral names meanwhile, so that they can't clash.
    others = {c: f"other_{i}" for i, c in enumerate(docs.drop("doc_id", "size", "link", "shard", "slot").columns)}
    docs = docs.select("doc_id", "size", "link", *(F.col(f"`{old}`").alias(new) for old, new in others.items()))
    items = stored(docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int")), "items")
    linked = propagated(items.select("doc_id", "size", "link", "shard"), n_shards, rounds, slack)
    moved = linked.select("doc_id", F.col("shard").alias("new_shard")).distinct()
    placed = (items.join(moved, "doc_id", "left").withColumn("linked", F.col("new_shard").isNotNull())
              .withColumn("shard", F.coalesce("new_shard", "shard")).withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(LOTS)).cast("int")))
    placed = stored(placed.drop("new_shard"), "placed")

    # At most 2 * LOTS * n_shards rows.
    lots = placed.groupBy("shard", "linked", "lot").agg(F.sum("size").alias("size")).orderBy("shard", "linked", "lot")
    moves = evening_moves([tuple(row) for row in lots.collect()], n_shards)
    table = spark.createDataFrame(moves, "shard int, linked boolean, lot int, new_shard int")
    even = placed.join(F.broadcast(table), ["shard", "linked", "lot"], "left").withColumn("shard", F.coalesce("new_shard", "shard"))
    even = stored(even.drop("new_shard", "linked"), "even")

    order = Window.partitionBy("shard").orderBy("lot")
    counts = even.groupBy("shard", "lot").agg(F.count("*").alias("n"))
    before = counts.select("shard", "lot", (F.sum("n").over(order) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "lot").orderBy("doc_id"))
    placed = even.withColumn("place", place).join(F.broadcast(before), ["shard", "lot"])
    return placed.select("doc_id", "size", "link", *(F.col(new).alias(old) for old, new in others.items()),
                         "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
