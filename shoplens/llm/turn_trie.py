"""A prefix trie over conversations, for sharing the work on turns that many of them begin with.

A node stands for a sequence of first turns. Equal conversations count as one
with a weight. The others are suffixes in containers under trie heads: first all
under the root, then under each first turn. A container of more than
CONTAINER_TURNS turns bursts into one container for each next turn, until all are
small or hold a single conversation. Those left are sorted and swept into nodes:
a turn makes a new node where a suffix leaves the path of the one before it. So no
task sees more than a small container, however many conversations begin alike.
The number of bursts is the number of turns that so many conversations share.

Turns are equal if role and text are; null counts as empty. Rows without a conv_id
belong to no conversation. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.store import stored
from shoplens.operators.ordered import keyed_scan

CONTAINER_TURNS = 1 << 14
LISTED_IDS = 1 << 16
TURNS_APART = 1 << 16
NO_MEMBER = sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE_COLUMNS = [field.split()[0] for field in NODE.split(", ")]


def _bucket(column: str) -> Column:
    """Ranges of an order column, so that a very long conversation is spread over tasks."""
    return F.coalesce(F.floor(F.col(column) / TURNS_APART), F.lit(-(1 << 62))).cast("long")


def numbered_turns(rows: DataFrame) -> DataFrame:
    """conv_id, position (from 1), role and text, by turn (null first), then role and text; null role and text become empty."""
    filled = rows.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return keyed_scan(filled, ["conv_id"], ["turn", "role", "text"], _bucket("turn")).select("conv_id", F.col("_n").alias("position"), "role", "text")


def listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs of sorted (conv_id, member) rows to texts of at most LISTED_IDS ids."""
    for batch in batches:
        for start in range(0, len(batch), LISTED_IDS):
            part = batch.slice(start, LISTED_IDS).to_pydict()
            runs = [(conv, [member for _, member in run]) for conv, run in groupby(zip(part["conv_id"], part["member"], strict=True), lambda r: r[0])]
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv for conv, _ in runs], pa.int64()), "first": pa.array([ids[0] for _, ids in runs], pa.int64()),
                "ids": pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string())})


def digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conv_id's joined texts, which arrive in order."""
    now, digest = None, sha256()
    for batch in batches:
        found = []
        for conv, ids in zip(batch["conv_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if conv == now:
                digest.update(b",")
            else:
                found.append((now, digest.hexdigest()))
                now, digest = conv, sha256()
            digest.update(ids.encode())
        found = [f for f in found if f[0] is not None]
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in found], pa.int64()), "ends": pa.array([d for _, d in found], pa.string())})
    if now is not None:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "ends": pa.array([digest.hexdigest()], pa.string())})


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each sequence of turns: its smallest conv_id, n_turns, weight, and a digest of the conv_ids that have it."""
    # A set of (position, turn) pairs identifies a sequence, so its hash needs no order.
    convs = turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.bit_xor(F.xxhash64("position", "id")).alias("a"), F.bit_xor(F.xxhash64("id", "position", F.lit("b"))).alias("b"))
    if conversations is not None:
        every = conversations.select("conv_id").filter("conv_id is not null").distinct()
        convs = every.join(convs, "conv_id", "left").fillna(0, ["n_turns", "a", "b"])
    convs, same = stored(convs, "conversations"), ["n_turns", "a", "b"]
    groups = stored(convs.groupBy(*same).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("weight")), "sequences")
    single = groups.filter("weight = 1").withColumn("ends", F.sha2(F.col("first").cast("string"), 256))
    several = groups.filter("weight > 1")
    members = convs.join(several, same).select(F.col("first").alias("conv_id"), F.col("conv_id").alias("member"))
    lists = members.repartitionByRange("conv_id", "member").sortWithinPartitions("conv_id", "member").mapInArrow(listed_ids, "conv_id long, first long, ids string")
    digests = lists.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(digested_ids, "conv_id long, ends string")
    several = several.join(digests.withColumnRenamed("conv_id", "first"), "first")
    return single.unionByName(several).select(F.col("first").alias("conv_id"), "n_turns", "weight", "ends")


def swept(rows: pa.Table) -> pa.RecordBatch:
    """The nodes of whole containers, whose rows come by head, conv_id and position."""
    columns = {name: rows[name].to_numpy() for name in ("head_conv", "depth", "conv_id", "chars", "weight")}
    heads, ids = rows["head"].to_pylist(), b"".join(rows["id"].to_pylist())
    width = len(ids) // len(rows)
    starts = np.flatnonzero(np.diff(columns["conv_id"], prepend=columns["conv_id"][0] - 1))
    stops = np.append(starts[1:], len(rows))
    # Sort the suffixes of each head by their turns, and lay their rows out in that order.
    order = np.array(sorted(range(len(starts)), key=lambda s: (heads[starts[s]], ids[starts[s] * width:stops[s] * width])))
    lengths = (stops - starts)[order]
    begins = np.cumsum(lengths) - lengths
    suffix = np.repeat(np.arange(len(order)), lengths)
    step = np.arange(len(rows)) - begins[suffix]
    row = starts[order][suffix] + step
    codes = np.frombuffer(ids, f"V{width}")[row]
    head = np.unique(np.array([heads[s] for s in starts[order]], object), return_inverse=True)[1][suffix]
    # A row shares the node of the suffix before as long as all turns so far are equal.
    before = np.minimum(begins[suffix - 1] + step, len(rows) - 1)
    alike = (suffix > 0) & (step < lengths[suffix - 1]) & (head[before] == head)
    alike[alike] = codes[before[alike]] == codes[alike]
    shared = np.minimum.reduceat(np.where(alike, lengths[suffix], step), begins)
    new = step >= shared[suffix]
    # By step and suffix, the rows of one node follow each other.
    level = np.lexsort((suffix, step))
    first = np.flatnonzero(new[level])
    node = np.empty(len(rows), np.int64)
    node[level] = np.cumsum(new[level]) - 1
    own, passing = level[first], np.diff(first, append=len(rows))
    value = {name: column[row] for name, column in columns.items()}
    n_convs = np.add.reduceat(value["weight"][level], first)
    conv = np.minimum.reduceat(value["conv_id"][level], first)
    ended = np.maximum.reduceat(np.where(rows["ends"].is_valid().to_numpy()[row], row, -1)[level], first)
    top = step[own] == 0
    parent = np.where(top, -1, node[own - 1])
    n_children = np.bincount(parent[~top], minlength=len(own))
    # Rows that make nodes stand in depth-first order, so a subtree is one range of them.
    made = np.cumsum(new)
    begin, last = made[own] - 1, suffix[own] + passing - 1
    end = made[begins[last] + lengths[last] - 1]
    def below(values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(own) + 1, np.int64)
        total[begin + 1] = values
        total = np.cumsum(total)
        return total[end] - total[begin]

    taken = rows["ends"].combine_chunks().take(pa.array(ended, pa.int64(), mask=ended < 0))
    return pa.RecordBatch.from_pydict({
        "top": pa.array([heads[r] if t else None for r, t in zip(row[own], top, strict=True)], pa.binary()),
        "conv_id": conv, "depth": value["depth"][own] + step[own] + 1, "parent_conv_id": np.where(top, value["head_conv"][own], conv[parent]),
        "n_convs": n_convs, "n_children": n_children, "n_leaves": below((n_children == 0).astype(np.int64)),
        "saved_tokens": below((n_convs - 1) * value["chars"][own]), "ends_sha256": taken})


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep sorted containers as soon as they are complete."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        heads = waiting["head"].to_pylist()
        cut = next((i + 1 for i in range(len(heads) - 2, -1, -1) if heads[i] != heads[-1]), 0)
        if cut:
            yield swept(waiting.slice(0, cut))
            waiting = waiting.slice(cut)
    if waiting is not None and len(waiting):
        yield swept(waiting)


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie over numbered turns (see ``numbered_turns``).

    ``conversations`` may list further conv_ids, which have no turns and end at the root.
    A node is known by its depth and smallest conv_id. It has its parent's smallest
    conv_id, the conversations that begin with it, its children, the leaves of its
    subtree, the characters that need no second reading in its subtree, and a digest of
    the sorted conv_ids that end there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.filter("conv_id is not null").select(
        "conv_id", F.col("position").cast("long").alias("position"), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"), F.length(text).cast("long").alias("chars"))
    coded = stored(coded, "turns")
    distinct = stored(distinct_conversations(coded, conversations), "distinct")
    ends = F.when(F.col("position") == F.col("n_turns"), F.col("ends"))
    suffixes = stored(coded.join(distinct, "conv_id").withColumn("ends", ends), "suffixes")
    whole = distinct.agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max(F.when(F.col("n_turns") == 0, F.col("ends"))).alias("ends"))
    smallest = whole.first()["conv_id"]

    depth, levels, closed = 0, [], []
    inside = None  # conversations of containers that burst: conv_id, head, head_conv
    oversized = (F.col("suffixes") > 1) & (F.col("rest") > container_turns)
    while inside is None or not levels[-1].filter(oversized).isEmpty():
        depth += 1
        entering = suffixes.filter(F.col("position") == depth)
        entering = entering.withColumns({"above": F.lit(b""), "above_conv": F.lit(smallest).cast("long")}) if inside is None else entering.join(
            inside.select("conv_id", F.col("head").alias("above"), F.col("head_conv").alias("above_conv")), "conv_id")
        entered = stored(entering.withColumn("head", F.unhex(F.md5(F.concat("above", "id")))), "entered")
        levels.append(stored(entered.groupBy("head").agg(
            F.min("conv_id").alias("head_conv"), F.sum("weight").alias("n_convs"), F.max("ends").alias("ends"), F.count(F.lit(1)).alias("suffixes"),
            F.sum(F.col("n_turns") - depth).alias("rest"), F.first("chars").alias("chars"), F.first("above").alias("above"), F.first("above_conv").alias("above_conv")), "heads"))
        placed = entered.select("conv_id", "head").join(levels[-1].select("head", "head_conv", "suffixes", "rest"), "head")
        inside = placed.filter(oversized)
        closed.append(placed.filter(~oversized).select("conv_id", "head", "head_conv", (F.col("suffixes") == 1).alias("alone"), F.lit(depth).cast("long").alias("depth")))

    rest = suffixes.join(reduce(DataFrame.unionByName, closed), "conv_id").filter("position > depth")
    rest = stored(rest, "containers")
    crowded = rest.filter("not alone").select("head", "head_conv", "depth", "conv_id", "position", "id", "chars", "weight", "ends")
    nodes = crowded.repartition("head").sortWithinPartitions("head", "conv_id", "position").mapInArrow(sweep, "top binary, " + NODE)
    below = stored(nodes.unionByName(lone_suffixes(rest.filter("alone"))), "nodes")

    result = [below.select(*NODE_COLUMNS)]
    children = below.filter("top is not null").select("top", F.col("depth").alias("at"), "n_leaves", "saved_tokens")
    deeper = children.limit(0)
    for level in range(depth, 0, -1):
        own = children.filter(F.col("at") == level + 1).unionByName(deeper).groupBy("top").agg(
            F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        found = levels[level - 1].join(own, F.col("head") == F.col("top"), "left").select(
            F.col("above").alias("top"), F.col("head_conv").alias("conv_id"), F.lit(level).cast("long").alias("depth"), F.col("above_conv").alias("parent_conv_id"), "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars") + F.coalesce("saved", F.lit(0))).alias("saved_tokens"), F.col("ends").alias("ends_sha256"))
        found = stored(found, "level")
        result.append(found.select(*NODE_COLUMNS))
        deeper = found.select("top", F.col("depth").alias("at"), "n_leaves", "saved_tokens")
    under = deeper.agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    result.append(whole.filter("conv_id is not null").join(under, F.lit(True)).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.col("ends").alias("ends_sha256")))
    return reduce(DataFrame.unionByName, result).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBER)))


def lone_suffixes(rest: DataFrame) -> DataFrame:
    """Nodes of containers with a single suffix: a chain without branches."""
    summed = keyed_scan(rest.filter("weight > 1"), ["conv_id"], ["position"], _bucket("position"), sums=["chars"])
    whole = rest.filter("weight > 1").groupBy("conv_id").agg(F.sum("chars").alias("all_chars"))
    left = (F.col("weight") - 1) * (F.col("all_chars") - F.col("_sum_chars") + F.col("chars"))
    repeated = summed.join(whole, "conv_id").withColumn("saved_tokens", left)
    chains = rest.filter("weight = 1").withColumn("saved_tokens", F.lit(0).cast("long")).unionByName(repeated.select(*rest.columns, "saved_tokens"))
    return chains.select(
        F.when(F.col("position") == F.col("depth") + 1, F.col("head")).alias("top"), "conv_id", F.col("position").alias("depth"), F.col("conv_id").alias("parent_conv_id"),
        F.col("weight").alias("n_convs"), (F.col("position") < F.col("n_turns")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), "saved_tokens", F.col("ends").alias("ends_sha256"))
