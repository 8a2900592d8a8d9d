"""Nearest neighbours by inner product, through learned partitions.

A bounded sample of the vectors gives a neighbour graph, which recursive
spectral bisection cuts into parts of equal size. A softmax classifier learns to
tell in which parts a vector's neighbours lie. It assigns every vector to a part
and routes each query to its most probable parts; how many is set so that sampled
queries find the wanted share of their neighbours. Within those parts, every
candidate is scored exactly in double precision.

The number of parts grows with the square root of the table, as far as the
sample can tell parts apart. A query goes on to its next probable parts until
they hold enough candidates, so it gets fewer than asked for only if the whole
table holds fewer.

Parts are dealt out in blocks, so neither a large part nor many queries for one
part meet in a task. Vectors that are null, zero, of another length than most,
or hold a null or non-finite component take no part, nor do rows without a
vec_id. Ties go to the smaller vec_id. Repeated rows of one vec_id count once.
A table of fewer than two vectors gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored

BLOCK = 8192


@dataclass(frozen=True)
class Router:
    weights: np.ndarray  # dimension + 1, parts
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Rows of the k nearest vectors of each query, without its own row."""
    out = []
    for i in range(0, len(queries), 1024):
        scores = queries[i:i + 1024] @ vectors.T
        scores[np.arange(len(scores)), own[i:i + 1024]] = -np.inf
        out.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def bisected(neighbours: np.ndarray, depth: int, rounds: int = 60) -> np.ndarray:
    """Cut a neighbour graph into 2 ** depth parts of equal size.

    Each level halves a part at the median of its slowest mode, found by power
    iteration on the graph's random walk, so that few neighbours are separated.
    """
    part = np.zeros(len(neighbours), np.int64)
    random = np.random.default_rng(3)
    for _ in range(depth):
        mode = random.normal(size=len(part))
        inside = part[neighbours] == part[:, None]
        degree = 1 + inside.sum(1) + np.bincount(neighbours[inside], minlength=len(part))
        for _ in range(rounds):
            passed = np.bincount(neighbours[inside], np.repeat(mode, inside.sum(1)), len(part))
            mode = 0.5 * mode + 0.5 * (mode + np.where(inside, mode[neighbours], 0).sum(1) + passed) / degree
            mode -= (np.bincount(part, mode * degree) / np.bincount(part, degree))[part]
            mode /= np.sqrt(np.bincount(part, mode**2) / np.bincount(part))[part] + 1e-12
        order = np.lexsort((mode, part))
        place = np.empty(len(part), np.int64)
        place[order] = np.arange(len(part)) - np.searchsorted(part[order], part[order])
        part = 2 * part + (2 * place >= np.bincount(part)[part])
    return part


def depth_for(count: int, sample_rows: int) -> int:
    """How often to halve a table of ``count`` vectors: once at least, while 32 sampled ones stay in a part."""
    return max(1, int(min(np.log2(max(count, 1)) / 2 - 3, np.log2(sample_rows / 32))))


def fitted(sample: np.ndarray, recall: float, k: int = 10, depth: int = 4, steps: int = 300) -> Router:
    """Fit parts and classifier to the sample; a fifth of it serves as queries to set the number of probes."""
    parts, k = 1 << depth, min(k, len(sample) - 1)
    everyone = np.arange(len(sample))
    neighbours = nearest(sample, sample, k, everyone)
    part = bisected(neighbours, depth)
    held = everyone % 5 == 0
    towards = np.zeros((len(sample), parts))
    np.add.at(towards, (np.repeat(everyone, k), part[neighbours].ravel()), 0.5 / k)
    towards[everyone, part] += 0.5
    x = np.concatenate([sample, np.ones((len(sample), 1))], 1)
    weights, first, second = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        logits = x[~held] @ weights
        chances = np.exp(logits - logits.max(1, keepdims=True))
        slope = x[~held].T @ (chances / chances.sum(1, keepdims=True) - towards[~held]) / (~held).sum() + 1e-4 * weights
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    ranked = Router(weights, parts).ranked(sample)
    place = np.argsort(ranked[held], axis=1)  # by part: its place in the query's order
    found = np.take_along_axis(place, ranked[:, 0][neighbours[held]], 1)
    shares = [(found < m).mean() for m in range(1, parts + 1)]
    return Router(weights, next(m for m, share in enumerate(shares, 1) if share >= recall or m == parts))


def matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_in_block(k: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        """The k nearest of a block's vectors for each query, scored exactly."""
        ids, query_ids = block.column("vec_id").to_numpy(), queries.column("query_id").to_numpy()
        found: list[list[np.ndarray]] = [[], [], []]
        if len(ids) and len(query_ids):
            vectors, asked = matrix(block.column("embedding").combine_chunks()), matrix(queries.column("query").combine_chunks())
            for i in range(0, len(asked), 512):
                rough = asked[i:i + 512] @ vectors.T
                rough[query_ids[i:i + 512, None] == ids] = -np.inf
                last = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for q, row in enumerate(rough):
                    # Products differ in the last digits with their place in the matrix, so close ones are summed anew.
                    near = np.flatnonzero((row >= last[q] - 1e-9 * (1 + abs(last[q]))) & (row > -np.inf)) if last[q] > -np.inf else np.flatnonzero(row > -np.inf)
                    exact = (vectors[near] * asked[i + q]).sum(1)
                    order = np.lexsort((ids[near], -exact))[:k]
                    for column, values in zip(found, (np.full(len(order), query_ids[i + q]), ids[near][order], exact[order]), strict=True):
                        column.append(values)
        joined = [np.concatenate(column) if column else np.zeros(0) for column in found]
        return pa.table({"query_id": joined[0].astype(np.int64), "vec_id": joined[1].astype(np.int64), "score": joined[2].astype(np.float64)})
    return search


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that can be compared, one per vec_id."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("embedding").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0))
    length = whole.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").limit(1).collect()
    return whole.filter(F.size("embedding") == (length[0]["length"] if length else 0)).dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 8000, recall: float = 0.97) -> DataFrame:
    """The k nearest rows of each query: query_id, rank from 1, vec_id and score.

    ``sample_rows`` bounds the vectors used for fitting, chosen by a hash of vec_id.
    """
    whole = stored(usable(vectors), "vectors")
    count = whole.count()
    if count < 2:
        return whole.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = whole.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toArrow()
    router = fitted(matrix(rows.column(0).combine_chunks()), recall, depth=depth_for(count, sample_rows))
    shared = whole.sparkSession.sparkContext.broadcast(router)

    @F.arrow_udf("int")
    def home(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.ranked(matrix(column))[:, 0].astype(np.int32))

    base = stored(whole.withColumn("part", home("embedding")), "routed-vectors")
    held = np.zeros(router.weights.shape[1], np.int64)
    for row in base.groupBy("part").agg(F.count("*").alias("n")).collect():  # one row per part
        held[row["part"]] = row["n"]

    @F.arrow_udf("array<int>")
    def route(column: pa.Array) -> pa.Array:
        ranked = shared.value.ranked(matrix(column)).astype(np.int32)
        # The query itself may be among the vectors of its parts.
        short = (np.cumsum(held[ranked], 1) < k + 1).sum(1) + 1
        return pa.array([row[:max(n, shared.value.probes)] for row, n in zip(ranked, short, strict=True)], pa.list_(pa.int32()))

    asked = stored(base.filter(is_query).withColumn("part", F.explode(route("embedding"))), "routed-queries")
    # One row per part says into how many blocks its vectors and its queries go.
    blocks = lambda rows, name: rows.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(stored(blocks(base, "blocks").join(blocks(asked, "query_blocks"), "part"), "part-sizes"))
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    base = base.join(sizes, "part").withColumn("block", own("blocks", 1)).withColumn("query_block", every("query_blocks"))
    asked = asked.join(sizes, "part").withColumn("query_block", own("query_blocks", 2)).withColumn("block", every("blocks"))
    cell = ["part", "block", "query_block"]
    asked = asked.select(*cell, "vec_id", "embedding").toDF("q_part", "q_block", "q_query_block", "query_id", "query")
    found = (asked.groupBy("q_part", "q_block", "q_query_block").cogroup(base.select(*cell, "vec_id", "embedding").groupBy(*cell))
             .applyInArrow(best_in_block(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
