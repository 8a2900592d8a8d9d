"""Vector codes against a plain loop over all vectors, on made-up vectors."""

import math

import numpy as np
import pytest

from shoplens.llm import codebooks, jobs
from shoplens.llm.group_totals import with_group_total


def by_loop(vectors: list[list[float]], positions=8, entries=16, rounds=6):
    """Codebooks, codes and errors of vectors in order of their ids."""
    cut = [[[math.floor(4096 * x) for x in v[i:i + len(v) // positions]] for i in range(0, len(v), len(v) // positions)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(positions)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(positions):
            held = [[] for _ in books[p]]
            for v in cut:
                held[nearest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own, strict=True)] if own else books[p][i] for i, own in enumerate(held)]
    found = [[nearest(p, v[p]) for p in range(positions)] for v in cut]
    return books, ["".join(f"{i:02x}" for _, i in f) for f in found], [sum(d for d, _ in f) for f in found]


def test_codes_equal_a_plain_loop(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 16)).astype(np.float32)
    vectors[40:90] = vectors[40]  # copies
    vectors[100:120] = vectors[3]
    rows = [(i, v.tolist(), "own", "x") for i, v in enumerate(vectors)]
    odd = [(-5, None, "own", "x"), (-4, [1.0] * 15 + [None], "own", "x"), (-3, [math.nan] * 16, "own", "x"), (-2, [math.inf] * 16, "own", "x"), (900, [1.0] * 8, "own", "x"), (901, [], "own", "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, error string, entry string").repartition(5)
    books = codebooks.learn_codebooks(df, "embedding", "vec_id")
    expected, codes, errors = by_loop([v.tolist() for v in vectors])
    assert books.entries.tolist() == expected
    found = sorted(codebooks.with_codes(df, "embedding", books).collect())
    assert [(r["vec_id"], r["code"], r["error"], r["entry"]) for r in found] == [(i, c, e, "x") for i, (c, e) in enumerate(zip(codes, errors, strict=True))]


def test_fewer_vectors_than_entries_and_none(spark):
    df = spark.createDataFrame([(1, [0.5] * 8), (2, [0.25] * 8)], "vec_id long, embedding array<double>")
    books = codebooks.learn_codebooks(df, "embedding", "vec_id")
    assert books.entries.shape == (8, 2, 1)
    assert [(r["code"], r["error"]) for r in codebooks.with_codes(df, "embedding", books).orderBy("vec_id").collect()] == [("00" * 8, 0), ("01" * 8, 0)]
    none = df.limit(0)
    assert codebooks.learn_codebooks(none, "embedding", "vec_id") is None
    assert codebooks.with_codes(none, "embedding", None).collect() == []
    with pytest.raises(ValueError):
        codebooks.learn_codebooks(df, "embedding", "vec_id", positions=3)


def test_members_that_keep_their_entry_stay_in_their_partition():
    books = codebooks.Codebooks(np.array([[[0], [10]]]))
    blocks = [((0, 0, 4), np.array([[1], [9], [2]], np.int32)), ((0, 1, 4), np.array([[8]], np.int32))]
    found = {(moves, key): held.ravel().tolist() for moves, (key, held) in codebooks.reassigned(iter(blocks), books)}
    assert found == {(False, (0, 0, 4)): [1, 2], (True, (0, 1, 4)): [9], (False, (0, 1, 4)): [8]}


def test_group_totals_of_common_rare_and_null_keys(spark):
    keys = [1] * 3000 + [None] * 5 + list(range(2, 1200))
    rows = spark.createDataFrame([(i, k, 2) for i, k in enumerate(keys)], "id int, label int, error int")
    found = {r["id"]: r["total"] for r in with_group_total(rows, "label", "error", "total").collect()}
    assert found == {i: 2 * keys.count(k) for i, k in enumerate(keys)}


def test_query_on_small_tables(spark, odd_dir):
    rows = jobs.vector_codes(spark, odd_dir).collect()
    labels = {}
    tables = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    for r in rows:
        labels[tables[r["vec_id"]]] = labels.get(tables[r["vec_id"]], 0) + r["error"]
    assert rows and all(r["label_error"] == labels[tables[r["vec_id"]]] for r in rows)
    assert len({r["codebooks_sha256"] for r in rows}) == 1
