"""Quality filtering by weak supervision.

Rules look at counts taken over the whole text. Each votes good or bad, or
abstains. Expectation-maximisation estimates how often each rule is right
without any labels, and a document is kept if its posterior probability of
being good reaches one half. Only the number of documents per combination of
votes enters the estimate, so one aggregation over all documents suffices.

Documents that fail the base limits (fewer than 50 words, or over half of the
words in repeated three-word windows) are never kept; they take no part in the
estimate. A null or empty text has no words and fails. Repeated rows get equal
results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.store import stored
from shoplens.llm.words import SPACE, span_hashes, text_slices, windows, word_bounds

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_distinct_words")
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of each character


def equal_to_earlier(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the items that repeat an earlier one of their text, and of all items found twice or more."""
    keys = hashes ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return later, repeated


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The COUNTS of each text, one row per text."""
    texts = len(offsets) - 1
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    starts, stops, text = word_bounds(data, offsets)
    words = span_hashes(data, starts, stops)
    window, first = windows(words, text, 3)
    _, repeated = equal_to_earlier(window, text[first])
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[first[repeated] + i] = True

    breaks = np.append(np.flatnonzero(data == 10), len(data))
    line_starts = np.unique(np.concatenate([breaks[:-1] + 1, offsets[:-1]]))
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    line_stops = np.minimum(breaks[np.searchsorted(breaks, line_starts)], offsets[line_text + 1])
    # Lines without a word don't count.
    worded = np.searchsorted(starts, line_stops) > np.searchsorted(starts, line_starts)
    line_starts, line_stops, line_text = line_starts[worded], line_stops[worded], line_text[worded]
    later, _ = equal_to_earlier(span_hashes(data, line_starts, line_stops), line_text)
    again, _ = equal_to_earlier(words, text)
    count = lambda owner: np.bincount(owner, minlength=texts)
    return np.stack([count(text), per_text(CHARACTER[data] & ~SPACE[data]), per_text(SYMBOL[data]), count(line_text[later]), count(text[covered]),
                     count(line_text), per_text(CAPITAL[data]), count(text[~again])], 1)


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counted(texts: pa.Array) -> pa.Array:
    table = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(text_counts(data, offsets) for _, data, offsets in text_slices(texts))])
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in table.T], list(COUNTS))


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad``, good below ``good``, and abstains between."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        measure = F.expr(self.measure)
        return F.when(measure > self.bad, -1).when(measure < self.good, 1).otherwise(0)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.05, 0.3),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.4),
    Rule("long_words", "try_divide(word_chars, n_words)", 8.0, 14.0),
    Rule("few_words", "1 - try_divide(n_distinct_words, n_words)", 0.6, 0.85),
)


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def posteriors(votes: np.ndarray, documents: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of being good for each combination of votes.

    ``votes`` has a row per combination (-1, 0, 1) and ``documents`` their number.
    Rules are taken as independent given the class. The first guess takes every bad
    vote at its word. A prior worth a fifth of the documents holds that 98% of the
    votes on good documents are good: most defects are seen by one rule alone, and
    without it nothing would tell a defect from a rule's error.
    """
    good = np.where((votes == -1).any(1), 0.1, 0.9)
    hits, misses = (votes == 1).astype(float), (votes == -1).astype(float)
    trust = documents.sum() / 5
    for _ in range(rounds):
        share = np.clip(documents @ good / max(documents.sum(), 1), 0.05, 0.95)
        # Chance that a rule, if it votes, votes good: for good documents, then for bad ones.
        right, wrong = (((documents * of) @ hits + a) / ((documents * of) @ (hits + misses) + a + b)
                        for of, a, b in ((good, 0.98 * trust, 0.02 * trust), (1 - good, trust / 1000, trust / 1000)))
        wrong = np.minimum(wrong, right)
        odds = np.log(share / (1 - share)) + hits @ np.log(right / wrong) + misses @ np.log((1 - right) / (1 - wrong))
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return good


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, posterior and kept."""
    counts = stored(docs.select("doc_id", counted(F.col("text")).alias("counts")), "quality-counts").select("doc_id", "counts.*")
    votes = counts.withColumn("base_failed", base_failed()).withColumns({f"vote_{r.name}": r.vote() for r in rules})
    names = [f"vote_{r.name}" for r in rules]
    # At most 3 ** len(rules) rows, however many documents there are.
    seen = votes.filter(~F.col("base_failed")).groupBy(*names).agg(F.count("*").alias("documents")).toPandas()
    good = posteriors(seen[names].to_numpy(), seen["documents"].to_numpy()) if len(seen) else []
    schema = ", ".join(f"{n} int" for n in names) + ", posterior double"
    table = docs.sparkSession.createDataFrame(pd.DataFrame({**{n: seen[n] for n in names}, "posterior": good}), schema)
    scored = votes.join(F.broadcast(table), names, "left")
    return scored.withColumn("kept", ~F.col("base_failed") & (F.coalesce("posterior", F.lit(0.0)) >= 0.5))
