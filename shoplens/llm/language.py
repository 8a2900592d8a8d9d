"""Language identification with multinomial naive Bayes over hashed character n-grams.

A text is lower-cased and every non-letter becomes a space. Each letter gives
two features, the hash of it with the letter before and of it with both
neighbours. Scoring adds the rows of the log-probability matrix that the text's
features select, for whole slices of texts at once.

Training uses a bounded sample of the labelled rows; prediction reads every
text whole. A null text, or one without a letter, is ``und`` with score 0, and
so is every text if there was nothing to learn from. Ties go to the language
that sorts first. Repeated rows get equal results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.slices import array_slices

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
UNKNOWN = "und"
SLICE_CHARS = 1 << 18


@lru_cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts, and the text each belongs to."""
    lowered = [t.lower() if t else "" for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered]) + 1
    codes = np.where(letters()[codes], codes, 32).astype(np.uint64)
    at = np.flatnonzero(codes != 32)
    before, here, after = codes[at - 1], codes[at], codes[at + 1]
    pair = before * np.uint64(0x1000193) + here
    hashed = np.stack([pair, (pair * np.uint64(0x1000193) + after) ^ np.uint64(0x5BD1E995)], 1) * np.uint64(0x9E3779B97F4A7C15)
    return (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.searchsorted(ends, at, "right")


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about SLICE_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prior: np.ndarray  # log probability of each language
    weights: np.ndarray  # FEATURES x languages, log probabilities

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for start, stop in slices(texts) if self.languages else ():
            features, text = text_features(texts[start:stop])
            if not len(text):
                continue
            first = np.flatnonzero(np.diff(text, prepend=-1))
            total = np.add.reduceat(self.weights[features[:, 0]] + self.weights[features[:, 1]], first, axis=0, dtype=np.float64) + self.prior
            rows = start + text[first]
            best[rows] = total.argmax(1)
            score[rows] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if b >= 0 else UNKNOWN for b in best], score


def learn_languages(docs: DataFrame, sample_rows: int = 10_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on the labelled rows of ``docs`` (doc_id, text, lang).

    ``sample_rows`` bounds the expected number of rows used. They are chosen by a
    hash of doc_id, so reruns agree. What reaches the caller is one count per
    language and feature, whatever the size of the table.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = sample_rows / max(sample_rows, labelled.select("doc_id").count())
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for start, stop in slices(texts):
                features, text = text_features(texts[start:stop])
                for lang in set(langs[start:stop]):
                    own = features[langs[start:stop][text] == lang]
                    counts[lang] = counts.get(lang, 0) + np.bincount(own.ravel(), minlength=FEATURES)
                    documents[lang] = documents.get(lang, 0) + int((langs[start:stop] == lang).sum())
        for lang, of in counts.items():
            used = np.flatnonzero(of)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array(np.append(used, -1)), pa.array(np.append(of[used], documents[lang]))], ["lang", "feature", "n"])

    counted = chosen.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    table = np.zeros((FEATURES + 1, len(languages)))
    table[counted["feature"], np.searchsorted(languages, counted["lang"])] = counted["n"]
    grams, documents = table[:-1] + smoothing, table[-1]
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)), np.log(grams / grams.sum(0)).astype(np.float32))


def predicted_language(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A struct column (lang, score) for each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        found = [shared.value.predict(part.to_pylist()) for part in array_slices(column)]
        langs, score = [lang for own, _ in found for lang in own], np.concatenate([np.zeros(0), *(own for _, own in found)])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score)], ["lang", "score"])

    return predict(text)
