"""Words and URL pieces, split with Java ``String.split`` semantics."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.strings import java_string_hash, utf16_length
from ..functions.timekeys import java_split
from ..sources.tables import spread
from .ordered import auto_bucket, keyed_scan


def words(lines: DataFrame, id_col: str = "line_id", text: str = "value") -> DataFrame:
    """One row per word occurrence: (id, 0-based position, word); split on single spaces.

    Empty pieces between or before spaces are the word ''; trailing empty
    pieces are dropped; an empty line is one piece ''.  Case and Unicode form
    are kept.
    """
    return lines.select(id_col, F.posexplode(java_split(F.col(text), " ")).alias("position", "word"))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    pieces = lines.select(F.explode(java_split(F.col(text), " ")).alias("word"))
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def running_word_counts(lines: DataFrame, id_col: str = "line_id", text: str = "value",
                        bucket_width: int | None = None) -> DataFrame:
    """For each occurrence, the count of the same word so far in (line, position) order.

    Very common words are split into line-id buckets by ``keyed_scan``.
    """
    occ = words(lines, id_col, text)
    bucket = auto_bucket(occ, id_col, bucket_width)
    scanned = keyed_scan(occ, ["word"], [id_col, "position"], bucket)
    return scanned.select(id_col, F.col("position").cast("int").alias("position"), "word",
                          F.col("_n").cast("bigint").alias("running"))


def url_pieces(clicks: DataFrame, url: str = "url") -> DataFrame:
    """Split each URL on '?'; every piece with its 0-based index and UTF-16 length."""
    return (clicks.select("seq", F.posexplode(java_split(F.col(url), r"\?")).alias("piece_index", "piece"))
            .select("seq", F.col("piece_index").cast("int"), "piece",
                    utf16_length(F.col("piece")).alias("length")))


def url_hashes(clicks: DataFrame, url: str = "url") -> DataFrame:
    return spread(clicks).select("seq", url, java_string_hash(F.col(url)).alias("url_hash"))


class UrlLengthMapper:
    """Per-task mapper with explicit set-up and tear-down around the batches of one task.

    ``open`` runs once per task before the first batch and ``close`` once
    after the last, even when a batch fails; this is where a task would open
    and release a client or a model.
    """

    def open(self) -> None:
        self.batches = 0

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        lengths = pdf["url"].str.encode("utf-16-le").str.len() // 2
        return pd.DataFrame({"seq": pdf["seq"], "url_length": lengths.astype("Int32")})

    def close(self) -> None:
        self.batches = 0


def map_partitions_with_lifecycle(df: DataFrame, mapper_cls, schema: str) -> DataFrame:
    """``mapInPandas`` that calls ``open`` / ``map`` per batch / ``close`` in each task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapper = mapper_cls()
        mapper.open()
        try:
            for pdf in batches:
                yield mapper.map(pdf)
        finally:
            mapper.close()

    return df.mapInPandas(run, schema)


def url_lengths(clicks: DataFrame) -> DataFrame:
    return map_partitions_with_lifecycle(clicks.select("seq", "url"), UrlLengthMapper,
                                         "seq bigint, url_length int")
