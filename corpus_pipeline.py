"""From raw documents to a mixed, tokenised training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
every stage's result as Parquet in the shared work folder, and the next stage
starts from those files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language, mixing, pieces, secrets
from shoplens.llm.near_copies import near_copy_groups
from shoplens.llm.store import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or without letters."""
    model = language.learn_languages(docs)
    found = language.predicted_language(docs, F.col("text"), model)["lang"]
    return docs.filter(found != language.UNKNOWN) if model.languages else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    groups = near_copy_groups(docs.select("doc_id", "text"))
    dropped = stored(groups.filter("doc_id <> component_id").select("doc_id"), "dropped-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; all documents stay."""
    return secrets.without_secrets(docs, secrets.learn_secrets(docs.select("doc_id", "text")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its share of words, whole documents at a time, repeating them where the share exceeds the source."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.with_piece_ids(docs, "text", "ids", model).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
