"""Jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs, chat, codebooks, language, mixing, pieces, quality, secrets
from shoplens.llm.group_totals import with_group_total
from shoplens.llm.near_copies import near_copy_groups
from shoplens.llm.neighbours import nearest_neighbours
from shoplens.llm.shards import balanced_shards
from shoplens.llm.store import stored


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weights 3, 1, 2 in turn."""
    mix = mixing.document_mix(_documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the public 32k piece model and decoded again."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    ids = pieces.with_piece_ids(docs, "text", "ids", model).select("doc_id", "ids")
    both = pieces.with_piece_text(ids, "ids", "decoded", model)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded with the public 49k byte-pair vocabulary and decoded again."""
    model = byte_pairs.BytePairModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = byte_pairs.with_token_ids(_documents(spark, tables_dir).select("doc_id", "text"), "text", "ids", model)
    both = byte_pairs.with_token_text(ids.select("doc_id", "ids"), "ids", "decoded", model)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the output, and digest turns and loss text."""
    return chat.digests(rows)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base limits and the weakly supervised verdict for every document."""
    return quality.judged(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "posterior")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, by a checksum of doc_id, is held out of training."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(docs, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the pattern findings, their digest, and all spans."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    found = docs.select("doc_id", secrets.found_secrets(docs, F.col("text"), secrets.learn_secrets(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    spans = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"), F.sha2(spans(base), 256).alias("base_sha256"), spans("found").alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by windows of four words; the smallest doc_id of each group is kept."""
    groups = near_copy_groups(_documents(spark, tables_dir), width=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes for all documents, equal texts together where they fit."""
    text = F.col("text")
    sized = _documents(spark, tables_dir).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.when(text.isNotNull(), F.sha2(text, 256)).alias("link"))
    placed = balanced_shards(sized)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id, searched among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-byte code for every vector, its error, and the error summed over its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = codebooks.learn_codebooks(vectors, "embedding", "vec_id")
    codes = stored(codebooks.with_codes(vectors, "embedding", books).drop("embedding"), "codes")
    entries = sha256(",".join(map(str, books.entries.ravel().tolist() if books else [])).encode()).hexdigest()
    totals = with_group_total(codes, "label", "error", "label_error")
    return totals.select("vec_id", "code", "error", "label_error", F.lit(entries).alias("codebooks_sha256"))
