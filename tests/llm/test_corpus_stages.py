"""Each stage of the corpus pipeline on small made-up documents."""

import os

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def sentence(seed: int, words: int, syllables: tuple[str, ...]) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(syllables, 3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    english, other = ("the", "an", "ri", "so"), ("ção", "lh", "que", "õe")
    rows = [(i, sentence(i, 80, english if i % 2 else other), "en" if i % 2 else "pt", f"s{i % 3}", 0) for i in range(40)]
    copied = rows[4][1].split(" ")
    copied[40] = "changed"
    rows += [(40, rows[3][1], "en", "s0", 0), (41, " ".join(copied), None, None, None), (42, None, "en", "s1", 0), (43, "12 34 --", "en", "s1", 0),
             (44, rows[9][1] + " password=abcdefabcdef1234", "en", "s2", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_texts_without_letters_leave(spark, docs):
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [*range(42), 44]


def test_one_document_of_each_group_of_copies_stays(spark, docs):
    """One changed word of 80 breaks five of 76 windows, so document 41 is a copy of document 4."""
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and ids(kept) == [*range(40), 42, 43]


def test_secrets_are_masked_and_all_else_stays(spark, docs):
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert "abcdefabcdef1234" not in found[44] and found[44].startswith(given[9])
    assert {i: t for i, t in found.items() if i != 44} == {i: t for i, t in given.items() if i != 44}


def test_mixed_documents_are_whole_documents(spark, docs):
    given = {tuple(r) for r in docs.collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").select(*docs.columns).collect()
    assert mixed and {tuple(r) for r in mixed} <= given


def test_token_ids_decode_to_the_text(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r["doc_id"]: list(r["ids"]) for r in corpus_pipeline.encode_pieces(spark, docs, "").collect()}
    assert found == {r["doc_id"]: library.encode(r["text"] or "") for r in docs.select("doc_id", "text").collect()}
