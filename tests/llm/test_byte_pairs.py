"""Byte-pair encoding against the tokenizers library, on made-up texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \n\t ", "it's WE'LL  naïve café 梦 😀", "a<|endoftext|>b <|startoftext|><|endof", "x\x1cy\x85z ß İ Σς", "é ́e", "aaaa " * 50, "same", "same"]


@pytest.fixture(scope="module")
def model():
    return byte_pairs.BytePairModel.load(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_column_equals_the_library_and_decodes(spark, model, library):
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, size string")
    ids = byte_pairs.with_token_ids(rows, "text", "ids", model)
    assert ids.columns == ["doc_id", "text", "size", "ids"]
    found = {r["doc_id"]: r for r in byte_pairs.with_token_text(ids, "ids", "back", model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == expected
        assert found[i]["back"] == library.decode(expected, skip_special_tokens=False)


def test_existing_column_is_replaced_and_empty_table_stays_empty(spark, model):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    same = byte_pairs.with_token_ids(rows, "text", "text", model)
    assert same.dtypes == [("doc_id", "bigint"), ("text", "binary")] and len(same.first()["text"]) == 8
    assert byte_pairs.with_token_ids(rows.limit(0), "text", "ids", model).collect() == []


def test_random_texts_equal_the_library(model, library):
    draw = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzABC'' 01.,-!́é　\n梦"
    for _ in range(2000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 60)))
        assert np.frombuffer(model.encoder.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a" * 200_000, "ab" * 100_000, "thequick" * 40_000])
def test_long_words_take_no_quadratic_time(model, library, text):
    assert np.frombuffer(model.encoder.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_forgotten_without_changing_ids(model, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_WORDS", 3)
    text = b"one two three four five one two six seven one"
    assert byte_pairs.Encoder(model).encode(text) == model.encoder.encode(text)
