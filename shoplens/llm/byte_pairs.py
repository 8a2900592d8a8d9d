"""Byte-level byte-pair encoding and decoding with a queue of merge ranks.

A word starts as a doubly linked list of its bytes' symbols. A priority queue
holds the rank and place of every pair that may merge. The best one merges, and
its new pairs join the queue; entries whose pair has changed meanwhile are
skipped. A word of n symbols so takes about n log n steps, however long it is.

Ids equal those of the tokenizers library with the same file and without special
tokens added at the ends; a special token's string inside a text is that token.
Ids are packed as unsigned 32-bit little-endian integers, as training loaders map
them. A null text counts as empty and has no ids; null ids have a null text.
Repeated rows get equal ids.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.merge_queue import merged
from shoplens.llm.slices import with_sliced

REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 64


@dataclass(frozen=True)
class BytePairModel:
    """Vocabulary and merges of a tokenizer file, with the file's own rules for normalising and splitting text."""

    symbols: dict[str, int]
    pairs: dict[tuple[int, int], int]  # rank << 32 | the symbol that the pair makes
    word_end: str
    special: dict[str, int]
    special_strings: re.Pattern
    rules: Any  # the library's tokenizer without vocabulary: only its normaliser and splitter are used
    shown: list[str]  # by id

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for each Python process, which remembers words from task to task."""
        return Encoder(self)

    def __getstate__(self) -> dict[str, Any]:
        return {name: value for name, value in vars(self).items() if name != "encoder"}

    @staticmethod
    def load(path: str) -> BytePairModel:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, special = config["model"], config["added_tokens"]
        plain = all(model.get(k) in (None, False, "") for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
        if model["type"] != "BPE" or not plain or config["decoder"] or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("only byte-level merges without decoder, dropout or unknown token are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] or re.search(r"\s", t["content"]) for t in special):
            raise ValueError("special tokens must be plain strings without white space")
        symbols, word_end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = {(symbols[a], symbols[b]): rank << 32 | symbols[a + b] for rank, (a, b) in enumerate(merges)}
        own = {t["content"]: t["id"] for t in special}
        shown = [""] * (max([*symbols.values(), *own.values()]) + 1)
        for text, i in [*symbols.items(), *own.items()]:
            shown[i] = text
        rules = Tokenizer.from_str(json.dumps(config | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        strings = re.compile("(" + "|".join(map(re.escape, sorted(own, key=len, reverse=True))) + ")")
        return BytePairModel(symbols, pairs, word_end, own, strings, rules, shown)

    def encode_word(self, word: str) -> list[int]:
        return merged([*map(self.symbols.__getitem__, word[:-1]), self.symbols[word[-1] + self.word_end]], self.pairs)

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by spaces."""
        return " ".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Remembered(dict):
    """Results of a function by argument, keeping those used lately; long arguments aren't kept."""

    def __init__(self, make: Callable[[Any], Any]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts run by run; runs lie between ASCII white space, which no token crosses."""

    def __init__(self, model: BytePairModel):
        self.model = model
        self.words = Remembered(model.encode_word)
        self.runs = Remembered(self.encode_run)

    def encode_run(self, run: bytes) -> bytes:
        model, ids = self.model, []
        text = run.decode()
        for part in model.special_strings.split(text) if model.special else [text]:
            if part in model.special:
                ids.append(model.special[part])
            elif part:
                for word, _ in model.rules.pre_tokenizer.pre_tokenize_str(model.rules.normalizer.normalize_str(part)):
                    ids += self.words[word]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.runs.__getitem__, text.split())) if text else b""


def with_token_ids(docs: DataFrame, text: str, name: str, model: BytePairModel) -> DataFrame:
    """Add the packed ids of column ``text`` as binary column ``name``; an existing one of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encode = shared.value.encoder.encode
        return lambda texts: pa.array(map(encode, texts.cast(pa.binary()).to_pylist()), pa.binary())

    return with_sliced(docs, name, T.BinaryType(), text, prepare)


def with_token_text(docs: DataFrame, ids: str, name: str, model: BytePairModel) -> DataFrame:
    """Add the text of the packed ids in column ``ids`` as column ``name``; an existing one of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        decode = shared.value.decode
        return lambda packed: pa.array([None if own is None else decode(own) for own in packed.to_pylist()], pa.string())

    return with_sliced(docs, name, T.StringType(), ids, prepare)
