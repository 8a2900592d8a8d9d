"""SentencePiece byte-pair encoding and decoding, in vectorised merge rounds.

A text is cut into words that no vocabulary piece crosses, and equal words of a
batch are encoded once. All their symbols lie in one flat array. Each round
finds the best-ranked adjacent pair of every word, merges its occurrences at
once, and drops words without a pair. Characters outside the vocabulary become
byte pieces. Only words of over LONG_WORD characters merge by a queue instead.

Ids equal those of the sentencepiece library without begin and end ids, for
models with identity normalisation, a dummy prefix and byte fallback. A null
text counts as empty and has no ids. Repeated rows get equal ids.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.merge_queue import merged
from shoplens.llm.slices import with_sliced

MARK = "▁"
CACHED_WORDS = 200_000
CACHED_IDS = 1 << 21
LONG_WORD = 1000
UNKNOWN_TEXT = " ⁇ "
NONE = np.iinfo(np.int32).max
EMPTY = np.int64(-1 << 62)
PAIR_SLOTS = 1 << 18


def hashed_slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % slots


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and merge table of a byte-pair SentencePiece model."""

    pieces: list[str]
    characters: np.ndarray  # by code point: id of the one-character piece, or -1
    pair_keys: np.ndarray  # hash table of left id << 32 | right id
    pair_ids: np.ndarray  # piece that the pair makes
    ranks: np.ndarray  # by id: order in which pieces merge; the last entry stands for no piece
    early: np.ndarray  # by id: may enable a better-ranked merge, so occurrences go one by one
    byte_ids: np.ndarray
    silent: np.ndarray  # by id: control pieces, which have no text
    unknown_id: int

    @staticmethod
    def load(path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(MARK in p.lstrip(MARK) for p in plain):
            raise ValueError("pieces that span words are not supported")
        if not {c for p in plain for c in p} <= plain.keys() or not any(map(model.is_byte, ids)):
            raise ValueError("every character of a piece must be a piece, and others need byte pieces")
        _, order = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
        # Characters outside the vocabulary never merge, so all parts of a merge are pieces.
        merges = [(plain[p[:k]], plain[p[k:]], i) for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
        left, right, made = np.array(merges, np.int64).reshape(-1, 3).T
        early = np.zeros(len(pieces), bool)
        for part in (left, right):
            early[part[(order[part] >= order[made]) & (np.char.str_len(pieces)[part] > 1)]] = True
        keys = left << 32 | right
        pair_keys, pair_ids = np.full(PAIR_SLOTS, EMPTY), np.full(PAIR_SLOTS, -1, np.int32)
        if len(keys) > PAIR_SLOTS // 2:
            raise ValueError("the vocabulary has too many merges")
        for key, piece, slot in zip(keys.tolist(), made.tolist(), hashed_slot(keys, PAIR_SLOTS).tolist(), strict=True):
            while pair_keys[slot] != EMPTY:
                slot = (slot + 1) % PAIR_SLOTS
            pair_keys[slot], pair_ids[slot] = key, piece
        characters = np.full(sys.maxunicode + 1, -1, np.int32)
        for p, i in plain.items():
            if len(p) == 1:
                characters[ord(p)] = i
        byte_ids = np.array([i for i in ids if model.is_byte(i)])
        silent = np.array([model.is_control(i) for i in ids])
        return PieceModel(pieces, characters, pair_keys, pair_ids, np.append(order, NONE).astype(np.int32), early, byte_ids, silent, model.unk_id())

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair makes, or -1, from a hash table with linear probing."""
        keys = left.astype(np.int64) << 32 | right
        slot = hashed_slot(keys, len(self.pair_keys))
        made = np.where(self.pair_keys[slot] == keys, self.pair_ids[slot], -1)
        open_ = np.flatnonzero((self.pair_keys[slot] != keys) & (self.pair_keys[slot] != EMPTY))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.pair_keys)
            found = self.pair_keys[slot[open_]]
            made[open_] = np.where(found == keys[open_], self.pair_ids[slot[open_]], -1)
            open_ = open_[(found != keys[open_]) & (found != EMPTY)]
        return made

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.characters[codes]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        place = np.arange(len(symbols), dtype=np.int32)  # of each symbol's first character
        out = np.full(len(symbols), -1, np.int32)
        # Piece that each symbol makes with the next one of its word, or -1, and its rank.
        made = np.full(len(symbols), -1, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        made[inner] = self.merged(symbols[inner], symbols[inner + 1])
        rank = self.ranks[made]
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            best = np.repeat(best, np.diff(first, append=len(word)))
            keep = best != NONE
            out[place[~keep]] = symbols[~keep]
            hits = np.flatnonzero((rank == best) & keep)
            hits = hits[self.at_once(made[hits], word[hits], hits)]
            symbols[hits] = made[hits]
            keep[hits + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[hits] = True
            symbols, word, place, made, rank, touched = (x[keep] for x in (symbols, word, place, made, rank, touched))
            changed = touched.copy()
            changed[:-1] |= touched[1:]
            changed = np.flatnonzero(changed)
            after = np.minimum(changed + 1, len(symbols) - 1)
            inner = (word[after] == word[changed]) & (after > changed)
            made[changed] = np.where(inner, self.merged(symbols[changed], symbols[after]), -1)
            rank[changed] = self.ranks[made[changed]]
        counts = np.where(out >= 0, 1, 0)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        unknown = np.flatnonzero(self.characters[codes] < 0)
        if len(unknown):
            spelled = [chr(c).encode() for c in codes[unknown]]
            counts[unknown] = [len(b) for b in spelled]
            ids = np.repeat(out, counts)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        else:
            ids = out[out >= 0]
        return ids, np.bincount(owner, counts, len(words)).astype(np.int64)

    def at_once(self, made: np.ndarray, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Which of the best pairs, given by place, merge in this round.

        Of overlapping pairs, every second one merges, from the left. A word merges
        its leftmost pair alone if pieces tie in rank or may open a better merge.
        """
        if not len(place):
            return np.zeros(0, bool)
        leading = np.diff(word, prepend=-1) != 0
        first = np.flatnonzero(leading)
        alone = (np.logical_or.reduceat(self.early[made], first)
                 | (np.minimum.reduceat(made, first) != np.maximum.reduceat(made, first)))
        run = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        step = np.arange(len(place)) - np.repeat(run, np.diff(run, append=len(place)))
        return np.where(np.repeat(alone, np.diff(first, append=len(place))), leading, step % 2 == 0)

    @cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        """Rank << 32 | piece, by the two parts of each merge."""
        used = np.flatnonzero(self.pair_keys != EMPTY)
        keys, made = self.pair_keys[used], self.pair_ids[used]
        merges = self.ranks[made].astype(np.int64) << 32 | made
        return dict(zip(zip((keys >> 32).tolist(), (keys & 0xFFFFFFFF).tolist(), strict=True), merges.tolist(), strict=True))

    def encode_long(self, word: str) -> np.ndarray:
        """Ids of one word. Rounds would look at a whole long word for each merge, so its pairs wait in a queue."""
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
        known = self.characters[codes]
        ids = merged(np.where(known < 0, -2 - codes, known).tolist(), self.pairs)
        return np.array([i for s in ids for i in ([s] if s >= 0 else self.byte_ids[list(chr(-2 - s).encode())])], np.int32)


class Encoder:
    """Encodes and decodes texts in batches, remembering up to CACHED_WORDS words and about CACHED_IDS ids."""

    def __init__(self, model: PieceModel):
        self.model = model
        # White space without a piece of its own stands alone, as it can't merge.
        alone = "".join(c for c in "\n\r\t" if model.characters[ord(c)] < 0)
        self.word = re.compile(f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+")
        shown = [b"" if quiet else p.replace(MARK, " ").encode() for p, quiet in zip(model.pieces, model.silent, strict=True)]
        for value, i in enumerate(model.byte_ids):
            shown[i] = bytes([value])
        shown[model.unknown_id] = UNKNOWN_TEXT.encode()
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_ends = np.concatenate([[0], np.cumsum([len(b) for b in shown])])
        self.marked = np.array([p.startswith(MARK) for p in model.pieces])
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: set[str]) -> None:
        """Encode the words not seen before."""
        new = words - self.number.keys()
        if len(self.number) + len(new) > CACHED_WORDS or len(self.ids) > CACHED_IDS:
            self.forget()
            new = words
        long = [w for w in new if len(w) > LONG_WORD]
        short = [w for w in new if len(w) <= LONG_WORD]
        found, lengths = self.model.encode_words(short)
        whole = [self.model.encode_long(w) for w in long]
        self.number.update(zip([*short, *long], range(len(self.number), len(self.number) + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, found, *whole])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([*lengths, *map(len, whole)], dtype=np.int64)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offset at which each text's ids begin and end."""
        words = [self.word.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        every = [w for own in words for w in own]
        self.learn(set(every))
        at = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        ids, lengths = gathered(self.ids, self.ends, at)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.concatenate([[0], np.cumsum([len(own) for own in words], dtype=np.int64)])]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        shown, lengths = gathered(self.shown, self.shown_ends, ids)
        at = np.concatenate([[0], np.cumsum(lengths)])[ends]
        audible = np.flatnonzero(~self.model.silent[ids])
        data, texts = shown.tobytes(), []
        for i in range(len(ends) - 1):
            text = data[at[i]:at[i + 1]].decode("utf-8", "one-by-one")
            first = np.searchsorted(audible, ends[i])
            marked = text and first < len(audible) and audible[first] < ends[i + 1] and self.marked[ids[audible[first]]]
            texts.append(text[1:] if marked else text)
        return texts


def gathered(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows of a ragged array, and the length of each row."""
    starts, lengths = ends[rows], ends[rows + 1] - ends[rows]
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)], lengths


codecs.register_error("one-by-one", lambda error: ("\ufffd", error.start + 1))


def with_piece_ids(docs: DataFrame, text: str, name: str, model: PieceModel) -> DataFrame:
    """Add the ids of column ``text`` as array column ``name``; an existing one of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(shared.value)

        def encode(texts: pa.Array) -> pa.Array:
            ids, ends = encoder.encode(texts.to_pylist())
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

        return encode

    return with_sliced(docs, name, T.ArrayType(T.IntegerType()), text, prepare)


def with_piece_text(docs: DataFrame, ids: str, name: str, model: PieceModel) -> DataFrame:
    """Add the text of the ids in column ``ids`` as column ``name``, null for null; an existing one of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(shared.value)

        def decode(lists: pa.Array) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(lists.value_lengths(), 0).to_numpy(), dtype=np.int64)])
            return pc.if_else(lists.is_null(), None, pa.array(encoder.decode(lists.flatten().to_numpy(), ends), pa.string()))

        return decode

    return with_sliced(docs, name, T.StringType(), ids, prepare)
