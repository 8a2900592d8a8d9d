"""Format conversations for training, with a loss mask.

A finite-state machine over roles checks the order of turns while a declarative
template turns them into text segments, each inside or outside the loss.
Control strings inside texts and roles are escaped, so that the formatted text
can be read back exactly.

Turns go by turn number (null last), then role and text; repeated rows stay. A
null role or text counts as empty. A conversation whose turns break the order
is still formatted whole and names its first wrong turn. ``formatted`` makes one
row of each conversation, which has to fit in memory. ``digests`` handles turns
one by one, so that conversations can have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    titles: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    opening: str = "### "
    titled: str = ": "
    closing: str = " </turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    # Roles that may follow each role.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    # What stands for each control string inside texts; the escape character itself comes first.
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\\\"), ("###", "\\h"), ("</turn>", "\\t"))

    def escape(self, text: str) -> str:
        codes = dict(self.escapes)
        return re.sub("|".join(map(re.escape, codes)), lambda m: codes[m[0]], text)

    def unescape(self, text: str) -> str:
        plain = {code: text for text, code in self.escapes} | {"\\c": ":"}  # a colon is escaped in roles only
        return re.sub(r"\\.", lambda m: plain[m[0]], text, flags=re.S)

    def format(self, turns: list[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """Segments (text, in the loss) and the number of the first turn out of order, from 0."""
        segments, state, wrong = [], START, None
        for i, (role, text) in enumerate(turns):
            if wrong is None and role not in self.follows.get(state, frozenset()):
                wrong = i
            state = role
            title = self.titles.get(role, "\\\\" + self.escape(role).replace(":", "\\c"))
            segments += [(self.opening + title + self.titled, False), (self.escape(text), role in self.learned), (self.closing, False)]
        return segments, wrong

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The turns (role, text) of a formatted conversation."""
        roles, turns = {title: role for role, title in self.titles.items()}, []
        for turn in formatted.split(self.closing)[:-1]:
            title, text = turn.removeprefix(self.opening).split(self.titled, 1)
            turns.append((roles[title] if title in roles else self.unescape(title[2:]), self.unescape(text)))
        return turns


def formatted(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and first_wrong_turn (null if in order)."""
    template = template or ChatTemplate()

    @F.arrow_udf("segments array<struct<text string, loss boolean>>, first_wrong_turn int")
    def apply(conversations: pa.Array) -> pa.Array:
        done = [template.format([(t["role"] or "", t["text"] or "") for t in turns]) for turns in conversations.to_pylist()]
        segments = pa.array([[{"text": t, "loss": loss} for t, loss in s] for s, _ in done], pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))
        return pa.StructArray.from_arrays([segments, pa.array([w for _, w in done], pa.int32())], ["segments", "first_wrong_turn"])

    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", apply("turns").alias("chat")).select("conv_id", "chat.*")


def read_back(segments: Column, template: ChatTemplate | None = None) -> Column:
    """A struct of the turns (role, text) in the formatted text, and of the text inside the loss."""
    template = template or ChatTemplate()

    @F.arrow_udf("turns array<struct<role string, text string>>, loss_text string")
    def read(conversations: pa.Array) -> pa.Array:
        found, learned = [], []
        for own in conversations.to_pylist():
            found.append([{"role": role, "text": text} for role, text in template.read("".join(s["text"] for s in own))])
            learned.append("".join(template.unescape(s["text"]) for s in own if s["loss"]))
        turns = pa.array(found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
        return pa.StructArray.from_arrays([turns, pa.array(learned, pa.string())], ["turns", "loss_text"])

    return read(segments)


def turns_read_back(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format each turn by itself and read it back: role, text, loss (whether the text is inside the loss) and formatted_chars."""
    fields = StructType([StructField("role", StringType()), StructField("text", StringType()), StructField("loss", BooleanType()), StructField("formatted_chars", LongType())])

    @F.arrow_udf(fields)
    def apply(roles: pa.Array, texts: pa.Array) -> pa.Array:
        done = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            segments, _ = template.format([(role or "", text or "")])
            whole = "".join(part for part, _ in segments)
            done.append((*template.read(whole)[0], any(loss for _, loss in segments), len(whole)))
        columns = zip(*done, strict=True) if done else ((), (), (), ())
        types = (pa.string(), pa.string(), pa.bool_(), pa.int64())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], fields.names)

    return rows.select("conv_id", "turn", F.col("role").isNotNull().alias("named"), apply("role", "text").alias("back")).select("conv_id", "turn", "named", "back.*")


class Digest:
    """What is known of a conversation after some of its turns."""

    def __init__(self) -> None:
        self.turns, self.loss, self.role, self.wrong = sha256(), sha256(), START, None
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, template: ChatTemplate, role: str, text: str, loss: bool, formatted_chars: int) -> None:
        if self.wrong is None and role not in template.follows.get(self.role, frozenset()):
            self.wrong = self.n_turns
        self.role = role
        self.turns.update(f"{role}\n{text}\n".encode())
        if loss:
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.n_turns += 1
        self.formatted_chars += formatted_chars

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars, self.wrong


def digests(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all turns, read them back, and digest the turns and the loss text of each conversation.

    Turns are formatted wherever they lie. A digest depends on the order of turns, so
    each conversation then streams through one task, which holds one batch of turns.
    """
    template = template or ChatTemplate()
    result = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                         StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType()), StructField("first_wrong_turn", IntegerType())])
    types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ended(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (kind, *types), strict=True)], result.names)

        current, state, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        done.append((current, *state.row()))
                    current, state = conv, Digest()
                state.add(template, *turn)
            if done:
                yield ended(done, kind)
        if state:
            yield ended([(current, *state.row())], kind)

    turns = turns_read_back(rows, template).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").isNull(), "turn", "named", "role", "text")
    return turns.select("conv_id", "role", "text", "loss", "formatted_chars").mapInArrow(digest, result)
