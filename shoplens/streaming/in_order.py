"""State per key on a stream that takes each key's rows in order, whatever batch brings them.

Rows wait in Spark's state store until the watermark has passed them: from then on no
earlier row can arrive.  They are then handed over in order, together with what is
remembered of the key.  So neither the cut into batches nor a restart changes the
results.  Keys share ``SLOTS`` slots, whose state travels with their rows as JSON texts,
because a call for each key takes longer than the work itself.  The texts are read only
once a row or a key is due; until then new rows are appended unread.  Rows that come
later than the watermark's delay are dropped by Spark, so the delay has to cover the
lateness of the source.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# (memory or None, rows in order, time in µs that the rows are complete up to)
# -> (new memory, output rows, next time in µs to look again or None)
Follow = Callable[[tuple | None, list[tuple], int], tuple[tuple, list[tuple], int | None]]


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster whose streams keep their state in RocksDB, so it may outgrow memory."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    return session


SLOTS = 1024


def slot_of(key: str) -> Column:
    """Number of the slot whose state holds the key."""
    return F.pmod(F.hash(key), F.lit(SLOTS))


class InOrder:
    """Calls ``follow`` with each key's rows in order of their first ``order`` columns.

    The first column is the time in microseconds.  Of rows that agree in all order
    columns one counts.  Rows without a key only move the watermark.
    """

    def __init__(self, columns: list[str], order: int, output: list[str], follow: Follow):
        self.columns, self.order, self.output, self.follow = columns, order, output, follow

    def __call__(self, slot: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Memory and time to look again by key, waiting rows column by column, and the first time that anything is due.
        memories, waiting, due = state.get if state.exists else ("[]", "", None)
        watermark = state.getCurrentWatermarkMs()
        until = watermark * 1000
        for frame in () if state.hasTimedOut else frames:
            frame = frame[frame[self.columns[0]].notna()]
            if len(frame):
                waiting += ("," if waiting else "") + json.dumps([plain_values(frame[c]) for c in self.columns])
                first = int(frame[self.columns[1]].min())
                due = first if due is None else min(due, first)
        if not waiting and memories == "[]":
            return
        found = []
        if watermark > 0 and due is not None and due <= until:
            memories, waiting, due = self.advance(memories, waiting, until, found)
        state.update((memories, waiting, due))
        if due is not None:
            state.setTimeoutTimestamp(max(-(-due // 1000), watermark + 1))
        if found:
            yield pd.DataFrame(found, columns=self.output, dtype=object)

    def advance(self, memories: str, waiting: str, until: int, found: list[tuple]) -> tuple[str, str, int | None]:
        """Hand over all rows up to ``until``, add what comes of them to ``found``, and return the new state."""
        known = {key: (memory, again) for key, memory, again in json.loads(memories)}
        ready, later = {}, []
        for columns in json.loads(f"[{waiting}]"):
            for row in zip(*columns, strict=True):
                if row[1] <= until:
                    ready.setdefault(row[0], {})[row[1:self.order + 1]] = row[1:]
                else:
                    later.append(row)
        for key in [*ready, *(k for k, (_, again) in known.items() if again is not None and again <= until and k not in ready)]:
            memory, rows = known.get(key, (None,))[0], ready.get(key, {})
            memory, new, again = self.follow(memory and tuple(memory), [rows[at] for at in sorted(rows)], until)
            found += [(key, *row) for row in new]
            known[key] = memory, again
        looks = [row[1] for row in later] + [again for _, again in known.values() if again is not None]
        return json.dumps([(key, *kept) for key, kept in known.items()]), json.dumps([*zip(*later, strict=True)]) if later else "", min(looks, default=None)


def plain_values(column: pd.Series) -> list:
    """The column's values as Python values, with None for nulls."""
    return column.astype(object).where(column.notna(), None).tolist() if column.hasnans else column.tolist()


def plain_rows(frame: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
    """The frame's rows as tuples of Python values, with None for nulls."""
    return zip(*(plain_values(frame[c]) for c in columns), strict=True)


def follow_in_order(rows: DataFrame, key: str, row: str, order: int, output: str, follow: Follow) -> DataFrame:
    """Output rows (key first) of ``follow`` over a stream with a watermark."""
    step = InOrder([key, *T.StructType.fromDDL(row).names], order, T.StructType.fromDDL(output).names, follow)
    return rows.withColumn("slot", slot_of(key)).groupBy("slot").applyInPandasWithState(step, output, "memories STRING, waiting STRING, due BIGINT", "append", GroupStateTimeout.EventTimeTimeout)
