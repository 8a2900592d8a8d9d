"""State machines given as transition tables, run over each key's rows in order.

An event maps every state to the next one, and such maps compose.  So the rows of a
busy key are cut into buckets: a first pass finds where each bucket leads from every
state, a short scan over the buckets finds the state in which each begins, and a
second pass runs the machine in all buckets at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordered import auto_bucket

INITIAL, TERMINAL, MATCHED = "initial", "terminal", "matched"


class Machine:
    """Transitions (state, event, next state) as arrays by event and state.

    An event without a transition, or one to 'terminal', leads to 'initial'.  One to
    'matched' gives an alert and leaves the state as it is.
    """

    def __init__(self, transitions: list[tuple[str, str, str]]):
        names = [INITIAL, *(s for row in transitions for s in (row[0], row[2]))]
        self.states = [s for s in dict.fromkeys(names) if s not in (TERMINAL, MATCHED)]
        self.events = list(dict.fromkeys(event for _, event, _ in transitions))
        at = {state: i for i, state in enumerate(self.states)}
        # The last row stands for events that no transition names.
        self.leads = [[0] * len(at) for _ in range(len(self.events) + 1)]
        self.alerts = [[False] * len(at) for _ in range(len(self.events) + 1)]
        for state, event, new in transitions:
            row = self.events.index(event)
            self.alerts[row][at[state]] = new == MATCHED
            self.leads[row][at[state]] = at[state] if new == MATCHED else at.get(new, 0)


def groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches with the rows at which a new group of the given columns starts."""
    last = None
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in columns), strict=True))
        yield batch, [i for i, key in enumerate(keys) if key != (keys[i - 1] if i else last)]
        last = keys[-1] if keys else last


def run_machine(rows: DataFrame, key: str, order: str, event: str, transitions: list[tuple[str, str, str]], bucket_width: int | None = None) -> DataFrame:
    """The rows that raise an alert, with ``state``, the state before each.

    ``order`` is a whole number that differs between the rows of a key.  Events compare
    exactly; a null event has no transition.  Rows with a null key form one group.
    """
    machine = Machine(transitions)
    codes = F.coalesce(*[F.when(F.col(event) == e, i) for i, e in enumerate(machine.events)], F.lit(len(machine.events)))
    coded = rows.withColumns({"_group": F.coalesce(F.col(key).cast("string"), F.lit("")), "_null": F.col(key).isNull(), "_event": codes.cast("int")})
    coded = coded.withColumn("_bucket", auto_bucket(rows, order, bucket_width))
    part = ["_group", "_null", "_bucket"]

    def bucket_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where each bucket leads from every state."""
        now, whole = None, list(range(len(machine.states)))
        for batch, starts in groups(batches, part):
            found, begin = [], set(starts)
            keys = [batch[c] for c in part]
            for i, code in enumerate(batch["_event"].to_pylist()):
                if i in begin:
                    found.append((now, whole))
                    now, whole = tuple(k[i].as_py() for k in keys), list(range(len(machine.states)))
                leads = machine.leads[code]
                whole = [leads[s] for s in whole]
            yield map_rows([f for f in found if f[0]])
        if now:
            yield map_rows([(now, whole)])

    def first_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state in which each bucket of a key begins."""
        state = 0
        for batch, starts in groups(batches, part[:2]):
            begin, found = set(starts), []
            for i, leads in enumerate(batch["_leads"].to_pylist()):
                state = 0 if i in begin else state
                found.append(state)
                state = leads[state]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in part), pa.array(found, pa.int32())], names=[*part, "_first"])

    def alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = 0
        for batch, starts in groups(batches, part):
            begin, first, hits, states = set(starts), batch["_first"].to_pylist(), [], []
            for i, code in enumerate(batch["_event"].to_pylist()):
                state = first[i] if i in begin else state
                if machine.alerts[code][state]:
                    hits.append(i)
                    states.append(machine.states[state])
                state = machine.leads[code][state]
            chosen = batch.take(pa.array(np.array(hits, np.int64)))
            yield pa.RecordBatch.from_arrays([*(chosen[c] for c in kept), pa.array(states, pa.string())], names=[*kept, "state"])

    def map_rows(found: list[tuple[tuple, list[int]]]) -> pa.RecordBatch:
        columns = [pa.array([f[0][i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.bool_(), pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([leads for _, leads in found], pa.list_(pa.int32()))], names=[*part, "_leads"])

    kept = [c for c in rows.columns if c != "state"]
    keys = "_group string, _null boolean, _bucket long"
    maps = coded.select(*part, order, "_event").repartition(*part).sortWithinPartitions(*part, order).mapInArrow(bucket_maps, f"{keys}, _leads array<int>")
    begins = maps.repartition("_group", "_null").sortWithinPartitions(*part).mapInArrow(first_states, f"{keys}, _first int")
    schema = T.StructType([rows.schema[c] for c in kept]).add("state", "string")
    return coded.join(begins, part).repartition(*part).sortWithinPartitions(*part, order).mapInArrow(alerts, schema)
