"""Order payment timeouts on a stream, with per-order state and event-time timers.

Creations and payments of an order wait in Spark's state store.  A creation is
decided once the watermark has passed its next payment or its deadline, when no
earlier row can arrive any more.  So the order of arrival doesn't matter, and a
payment may come before its creation.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = ("order_id string, create_seq bigint, user_id string, create_ms bigint, status string, "
                 "pay_ms bigint")
STATE_SCHEMA = "waiting string"


def _decided(waiting: list[list], watermark_ms: int, limit_ms: int) -> tuple[list[tuple], list[list], int | None]:
    """Split waiting rows (ts_ms, seq, event_type, user_id), in order: results, what still waits, and the next time to look."""
    results, still, times, pay_ms = [], [], [], None
    for row in reversed(waiting):
        ts_ms, seq, event_type, user_id = row
        if event_type == "pay":
            pay_ms = ts_ms
            due = ts_ms
        else:
            paid = pay_ms is not None and pay_ms - ts_ms < limit_ms
            due = pay_ms if paid else ts_ms + limit_ms
            if due < watermark_ms:
                results.append((seq, user_id, ts_ms, "paid" if paid else "timeout", pay_ms if paid else None))
        if due >= watermark_ms:
            still.append(row)
            times.append(due)
    # A payment is needed as long as a creation before it waits.
    oldest = min((r[0] for r in still if r[2] == "create"), default=None)
    if oldest is not None:
        still += [r for r in waiting if r[2] == "pay" and r[0] >= oldest and r not in still]
    return results, sorted(still), min(times, default=None)


def _timeouts(key, batches: Iterator[pd.DataFrame], state: GroupState, limit_ms: int):
    waiting = json.loads(state.get[0]) if state.exists else []
    if not state.hasTimedOut:
        for rows in batches:
            rows = rows[rows["event_type"].isin(["create", "pay"])]
            waiting += [[int(t), int(s), e, u] for t, s, e, u in zip(rows["ts_ms"], rows["seq"], rows["event_type"], rows["user_id"], strict=True)]
    watermark = state.getCurrentWatermarkMs()
    results, waiting, look_at = _decided(sorted(waiting), watermark, limit_ms)
    if waiting:
        state.update((json.dumps(waiting),))
        state.setTimeoutTimestamp(max(look_at, watermark + 1))
    elif state.exists:
        state.remove()
    frame = pd.DataFrame([(key[0], *r) for r in results], columns=["order_id", "create_seq", "user_id", "create_ms", "status", "pay_ms"])
    frame["pay_ms"] = frame["pay_ms"].astype("Int64")
    yield frame


def payment_timeouts(orders: DataFrame, limit_ms: int = 900000, delay: str = "1 minute") -> DataFrame:
    """Paid or timed-out creations of an order event stream (append mode)."""
    timed = orders.withColumn("_ts", F.timestamp_millis("ts_ms")).withWatermark("_ts", delay)
    return (timed.groupBy("order_id")
            .applyInPandasWithState(lambda k, it, s: _timeouts(k, it, s, limit_ms), OUTPUT_SCHEMA,
                                    STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))
