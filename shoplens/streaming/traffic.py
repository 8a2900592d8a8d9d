"""The six traffic metrics on a stream, exact whatever the micro-batch boundaries.

Views and totals simply add up.  Visitor measures (unique, new, returning) depend on
each user's first visit per hour, day and month and ever, which Spark's state store
keeps per user.  When a late visit turns out to be an earlier first one, the job takes
the credit back from the old first visit and gives it to the new one, along with the
new or returning status.  A batch reads the state of its own users only.

Every batch's deltas go to a ``CounterStore`` under the batch id.  Serving totals are the
store's fold, and equal the batch job's result over the same records in any arrival
order.  Undecodable records go to a quarantine table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.timekeys import GRAINS, period_key
from ..operators import envelope as E
from ..operators import traffic as T
from ..sinks.counters import CounterStore
from ..sources.topics import POSITION, stream_landing
from .clicks import LatestPerKey
from .in_order import plain_rows, slot_of, stateful_session
from .state import BatchTable

DIMENSIONS = ["channel_id", "country", "province", "city", "network", "browser"]
LANDING_SCHEMA = ("kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, topic STRING, value STRING")
VISIT = "at BIGINT, kafka_partition INT, kafka_offset BIGINT, channel_id BIGINT, country STRING, province STRING, city STRING, network STRING, browser STRING"
VISIT_COLUMNS = [field.split()[0] for field in VISIT.split(", ")]
CHANGE = "user_id BIGINT, kind STRING, grain STRING, is_new BOOLEAN, count INT, last_at BIGINT, " + VISIT
CHANGE_COLUMNS = [field.split()[0] for field in CHANGE.split(", ")]
EPOCH = datetime(1970, 1, 1)


def periods(at: int) -> dict[str, str]:
    """The UTC hour, day and month of a time in microseconds, as state keys by grain."""
    moment = (EPOCH + timedelta(microseconds=at)).isoformat()
    return {"hour": moment[:13], "day": moment[:10], "month": moment[:7]}


def moved_credits(before: dict[str, tuple], after: dict[str, tuple], grains: dict[str, str]) -> list[tuple]:
    """(kind, grain, is_new, visit) for every period whose first visit or its status changed.

    ``before`` and ``after`` hold first visits by period, and the first one ever under ''.
    """
    moved = []
    for period, grain in grains.items():
        old, new = ((firsts[period], firsts[period] == firsts[""]) if period in firsts else None for firsts in (before, after))
        if old != new:
            moved += [(kind, grain, credit[1], credit[0]) for kind, credit in (("lost", old), ("gained", new)) if credit]
    return moved


def changes_of_user(user: int, visits: list[tuple], known: dict[str, list], last: int | None) -> tuple[list[tuple], dict[str, tuple], int]:
    """The credits that move when visits arrive and the user's span, then the first visits by period and the last time."""
    earliest, grains = {"": min(visits)}, {}
    for visit in visits:
        for grain, period in periods(visit[0]).items():
            earliest[period] = min(visit, earliest.get(period, visit))
            grains[period] = grain
    if known:  # the periods of the first visit ever change if it is no longer the first one
        grains |= {period: grain for grain, period in periods(known[""][0]).items()}
    before = {period: tuple(known[period]) for period in ("", *grains) if period in known}
    after = {**before, **{period: min(first, before.get(period, first)) for period, first in earliest.items()}}
    last = max(visits)[0] if last is None else max(last, max(visits)[0])
    found = [(user, kind, grain, is_new, 0, None, *visit) for kind, grain, is_new, visit in moved_credits(before, after, grains)]
    return [*found, (user, "span", None, None, 0, last, *after[""])], known | after, last


def first_visits(slot: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps the first visits by period and the time of the last one for each user of a slot."""
    users, arrived, found = json.loads(state.get[0]) if state.exists else {}, {}, []
    for frame in frames:
        for user, count, *visit in plain_rows(frame, ["user_id", "count", *VISIT_COLUMNS]):
            arrived.setdefault(user, []).append(tuple(visit))
            found.append((user, "visit", None, None, count, None, *visit))
    for user, visits in arrived.items():
        changes, *users[str(user)] = changes_of_user(user, visits, *users.get(str(user), ({}, None)))
        found += changes
    state.update((json.dumps(users),))
    yield pd.DataFrame(found, columns=CHANGE_COLUMNS, dtype=object)


def deltas(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to the serving totals."""
    at = F.timestamp_micros("at")
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), period_key(at, g).alias("period")) for g in GRAINS])
    visits = changes.where("kind = 'visit'").select(*DIMENSIONS, "count", F.lit(False).alias("is_new"), F.lit(False).alias("is_first"), F.inline(grains))
    period = F.coalesce(*[F.when(F.col("grain") == g, period_key(at, g)) for g in GRAINS])
    credits = lambda kind: T.all_metrics(changes.where(F.col("kind") == kind).select(
        *DIMENSIONS, "count", "is_new", F.lit(True).alias("is_first"), "grain", period.alias("period")), "visitors")
    every = T.all_metrics(visits, "volume").unionByName(credits("gained")).unionByName(credits("lost").withColumn("value", -F.col("value")))
    return every.groupBy("metric", "row_key", "measure").agg(F.sum("value").alias("value"))


class TrafficStreamJob:
    """Landing folder of the browse topic -> quarantine, visitors and serving totals."""

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = stateful_session(spark)
        root = output_root.rstrip("/")
        self.visitor_rows = LatestPerKey(self.spark, f"{root}/visitors", "user_id")
        self.quarantine = BatchTable(self.spark, f"{root}/quarantine")
        self.counters = CounterStore(self.spark, f"{root}/serving", ["metric", "row_key", "measure"], ["value"])

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Store a batch.  Storing it again changes nothing."""
        changes = changes.persist()
        bad = changes.where("reason IS NOT NULL").select(*POSITION, "value", "reason").dropDuplicates(POSITION)
        self.quarantine.write(bad, batch_id)
        self.counters.write(deltas(changes), batch_id)
        spans = changes.where("kind = 'span'").select("user_id", F.timestamp_micros("at").alias("first_visit"), F.timestamp_micros("last_at").alias("last_visit"))
        self.visitor_rows.process(spans, batch_id)
        changes.unpersist()

    def totals(self) -> DataFrame:
        return self.counters.totals()

    def visitors(self) -> DataFrame:
        """First and last visit of every user."""
        return self.visitor_rows.read()

    def start(self, landing_folder: str, checkpoint: str, trigger_seconds: int | None = 3,
              available_now: bool = False, max_files_per_trigger: int | None = None,
              copies_within: str | None = None):
        """Run the job.  A record that lands again counts once, in whatever batch it comes.

        Spark's state store remembers every position seen.  ``copies_within`` bounds
        that state: then records that land later than it, by broker time, are dropped.
        """
        def landing(within: str | None) -> DataFrame:
            return stream_landing(self.spark, landing_folder, LANDING_SCHEMA, max_files_per_trigger, dedupe_within=within)

        source = landing(copies_within)
        if copies_within is None:
            source = source.dropDuplicates(POSITION)
        visits = E.parse_envelopes(source).where("reason IS NULL").select("user_id", "count", F.unix_micros("event_time").alias("at"), *POSITION, *DIMENSIONS)
        changes = visits.withColumn("slot", slot_of("user_id")).groupBy("slot").applyInPandasWithState(first_visits, CHANGE, "state STRING", "append", GroupStateTimeout.NoTimeout)
        bad = E.parse_envelopes(landing(None)).where("reason IS NOT NULL").select(*POSITION, "value", "reason")
        writer = (changes.unionByName(bad, allowMissingColumns=True).writeStream
                  .option("checkpointLocation", checkpoint).foreachBatch(self.process))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger_seconds:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        return writer.start()
