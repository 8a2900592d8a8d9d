"""User actions and logins from their topics: login context for each action, and alerts by live rules.

Both jobs take records in arrival order: by broker time, then partition and offset.
They read landing folders of the topics.  Records that don't decode go to a quarantine
table with their position and a reason.  A record without a position is a heartbeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.strict_json import has_type, integer_field, text_field, with_json_object
from .in_order import follow_in_order, stateful_session
from .state import BatchTable

LANDING_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, topic STRING, value STRING"
RULE_SCHEMA = "rule_id BIGINT, action1 STRING, action2 STRING, effective_from TIMESTAMP"
QUARANTINE_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, topic STRING, value STRING, reason STRING"
CONTEXT_SCHEMA = ("user_id STRING, kafka_partition INT, kafka_offset BIGINT, action STRING, action_ms BIGINT, login_type STRING, "
                  "ip_address STRING, login_ms BIGINT, failures_in_row BIGINT")
PAIR_SCHEMA = "user_id STRING, kafka_partition INT, kafka_offset BIGINT, first_action STRING, second_action STRING, at BIGINT"
EVENT = "at BIGINT, is_action INT, kafka_partition INT, kafka_offset BIGINT, name STRING, address STRING, event_ms BIGINT"
LOGIN, ACTION = 0, 1  # of equal broker times, logins come first


def decode_records(landing: DataFrame, required: dict[str, str]) -> DataFrame:
    """Add ``record``, the decoded value, and ``reason``, which is null if all required fields have their types."""
    parsed = with_json_object(landing, "record", "value")
    reason = F.when(F.col("value").isNull(), "null value").when(F.col("record").isNull(), "not a JSON object")
    for field, kind in required.items():
        reason = reason.when(~has_type(F.col("record"), field, kind), f"no {kind.lower()} {field}")
    return parsed.withColumn("reason", reason)


def _events(decoded: DataFrame, kind: int, name: str, address: Column) -> DataFrame:
    record = F.col("record")
    return decoded.where("reason IS NULL").select(
        text_field(record, "userId").alias("user_id"), "kafka_ts", F.unix_micros("kafka_ts").alias("at"), F.lit(kind).alias("is_action"),
        "kafka_partition", "kafka_offset", text_field(record, name).alias("name"), address.alias("address"), integer_field(record, "timestamp").alias("event_ms"))


def _latest_login(memory: tuple | None, rows: list[tuple], until: int) -> tuple[tuple, list[tuple], None]:
    """Memory: type, address and time of the latest login, and the failures in a row up to it."""
    login, found = tuple(memory) if memory else (None, None, None, 0), []
    for _, is_action, partition, offset, name, address, event_ms in rows:
        if is_action:
            found.append((partition, offset, name, event_ms, *login))
        else:
            login = (name, address, event_ms, login[3] + 1 if name == "fail" else 0)
    return login, found, None


def _consecutive(memory: tuple | None, rows: list[tuple], until: int) -> tuple[tuple, list[tuple], None]:
    """Memory: the latest action, which may be null."""
    before, found = memory[0] if memory else None, []
    for at, _, partition, offset, name, _, _ in rows:
        if before is not None and name is not None:
            found.append((partition, offset, before, name, at))
        before = name
    return (before,), found, None


class _TopicJob:
    def __init__(self, spark: SparkSession, root: str, delay: str):
        self.spark, self.root, self.delay = stateful_session(spark), root.rstrip("/"), delay

    def _landing(self, folder: str, schema: str = LANDING_SCHEMA) -> DataFrame:
        return self.spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)

    def _topic(self, folder: str, **required: str) -> DataFrame:
        return decode_records(self._landing(folder).withWatermark("kafka_ts", self.delay), {"userId": "STRING", "timestamp": "BIGINT", **required})

    def _start(self, rows: DataFrame, name: str, available_now: bool, process=None) -> StreamingQuery:
        writer = rows.writeStream.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
        return (writer.foreachBatch(process) if process else writer.format("parquet").option("path", f"{self.root}/{name}")).start()

    def _quarantine(self, topics: list[DataFrame], available_now: bool) -> StreamingQuery:
        bad = [t.where("reason IS NOT NULL AND kafka_partition IS NOT NULL").select("kafka_partition", "kafka_offset", "topic", "value", "reason") for t in topics]
        rows = bad[0]
        for more in bad[1:]:
            rows = rows.unionByName(more)
        return self._start(rows, "quarantine", available_now)

    def quarantined(self) -> DataFrame:
        """Undecodable records, each once."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self.root}/quarantine").dropDuplicates(["topic", "kafka_partition", "kafka_offset"])


class LoginContextJob(_TopicJob):
    """Gives every action the user's latest login at its arrival, and the failures in a row up to it.

    Each topic may run ahead of the other: actions wait until the logins have caught
    up. ``delay`` is how far records of one topic may be out of order.
    """

    def __init__(self, spark: SparkSession, root: str, delay: str = "10 seconds"):
        super().__init__(spark, root, delay)

    def start(self, action_folder: str, login_folder: str, available_now: bool = False) -> list[StreamingQuery]:
        actions, logins = self._topic(action_folder), self._topic(login_folder, eventType="STRING")
        events = _events(actions, ACTION, "action", F.lit(None).cast("string")).unionByName(
            _events(logins, LOGIN, "eventType", text_field(F.col("record"), "ipAddress")))
        context = follow_in_order(events, "user_id", EVENT, 4, CONTEXT_SCHEMA, _latest_login)
        return [self._start(context, "context", available_now), self._quarantine([actions, logins], available_now)]

    def context(self) -> DataFrame:
        return self.spark.read.schema(CONTEXT_SCHEMA).parquet(f"{self.root}/context")


class RuleAlertJob(_TopicJob):
    """Reports users whose last two actions match the rule in force, with the rules read as a stream.

    A rule holds from ``effective_from`` until the next one's.  It applies without a
    restart to all actions that arrive after it, provided that it reaches its folder
    within ``delay`` of taking effect.
    """

    def __init__(self, spark: SparkSession, root: str, delay: str = "10 seconds"):
        super().__init__(spark, root, delay)
        self.rules = BatchTable(self.spark, f"{self.root}/rules")
        self.found = BatchTable(self.spark, f"{self.root}/alerts")

    def start(self, action_folder: str, rule_folder: str, available_now: bool = False) -> list[StreamingQuery]:
        actions = self._topic(action_folder)
        events = _events(actions, ACTION, "action", F.lit(None).cast("string"))
        pairs = follow_in_order(events, "user_id", EVENT, 4, PAIR_SCHEMA, _consecutive)
        rules = self._landing(rule_folder, RULE_SCHEMA).where("rule_id IS NOT NULL").select(
            F.col("action1").alias("first_action"), F.col("action2").alias("second_action"), F.unix_micros("effective_from").alias("at"), "rule_id")
        both = pairs.unionByName(rules, allowMissingColumns=True)
        return [self._start(both, "alerts", available_now, self.process), self._quarantine([actions], available_now)]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's new rules, then match its pairs with all rules known by now."""
        batch = batch.persist()
        self.rules.write(batch.where("rule_id IS NOT NULL").select("first_action", "second_action", "at", "rule_id"), batch_id)
        known = self.rules.read(before=batch_id + 1).groupBy("at").agg(F.max_by(F.struct("first_action", "second_action", "rule_id"), "rule_id").alias("rule"))
        known = known.select("rule.*", F.col("at").alias("since"), F.lead("at").over(Window.orderBy("at")).alias("until"))
        pairs = batch.where("rule_id IS NULL").drop("rule_id")
        alerts = pairs.join(known, ["first_action", "second_action"]).where("at >= since AND (until IS NULL OR at < until)")
        self.found.write(alerts.select("kafka_partition", "kafka_offset", "user_id", "first_action", "second_action", "rule_id", F.timestamp_micros("at").alias("alert_ts")), batch_id)
        batch.unpersist()

    def alerts(self) -> DataFrame:
        return self.found.read().drop("batch_id")
