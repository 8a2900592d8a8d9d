"""Browse envelopes: decoding topic values into typed visits, and wrapping bodies.

Wire format: the topic value is JSON ``{"count": INT, "message": STRING,
"timeStamp": ms}``; ``message`` is JSON text of one browse event with twelve
fields.  Older producers spell the time key ``timestemp``; both are read.
Ids may arrive as JSON numbers or digit strings, so every field is first read
as text with an explicit schema and then validated and cast natively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import with_evaluated
from ..functions.strict_json import has_type, json_object
from ..sources.tables import spread

# Browse event fields: wire name, column name, kind.
BROWSE_FIELDS = [
    ("channelID", "channel_id", "id"),
    ("categoryID", "category_id", "id"),
    ("produceID", "product_id", "id"),
    ("userID", "user_id", "id"),
    ("country", "country", "text"),
    ("province", "province", "text"),
    ("city", "city", "text"),
    ("network", "network", "text"),
    ("source", "source", "text"),
    ("browserType", "browser", "text"),
    ("entryTime", "entry_time", "time"),
    ("leaveTime", "leave_time", "time"),
]

ENVELOPE_SCHEMA = "count INT, message STRING, timeStamp STRING, timestemp STRING"
EVENT_SCHEMA = ", ".join(f"{wire} STRING" for wire, _, _ in BROWSE_FIELDS)

_INTEGER = r"^-?[0-9]+\z"
# A message that is text. Quotes inside it are escaped, so a second key of that name lies
# in another object.
_TEXT_MESSAGE = r'(?<!\\)"message"\s*:\s*"'
_SECOND_MESSAGE = r'(?s)(?<!\\)"message".*(?<!\\)"message"'
_LAST_MILLIS = (2**63 - 1) // 1000  # timestamps hold microseconds

POSITION_COLUMNS = ["kafka_partition", "kafka_offset"]

VISIT_COLUMNS = (["kafka_partition", "kafka_offset", "count", "event_time"]
                 + [name for _, name, _ in BROWSE_FIELDS])


def _integer_text(text: Column, cast: str) -> Column:
    """Text that is an optionally signed run of digits and fits ``cast``."""
    return text.rlike(_INTEGER) & text.try_cast(cast).isNotNull()


def _time_text(text: Column) -> Column:
    """Integer text that a timestamp can hold as milliseconds."""
    return _integer_text(text, "bigint") & text.try_cast("bigint").between(-_LAST_MILLIS, _LAST_MILLIS)


def _whole_object(text: Column, schema: str) -> Column:
    """The parsed object, or null if the text is anything but one object.

    ``from_json`` ignores what follows the first value.  So the text is parsed as the
    first item of an array that a known second item closes.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":true}]')), f"array<struct<{schema}, _end BOOLEAN>>")
    return F.transform(F.array(items), lambda i: F.when((F.size(i) == 2) & i[1]["_end"], i[0]))[0]


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """Decode every landing row; ``reason`` is null for a valid row.

    Keeps the position columns, ``kafka_ts`` and ``value`` and adds the typed
    visit columns (null where invalid).
    """
    staged = with_evaluated(raw, _env=_whole_object(F.col("value"), ENVELOPE_SCHEMA))
    staged = with_evaluated(
        staged.withColumn("_count", F.col("_env.count")).withColumn("_msg", F.col("_env.message"))
        .withColumn("_time", F.coalesce("_env.timeStamp", "_env.timestemp")),
        _evt=_whole_object(F.col("_env.message"), EVENT_SCHEMA))
    value = F.col("value")
    text_message = F.when(value.rlike(_SECOND_MESSAGE), has_type(json_object(value), "message", "STRING")).otherwise(value.rlike(_TEXT_MESSAGE))

    checks: list[tuple[Column, str]] = [
        (F.col("value").isNull(), "null value"),
        (F.col("_env").isNull(), "undecodable envelope"),
        (F.col("_count").isNull(), "count is not an integer"),
        (~_time_text(F.col("_time")), "missing or bad envelope time"),
        (F.col("_msg").isNull(), "missing message"),
        (F.col("_evt").isNull() | ~text_message, "undecodable message"),
    ]
    for wire, _, kind in BROWSE_FIELDS:
        field = F.col(f"_evt.{wire}")
        checks.append((field.isNull(), f"missing {wire}"))
        if kind in ("id", "time"):
            checks.append((~(_time_text(field) if kind == "time" else _integer_text(field, "bigint")), f"bad {wire}"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(True)), F.lit(text)).otherwise(reason)

    out = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    typed = [
        F.when(valid, F.col("_count")).alias("count"),
        F.when(valid, F.timestamp_millis(F.col("_time").try_cast("bigint"))).alias("event_time"),
    ]
    for wire, name, kind in BROWSE_FIELDS:
        field = F.col(f"_evt.{wire}")
        if kind == "id":
            typed.append(F.when(valid, field.try_cast("bigint")).alias(name))
        elif kind == "time":
            typed.append(F.when(valid, F.timestamp_millis(field.try_cast("bigint"))).alias(name))
        else:
            typed.append(F.when(valid, field).alias(name))
    return out.select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason", *typed)


def decode_envelopes(raw: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split landing rows into ``(visits, quarantine)``.

    ``visits`` has one row per distinct (kafka_partition, kafka_offset) that
    decodes, with the columns of ``VISIT_COLUMNS`` plus ``kafka_ts``;
    ``quarantine`` keeps the position, the raw value and the reason of every
    other record.  Landing is at-least-once, so copies of a record (same
    partition and offset) are collapsed when ``dedupe`` is set.
    """
    parsed = parse_envelopes(spread(raw))
    visits = parsed.where(F.col("reason").isNull()).select(*VISIT_COLUMNS, "kafka_ts")
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")
    if dedupe:
        visits = visits.dropDuplicates(POSITION_COLUMNS)
        quarantine = quarantine.dropDuplicates(POSITION_COLUMNS)
    return visits, quarantine


def browse_body(df: DataFrame) -> Column:
    """JSON text of the twelve browse fields under their wire names; ids and times as numbers."""
    parts = []
    for wire, name, kind in BROWSE_FIELDS:
        col = F.col(name)
        if kind == "time":
            col = F.unix_millis(col)
        parts.append(col.alias(wire))
    return F.to_json(F.struct(*parts))


def envelope_text(visits: DataFrame, receive_ts: str = "kafka_ts") -> Column:
    """Envelope JSON with count 1, the receive time in ms under ``timeStamp`` and the body."""
    return F.to_json(F.struct(
        F.lit(1).alias("count"),
        F.unix_millis(F.col(receive_ts)).alias("timeStamp"),
        browse_body(visits).alias("message")))


def wrap_envelopes(visits: DataFrame, receive_ts: str = "kafka_ts") -> DataFrame:
    """Wrap each browse body in an envelope with count 1 and the receive time.

    The receive time is ``receive_ts`` truncated to milliseconds.
    """
    return visits.select("kafka_partition", "kafka_offset", envelope_text(visits, receive_ts).alias("envelope"))
