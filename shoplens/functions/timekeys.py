"""Time conversions and period keys.

Period keys are UTC (the session time zone) and always use the 24-hour clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period key formats per grain: hour, day and month.
GRAIN_FORMATS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "month": "yyyyMM"}
GRAINS = ("hour", "day", "month")

# Blank text: empty or only white space, including tab and ideographic space.
BLANK_PATTERN = r"^[\s\x0B\p{Z}]*$"


def millis_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping milliseconds."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def seconds_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds (floor)."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_seconds(F.floor(col / F.lit(1000)))


def ts_to_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds (microseconds are truncated)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def period_key(ts: Column | str, grain: str) -> Column:
    """Format a timestamp as the hour, day or month key of its UTC period."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, GRAIN_FORMATS[grain])


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | text.rlike(BLANK_PATTERN)


def java_split(text: Column, pattern: str) -> Column:
    """Split like Java's ``String.split(regex)``: trailing empty pieces are dropped.

    An empty input gives one empty piece; an input made only of separators
    gives no pieces.
    """
    pieces = F.split(text, pattern, -1)
    non_empty_from_end = F.array_position(
        F.reverse(F.transform(pieces, lambda p: p != F.lit(""))), F.lit(True))
    keep = F.when(non_empty_from_end > 0,
                  F.size(pieces) - non_empty_from_end + F.lit(1)).otherwise(F.lit(0))
    return (F.when(text.isNull(), F.lit(None))
            .when(text == F.lit(""), F.array(F.lit("")))
            .otherwise(F.slice(pieces, F.lit(1), keep.cast("int"))))


def compact_day(text: Column) -> Column:
    """Day key of ``yyyy-MM-dd HH:mm:ss`` text: the date part without '-'.

    Null when the text is blank or has no time part after a single space.
    Digits are not validated.
    """
    pieces = java_split(text, " ")
    return F.when(~is_blank(text) & (F.size(pieces) > 1),
                  F.regexp_replace(F.get(pieces, 0), "-", ""))


def compact_stamp(text: Column) -> Column:
    """Full compact stamp: the day key followed by the time part without ':'."""
    pieces = java_split(text, " ")
    return F.when(~is_blank(text) & (F.size(pieces) > 1),
                  F.concat(F.regexp_replace(F.get(pieces, 0), "-", ""),
                           F.regexp_replace(F.get(pieces, 1), ":", "")))
