"""Text renderings of records, used as topic and file payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def readable_millis(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC, the fraction without trailing zeros (at least one digit)."""
    frac = F.regexp_replace(F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def render_click(user: Column, url: Column, ts_ms: Column) -> Column:
    """``Event{name='..', url='..', timestamp=..}``; a null URL renders as ``null``."""
    return F.concat(F.lit("Event{name='"), F.coalesce(user, F.lit("null")),
                    F.lit("', url='"), F.coalesce(url, F.lit("null")),
                    F.lit("', timestamp="), readable_millis(ts_ms), F.lit("}"))
