"""Serving-table row keys of the traffic metrics.

Aggregations always group on separate columns; these string keys are built
only when rows are exported, because joining parts without a separator can
make different dimension values collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def channel_key(channel: Column | str) -> Column:
    return _text(channel)


def channel_period_key(channel: Column | str, period: Column | str) -> Column:
    return F.concat(_text(channel), F.lit(":"), _text(period))


def region_key(channel, period, country, province, city) -> Column:
    """channel:period: followed by country, province and city with no separator."""
    return F.concat(_text(channel), F.lit(":"), _text(period), F.lit(":"),
                    _text(country), _text(province), _text(city))


def network_key(period, network) -> Column:
    return F.concat(_text(period), F.lit("_"), _text(network))


def browser_key(period, browser) -> Column:
    return F.concat(_text(period), F.lit(":"), _text(browser))
