"""Shop-traffic metrics per hour, day and month of the envelope time.

All six metrics are one aggregation over flagged visits expanded to the three
grains, differing in dimensions and measures:

* channel hot:  sum of envelope counts per channel over all time;
* channel PV/UV: PV sums envelope counts, UV counts first-in-period visits;
* freshness:    new (first-ever) and old (first in period, not first ever);
* region:       rows, UV, new and old per channel and place;
* network / browser: rows, new and old per carrier or browser, across channels.

``all_metrics`` computes every metric from one expansion and one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K

def _measures():
    _FIRST, _NEW = F.col("is_first"), F.col("is_new")
    return {
        "pv_sum": F.sum(F.col("count").cast("bigint")),
        "rows": F.count(F.lit(1)),
        "uv": F.count_if(_FIRST),
        "new_users": F.count_if(_NEW),
        "old_users": F.count_if(_FIRST & ~_NEW),
    }


def channel_hot(visits: DataFrame) -> DataFrame:
    """Total envelope count per channel; a channel whose counts are all 0 still appears."""
    return visits.groupBy("channel_id").agg(F.sum(F.col("count").cast("bigint")).alias("hot"))


def channel_pv_uv(expanded: DataFrame) -> DataFrame:
    m = _measures()
    return expanded.groupBy("grain", "period", "channel_id").agg(
        m["pv_sum"].alias("pv"), m["uv"].alias("uv"))


def channel_freshness(expanded: DataFrame) -> DataFrame:
    m = _measures()
    return expanded.groupBy("grain", "period", "channel_id").agg(
        m["new_users"].alias("new_users"), m["old_users"].alias("old_users"))


def channel_region(expanded: DataFrame) -> DataFrame:
    m = _measures()
    return expanded.groupBy("grain", "period", "channel_id", "country", "province", "city").agg(
        m["rows"].alias("pv"), m["uv"].alias("uv"),
        m["new_users"].alias("new_users"), m["old_users"].alias("old_users"))


def network_stats(expanded: DataFrame) -> DataFrame:
    m = _measures()
    return expanded.groupBy("grain", "period", "network").agg(
        m["rows"].alias("visits"), m["new_users"].alias("new_users"),
        m["old_users"].alias("old_users"))


def browser_stats(expanded: DataFrame) -> DataFrame:
    m = _measures()
    return expanded.groupBy("grain", "period", "browser").agg(
        m["rows"].alias("visits"), m["new_users"].alias("new_users"),
        m["old_users"].alias("old_users"))


def channel_pv_distinct_uv(visits: DataFrame, time: str = "event_time") -> DataFrame:
    """PV with UV counted per channel (distinct users of the channel in the period).

    Distinct users are found by a first aggregation on (grain, period, channel,
    user) that also carries the partial PV, then a second one per channel, so
    no set of users is ever held in one place.
    """
    from .visitors import GRAINS
    from ..functions.timekeys import period_key
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), period_key(F.col(time), g).alias("period"))
                       for g in GRAINS])
    per_user = (visits.select("channel_id", "user_id", "count", F.inline(grains))
                .groupBy("grain", "period", "channel_id", "user_id")
                .agg(F.sum(F.col("count").cast("bigint")).alias("_pv")))
    return per_user.groupBy("grain", "period", "channel_id").agg(
        F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv"))


def channel_uv_sketch(visits: DataFrame, time: str = "event_time", lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per channel and period with an HLL sketch.

    The sketch keeps exact coupons until a few thousand users and then about
    1% relative error, with state bounded per group, so it suits streams of any
    size; sketches can also be merged across batches.
    """
    from .visitors import GRAINS
    from ..functions.timekeys import period_key
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), period_key(F.col(time), g).alias("period"))
                       for g in GRAINS])
    return (visits.select("channel_id", "user_id", F.inline(grains))
            .groupBy("grain", "period", "channel_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users")))


def metric_row_keys(expanded: DataFrame) -> DataFrame:
    """Serving row keys of the region, network and browser metrics, one per metric row.

    One pass: each expanded visit is fanned out to the three dimension sets
    and the distinct groups are the metric rows.  ``dims`` lists the row's
    dimension values joined by '|', for reading.
    """
    null = F.lit(None).cast("string")
    sets = F.array(
        F.struct(F.lit("region").alias("metric"), F.col("channel_id").cast("string").alias("d1"),
                 F.col("country").alias("d2"), F.col("province").alias("d3"), F.col("city").alias("d4")),
        F.struct(F.lit("network").alias("metric"), F.col("network").alias("d1"),
                 null.alias("d2"), null.alias("d3"), null.alias("d4")),
        F.struct(F.lit("browser").alias("metric"), F.col("browser").alias("d1"),
                 null.alias("d2"), null.alias("d3"), null.alias("d4")))
    groups = expanded.select("grain", "period", F.inline(sets)).distinct()
    region = F.col("metric") == "region"
    dims = F.when(region, F.concat_ws("|", "d1", "d2", "d3", "d4")).otherwise(F.col("d1"))
    key = (F.when(region, K.region_key("d1", "period", "d2", "d3", "d4"))
           .when(F.col("metric") == "network", K.network_key("period", "d1"))
           .otherwise(K.browser_key("period", "d1")))
    return groups.select("metric", "grain", "period", dims.alias("dims"), key.alias("row_key"))


def all_metrics(expanded: DataFrame, measures: str = "all") -> DataFrame:
    """All six metrics as long serving rows ``(metric, row_key, measure, value)``.

    Each expanded visit row is fanned out once more to the four dimension sets
    (channel, region, network, browser); one aggregation computes every
    measure, and the all-time channel totals are folded from the monthly rows.

    ``measures`` selects what the rows contribute: ``"volume"`` counts views
    and visits only (visitor measures are emitted as 0, so every group with a
    visit has all its rows), ``"visitors"`` counts first-in-period, new and old
    visitors only; ``"all"`` both.  Streams add the two parts from different
    inputs.
    """
    volume = measures in ("all", "volume")
    visitors = measures in ("all", "visitors")
    null = F.lit(None).cast("string")
    sets = F.array(
        F.struct(F.lit("channel").alias("dset"), F.col("channel_id").cast("string").alias("d1"),
                 null.alias("d2"), null.alias("d3"), null.alias("d4")),
        F.struct(F.lit("region").alias("dset"), F.col("channel_id").cast("string").alias("d1"),
                 F.col("country").alias("d2"), F.col("province").alias("d3"), F.col("city").alias("d4")),
        F.struct(F.lit("network").alias("dset"), F.col("network").alias("d1"),
                 null.alias("d2"), null.alias("d3"), null.alias("d4")),
        F.struct(F.lit("browser").alias("dset"), F.col("browser").alias("d1"),
                 null.alias("d2"), null.alias("d3"), null.alias("d4")))
    zero = F.lit(0).cast("bigint")
    first = F.col("is_first") if visitors else F.lit(False)
    new = F.col("is_new") if visitors else F.lit(False)
    agg = (expanded.select("grain", "period", "count", "is_first", "is_new", F.inline(sets))
           .groupBy("dset", "grain", "period", "d1", "d2", "d3", "d4")
           .agg((F.sum(F.col("count").cast("bigint")) if volume else zero).alias("pv_sum"),
                (F.count(F.lit(1)) if volume else zero).alias("rows"),
                F.count_if(first).alias("uv"), F.count_if(new).alias("new"),
                F.count_if(first & ~new).alias("old")))

    def long(metric, key, pairs):
        return F.struct(F.lit(metric).alias("metric"), key.alias("row_key"),
                        F.array(*[F.struct(F.lit(n).alias("measure"), v.alias("value"))
                                  for n, v in pairs]).alias("vals"))

    def vol(pairs):
        return pairs if volume else [(n, v) for n, v in pairs if n in ("uv", "new", "old")]

    ch = F.col("dset") == "channel"
    metric_rows = [
        F.when(ch, long("pv_uv", K.channel_period_key("d1", "period"),
                        vol([("pv", F.col("pv_sum")), ("uv", F.col("uv"))]))),
        F.when(ch, long("freshness", K.channel_period_key("d1", "period"),
                        vol([("new", F.col("new")), ("old", F.col("old"))]))),
        F.when(F.col("dset") == "region",
               long("region", K.region_key("d1", "period", "d2", "d3", "d4"),
                    vol([("pv", F.col("rows")), ("uv", F.col("uv")), ("new", F.col("new")),
                         ("old", F.col("old"))]))),
        F.when(F.col("dset") == "network",
               long("network", K.network_key("period", "d1"),
                    vol([("count", F.col("rows")), ("new", F.col("new")), ("old", F.col("old"))]))),
        F.when(F.col("dset") == "browser",
               long("browser", K.browser_key("period", "d1"),
                    vol([("count", F.col("rows")), ("new", F.col("new")), ("old", F.col("old"))]))),
    ]
    if volume:
        metric_rows.append(F.when(ch & (F.col("grain") == "month"),
                                  long("hot", K.channel_key("d1"), [("hot", F.col("pv_sum"))])))
    per_metric = agg.select(F.explode(F.array(*metric_rows)).alias("m")).where(F.col("m").isNotNull())
    rows = per_metric.select("m.metric", "m.row_key", F.inline("m.vals"))
    return rows.groupBy("metric", "row_key", "measure").agg(F.sum("value").alias("value"))
