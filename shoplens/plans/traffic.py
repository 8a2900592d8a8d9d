"""Traffic jobs over the landing copy of the browse topic (``browse_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelope as E
from ..operators import traffic as T
from ..operators import visitors as V
from ..sources.tables import read_table

BROWSE_TABLE = "browse_messages"


def decoded_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, deduplicated browse visits (typed rows of the browse topic)."""
    visits, _ = E.decode_envelopes(read_table(spark, tables_dir, BROWSE_TABLE))
    return visits.select(*E.VISIT_COLUMNS)


def browse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse records that do not decode, with position and reason."""
    _, quarantine = E.decode_envelopes(read_table(spark, tables_dir, BROWSE_TABLE))
    return quarantine


def flagged_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded visits with site-wide visitor flags, computed once for all metrics."""
    visits, _ = E.decode_envelopes(read_table(spark, tables_dir, BROWSE_TABLE), dedupe=False)
    flagged = V.visitor_flags(visits)
    # Landing copies share user, hour and position: removing them here reuses the join's partitioning.
    return flagged.dropDuplicates(["user_id", "_hour", "kafka_partition", "kafka_offset"]).drop("_hour")


def visitor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visit: first-ever and first-in-period flags and the user's first and last visit."""
    return flagged_visits(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "user_id", "event_time", *V.FLAG_COLUMNS,
        "first_visit", "last_visit")


def visitor_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user state table: first and last visit time."""
    visits, _ = E.decode_envelopes(read_table(spark, tables_dir, BROWSE_TABLE))
    return visits.groupBy("user_id").agg(F.min("event_time").alias("first_visit"),
                                         F.max("event_time").alias("last_visit"))


def grain_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.expand_grains(flagged_visits(spark, tables_dir))


def visit_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit three times: hour, day and month period with its first flag."""
    return grain_rows(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "grain", "period", "is_first", "is_new")


def visit_period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.period_keys(decoded_visits(spark, tables_dir)).select(
        "kafka_partition", "kafka_offset", "hour_key", "day_key", "month_key")


def wrapped_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits, _ = E.decode_envelopes(read_table(spark, tables_dir, BROWSE_TABLE))
    return E.wrap_envelopes(visits)


def channel_hot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_hot(decoded_visits(spark, tables_dir))


def channel_pv_uv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_pv_uv(grain_rows(spark, tables_dir))


def channel_freshness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_freshness(grain_rows(spark, tables_dir))


def channel_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_region(grain_rows(spark, tables_dir))


def network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.network_stats(grain_rows(spark, tables_dir))


def browser_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.browser_stats(grain_rows(spark, tables_dir))


def channel_distinct_uv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_pv_distinct_uv(decoded_visits(spark, tables_dir))


def channel_uv_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.channel_uv_sketch(decoded_visits(spark, tables_dir))


def traffic_serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six metrics from one decode, one flag pass and one aggregation."""
    return T.all_metrics(grain_rows(spark, tables_dir))


def serving_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.metric_row_keys(grain_rows(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landing tables.

VALID_VISITS_CTE = """
raw AS (SELECT DISTINCT kafka_partition, kafka_offset, value FROM browse_messages),
env AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.count') END AS c_txt,
         CASE WHEN json_valid(value) THEN coalesce(json_extract_string(value, '$.timeStamp'),
                                                   json_extract_string(value, '$.timestemp')) END AS t_txt,
         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END AS msg
  FROM raw),
fields AS (
  SELECT kafka_partition, kafka_offset, c_txt, t_txt,
         json_extract_string(m, '$.channelID') AS channelID,
         json_extract_string(m, '$.categoryID') AS categoryID,
         json_extract_string(m, '$.produceID') AS produceID,
         json_extract_string(m, '$.userID') AS userID,
         json_extract_string(m, '$.country') AS country,
         json_extract_string(m, '$.province') AS province,
         json_extract_string(m, '$.city') AS city,
         json_extract_string(m, '$.network') AS network,
         json_extract_string(m, '$.source') AS source,
         json_extract_string(m, '$.browserType') AS browserType,
         json_extract_string(m, '$.entryTime') AS entryTime,
         json_extract_string(m, '$.leaveTime') AS leaveTime
  FROM (SELECT *, CASE WHEN json_valid(msg) THEN msg END AS m FROM env)),
visits AS (
  SELECT kafka_partition, kafka_offset,
         CAST(c_txt AS INTEGER) AS count,
         epoch_ms(CAST(t_txt AS BIGINT)) AS event_time,
         CAST(channelID AS BIGINT) AS channel_id,
         CAST(categoryID AS BIGINT) AS category_id,
         CAST(produceID AS BIGINT) AS product_id,
         CAST(userID AS BIGINT) AS user_id,
         country, province, city, network, source, browserType AS browser,
         epoch_ms(CAST(entryTime AS BIGINT)) AS entry_time,
         epoch_ms(CAST(leaveTime AS BIGINT)) AS leave_time
  FROM fields
  WHERE regexp_full_match(c_txt, '-?[0-9]+') AND TRY_CAST(c_txt AS INTEGER) IS NOT NULL
    AND regexp_full_match(t_txt, '-?[0-9]+') AND TRY_CAST(t_txt AS BIGINT) IS NOT NULL
    AND regexp_full_match(channelID, '-?[0-9]+') AND TRY_CAST(channelID AS BIGINT) IS NOT NULL
    AND regexp_full_match(categoryID, '-?[0-9]+') AND TRY_CAST(categoryID AS BIGINT) IS NOT NULL
    AND regexp_full_match(produceID, '-?[0-9]+') AND TRY_CAST(produceID AS BIGINT) IS NOT NULL
    AND regexp_full_match(userID, '-?[0-9]+') AND TRY_CAST(userID AS BIGINT) IS NOT NULL
    AND regexp_full_match(entryTime, '-?[0-9]+') AND TRY_CAST(entryTime AS BIGINT) IS NOT NULL
    AND regexp_full_match(leaveTime, '-?[0-9]+') AND TRY_CAST(leaveTime AS BIGINT) IS NOT NULL
    AND country IS NOT NULL AND province IS NOT NULL AND city IS NOT NULL
    AND network IS NOT NULL AND source IS NOT NULL AND browserType IS NOT NULL),
flags AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY event_time, kafka_partition, kafka_offset) = 1 AS is_new,
    row_number() OVER (PARTITION BY user_id, date_trunc('hour', event_time)
                       ORDER BY event_time, kafka_partition, kafka_offset) = 1 AS first_in_hour,
    row_number() OVER (PARTITION BY user_id, date_trunc('day', event_time)
                       ORDER BY event_time, kafka_partition, kafka_offset) = 1 AS first_in_day,
    row_number() OVER (PARTITION BY user_id, date_trunc('month', event_time)
                       ORDER BY event_time, kafka_partition, kafka_offset) = 1 AS first_in_month,
    min(event_time) OVER (PARTITION BY user_id) AS first_visit,
    max(event_time) OVER (PARTITION BY user_id) AS last_visit
  FROM visits),
grains AS (
  SELECT *, 'hour' AS grain, strftime(event_time, '%Y%m%d%H') AS period, first_in_hour AS is_first FROM flags
  UNION ALL
  SELECT *, 'day', strftime(event_time, '%Y%m%d'), first_in_day FROM flags
  UNION ALL
  SELECT *, 'month', strftime(event_time, '%Y%m'), first_in_month FROM flags)
"""

DECODED_VISITS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT kafka_partition, kafka_offset, count, event_time, channel_id, category_id, product_id, user_id,
       country, province, city, network, source, browser, entry_time, leave_time FROM visits"""

VISITOR_STATE_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT kafka_partition, kafka_offset, user_id, event_time, is_new, first_in_hour, first_in_day,
       first_in_month, first_visit, last_visit FROM flags"""

VISIT_GRAINS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT kafka_partition, kafka_offset, grain, period, is_first, is_new FROM grains"""

VISIT_PERIOD_KEYS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT kafka_partition, kafka_offset, strftime(event_time, '%Y%m%d%H') AS hour_key,
       strftime(event_time, '%Y%m%d') AS day_key, strftime(event_time, '%Y%m') AS month_key FROM visits"""

CHANNEL_HOT_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT channel_id, CAST(sum(count) AS BIGINT) AS hot FROM visits GROUP BY channel_id"""

CHANNEL_PV_UV_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, channel_id, CAST(sum(count) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE is_first) AS BIGINT) AS uv
FROM grains GROUP BY grain, period, channel_id"""

CHANNEL_FRESHNESS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, channel_id,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS old_users
FROM grains GROUP BY grain, period, channel_id"""

CHANNEL_REGION_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, channel_id, country, province, city,
       CAST(count(*) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE is_first) AS BIGINT) AS uv,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS old_users
FROM grains GROUP BY grain, period, channel_id, country, province, city"""

NETWORK_STATS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, network, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS old_users
FROM grains GROUP BY grain, period, network"""

BROWSER_STATS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, browser, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS old_users
FROM grains GROUP BY grain, period, browser"""

CHANNEL_DISTINCT_UV_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT grain, period, channel_id, CAST(sum(count) AS BIGINT) AS pv,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM grains GROUP BY grain, period, channel_id"""

SERVING_ROW_KEYS_SQL = "WITH " + VALID_VISITS_CTE + """
, region AS (SELECT DISTINCT grain, period, channel_id, country, province, city FROM grains),
network AS (SELECT DISTINCT grain, period, network FROM grains),
browser AS (SELECT DISTINCT grain, period, browser FROM grains)
SELECT 'region' AS metric, grain, period,
       concat_ws('|', CAST(channel_id AS VARCHAR), country, province, city) AS dims,
       CAST(channel_id AS VARCHAR) || ':' || period || ':' || country || province || city AS row_key
FROM region
UNION ALL
SELECT 'network', grain, period, network, period || '_' || network FROM network
UNION ALL
SELECT 'browser', grain, period, browser, period || ':' || browser FROM browser"""

VISITOR_FIRST_LAST_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT user_id, min(event_time) AS first_visit, max(event_time) AS last_visit FROM visits GROUP BY user_id"""

TRAFFIC_SERVING_ROWS_SQL = "WITH " + VALID_VISITS_CTE + """
, longrows AS (
  SELECT 'hot' AS metric, CAST(channel_id AS VARCHAR) AS row_key, 'hot' AS measure,
         CAST(sum(count) AS BIGINT) AS value
  FROM visits GROUP BY channel_id
  UNION ALL
  SELECT 'pv_uv', CAST(channel_id AS VARCHAR) || ':' || period, m.measure, m.value
  FROM (SELECT channel_id, period, CAST(sum(count) AS BIGINT) AS pv,
               CAST(count(*) FILTER (WHERE is_first) AS BIGINT) AS uv
        FROM grains GROUP BY grain, period, channel_id) g,
       LATERAL (SELECT 'pv' AS measure, pv AS value UNION ALL SELECT 'uv', uv) m
  UNION ALL
  SELECT 'freshness', CAST(channel_id AS VARCHAR) || ':' || period, m.measure, m.value
  FROM (SELECT channel_id, period,
               CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n,
               CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS o
        FROM grains GROUP BY grain, period, channel_id) g,
       LATERAL (SELECT 'new' AS measure, n AS value UNION ALL SELECT 'old', o) m
  UNION ALL
  SELECT 'region', CAST(channel_id AS VARCHAR) || ':' || period || ':' || country || province || city,
         m.measure, m.value
  FROM (SELECT channel_id, period, country, province, city, CAST(count(*) AS BIGINT) AS pv,
               CAST(count(*) FILTER (WHERE is_first) AS BIGINT) AS uv,
               CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n,
               CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS o
        FROM grains GROUP BY grain, period, channel_id, country, province, city) g,
       LATERAL (SELECT 'pv' AS measure, pv AS value UNION ALL SELECT 'uv', uv
                UNION ALL SELECT 'new', n UNION ALL SELECT 'old', o) m
  UNION ALL
  SELECT 'network', period || '_' || network, m.measure, m.value
  FROM (SELECT period, network, CAST(count(*) AS BIGINT) AS c,
               CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n,
               CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS o
        FROM grains GROUP BY grain, period, network) g,
       LATERAL (SELECT 'count' AS measure, c AS value UNION ALL SELECT 'new', n UNION ALL SELECT 'old', o) m
  UNION ALL
  SELECT 'browser', period || ':' || browser, m.measure, m.value
  FROM (SELECT period, browser, CAST(count(*) AS BIGINT) AS c,
               CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS n,
               CAST(count(*) FILTER (WHERE is_first AND NOT is_new) AS BIGINT) AS o
        FROM grains GROUP BY grain, period, browser) g,
       LATERAL (SELECT 'count' AS measure, c AS value UNION ALL SELECT 'new', n UNION ALL SELECT 'old', o) m)
SELECT metric, row_key, measure, CAST(sum(value) AS BIGINT) AS value
FROM longrows GROUP BY metric, row_key, measure"""


# ---------------------------------------------------------------------------
# Decode once, report many times.

def write_decoded_visits(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Decode and flag the browse topic once and store the result for all reports.

    Writes ``visits`` (flagged, deduplicated, partitioned by UTC day) and
    ``quarantine`` below ``out_dir``.  Every report then reads only the columns
    it needs from the stored visits instead of parsing JSON again.
    """
    raw = read_table(spark, tables_dir, BROWSE_TABLE)
    visits, quarantine = E.decode_envelopes(raw, dedupe=False)
    flagged = (V.visitor_flags(visits)
               .dropDuplicates(["user_id", "_hour", "kafka_partition", "kafka_offset"]).drop("_hour"))
    (flagged.withColumn("day", F.date_format("event_time", "yyyy-MM-dd"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/visits"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def reports_from_decoded(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The traffic reports over visits stored by ``write_decoded_visits``."""
    flagged = spark.read.parquet(f"{out_dir}/visits").drop("day")
    g = V.expand_grains(flagged)
    return {
        "channel_hot": T.channel_hot(flagged),
        "channel_pv_uv": T.channel_pv_uv(g),
        "channel_freshness": T.channel_freshness(g),
        "channel_region": T.channel_region(g),
        "network": T.network_stats(g),
        "browser": T.browser_stats(g),
        "serving_rows": T.all_metrics(g),
    }

ENVELOPE_JSON_SQL = """CAST(json_object('count', 1, 'timeStamp', epoch_ms(kafka_ts),
  'message', CAST(json_object('channelID', channel_id, 'categoryID', category_id, 'produceID', product_id,
                              'userID', user_id, 'country', country, 'province', province, 'city', city,
                              'network', network, 'source', source, 'browserType', browser,
                              'entryTime', epoch_ms(entry_time), 'leaveTime', epoch_ms(leave_time)) AS VARCHAR))
  AS VARCHAR)"""

VISITS_WITH_TS_CTE = VALID_VISITS_CTE.replace(
    "SELECT DISTINCT kafka_partition, kafka_offset, value FROM browse_messages",
    "SELECT DISTINCT kafka_partition, kafka_offset, value, kafka_ts FROM browse_messages").replace(
    "SELECT kafka_partition, kafka_offset,\n         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.count')",
    "SELECT kafka_partition, kafka_offset, kafka_ts,\n         CASE WHEN json_valid(value) THEN json_extract_string(value, '$.count')").replace(
    "SELECT kafka_partition, kafka_offset, c_txt, t_txt,", "SELECT kafka_partition, kafka_offset, kafka_ts, c_txt, t_txt,").replace(
    "  SELECT kafka_partition, kafka_offset,\n         CAST(c_txt AS INTEGER) AS count,",
    "  SELECT kafka_partition, kafka_offset, kafka_ts,\n         CAST(c_txt AS INTEGER) AS count,")

WRAPPED_ENVELOPES_SQL = "WITH " + VISITS_WITH_TS_CTE + """
SELECT kafka_partition, kafka_offset, """ + ENVELOPE_JSON_SQL + """ AS envelope FROM visits"""
