"""Business reports that bring several sources together: retention, sessions, the
product funnel and the stored order report."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cdc as C
from ..operators import orders as O
from ..operators import sessions as S
from ..operators.envelope import decode_envelopes
from ..session import work_path
from ..sinks.files import write_text_lines
from ..sources.tables import read_table
from .cdc import _DAY, _PAID, REPLICA_CTE, decoded_changes, replicas
from .traffic import VALID_VISITS_CTE

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors of each first day come back on every later day.

    Visits shrink to one row per user and day first, so a busy user weighs no
    more than any other.
    """
    visits, _ = decode_envelopes(read_table(spark, tables_dir, "browse_messages"))
    days = visits.select("user_id", F.to_date("event_time").alias("day")).distinct()
    cohorts = days.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort", F.datediff("day", "cohort").alias("days_later")).agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.select(F.date_format("cohort", "yyyyMMdd").alias("cohort_day"), "days_later", "visitors", size.alias("cohort_size"))


def session_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click sessions, ended by an hour without clicks, and the orders created in each."""
    sessions = S.click_sessions(read_table(spark, tables_dir, "click_events"))
    created = read_table(spark, tables_dir, "order_events").where(F.col("event_type") == "create")
    return S.with_orders(sessions, created)


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, visitors, cart entries, orders, paid orders and revenue per product and day."""
    visits, _ = decode_envelopes(read_table(spark, tables_dir, "browse_messages"))
    viewed = (visits.groupBy(F.date_format("event_time", "yyyyMMdd").alias("day"), "product_id", "user_id")
              .agg(F.count("*").alias("views"))
              .select("day", "product_id", "views", F.lit(1).alias("visitors")))
    value = lambda name: F.col("columns").getItem(name)
    is_order = F.col("table_name") == "orderRecord"
    paid = is_order & O.is_paid(value("payTime"))
    amount = F.trim(value("payAmount"))
    bought = (replicas(spark, tables_dir).where(F.col("table_name").isin("shopCartAnalysis", "orderRecord"))
              .select(O.creation_day(F.when(is_order, value("createTime")).otherwise(value("addTime"))).alias("day"),
                      F.trim(value("commodityId")).try_cast("bigint").alias("product_id"),
                      (~is_order).cast("int").alias("carts"), is_order.cast("int").alias("orders"), paid.cast("int").alias("paid"),
                      F.when(paid & amount.rlike(DECIMAL_TEXT), amount.try_cast("double")).alias("revenue"))
              .where(F.col("product_id").isNotNull()))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (viewed.unionByName(bought, allowMissingColumns=True).groupBy("day", "product_id")
            .agg(*map(total, ("views", "visitors", "carts", "orders", "paid", "revenue"))))


def refreshed_order_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """From log entries to the stored report of paid and unpaid orders per day and product.

    The change lines, the order replica and the report are written below ``root``.
    Each run stores a new version of the last two, and readers take the newest, so
    running again replaces the report's rows.
    """
    root = root or work_path(spark, "order-report", unique=True)
    entries = read_table(spark, tables_dir, "binlog_entries").where(F.col("table_name") == "orderRecord")
    version = time.time_ns()
    write_text_lines(C.normalize_entries(entries), f"{root}/lines/version={version}", 1_000_000)
    C.fold_replica(*C.entry_cells(entries)).write.parquet(f"{root}/orders/version={version}")
    value = lambda name: F.col("columns").getItem(name)
    orders = newest_version(spark, f"{root}/orders").select(
        value("createTime").alias("create_time"), value("payTime").alias("pay_time"),
        F.trim(value("commodityId")).try_cast("int").alias("commodity_id"))
    report = O.conversion_counts(orders).select(
        F.concat_ws(":", "day", "commodity_id").alias("row_key"), F.col("paid").alias("transactionCount"), F.col("unpaid").alias("unTransactionCount"))
    report.write.parquet(f"{root}/report/version={version}")
    return newest_version(spark, f"{root}/report")


def newest_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the latest run stored below ``path``."""
    stored = spark.read.parquet(path)
    newest = stored.select(F.max("version")).first()[0]
    return stored.where(F.col("version") == F.lit(newest)).drop("version")


def compacted_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The change history cut down to the cells and delete markers that still matter, as stored."""
    path = root or work_path(spark, "compacted-history", unique=True)
    C.compacted_changes(decoded_changes(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

VISITOR_RETENTION_SQL = "WITH " + VALID_VISITS_CTE + """,
days AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM visits),
firsts AS (SELECT user_id, min(day) AS cohort FROM days GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y%m%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS days_later,
       count(*) AS visitors, any_value(cohort_size) AS cohort_size
FROM days JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day"""

SESSION_CONVERSION_SQL = """
WITH gaps AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS gap FROM click_events),
numbered AS (SELECT *, sum(CASE WHEN gap < 3600000 THEN 0 ELSE 1 END)
                         OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM gaps),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_name, session ORDER BY ts_ms, seq) AS first_place,
                  row_number() OVER (PARTITION BY user_name, session ORDER BY ts_ms DESC, seq DESC) AS last_place FROM numbered),
sessions AS (SELECT user_name, min(ts_ms) AS s, max(ts_ms) AS e, count(*) AS clicks,
                    max(CASE WHEN first_place = 1 THEN url END) AS entry_url, max(CASE WHEN last_place = 1 THEN url END) AS exit_url
             FROM placed GROUP BY user_name, session)
SELECT user_name, epoch_ms(s) AS session_start, epoch_ms(e) AS session_end, clicks, entry_url, exit_url,
       (SELECT count(DISTINCT order_id) FROM order_events o
        WHERE o.event_type = 'create' AND o.user_id = user_name AND o.ts_ms >= s AND o.ts_ms < e + 3600000) AS orders
FROM sessions"""

PRODUCT_FUNNEL_SQL = "WITH " + VALID_VISITS_CTE + ", " + REPLICA_CTE + """,
bought AS (
  SELECT coalesce(""" + _DAY.format(t="t") + """, '0000') AS day, TRY_CAST(trim(columns['commodityId']) AS BIGINT) AS product_id,
         table_name = 'orderRecord' AS is_order, """ + _PAID.format(t="columns['payTime']") + """ AS is_paid,
         coalesce(TRY_CAST(columns['payAmount'] AS DOUBLE), 0) AS amount
  FROM (SELECT *, CASE WHEN table_name = 'orderRecord' THEN columns['createTime'] ELSE columns['addTime'] END AS t
        FROM replica WHERE table_name IN ('orderRecord', 'shopCartAnalysis'))),
b AS (SELECT day, product_id, count(*) FILTER (WHERE NOT is_order) AS carts, count(*) FILTER (WHERE is_order) AS orders,
             count(*) FILTER (WHERE is_order AND is_paid) AS paid,
             coalesce(sum(amount) FILTER (WHERE is_order AND is_paid), 0) AS revenue
      FROM bought WHERE product_id IS NOT NULL GROUP BY ALL),
v AS (SELECT strftime(event_time, '%Y%m%d') AS day, product_id, count(*) AS views, count(DISTINCT user_id) AS visitors
      FROM visits GROUP BY ALL)
SELECT day, product_id, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors, coalesce(carts, 0) AS carts,
       coalesce(orders, 0) AS orders, coalesce(paid, 0) AS paid, coalesce(revenue, 0) AS revenue
FROM v FULL JOIN b USING (day, product_id)"""

REFRESHED_ORDER_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (log_file, log_offset) * FROM binlog_entries
           WHERE entry_type = 'ROWDATA' AND table_name = 'orderRecord'),
c AS (SELECT db_name, event_type, row_number() OVER (ORDER BY CAST(regexp_extract(log_file, '([0-9]+)$', 1) AS BIGINT), log_offset, i) AS pos,
             CASE WHEN event_type = 'DELETE' THEN row_changes[i].before_columns ELSE row_changes[i].after_columns END AS image
      FROM e, range(1, len(row_changes) + 1) AS g(i)),
k AS (SELECT *, coalesce(image[1].value, '') AS id FROM c),
d AS (SELECT db_name, id, max(pos) AS dpos FROM k WHERE event_type = 'DELETE' GROUP BY ALL),
cells AS (SELECT db_name, id, pos, image[j].name AS name, coalesce(image[j].value, '') AS value
          FROM k, range(1, len(image) + 1) AS g(j) WHERE event_type = 'INSERT' OR (event_type = 'UPDATE' AND image[j].updated)),
latest AS (SELECT db_name, id, name, arg_max(value, pos) AS value FROM cells LEFT JOIN d USING (db_name, id)
           WHERE dpos IS NULL OR pos > dpos GROUP BY ALL),
o AS (SELECT max(value) FILTER (WHERE name = 'createTime') AS ct, max(value) FILTER (WHERE name = 'payTime') AS pt,
             TRY_CAST(trim(max(value) FILTER (WHERE name = 'commodityId')) AS INTEGER) AS product
      FROM latest GROUP BY db_name, id)
SELECT coalesce(""" + _DAY.format(t="ct") + """, '0000') || ':' || product AS row_key,
       count(*) FILTER (WHERE """ + _PAID.format(t="pt") + """) AS transactionCount,
       count(*) FILTER (WHERE NOT """ + _PAID.format(t="pt") + """) AS unTransactionCount
FROM o WHERE product IS NOT NULL GROUP BY 1"""

COMPACTED_HISTORY_SQL = "WITH " + REPLICA_CTE + """,
places AS (SELECT DISTINCT pos, log_file, log_offset FROM keyed),
kept AS (SELECT table_name, row_key, 'cell' AS kind, name, arg_max(value, pos) AS value, max(pos) AS pos FROM live GROUP BY ALL
         UNION ALL SELECT table_name, row_key, 'delete', '', NULL, dpos FROM lastdel)
SELECT table_name, row_key, kind, name, value, log_file, log_offset FROM kept JOIN places USING (pos)"""
