"""Stream jobs run over stored tables: each table is replayed in slices, with a restart at every slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.replay import END_OF_TIME, replay
from ..sources.tables import read_table
from ..streaming.actions import LoginContextJob, RuleAlertJob
from ..streaming.partitions import HourlyPartitionJob
from ..streaming.timers import ClickStateJob
from ..streaming.traffic import TrafficStreamJob
from .clicks import FIFTH_CLICK_AVERAGE_SQL, PERIODIC_USER_VIEWS_SQL
from .io import COMMITTED_ORDER_PARTITIONS_SQL, orders_by_hour, table_name
from .traffic import TRAFFIC_SERVING_ROWS_SQL, traffic_serving_rows

BY_ARRIVAL = "unix_micros(kafka_ts)"
FAR_MS = "7258118400000"


def login_context_of_actions(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Each action with its user's latest login at that moment and the failures in a row up to it."""
    root = work_path(spark, "login-context", unique=True)
    job, actions, logins = LoginContextJob(spark, root), f"{root}/action-topic", f"{root}/login-topic"

    def run() -> None:
        for query in job.start(actions, logins, available_now=True):
            query.awaitTermination()

    replay({actions: read_table(spark, tables_dir, "action_messages"), logins: read_table(spark, tables_dir, "login_messages")},
           BY_ARRIVAL, run, batches, {"kafka_ts": END_OF_TIME})
    return job.context().select("kafka_partition", "kafka_offset", "user_id", "action", "action_ms", "login_type", "ip_address", "login_ms", "failures_in_row")


def alerts_by_live_rules(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Users whose last two actions match the rule that was in force when the second one arrived."""
    root = work_path(spark, "live-rules", unique=True)
    job, actions, rules = RuleAlertJob(spark, root), f"{root}/action-topic", f"{root}/rule-topic"

    def run() -> None:
        for query in job.start(actions, rules, available_now=True):
            query.awaitTermination()

    # Both streams name their time kafka_ts for the cut; the rules' own column stays.
    control = read_table(spark, tables_dir, "action_rules").selectExpr("*", "effective_from AS kafka_ts")
    replay({actions: read_table(spark, tables_dir, "action_messages"), rules: control}, BY_ARRIVAL, run, batches, {"kafka_ts": END_OF_TIME})
    return job.alerts()


def click_timers_and_means(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Per user, the clicks so far at every ten-second timer and the mean click time at every fifth click."""
    root = work_path(spark, "click-state", unique=True)
    job, folder = ClickStateJob(spark, root), f"{root}/clicks"
    replay({folder: read_table(spark, tables_dir, "click_events")}, "seq", lambda: job.start(folder, available_now=True).awaitTermination(),
           batches, {"ts_ms": FAR_MS})
    return job.rows()


def streamed_traffic_totals(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Serving totals of the traffic stream beside those of the batch job.

    Slices go by a hash of the value, so visits arrive out of order. The first slice
    is delivered twice, the second time in a batch of its own.
    """
    root = work_path(spark, "traffic-stream", unique=True)
    job, folder = TrafficStreamJob(spark, root), f"{root}/browse-topic"
    messages = read_table(spark, tables_dir, "browse_messages")
    slices = [messages.where(F.pmod(F.hash("value", "kafka_offset"), F.lit(batches)) == i) for i in range(batches)]
    for part in [*slices, slices[0]]:
        part.write.mode("append").parquet(folder)
        job.start(folder, f"{root}/checkpoint", available_now=True).awaitTermination()
    streamed = job.totals().select("metric", "row_key", "measure", F.col("value").cast("bigint").alias("streamed"))
    whole = traffic_serving_rows(spark, tables_dir).select("metric", "row_key", "measure", F.col("value").cast("bigint").alias("batch"))
    return streamed.join(whole, ["metric", "row_key", "measure"], "full")


def hourly_order_partitions(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Orders and their amount per registered hour, as a query of the catalog finds them."""
    root = work_path(spark, "hourly-orders", unique=True)
    job, folder = HourlyPartitionJob(spark, f"{root}/table", table_name("hourly_orders", root), "user_id INT, order_amount DOUBLE"), f"{root}/orders"
    orders = orders_by_hour(spark, tables_dir).repartition(batches)
    orders.write.parquet(folder)
    job.start(folder, f"{root}/checkpoint", available_now=True, max_files_per_trigger=1).awaitTermination()
    return spark.sql(f"SELECT dt, hr, count(*) AS orders, sum(order_amount) AS amount FROM {job.table} GROUP BY dt, hr")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_RECORDS = """
{name} AS (
  SELECT *, value ->> '$.userId' AS user_id, CAST(value ->> '$.timestamp' AS BIGINT) AS ms
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS ts, value FROM {table} WHERE json_valid(value))
  WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.userId') = 'VARCHAR' AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') {extra})"""

_ACTIONS = _RECORDS.format(name="actions", table="action_messages", extra="")

LOGIN_CONTEXT_SQL = "WITH " + _ACTIONS + ", " + _RECORDS.format(
    name="logins", table="login_messages", extra="AND json_type(value, '$.eventType') = 'VARCHAR'") + """,
typed AS (SELECT *, value ->> '$.eventType' AS login_type,
                 sum(CASE WHEN value ->> '$.eventType' = 'fail' THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset) AS run FROM logins),
counted AS (SELECT *, sum(CASE WHEN login_type = 'fail' THEN 1 ELSE 0 END) OVER (PARTITION BY user_id, run ORDER BY ts, kafka_partition, kafka_offset) AS failures FROM typed),
latest AS (SELECT user_id, ts, arg_max({'t': login_type, 'ip': value ->> '$.ipAddress', 'ms': ms, 'f': failures}, {'p': kafka_partition, 'o': kafka_offset}) AS l
           FROM counted GROUP BY user_id, ts)
SELECT a.kafka_partition, a.kafka_offset, a.user_id, a.value ->> '$.action' AS action, a.ms AS action_ms,
       l.l.t AS login_type, l.l.ip AS ip_address, l.l.ms AS login_ms, CAST(coalesce(l.l.f, 0) AS BIGINT) AS failures_in_row
FROM actions a ASOF LEFT JOIN latest l ON a.user_id = l.user_id AND a.ts >= l.ts"""

LIVE_RULE_ALERTS_SQL = "WITH " + _ACTIONS + """,
pairs AS (SELECT *, value ->> '$.action' AS action, lag(value ->> '$.action') OVER (PARTITION BY user_id ORDER BY ts, kafka_partition, kafka_offset) AS before FROM actions),
rules AS (SELECT *, lead(since) OVER (ORDER BY since) AS until
          FROM (SELECT arg_max(r, rule_id) AS r, since FROM (SELECT r, rule_id, timezone('UTC', effective_from) AS since FROM action_rules r) GROUP BY since))
SELECT kafka_partition, kafka_offset, user_id, before AS first_action, action AS second_action, r.rule_id, ts AS alert_ts
FROM pairs JOIN rules ON before = r.action1 AND action = r.action2 AND ts >= since AND (until IS NULL OR ts < until)"""

CLICK_STATE_SQL = """
SELECT user_name, 'timer' AS kind, pv AS clicks, fire_ms AS ms FROM (""" + PERIODIC_USER_VIEWS_SQL + """)
UNION ALL
SELECT user_name, 'average', n, avg_ts_ms FROM (""" + FIFTH_CLICK_AVERAGE_SQL.replace("SELECT seq, user_name, CAST", "SELECT n, user_name, CAST") + ")"

STREAMED_TRAFFIC_SQL = "SELECT metric, row_key, measure, value AS streamed, value AS batch FROM (" + TRAFFIC_SERVING_ROWS_SQL + ")"

HOURLY_ORDERS_SQL = "WITH o AS (" + COMMITTED_ORDER_PARTITIONS_SQL.replace("SELECT user_id, order_amount,", "SELECT strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t, order_amount,") + """)
SELECT dt, hr, count(*) AS orders, sum(order_amount) AS amount FROM o GROUP BY dt, hr
HAVING strptime(dt || ' ' || hr, '%Y-%m-%d %H') + INTERVAL 1 HOUR <= (SELECT max(t) FROM o)"""
