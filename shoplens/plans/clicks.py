"""Click-stream jobs over ``click_events`` (seq, user_name, url, ts_ms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.render import render_click
from ..functions.strings import register_sql_functions
from ..functions.timekeys import millis_to_ts, seconds_ts
from ..operators import ranking as R
from ..operators import routing as P
from ..operators import running as X
from ..operators import text as TX
from ..operators import watermarks as WM
from ..operators import windows as W
from ..sources.tables import read_table

CLICKS = "click_events"


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICKS)


def user_click_counts(spark, tables_dir):
    return clicks(spark, tables_dir).groupBy("user_name").agg(F.count(F.lit(1)).alias("clicks"))


def top_two_users(spark, tables_dir):
    return R.top_by_count(user_click_counts(spark, tables_dir), "user_name", "clicks", 2)


def tumbling_user_counts(spark, tables_dir):
    return W.window_counts(clicks(spark, tables_dir), ["user_name"], "10 seconds")


def tumbling_url_counts(spark, tables_dir):
    c = clicks(spark, tables_dir).where(F.col("url").isNotNull())
    return W.window_counts(c, ["url"], "10 seconds", out="views")


def hopping_user_counts(spark, tables_dir):
    return W.window_counts(clicks(spark, tables_dir), ["user_name"], "10 seconds", "5 seconds")


def cumulating_user_counts(spark, tables_dir):
    return W.cumulate_counts(clicks(spark, tables_dir), ["user_name"], 10000, 5000)


def sliding_unique_users(spark, tables_dir):
    return W.window_distinct(clicks(spark, tables_dir), "user_name", "10 seconds", "5 seconds").select(
        "window_start", "window_end", "uv")


def sliding_views_per_user(spark, tables_dir):
    d = W.window_distinct(clicks(spark, tables_dir), "user_name", "10 seconds", "2 seconds")
    return d.select("window_start", "window_end", "pv", "uv",
                    (F.col("pv") / F.col("uv")).cast("double").alias("pv_per_user"))


def window_top_two_counts(spark, tables_dir):
    counts = W.window_counts(clicks(spark, tables_dir), ["user_name"], "10 seconds")
    return R.top_values_per_window(counts, "window_end", "clicks", 2).select(
        "window_end", F.col("rank").cast("int"), F.col("value").cast("bigint"))


def window_top_two_users(spark, tables_dir):
    counts = W.window_counts(clicks(spark, tables_dir), ["user_name"], "10 seconds")
    ranked = R.top_per_group(counts, ["window_end"], [F.desc("clicks"), F.asc("user_name")], 2, "row_num")
    return ranked.select("window_end", F.col("row_num").cast("int"), "user_name", "clicks")


def sliding_top_three_urls(spark, tables_dir):
    c = clicks(spark, tables_dir).where(F.col("url").isNotNull())
    counts = W.window_counts(c, ["url"], "10 seconds", "5 seconds", out="views")
    top = R.full_top_n(counts, ["window_start", "window_end"], "url", "views", 3)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "url", "views")


def click_changelog(spark, tables_dir):
    return X.count_changelog(clicks(spark, tables_dir))


def click_leader(spark, tables_dir):
    return X.running_leader(clicks(spark, tables_dir))


def click_profiles(spark, tables_dir):
    return X.running_profile(clicks(spark, tables_dir))


def click_previous_within_hour(spark, tables_dir):
    return X.expiring_previous(clicks(spark, tables_dir), 3600000)


def click_moving_average(spark, tables_dir):
    return X.moving_average(clicks(spark, tables_dir), 3)


def fifth_click_average(spark, tables_dir):
    return X.every_nth_average(clicks(spark, tables_dir), 5)


def user_average_click_time(spark, tables_dir):
    return X.weighted_average(clicks(spark, tables_dir), "user_name", "ts_ms", 1)


def periodic_user_views(spark, tables_dir):
    return X.periodic_counts(clicks(spark, tables_dir), 10000)


def clicks_of_user(spark, tables_dir, user: str = "user_7"):
    return P.select_user(clicks(spark, tables_dir), user)


def clicks_by_sql(spark, tables_dir, user: str = "user_7", view: str = "clicks"):
    """Register the clicks as a named view and select one user's rows with SQL text."""
    clicks(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, user_name, url FROM {view} WHERE user_name = :user",
                     args={"user": user})


def emitted_user_names(spark, tables_dir, once_user: str = "user_1", twice_user: str = "user_7"):
    return P.emit_by_user(clicks(spark, tables_dir), once_user, twice_user)


def branched_clicks(spark, tables_dir, first_user: str = "user_1", second_user: str = "user_7"):
    return P.split_by_user(clicks(spark, tables_dir), first_user, second_user)


def click_shards(spark, tables_dir):
    return P.assign_shards(clicks(spark, tables_dir))


def rendered_clicks(spark, tables_dir):
    c = clicks(spark, tables_dir)
    return c.select("seq", render_click(F.col("user_name"), F.col("url"), F.col("ts_ms")).alias("line"))


def click_event_times(spark, tables_dir):
    return clicks(spark, tables_dir).select("seq", seconds_ts("ts_ms").alias("ts_seconds"),
                                            millis_to_ts("ts_ms").alias("ts_exact"))


def click_url_hashes(spark, tables_dir):
    register_sql_functions(spark)
    return TX.url_hashes(clicks(spark, tables_dir))


def click_url_pieces(spark, tables_dir):
    return TX.url_pieces(clicks(spark, tables_dir))


def click_url_lengths(spark, tables_dir):
    return TX.url_lengths(clicks(spark, tables_dir))


def latest_url_per_user(spark, tables_dir):
    """The URL of each user's latest-arriving click with a URL (last write wins)."""
    c = clicks(spark, tables_dir).where(F.col("url").isNotNull())
    return c.groupBy("user_name").agg(F.max_by("url", "seq").alias("url"))


def click_documents(spark, tables_dir):
    """One search document per click: id is the seq, the body maps the user to the URL."""
    c = clicks(spark, tables_dir)
    return c.select(F.col("seq").cast("string").alias("doc_id"),
                    F.to_json(F.create_map(F.col("user_name"), F.col("url"))).alias("document"))


def click_watermarks(spark, tables_dir):
    return WM.audit(clicks(spark, tables_dir), 2000)


def too_late_clicks(spark, tables_dir):
    return WM.late_side_output(clicks(spark, tables_dir), 10000, 2000, 60000)


def url_counts_with_lateness(spark, tables_dir):
    return WM.counts_with_lateness(clicks(spark, tables_dir), 10000, 2000, 60000)


def url_count_updates(spark, tables_dir):
    """Each count a URL's window emits: at its close, and again for every late click."""
    return WM.count_updates(clicks(spark, tables_dir), 10000, 2000, 60000)


def closed_window_user_counts(spark, tables_dir):
    return WM.closed_window_counts(clicks(spark, tables_dir), 10000, 1000)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

USER_CLICK_COUNTS_SQL = """
SELECT user_name, CAST(count(*) AS BIGINT) AS clicks FROM click_events GROUP BY user_name"""

TOP_TWO_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_name) AS INTEGER) AS row_num, user_name, clicks
FROM (SELECT user_name, CAST(count(*) AS BIGINT) AS clicks FROM click_events GROUP BY user_name)
ORDER BY clicks DESC, user_name LIMIT 2"""

TUMBLING_USER_COUNTS_SQL = """
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT user_name, (ts_ms // 10000) * 10000 AS s FROM click_events) GROUP BY user_name, s"""

TUMBLING_URL_COUNTS_SQL = """
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, CAST(count(*) AS BIGINT) AS views
FROM (SELECT url, (ts_ms // 10000) * 10000 AS s FROM click_events WHERE url IS NOT NULL) GROUP BY url, s"""

HOPPING_USER_COUNTS_SQL = """
WITH w AS (
  SELECT user_name, (ts_ms // 5000) * 5000 AS s FROM click_events
  UNION ALL
  SELECT user_name, (ts_ms // 5000) * 5000 - 5000 FROM click_events)
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       CAST(count(*) AS BIGINT) AS clicks FROM w GROUP BY user_name, s"""

CUMULATING_USER_COUNTS_SQL = """
WITH w AS (
  SELECT user_name, (ts_ms // 10000) * 10000 AS s, (ts_ms // 10000) * 10000 + 5000 AS e
  FROM click_events WHERE ts_ms < (ts_ms // 10000) * 10000 + 5000
  UNION ALL
  SELECT user_name, (ts_ms // 10000) * 10000, (ts_ms // 10000) * 10000 + 10000 FROM click_events)
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(e) AS window_end,
       CAST(count(*) AS BIGINT) AS clicks FROM w GROUP BY user_name, s, e"""

SLIDING_UNIQUE_USERS_SQL = """
WITH w AS (
  SELECT user_name, (ts_ms // 5000) * 5000 AS s FROM click_events
  UNION ALL
  SELECT user_name, (ts_ms // 5000) * 5000 - 5000 FROM click_events)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       CAST(count(DISTINCT user_name) AS BIGINT) AS uv FROM w GROUP BY s"""

SLIDING_VIEWS_PER_USER_SQL = """
WITH w AS (
  SELECT user_name, (ts_ms // 2000) * 2000 - k * 2000 AS s
  FROM click_events, range(0, 5) AS r(k))
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT user_name) AS BIGINT) AS uv,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_name) AS pv_per_user
FROM w GROUP BY s"""

WINDOW_TOP_TWO_COUNTS_SQL = """
WITH c AS (SELECT (ts_ms // 10000) * 10000 + 10000 AS e, user_name, count(*) AS n
           FROM click_events GROUP BY 1, 2),
r AS (SELECT e, n, row_number() OVER (PARTITION BY e ORDER BY n DESC) AS rk FROM c)
SELECT epoch_ms(e) AS window_end, CAST(rk AS INTEGER) AS rank, CAST(n AS BIGINT) AS value
FROM r WHERE rk <= 2"""

WINDOW_TOP_TWO_USERS_SQL = """
WITH c AS (SELECT (ts_ms // 10000) * 10000 + 10000 AS e, user_name, count(*) AS n
           FROM click_events GROUP BY 1, 2),
r AS (SELECT e, user_name, n, row_number() OVER (PARTITION BY e ORDER BY n DESC, user_name) AS rk FROM c)
SELECT epoch_ms(e) AS window_end, CAST(rk AS INTEGER) AS row_num, user_name, CAST(n AS BIGINT) AS clicks
FROM r WHERE rk <= 2"""

SLIDING_TOP_THREE_URLS_SQL = """
WITH w AS (
  SELECT url, (ts_ms // 5000) * 5000 AS s FROM click_events WHERE url IS NOT NULL
  UNION ALL
  SELECT url, (ts_ms // 5000) * 5000 - 5000 FROM click_events WHERE url IS NOT NULL),
c AS (SELECT s, url, count(*) AS views FROM w GROUP BY s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY views DESC, url) AS rk,
             count(*) OVER (PARTITION BY s) AS urls FROM c)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, CAST(rk AS INTEGER) AS rank,
       url, CAST(views AS BIGINT) AS views
FROM r WHERE rk <= 3 AND urls >= 3"""

CLICK_CHANGELOG_SQL = """
WITH n AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n
           FROM click_events)
SELECT seq, '+I' AS op, user_name, CAST(1 AS BIGINT) AS clicks FROM n WHERE n = 1
UNION ALL
SELECT seq, '-U', user_name, CAST(n - 1 AS BIGINT) FROM n WHERE n > 1
UNION ALL
SELECT seq, '+U', user_name, CAST(n AS BIGINT) FROM n WHERE n > 1"""

CLICK_LEADER_SQL = """
WITH n AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n
           FROM click_events),
b AS (SELECT seq, max({'n': n, 's': seq, 'u': user_name}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
      FROM n)
SELECT seq, best.u AS leader, CAST(best.n AS BIGINT) AS leader_clicks FROM b"""

CLICK_PROFILES_SQL = """
SELECT seq, user_name,
       lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url,
       CAST(row_number() OVER w AS BIGINT) AS clicks_so_far,
       first_value(url) OVER (PARTITION BY user_name ORDER BY ts_ms, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_url
FROM click_events
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)"""

CLICK_PREVIOUS_WITHIN_HOUR_SQL = """
SELECT seq, user_name,
       CASE WHEN ts_ms - lag(ts_ms) OVER w < 3600000 THEN lag(seq) OVER w END AS prev_seq,
       CASE WHEN ts_ms - lag(ts_ms) OVER w < 3600000 THEN lag(ts_ms) OVER w END AS prev_ts_ms
FROM click_events
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)"""

CLICK_MOVING_AVERAGE_SQL = """
SELECT seq, user_name, ts_ms,
       CAST((sum(ts_ms) OVER w) // (count(*) OVER w) AS BIGINT) AS avg_ts_ms
FROM click_events
WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

FIFTH_CLICK_AVERAGE_SQL = """
WITH s AS (SELECT seq, user_name, row_number() OVER w AS n, sum(ts_ms) OVER w AS total
           FROM click_events WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, user_name, CAST(total // n AS BIGINT) AS avg_ts_ms FROM s WHERE n % 5 = 0"""

USER_AVERAGE_CLICK_TIME_SQL = """
SELECT user_name, CAST(sum(CAST(ts_ms AS HUGEINT) * 1) // sum(1) AS BIGINT) AS avg_ts_ms
FROM click_events GROUP BY user_name"""

PERIODIC_USER_VIEWS_SQL = """
WITH RECURSIVE
t AS (SELECT DISTINCT user_name, ts_ms FROM click_events),
nxt AS MATERIALIZED (
  SELECT a.user_name, a.ts_ms, b.ts_ms AS next_ms
  FROM t a ASOF LEFT JOIN t b ON a.user_name = b.user_name AND b.ts_ms > a.ts_ms + 10000),
chain(user_name, start_ms) AS (
  SELECT user_name, min(ts_ms) FROM click_events GROUP BY user_name
  UNION ALL
  SELECT c.user_name, n.next_ms FROM chain c JOIN nxt n
    ON n.user_name = c.user_name AND n.ts_ms = c.start_ms
  WHERE n.next_ms IS NOT NULL)
SELECT c.user_name, c.start_ms + 10000 AS fire_ms, CAST(count(*) AS BIGINT) AS pv
FROM chain c JOIN click_events e ON e.user_name = c.user_name AND e.ts_ms <= c.start_ms + 10000
GROUP BY c.user_name, c.start_ms"""

CLICKS_OF_USER_SQL = """
SELECT seq, user_name AS name, url AS page FROM click_events WHERE user_name = 'user_7'"""

CLICKS_BY_SQL_SQL = """
SELECT seq, user_name, url FROM click_events WHERE user_name = 'user_7'"""

EMITTED_USER_NAMES_SQL = """
SELECT seq, 1 AS copy, user_name FROM click_events WHERE user_name IN ('user_1', 'user_7')
UNION ALL
SELECT seq, 2, user_name FROM click_events WHERE user_name = 'user_7'"""

BRANCHED_CLICKS_SQL = """
SELECT seq, user_name, url, ts_ms,
       CASE WHEN user_name = 'user_1' THEN 'first' WHEN user_name = 'user_7' THEN 'second'
            ELSE 'main' END AS branch
FROM click_events"""

CLICK_SHARDS_SQL = """
SELECT seq, CAST(((ts_ms % 2) + 2) % 2 AS INTEGER) AS key_shard,
       CAST((seq - (SELECT min(seq) FROM click_events)) % 3 AS INTEGER) AS round_robin_shard
FROM click_events"""

RENDERED_CLICKS_SQL = """
SELECT seq,
  'Event{name=''' || user_name || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
  || strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.'
  || coalesce(nullif(rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0'), ''), '0') || '}' AS line
FROM click_events"""

CLICK_EVENT_TIMES_SQL = """
SELECT seq, epoch_ms((ts_ms // 1000) * 1000) AS ts_seconds, epoch_ms(ts_ms) AS ts_exact FROM click_events"""

# UTF-16 length: code points plus one more for each code point outside the basic plane.
_UTF16_LEN = ("(length({s}) + length(regexp_replace({s}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))")

CLICK_URL_HASHES_SQL = """
WITH units AS (
  SELECT seq, url,
    flatten(list_transform(string_split_regex(url, ''), lambda c:
      CASE WHEN unicode(c) > 65535
           THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
           ELSE [unicode(c)] END)) AS u
  FROM click_events)
SELECT seq, url,
  CASE WHEN url IS NULL THEN NULL WHEN url = '' THEN 0
       ELSE CAST(((list_reduce(list_prepend(0, u), lambda h, x: (h * 31 + x) % 4294967296)
                   + 2147483648) % 4294967296) - 2147483648 AS INTEGER) END AS url_hash
FROM units"""

CLICK_URL_PIECES_SQL = """
WITH p AS (
  SELECT seq, url, string_split(url, '?') AS parts FROM click_events WHERE url IS NOT NULL),
k AS (
  SELECT seq, url, parts,
    CASE WHEN url = '' THEN 1
         ELSE coalesce(len(parts) + 1 - nullif(list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true), 0), 0)
    END AS keep
  FROM p),
e AS (
  SELECT seq, CAST(i - 1 AS INTEGER) AS piece_index, parts[i] AS piece
  FROM k, range(1, keep + 1) AS r(i))
SELECT seq, piece_index, piece, CAST(""" + _UTF16_LEN.format(s="piece") + """ AS INTEGER) AS length FROM e"""

CLICK_URL_LENGTHS_SQL = """
SELECT seq, CAST(""" + _UTF16_LEN.format(s="url") + """ AS INTEGER) AS url_length FROM click_events"""

LATEST_URL_PER_USER_SQL = """
SELECT user_name, arg_max(url, seq) AS url FROM click_events WHERE url IS NOT NULL GROUP BY user_name"""

_WATERMARK_CTE = """
w AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay}
                AS m FROM click_events)"""

CLICK_WATERMARKS_SQL = "WITH " + _WATERMARK_CTE.format(delay=2000) + """
SELECT seq, user_name, ts_ms, m AS watermark_ms, coalesce(ts_ms < m, false) AS behind FROM w"""

TOO_LATE_CLICKS_SQL = "WITH " + _WATERMARK_CTE.format(delay=2000) + """
SELECT seq, user_name, url, ts_ms, m AS watermark_ms FROM w
WHERE m >= (ts_ms // 10000) * 10000 + 10000 + 60000"""

URL_COUNTS_WITH_LATENESS_SQL = "WITH " + _WATERMARK_CTE.format(delay=2000) + """
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, CAST(count(*) AS BIGINT) AS views
FROM (SELECT url, (ts_ms // 10000) * 10000 AS s, m FROM w WHERE url IS NOT NULL)
WHERE m IS NULL OR m < s + 10000 + 60000
GROUP BY url, s"""

URL_COUNT_UPDATES_SQL = "WITH " + _WATERMARK_CTE.format(delay=2000) + """,
k AS (SELECT url, seq, (ts_ms // 10000) * 10000 AS s, coalesce(m >= (ts_ms // 10000) * 10000 + 10000, false) AS late FROM w
      WHERE url IS NOT NULL AND (m IS NULL OR m < (ts_ms // 10000) * 10000 + 70000)),
n AS (SELECT *, row_number() OVER (PARTITION BY url, s ORDER BY seq) AS views FROM k)
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, max(views) AS views, NULL AS late_seq
FROM n WHERE NOT late GROUP BY url, s
UNION ALL SELECT url, epoch_ms(s), epoch_ms(s + 10000), views, seq FROM n WHERE late"""

CLOSED_WINDOW_USER_COUNTS_SQL = "WITH " + _WATERMARK_CTE.format(delay=1000) + """
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT user_name, (ts_ms // 10000) * 10000 AS s, m FROM w)
WHERE (m IS NULL OR m < s + 10000)
  AND s + 10000 <= (SELECT max(ts_ms) - 1000 FROM click_events)
GROUP BY user_name, s"""

CLICK_DOCUMENTS_SQL = """
SELECT CAST(seq AS VARCHAR) AS doc_id, CAST(json_object(user_name, url) AS VARCHAR) AS document
FROM click_events"""
