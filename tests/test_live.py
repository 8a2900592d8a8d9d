"""Stream jobs over replayed tables equal their reference SQL, whatever the cut into batches."""

import pandas as pd
import pytest

from shoplens.plans import live
from shoplens.streaming.actions import LoginContextJob, RuleAlertJob, decode_records
from shoplens.streaming.in_order import InOrder
from shoplens.streaming.timers import follow_clicks
from shoplens.streaming.traffic import VISIT_COLUMNS, first_visits
from shoplens.testing.compare import diff

JOBS = [
    (live.login_context_of_actions, live.LOGIN_CONTEXT_SQL),
    (live.alerts_by_live_rules, live.LIVE_RULE_ALERTS_SQL),
    (live.click_timers_and_means, live.CLICK_STATE_SQL),
    (live.streamed_traffic_totals, live.STREAMED_TRAFFIC_SQL),
    (live.hourly_order_partitions, live.HOURLY_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_equals_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert diff(job(spark, odd_dir), sql, odd_dir) is None


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_stream_equals_sql_for_a_finer_cut(spark, small_dir, job, sql):
    assert diff(job(spark, small_dir, batches=5), sql, small_dir) is None


RECORDS = [  # made up: (offset, second of arrival, value)
    (0, 1, '{"userId": "u", "action": "login", "timestamp": 5}'), (0, 1, '{"userId": "u", "action": "login", "timestamp": 5}'),
    (1, 2, '{"userId": "u", "action": "buy", "timestamp": 1}'), (2, 3, '{"userId": "u", "timestamp": 5}'),
    (3, 4, '{"userId": 7, "timestamp": 5}'), (4, 5, '{"userId": "u", "timestamp": "5"}'), (5, 6, '{"userId": "u", "timest'),
    (6, 7, None), (7, 8, '{"userId": "u", "timestamp": 5} {"x": 1}'), (8, 9, '["userId"]'), (9, 10, '{"userId": "u", "timestamp": 5.5}')]


def landing(spark, records):
    rows = spark.createDataFrame([(0, o, s, "actions", v) for o, s, v in records], "kafka_partition int, kafka_offset long, s long, topic string, value string")
    return rows.selectExpr("kafka_partition", "kafka_offset", "timestamp_seconds(s) AS kafka_ts", "topic", "value")


def test_only_whole_objects_with_typed_fields_decode(spark):
    found = decode_records(landing(spark, RECORDS), {"userId": "STRING", "timestamp": "BIGINT"})
    assert {r["kafka_offset"]: r["reason"] for r in found.collect()} == {
        0: None, 1: None, 2: None, 3: "no string userId", 4: "no bigint timestamp", 5: "not a JSON object", 6: "null value", 7: "not a JSON object",
        8: "not a JSON object", 9: "no bigint timestamp"}


def test_each_value_is_parsed_once(spark):
    found = decode_records(landing(spark, RECORDS), {"userId": "STRING", "timestamp": "BIGINT"})
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_undecodable_records_go_to_quarantine_once(spark, scratch):
    landing(spark, RECORDS + [RECORDS[6]]).write.parquet(f"{scratch}/actions")
    landing(spark, []).write.parquet(f"{scratch}/logins")
    job = LoginContextJob(spark, f"{scratch}/out")
    for query in job.start(f"{scratch}/actions", f"{scratch}/logins", available_now=True):
        query.awaitTermination()
    assert sorted(r["kafka_offset"] for r in job.quarantined().collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_new_rule_applies_without_a_restart(spark, scratch):
    """Made-up actions log in, buy, log in and buy; the second rule arrives while the job runs."""
    def deliver(actions, rules):
        landing(spark, [(o, s, f'{{"userId": "u", "action": "{a}", "timestamp": 0}}') for o, s, a in actions]).write.mode("append").parquet(f"{scratch}/actions")
        spark.createDataFrame(rules, "rule_id long, action1 string, action2 string, s long").selectExpr(
            "rule_id", "action1", "action2", "timestamp_seconds(s) AS effective_from").write.mode("append").parquet(f"{scratch}/rules")

    deliver([(0, 100, "login"), (1, 110, "buy")], [(1, "login", "buy", 0)])
    job = RuleAlertJob(spark, f"{scratch}/out")
    alerts, quarantine = job.start(f"{scratch}/actions", f"{scratch}/rules")
    alerts.processAllAvailable()
    deliver([(2, 300, "login"), (3, 310, "buy"), (4, 320, "login"), (5, 900, "view")], [(2, "buy", "login", 200), (3, "view", "view", 200)])
    alerts.processAllAvailable()
    deliver([(6, 1900, "view"), (7, 1910, "view"), (8, 9000, "view")], [])
    alerts.processAllAvailable()
    for query in (alerts, quarantine):
        query.stop()
    assert sorted((r["kafka_offset"], r["rule_id"]) for r in job.alerts().collect()) == [(1, 1), (6, 3), (7, 3)]


def test_timers_and_means_continue_from_memory():
    rows = [(ms * 1000, seq) for seq, ms in enumerate([0, 10_000, 10_001, 30_000, 30_000])]
    whole = follow_clicks(None, rows, 10**12, 10_000, 2)[1]
    memory, first, again = follow_clicks(None, rows[:2], 10_000 * 1000 - 1, 10_000, 2)
    assert again == 10_000 * 1000
    assert first + follow_clicks(memory, rows[2:], 10**12, 10_000, 2)[1] == whole == [
        ("average", 2, 5000), ("timer", 2, 10_000), ("timer", 3, 20_001), ("average", 4, 12_500), ("timer", 5, 40_000)]


class Slot:
    """Stands in for a slot's state."""

    def __init__(self):
        self.exists, self.hasTimedOut, self.get, self.watermark, self.looks = False, False, None, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get, self.looks = True, value, None

    def setTimeoutTimestamp(self, at):
        assert at > self.watermark
        self.looks = at


def test_keys_of_a_slot_wait_and_continue_apart():
    """Made-up rows of two users arrive out of order, in two batches."""
    step = InOrder(["user", "at", "n"], 2, ["user", "seen"], lambda memory, rows, until: (((memory or ("",))[0] + "".join(str(n) for _, n in rows),), [((memory or ("",))[0] + "".join(str(n) for _, n in rows),)], None))
    frame = lambda *rows: iter([pd.DataFrame(rows, columns=["user", "at", "n"])])
    slot = Slot()
    assert list(step((0,), frame(("a", 3000, 2), ("b", 1000, 5), ("a", 2000, 1), (None, 9000, 9)), slot)) == [] and slot.looks == 1
    slot.watermark = 3
    assert list(next(step((0,), frame(("a", 8000, 3)), slot)).itertuples(index=False, name=None)) == [("a", "12"), ("b", "5")]
    assert slot.looks == 8
    slot.watermark, slot.hasTimedOut = 9, True
    assert list(next(step((0,), iter(()), slot)).itertuples(index=False, name=None)) == [("a", "123")] and slot.looks is None


def test_rows_wait_unread_until_one_is_due():
    """Made-up state texts that can't be read: as long as nothing is due, a new row is only appended."""
    slot = Slot()
    slot.update(("unreadable", "unreadable", 5000))
    slot.watermark = 4
    step = InOrder(["user", "at", "n"], 2, ["user", "seen"], None)
    assert list(step((0,), iter([pd.DataFrame([("a", 9000, 1)], columns=["user", "at", "n"])]), slot)) == []
    assert slot.get == ("unreadable", 'unreadable,[["a"], [9000], [1]]', 5000) and slot.looks == 5


def test_first_visits_of_a_slot_are_kept_by_user():
    """Made-up visits of two users: an earlier one of the first user takes over its credits."""
    visits = lambda *rows: iter([pd.DataFrame([(u, 1, at, 0, at, 1, "c", "p", "t", "n", "b") for u, at in rows], columns=["user_id", "count", *VISIT_COLUMNS])])
    slot = Slot()
    kinds = lambda frame: sorted((r.user_id, r.kind, r.grain) for r in frame.itertuples() if r.kind in ("gained", "lost"))
    assert kinds(next(first_visits((0,), visits((1, 50), (2, 60)), slot))) == [(u, "gained", g) for u in (1, 2) for g in ("day", "hour", "month")]
    assert kinds(next(first_visits((0,), visits((1, 40), (2, 70)), slot))) == [(1, k, g) for k in ("gained", "lost") for g in ("day", "hour", "month")]
