"""State machines from transition tables against a plain loop."""

import random

from shoplens.operators.machines import run_machine

DOOR = [("initial", "open", "ajar"), ("ajar", "push", "wide"), ("wide", "push", "matched"), ("wide", "close", "terminal"), ("ajar", "open", "matched")]


def by_loop(rows, transitions):
    moves, states, found = {(s, e): n for s, e, n in transitions}, {}, []
    for seq, door, event, _ in sorted(rows):
        state = states.get(door, "initial")
        new = moves.get((state, event), "initial")
        if new == "matched":
            found.append((seq, door, event, state))
        else:
            states[door] = "initial" if new == "terminal" else new
    return found


def test_any_table_runs_in_buckets(spark):
    """Made-up door events; one door has most of them, and buckets of seven rows cut its run."""
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), draw.choice(["open", "push", "push", "close", "knock", None]), "old") for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, door string, event string, state string")
    for width in (7, None):
        found = run_machine(df, "door", "seq", "event", DOOR, bucket_width=width)
        assert sorted(map(tuple, found.select("seq", "door", "event", "state").collect())) == by_loop(rows, DOOR)
    assert run_machine(df.limit(0), "door", "seq", "event", DOOR).collect() == []
