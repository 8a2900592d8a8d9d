"""The conversation trie against a plain dictionary of prefixes, on made-up chat turns."""

import random
from hashlib import sha256

import pytest

from shoplens.llm import turn_trie


def by_prefixes(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from the members of every prefix."""
    members = {}
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)

    def below(prefix):
        parts = [below(child) for child in children.get(prefix, [])]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        return sum(leaves for leaves, _ in parts) or 1, own + sum(saved for _, saved in parts)

    return {(own[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(own), len(children.get(prefix, [])), *below(prefix),
             sha256(",".join(str(c) for c in own if len(convs[c]) == len(prefix)).encode()).hexdigest()) for prefix, own in members.items()}


def conversations(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    convs = {}
    for conv in range(count):
        start = convs[draw.randrange(conv)] if conv and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["hi", "hello", "né", "", "12"])) for _ in range(draw.randint(0, 5))]
        convs[conv] = [*start[:draw.randint(0, len(start))], *own]
    return convs


def trie(spark, convs, **options):
    rows = [(c, i, role, text, "own") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    numbered = turn_trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string"))
    every = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    return [tuple(r) for r in turn_trie.turn_trie(numbered, every, **options).collect()]


@pytest.mark.parametrize("container_turns", [4, 60, 100_000])
def test_nodes_equal_those_of_a_dictionary(spark, container_turns):
    convs = conversations(1, 150)
    convs |= {1000 + i: convs[7] or [("user", "same")] for i in range(30)}  # a common conversation
    convs |= {2000 + i: [("user", "common start")] * 3 + [("user", str(i))] for i in range(30)}
    found = trie(spark, convs, container_turns=container_turns)
    assert len(found) == len(set(found)) and set(found) == by_prefixes(convs)


def test_conversations_without_turns_and_empty_tables(spark):
    assert set(trie(spark, {3: [], 5: []})) == by_prefixes({3: [], 5: []})
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie.turn_trie(turn_trie.numbered_turns(none)).collect() == []


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, None), (1, 2, "a", "x"), (1, 0, "c", None), (1, 0, "c", None), (None, 1, "d", "d")]
    numbered = turn_trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in numbered.orderBy("position").collect()] == [(1, 1, "", ""), (1, 2, "c", ""), (1, 3, "c", ""), (1, 4, "a", "x"), (1, 5, "b", "x")]


def test_member_lists_in_pieces_have_the_digest_of_the_whole(spark, monkeypatch):
    convs = {i: [("user", "same")] for i in range(500)}
    monkeypatch.setattr(turn_trie, "LISTED_IDS", 7)
    assert set(trie(spark, convs)) == by_prefixes(convs)
