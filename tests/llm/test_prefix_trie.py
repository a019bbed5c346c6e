"""The prefix trie against one built in memory."""

import hashlib
import random
from collections import defaultdict

import pytest
from wayfare.llm import prefix_trie as P


def expected(conversations):
    """``conversations``: {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            a, b = below(child)
            leaves, saved = leaves + a, saved + b
        return leaves, saved

    def ends(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node), ends(node))
                  for node, m in members.items())


def made_up(seed, n=120):
    """Made-up chats that share beginnings; some are equal, some empty."""
    rnd = random.Random(seed)
    chats = {c: [(rnd.choice(["user", "bot"]), rnd.choice(["hi", "é", "", "no"])) for _ in range(rnd.randint(0, 6))] for c in rnd.sample(range(-50, 900), n)}
    chats |= {1000 + i: [("user", "hi"), ("bot", "x" * 50)] for i in range(60)}
    chats[2000] = [("user", str(i)) for i in range(90)]
    return chats


def rows(chats):
    return [(c, i or None, role or None, text or None, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string, node int"


@pytest.mark.parametrize("few,stride,chunk", [(P.FEW, P.STRIDE, P.CHUNK), (20, 16, 7)])
def test_trie_equals_one_in_memory(spark, monkeypatch, few, stride, chunk):
    monkeypatch.setattr(P, "STRIDE", stride)
    monkeypatch.setattr(P, "CHUNK", chunk)
    chats = made_up(few)
    turns = spark.createDataFrame(rows(chats) + [(None, 1, "user", "lost", 0)], SCHEMA).repartition(7)
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = P.prefix_trie(turns, everyone, few=few)
    assert found.columns[:3] == ["conv_id", "depth", "parent_conv_id"]
    assert sorted(map(tuple, found.collect())) == expected(chats)


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert P.prefix_trie(none).collect() == []
    only = P.prefix_trie(none, spark.createDataFrame([(5,), (3,), (3,)], "conv_id long")).collect()
    assert sorted(map(tuple, only)) == expected({3: [], 5: []})


def test_repeated_turns_follow_each_other(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a", 0)] * 3 + [(2, None, "user", "a", 0), (2, 7, "user", "a", 0)], SCHEMA)
    same = [("user", "a")]
    assert sorted(map(tuple, P.prefix_trie(turns).collect())) == expected({1: same * 3, 2: same * 2})


def test_numbers_go_on_from_task_to_task(spark, scratch):
    df = spark.createDataFrame([(g, i) for g, n in ((1, 2), (4, 500), (5, 1), (9, 77)) for i in range(n)], "g long, i long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = P.numbered(df.repartition(3), "g", [df.i], f"{scratch}/rows").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len(got) == 580 and all(r.place == r.i + 1 for r in got)
