"""The prefix trie against one built in memory. All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from custometry.llm import conversation_trie
from custometry.llm.conversation_trie import build_prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    out = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                    leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations(count):
    rng = random.Random(6)
    out = {}
    for conv in range(count):
        turns = [("user" if i % 2 == 0 else "assistant", rng.choice(["hi", "é", ""])) for i in range(rng.randint(0, 11))]
        out[conv * 7] = turns if rng.random() < 0.6 else [("user", "hi"), ("assistant", "yes"), ("user", "thanks")]
    out[3] = [("user", f"turn {i}") for i in range(70)]
    out[5] = out[3][:50]
    return out


@pytest.mark.parametrize("block", [1, 4])
def test_equals_a_tree_in_memory(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 7)
    conversations = made_up_conversations(200)
    rows = [(conv, i or None, role, text or None, 0, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", 0, "x")]
    random.Random(1).shuffle(rows)
    trie = build_prefix_trie(spark.createDataFrame(rows, SCHEMA),
                             spark.createDataFrame([(c,) for c in conversations] + [(0,), (None,)], "conv_id long"), block=block)
    assert sorted(map(tuple, trie.collect()), key=str) == expected(conversations)


def test_empty_tables_and_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", 0, ""), (1, 0, "user", "hi", 0, ""), (1, 0, None, None, 0, "")], SCHEMA)
    assert build_prefix_trie(turns.where("false")).count() == 0
    assert sorted(map(tuple, build_prefix_trie(turns).collect()), key=str) == expected({1: [("", ""), ("user", "hi"), ("user", "hi")]})
    silent = build_prefix_trie(turns.where("false"), turns.select("conv_id"))
    assert sorted(map(tuple, silent.collect())) == expected({1: []})
