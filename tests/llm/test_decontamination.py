"""Benchmark passages in documents against a search of every window, on made-up texts."""

import random
import re

from custometry.llm import decontamination
from custometry.llm.decontamination import find_benchmark_passages


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(window, len(passage))
        windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


def made_up_tables():
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "É", "é9", "lorem", "x1", "ß", "Ipsum"])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "\x00-"]) for _ in range(n))
    items = [(i, text(rng.randint(10, 40))) for i in range(30)] + [
        (30, text(4)), (31, "Unseen words only"), (32, "lorem"), (33, None), (34, "?!"), (None, text(12)), (35, "z " * 30)]
    items += [(36, items[0][1]), (100, items[0][1]), (36, items[1][1])]
    docs = [None, "", "...", "z " * 5000, items[35][1].upper(), text(9), text(3000)]
    for _ in range(60):
        shared = rng.choice(items)[1] or ""
        cut = rng.randint(0, len(shared) // 2)
        docs.append(text(rng.randint(0, 30)) + "." + shared[cut:] + "." + text(rng.randint(0, 30)))
    return list(enumerate(docs)) + [(None, docs[8]), (None, docs[9]), (9, docs[9]), (9, docs[10])], items


def test_every_shared_window_is_found(spark, monkeypatch):
    docs, items = made_up_tables()
    monkeypatch.setattr(decontamination, "PRINTS_PER_PASS", 200)
    found = find_benchmark_passages(
        spark.createDataFrame([(i, t, 0, "") for i, t in docs], "doc_id long, text string, n_hit int, passage string"),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, print int"))
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str)
    assert got == sorted(((i, *expected(t, items)) for i, t in docs), key=str)
    assert 0 < sum(row[2] > 0 for row in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert find_benchmark_passages(docs.where("false"), items).count() == 0
    assert [tuple(r) for r in find_benchmark_passages(docs, items.where("false")).collect()] == [(1, 2, 0, [])]
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, 2, 2, ["1"])]
