"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random
from itertools import combinations

import pytest

from custometry.llm import near_dedup
from custometry.llm.components import smallest_reachable
from custometry.llm.near_dedup import fewest_matches, link_near_duplicates


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n\t", "one", "ONE", "two words", "Two  words", "x " * 30_000, "X\n" * 29_000]
    for size in (30, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for edits in (0, 1, 1, 2, 4, 8):
                near = base[:]
                for _ in range(edits):
                    near[rng.randrange(size)] = word()
                texts.append(" ".join(near).upper() if edits == 2 else " ".join(near))
    hot = [word() for _ in range(80)]
    for i in range(60):  # a large group of near copies
        near = hot[:]
        near[i % 80] = word()
        texts.append(" ".join(near))
    crowd = [word() for _ in range(150)]
    for i in range(120):  # copies of one text that are about as far apart as links may be
        near = crowd[:]
        for _ in range(rng.randint(2, 6)):
            near[rng.randrange(150)] = word()
        texts.append(" ".join(near))
    return texts + [passage + " " + " ".join(word() for _ in range(30)) for _ in range(40)]


@pytest.mark.parametrize("block", [1024, 20])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    texts = made_up_texts()
    lower = lambda s: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)
    sets = {}
    for i, text in enumerate(texts):
        words = lower(text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = roots(sets, links)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, n string, node int")
    found = link_near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(found) == len(texts) and len(links) > 500


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "a few words that are long enough"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (7, text)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in link_near_duplicates(docs).collect()), key=str)
    assert found == [(3, 3), (3, 3), (7, 3), (None, None)]
    assert link_near_duplicates(docs.where("false")).count() == 0


def test_bayesian_limit_keeps_pairs_at_the_threshold():
    assert fewest_matches(50, 0.75, 1e-5) < 0.75 * 50 < 50
    assert fewest_matches(300, 0.75, 1e-5) > 3 * fewest_matches(50, 0.75, 1e-5)


@pytest.mark.parametrize("links", [[], [(i, i + 1) for i in range(40)], [(50, i) for i in range(30)] + [(60, 61), (61, 61), (61, 60)]])
def test_components(spark, links):
    table = spark.createDataFrame(links, "a long, b long")
    nodes = {n for link in links for n in link}
    assert {r.node: r.root for r in smallest_reachable(table).collect()} == roots(nodes, links)
