"""Language model scores: exact counts by hand, and held-out texts against token frequencies.

All texts are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from custometry.llm import language_model as lm

NEXT = {"sun": "rises", "rises": "slowly", "slowly": "over", "over": "hills", "hills": "and", "and": "sun"}


def texts(n, seed):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        word, words = rng.choice(list(NEXT)), []
        for _ in range(rng.randint(5, 40)):
            words.append(word if rng.random() < 0.9 else f"rare{rng.randrange(400)}")
            word = NEXT[word] if rng.random() < 0.85 else rng.choice(list(NEXT))
        out.append(" ".join(words).capitalize())
    return out


def test_counts_and_base_scores_are_exact_and_the_model_beats_them(spark):
    train, odd = texts(3000, 1), [None, "", " \n", "never seen words", "SUN\trises", "sun rises " * 60_000]
    held = texts(300, 2) + odd
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(held)], "doc_id long, text string, n int, word string")
    training = spark.createDataFrame([(i, t) for i, t in enumerate(train)], "doc_id long, text string")
    # Few words are modelled and sent to every task, so that the joined counts matter.
    found = {r.doc_id: r for r in lm.score_texts(docs, training, vocabulary=7, frequent=40).collect()}
    counts = Counter(w for t in train for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for i, text in enumerate(held):
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert found[i].score < 0
    assert len(found) == len(held)
    assert sum(found[i].score for i in range(300)) > 0.9 * sum(found[i].base_score for i in range(300))


def test_probabilities_of_all_words_add_up_to_one():
    rng = np.random.default_rng(0)
    words, counts = np.sort(rng.integers(0, 2**64, 500, np.uint64, endpoint=False)), rng.integers(1, 50, 500)
    often = np.sort(words[np.argsort(-counts)[:20]])
    size, rows = counts.sum() + 1.0, lm.word_rows(words, often)
    grouped, own = np.zeros((lm.GROUPS, lm.GROUPS)), np.isin(words, often)
    np.add.at(grouped, (rows[1, ~own] - 22, rows[2, ~own] - 22 - lm.GROUPS), counts[~own] / size)
    shares = lm.Shares(counts[own] / size, grouped, 1 / size)
    start = 22 + lm.GROUPS
    model = lm.Model(*[rng.normal(size=s).astype(np.float32) for s in ((start + 1, 4), (2, 4), (start + lm.GROUPS, 5))])
    model.context[0] = model.target[0] = 0
    for context in (rows[:2, [3, 4]], rows[:2, [7, 7]], np.array([[start, start], [0, 0]])):
        gains, totals = lm.log_gains(model, shares, np.repeat(context[:, :, None], 500, axis=2), rows)
        chances = counts / size * np.exp(gains - totals)
        assert chances.sum() + np.exp(-totals[0]) / size == pytest.approx(1, abs=1e-4)


def test_contexts_stay_inside_their_text():
    hashes, bounds = lm._tokens(pa.array(["a b", "", "c"]))
    assert bounds.tolist() == [0, 3, 4, 6]
    found = lm._contexts(np.stack([np.arange(1, 7), np.arange(11, 17), np.arange(21, 27)]), bounds, 2, 9)
    assert found[0].tolist() == [[9, 1, 2, 9, 9, 5], [9, 9, 1, 9, 9, 9]]
    assert found[1].tolist() == [[0, 11, 12, 0, 0, 15], [0, 0, 11, 0, 0, 0]]


def test_counts_split_into_frequent_words_and_shares(spark):
    rng = np.random.default_rng(1)
    words, n = rng.integers(-2**63, 2**63 - 1, 300), rng.integers(1, 1000, 300)
    counts = spark.createDataFrame([(int(w), int(k)) for w, k in zip(words, n)], "word long, n long")
    top, top_counts = lm.frequent_words(counts, 60)
    assert 0 < len(top) <= 60 and top_counts.tolist() == sorted(n.tolist(), reverse=True)[:len(top)]
    assert len(lm.frequent_words(spark.createDataFrame([(k, 1) for k in range(9)], "word long, n long"), 5)[0]) == 0
    order = np.argsort(top)
    shares = lm.token_shares(counts, top[order], top_counts[order], n.sum() + 0.1 * 301)
    assert shares.own.sum() + shares.grouped.sum() + shares.unseen == pytest.approx(1, abs=1e-5)
    rows = lm.word_rows(words.view(np.uint64), top[order])
    other = rows[1] > 0
    assert np.all(shares.grouped[rows[1, other] - 2 - len(top), rows[2, other] - 2 - len(top) - lm.GROUPS] > 0)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in lm.score_texts(docs, docs.where("false")).collect()}
    assert found[1].n_known == found[1].train_tokens == 0 and found[1].base_score == pytest.approx(0)
    assert lm.score_texts(docs.where("false"), docs).count() == 0
