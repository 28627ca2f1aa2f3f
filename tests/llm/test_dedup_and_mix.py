"""Line dedup, exact dedup and source mixing against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from custometry.llm.exact_dedup import group_equal_texts
from custometry.llm.line_dedup import drop_shared_lines
from custometry.llm.mixing import mix_sources, take_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string"


@pytest.fixture(scope="module")
def odd_rows():
    """Nulls, empty and long texts, copies, case and white-space variants, clashing extra columns."""
    rng = random.Random(3)
    lines = ["Shared footer line", "  shared FOOTER line\t", "short", "", "Éclair au café noir", "éclair au café noir",
             "Only once %d"]
    texts = [None, "", "\n", "a", "x" * 70_000, "x" * 70_000, "x" * 69_999 + "y", "same start " * 40 + "1",
             "same start " * 40 + "2", "same start " * 40 + "1"]
    for i in range(60):
        texts.append("\n".join(rng.choice(lines).replace("%d", str(i)) for _ in range(rng.randint(1, 6))))
    texts += ["copy of a hot text"] * 40
    return [(i, t, None, rng.choice([None, "a", "b", "B", "ä"]), None, 1, "z") for i, t in enumerate(texts)]


def test_shared_lines_stay_only_in_the_smallest_document(spark, odd_rows):
    white = " \t\n\x0b\x0c\r"
    lower = lambda s: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)
    holders = defaultdict(set)
    for i, text, *_ in odd_rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(white))].add(i)
    expected = {}
    for i, text, *_ in odd_rows:
        lines = (text or "").split("\n")
        keys = [lower(x.strip(white)) for x in lines]
        stay = [x for x, k in zip(lines, keys) if len(k) < 10 or len(holders[k]) < 2 or min(holders[k]) == i]
        expected[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    found = drop_shared_lines(spark.createDataFrame(odd_rows, SCHEMA)).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == expected


def test_documents_of_very_many_lines_take_linear_time(spark):
    text = "\n".join(f"made-up line number {i}" for i in range(200_000))
    began = time.monotonic()
    found = {r.doc_id: r for r in drop_shared_lines(spark.createDataFrame(
        [(1, text), (2, text), (2, f"{text}\nits own last line")], "doc_id long, text string")).where("doc_id = 1 OR length(text) > 0").collect()}
    assert time.monotonic() - began < 60
    assert (found[1].text, found[1].n_dropped) == (text, 0)
    assert (found[2].text, found[2].n_lines, found[2].n_dropped) == ("its own last line", 200_001, 200_000)


def test_lines_need_the_given_number_of_documents(spark):
    rows = [(1, "a common line"), (2, "a common line"), (3, "a rare line too"), (4, "a common line\na rare line too")]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=3)
    assert {r.doc_id: r.n_dropped for r in found.collect()} == {1: 0, 2: 1, 3: 0, 4: 1}


def test_equal_texts_are_grouped_and_the_largest_id_stays(spark, odd_rows):
    groups = defaultdict(list)
    for i, text, *_ in odd_rows:
        groups[text or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = group_equal_texts(spark.createDataFrame(odd_rows, SCHEMA), first_digit=4).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_rows_without_an_id_and_repeated_rows_have_a_result(spark):
    rows = [(None, "t" * 100), (None, "t" * 100), (5, "u" * 100), (5, "u" * 100), (5, "v" * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.text[0], r.group_size, r.kept)
                   for r in group_equal_texts(docs, carry=["text"]).collect())
    assert found == [("5", "u", 2, True), ("5", "u", 2, True), ("5", "v", 1, True),
                     ("None", "t", 2, True), ("None", "t", 2, True)]
    assert drop_shared_lines(docs).where("n_dropped > 0").count() == 0


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, "w " * min(300, int(rng.paretovariate(0.9) * 5)), s)
            for i, s in enumerate(rng.choices(["a", "b", "c", None], [6, 2, 1, 1], k=4000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, carry=["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2
        size[r.doc.source] += r.size
        taken[r.doc.source] += r.size * r.copies
        target[r.doc.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    # Filling by hand: weights 3, 1, 2, 3 for a, b, c and null; full sources share their excess.
    weight, open_, left = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), {"a", "b", "c", None}, 1.5 * sum(size.values())
    expected = {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * size[s]]:
        for s in over:
            expected[s] = 2 * size[s]
        open_ -= set(over)
        left = 1.5 * sum(size.values()) - sum(expected.values())
    expected |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    for s in size:
        assert target[s] == pytest.approx(expected[s])
        assert taken[s] == pytest.approx(target[s], rel=0.02)
    again = mix_sources(docs.repartition(7), carry=["doc_id"]).collect()
    assert {r.doc.doc_id: r.copies for r in again} == {r.doc.doc_id: r.copies for r in found}
    assert take_mix(docs).count() == sum(r.copies for r in found)
    assert take_mix(docs).columns == docs.columns


def test_mix_of_rows_without_an_id_agrees_between_runs(spark):
    rows = [(None if i % 2 else 7, f"made-up text {i} " + "word " * (i % 5), "a" if i % 3 else "b") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = [{r.doc.text: r.copies for r in mix_sources(d).collect()} for d in (docs, docs.orderBy(F.reverse("text")).repartition(3))]
    assert copies[0] == copies[1] and len(copies[0]) == 240 and len(set(copies[0].values())) > 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_shared_lines(docs).count() == group_equal_texts(docs).count() == take_mix(docs).count() == 0
    words = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [r.copies for r in mix_sources(words).collect()] == [0, 0]


def test_digest_of_kept_text_is_that_of_the_lines_that_stay(spark, tmp_path):
    from custometry.llm import jobs

    spark.createDataFrame([(1, "one long shared line\nx"), (2, "one long shared line\ny")], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.kept_sha256 for r in jobs.line_dedup(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(b"one long shared line\nx").hexdigest(), 2: hashlib.sha256(b"y").hexdigest()}
