"""The corpus pipeline on a small made-up table."""

import os

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(0, None), (1, "12345 !!"), (2, ""), (3, text), (4, text + " more"), (5, "the same footer line\nof its own five"),
            (6, "the same footer line\nanother one here"), (7, "the same footer line"), (None, "a text without an id")]
    docs = spark.createDataFrame([(i, t, "en", None if i == 5 else "s", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    expected = [{3, 4, 5, 6, 7, None}, {3, 4, 5, 6, None}, {3, 5, 6, None}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, expected):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == ids
    assert kept.where("doc_id = 6").first().text == "another one here"
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.collect()} <= {3, 5, 6, None} and found.where("size(pieces) = 0").count() == 0


def test_documents_without_any_language_label_stay(spark):
    rows = [(0, None), (1, "12345 !!"), (2, "a clean text"), (3, "noch ein Text"), (None, "a text without an id")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unreadable(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, None}


def test_an_empty_table_passes_through(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_later_stages_get_the_language_of_the_text(spark):
    # Texts made up for the test; one has no label and one a wrong label.
    texts = {"en": "the weather was nice and they went with the others to the sea",
             "de": "das Wetter war schön und sie gingen mit den anderen an die See"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "de"] * 10)] + [(20, texts["de"], None), (21, texts["de"], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.drop_unreadable(spark, docs, "").collect()}
    assert kept == {i: lang or "de" for i, _, lang in rows} | {21: "de"}
