"""Language identification by held-out accuracy; subwords by round trips and a plain agenda.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
import pytest

from custometry.llm import pieces
from custometry.llm.language_id import codewords, identify_languages

WORDS = {"en": "the and with house river under water morning light window", "de": "der und mit haus fluss unter wasser morgen licht fenster",
         "fr": "le et avec maison rivière sous eau matin lumière fenêtre", "es": "el y con casa río bajo agua mañana luz ventana"}
ODD = [None, "", " ", "\n\n", "12 + 3 = 15!", "  a  b\t\n ▁x▁ 😀é​", "x" * 90, "the river " * 40_000, "Ünder löng wörds"]


def documents(spark, n=400):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        rows.append((i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(3, 30))), lang, "clash", 0.0))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, score double")


def test_held_out_texts_get_their_language(spark):
    docs = documents(spark)
    found = identify_languages(docs, docs.where("doc_id % 4 != 0")).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("doc_id % 4 = 0").collect()
    assert len(rows) == 100 and sum(r.lang == r.lang_pred for r in rows) >= 98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_language_result(spark):
    docs = documents(spark, 40)
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(odd, docs).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["und"] * 5 and found[0].ambiguous
    assert found[7].lang_pred == "en" and not found[7].ambiguous
    unlearned = identify_languages(odd, docs.where("false")).collect()
    assert {r.lang_pred for r in unlearned} == {"und"} and len(unlearned) == len(ODD)
    one = identify_languages(odd, docs.where("lang = 'de'")).where("doc_id = 7").first()
    assert one.lang_pred == "de" and identify_languages(odd.where("false"), docs).count() == 0


@pytest.mark.parametrize("classes", [2, 4, 6, 9, 20])
def test_codewords_lie_apart(classes):
    code = codewords(classes)
    distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(distances) >= max(1, code.shape[1] // 4)


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces_decode_to_the_text_and_vary_with_the_seed(spark, model):
    odd = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    one = pieces.encode_pieces(odd, model, dropout=0.3, lossless_col="lossless")
    back = pieces.decode_pieces(one, model, text_col="decoded").collect()
    assert [r.decoded for r in back] == [r.text for r in back] and len(back) == len(ODD)
    assert back[0].pieces is None and back[1].pieces == []
    assert [r.lossless for r in back] == [None] + [True] * (len(ODD) - 1)
    again = {r.doc_id: r.pieces for r in pieces.encode_pieces(odd.repartition(3), model, dropout=0.3).collect()}
    assert again == {r.doc_id: r.pieces for r in back}
    other = {r.doc_id: r.pieces for r in pieces.encode_pieces(odd, model, dropout=0.3, seed=1).collect()}
    assert other[7] != again[7]


def test_without_dropout_the_models_own_encoding_comes_out(spark, model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = documents(spark, 50).select("doc_id", "text").unionAll(
        spark.createDataFrame([(99, "A  spaced,\nodd-text 💡 with" + " antidisestablishmentarianism" * 3)], "doc_id long, text string"))
    for row in pieces.encode_pieces(docs, model, dropout=0).collect():
        assert row.pieces == library.encode(row.text)
    full = pieces.encode_pieces(docs, model, dropout=1).where("doc_id = 1").first()
    assert len(full.pieces) == len(full.text) + 1


def test_words_merged_side_by_side_follow_the_agenda(model):
    vocabulary = pieces.load_vocabulary(model)
    rng = random.Random(2)
    for length in (2, 3, 7, 12):
        words = [" " + "".join(rng.choices("theraindo", k=length - 1)) for _ in range(60)]
        symbols = vocabulary.char_ids[[[ord(w[k]) for w in words] for k in range(length)]]
        keys = np.arange(60, dtype=np.uint64) * np.uint64(2**40 + 12345)
        found = pieces._merge_side_by_side(symbols, keys, vocabulary, 2**31)
        for k in range(60):
            one = pieces.merge_word(symbols[:, k].tolist(), int(keys[k]), vocabulary, 2**31)
            assert [i for i in found[:, k].tolist() if i >= 0] == one
