"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from custometry.llm.arrow_text import LOWER, Block, sum_pieces, text_blocks

BUCKETS = 1 << 15
#: Lower-cased letters as they are, all that isn't a letter as a space. Bytes of
#: characters beyond ASCII count as letters.
_CLEAN = np.where((np.arange(256) >= 0x80) | np.isin(LOWER, np.arange(0x61, 0x7B)), LOWER, 0x20).astype(np.uint32)


def _grams(block: Block) -> np.ndarray:
    """The bucket of the three-byte gram around each letter; BUCKETS at other bytes."""
    letters = _CLEAN[block.data]
    before, after = np.empty_like(letters), np.empty_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    inner = block.bounds[:-1][np.diff(block.bounds) > 0]
    before[inner] = 0x20
    after[np.append(inner[1:], len(letters)) - 1] = 0x20
    grams = ((before << 16 | letters << 8 | after) * np.uint32(2654435769)) >> np.uint32(17)
    return np.where(letters == 0x20, np.uint32(BUCKETS), grams)


def codewords(classes: int, seed: int = 1) -> np.ndarray:
    """One codeword of +1 and -1 per class, far from all others.

    Up to six classes get every possible split of the classes as a bit, which
    puts any two codewords half the bits apart. For more, the best of some
    random codes with ten bits per doubling of the classes is taken.
    """
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 6:
        splits = np.arange(1, 1 << (classes - 1))
        return np.where(splits >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    rng, best = np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (classes, int(np.ceil(10 * np.log2(classes)))))
        same = code @ code.T - 2 * code.shape[1] * np.eye(classes)
        distance = (code.shape[1] - same.max()) / 2 * (np.abs(code.sum(0)) < classes).all()
        best = max(best, (distance, code), key=lambda x: x[0])
    return best[1]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          smoothing: float = 1e-7) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their codewords, and the gram weights of one classifier per bit.

    Every labelled text counts once, whatever its length. A bit's classifier
    weighs a gram by how much more often the languages with that bit use it than
    the others. Rows without text or language teach nothing.
    """
    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for block in text_blocks(batch.column(0)):
                grams = _grams(block)
                counts = sum_pieces((grams < BUCKETS).astype(np.float32), block.bounds)
                piece = np.repeat(np.arange(len(block.rows)), np.diff(block.bounds))
                weight = (1 / np.maximum(counts, 1))[piece]
                here = np.array([langs[r] for r in block.rows], object)
                for lang in set(here):
                    own = (here == lang)[piece]
                    sums.setdefault(lang, np.zeros(BUCKETS))
                    sums[lang] += np.bincount(grams[own], weight[own], BUCKETS + 1)[:BUCKETS]
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])],
                ["lang", "gram", "share"])

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(shares, "lang string, gram int, share double")
            .groupBy("lang", "gram").agg(F.sum("share").alias("share")).toPandas())
    languages = sorted(rows.lang.unique())
    shares_of = np.zeros((len(languages), BUCKETS))
    shares_of[[languages.index(x) for x in rows.lang], rows.gram.to_numpy(np.int64)] = rows.share
    shares_of = shares_of / np.maximum(shares_of.sum(1, keepdims=True), 1e-300) + smoothing
    code = codewords(len(languages))
    ones, zeros = (code > 0).T.astype(float), (code < 0).T.astype(float)
    weights = np.log((ones @ shares_of + smoothing) / np.maximum(ones.sum(1, keepdims=True), 1)
                     / ((zeros @ shares_of + smoothing) / np.maximum(zeros.sum(1, keepdims=True), 1)))
    return languages, code, weights.T


def decode(evidence: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword of least total loss for each row, and its share of all codewords' odds.

    A bit costs log(1 + exp(-z)), z being the evidence for the codeword's value
    of the bit: a clear contradiction costs much, an undecided bit little.
    """
    loss = np.zeros((len(evidence), len(code)))
    for k, word in enumerate(code):
        loss[:, k] = np.logaddexp(0, -evidence * word).sum(1)
    best = loss.argmin(1)
    return best, 1 / np.exp(loss.min(1, keepdims=True) - loss).sum(1)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", clear: float = 0.6, carry: Sequence[str] = ()) -> DataFrame:
    """Predict the language of every text of ``docs`` from its whole text.

    Learns from ``labelled`` (text and language). Binary classifiers over byte
    grams give evidence for each bit of a language's codeword, and the nearest
    codeword wins. Returns one row per input row: id, lang_pred, score (0 to 1)
    and ambiguous, which flags scores under ``clear``. Null texts, texts without
    a letter, and all texts if nothing could be learned, are ``und`` with score 0.
    The columns named by ``carry`` come along in a struct ``carried``.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    languages, code, weights = train(labelled, text_col, lang_col)
    if not languages:
        return docs.select(id_col, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("ambiguous"), *carried)
    # A last column counts the grams; grams that aren't any weigh nothing.
    table = np.zeros((BUCKETS + 1, weights.shape[1] + 1), np.float32)
    table[:BUCKETS, :-1], table[:BUCKETS, -1] = weights, 1
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, table_width))
            for block in text_blocks(batch.column(1)):
                np.add.at(sums, block.rows, sum_pieces(shared.value[_grams(block)], block.bounds))
            # Neighbouring grams overlap, so evidence grows with the root of their number.
            best, score = decode(sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1)), code)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([languages[k] for k in best], pa.string()), pa.array(score),
                 *batch.columns[2:]], ["id", "lang", "score", *batch.schema.names[2:]])

    table_width = table.shape[1]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"), *carried)
    found = rows.mapInArrow(predict, StructType([
        rows.schema["id"], StructField("lang", StringType()), StructField("score", DoubleType()), *rows.schema.fields[2:]]))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("letters") | (F.col("score") < clear)).alias("ambiguous"), *(["carried"] if carry else []))
