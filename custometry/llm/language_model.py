"""A log-bilinear language model trained with noise-contrastive estimation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.arrow_text import row_words
from custometry.session import reliable_checkpoint

#: Stands for the end of a text among the word hashes.
END = 0x0E4D0F7E87000001
SMOOTHING = 0.1
#: Rows in each of the two tables that the vectors of less frequent words are put together from; a power of two.
GROUPS = 128


class Model(NamedTuple):
    """Vectors of the words as contexts, weights of the context positions, vectors of the words as targets.

    Row 0 of both tables stays zero. The last number of a target's vector is its bias.
    """

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray


class Shares(NamedTuple):
    """Smoothed shares of all tokens: each vocabulary word, the others by their two rows, and an unseen word."""

    own: np.ndarray
    grouped: np.ndarray
    unseen: float


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an END after each, and the bounds of each text's tokens."""
    hashes, bounds = row_words(column)
    return np.insert(hashes, bounds[1:], np.uint64(END)), bounds + np.arange(len(bounds))


def word_rows(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Three table rows for each word; its vector is their sum.

    A word of the sorted vocabulary has a row of its own, and row 0 twice. All
    others share the row after those; what sets them apart are one of GROUPS rows
    after that and one of GROUPS rows after these.
    """
    place = word_ids(hashes, vocabulary)
    other, first = place == len(vocabulary), np.uint64(GROUPS - 1)
    one, two = ((hashes >> np.uint64(shift) & first).astype(np.int64) for shift in (0, 32))
    return np.stack([place + 1, (one + len(vocabulary) + 2) * other, (two + len(vocabulary) + 2 + GROUPS) * other])


def _contexts(rows: np.ndarray, bounds: np.ndarray, length: int, start: int) -> np.ndarray:
    """The first two rows of the ``length`` words before each token, nearest first; only ``start`` before a text.

    Without the third, contexts repeat often enough to be summed up once for many tokens.
    """
    rows = rows[:2]
    out = np.zeros((2, length, rows.shape[1]), rows.dtype)
    place = np.arange(rows.shape[1]) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(length):
        out[:, k, k + 1:] = rows[:, :max(0, rows.shape[1] - k - 1)]
        out[:, k, place <= k] = [[start], [0]]
    return out


def _vectors(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The vector of each word: the sum of its rows."""
    out, other = table[rows[0]], np.flatnonzero(rows[1])
    for part in rows[1:]:
        out[other] += table[part[other]]
    return out


def _meant(vectors: list[np.ndarray], position: np.ndarray) -> np.ndarray:
    """The vector that the words of each context predict, with a 1 for the bias."""
    out = np.ones((len(vectors[0]), position.shape[1] + 1), np.float32)
    out[:, :-1] = sum(words * weight for words, weight in zip(vectors, position))
    return out


def contrast(model: Model, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray,
             squares: list[np.ndarray], rate: float) -> None:
    """One step of noise-contrastive estimation, in place, with AdaGrad step sizes.

    Each target is told apart from the same ``noise`` words, drawn by frequency.
    The model states how much likelier than its frequency a word is in a
    context, so the frequencies of targets and noise cancel out.
    """
    before = [_vectors(model.context, contexts[:, k]) for k in range(contexts.shape[1])]
    meant, own, others = _meant(before, model.position), _vectors(model.target, targets), _vectors(model.target, noise)
    odds = np.float32(np.log(noise.shape[1]))
    right = 1 / (1 + np.exp(np.einsum("nd,nd->n", meant, own) - odds))
    wrong = -1 / (1 + np.exp(odds - meant @ others.T))
    toward = (right[:, None] * own + wrong @ others)[:, :-1]
    target = _sum_rows(targets, right[:, None] * meant, model.target) + _sum_rows(noise, wrong.T @ meant, model.target)
    context = sum(_sum_rows(contexts[:, k], toward * weight, model.context) for k, weight in enumerate(model.position))
    position = np.stack([np.einsum("nd,nd->d", words, toward) for words in before])
    for values, gradient, square in zip(model, (context, position, target), squares):
        gradient = (gradient / len(meant)).astype(np.float32)
        square += gradient * gradient
        values += np.float32(rate) * gradient / np.sqrt(square)


def _sum_rows(rows: np.ndarray, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the rows of each word, in the shape of ``like``; row 0 gets nothing."""
    size, out = like.shape[1], np.zeros(like.size)
    for part in rows:
        some = np.flatnonzero(part)
        out += np.bincount((part[some, None] * size + np.arange(size)).ravel(), values[some].ravel(), like.size)
    return out.reshape(like.shape)


def log_gains(model: Model, shares: Shares, contexts: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logs of each target's weight in its context and of the context's total weight.

    A word's probability is its share of all tokens times its weight by the
    total, which takes in every word of the training texts and an unseen one of
    weight 1. Words with the same rows weigh the same, so their shares are
    added up beforehand. Equal contexts are summed once; a batch is one matrix product.
    """
    code = np.zeros(contexts.shape[2], np.int64)
    for rows in contexts.swapaxes(0, 1):
        code = code * len(model.context) + rows.max(0)
    _, first, which = np.unique(code, return_index=True, return_inverse=True)
    meant = _meant([_vectors(model.context, contexts[:, k, first]) for k in range(contexts.shape[1])], model.position)
    total, words = np.empty(len(first), np.float32), len(shares.own)
    tables = [table.T for table in (model.target[1:words + 1], model.target[words + 1] + model.target[words + 2:-GROUPS],
                                    model.target[-GROUPS:])]
    for start in range(0, len(first), 2048):
        own, one, two = (meant[start:start + 2048] @ table for table in tables)
        high = two.max(1, keepdims=True)
        top = np.maximum(own.max(1, keepdims=True, initial=0), one.max(1, keepdims=True) + high)
        weight = (np.exp(own - top) @ shares.own + np.exp(-top[:, 0]) * shares.unseen
                  + np.einsum("nd,nd->n", np.exp(one + high - top) @ shares.grouped, np.exp(two - high)))
        total[start:start + 2048] = np.log(weight) + top[:, 0]
    return np.einsum("nd,nd->n", meant[which], _vectors(model.target, targets)), total[which]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, by its hash, and the end occur in the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of up to ``most`` words, the most frequent first.

    A histogram of the counts tells from which count on the words are few
    enough, so only those leave the tasks.
    """
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("level", ascending=False)
    fits = levels.level[levels.words.cumsum() <= most]
    top = counts.where(level >= int(fits.min()) if len(fits) else F.lit(False)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    return top.word.to_numpy(np.int64).view(np.uint64), top.n.to_numpy(np.int64)


def token_shares(counts: DataFrame, vocabulary: np.ndarray, own: np.ndarray, size: float) -> Shares:
    """Shares of ``size`` tokens; ``own`` are the counts of the vocabulary."""
    one, two = F.col("word").bitwiseAND(GROUPS - 1), F.shiftrightunsigned("word", 32).bitwiseAND(GROUPS - 1)
    sums = counts.groupBy(one.alias("one"), two.alias("two")).agg((F.sum("n") + SMOOTHING * F.count(F.lit(1))).alias("n")).toPandas()
    grouped = np.zeros((GROUPS, GROUPS))
    grouped[sums.one.astype(int), sums.two.astype(int)] = sums.n
    rows = word_rows(vocabulary, vocabulary[:0])
    np.subtract.at(grouped, (rows[1] - 2, rows[2] - 2 - GROUPS), own + SMOOTHING)
    return Shares(((own + SMOOTHING) / size).astype(np.float32), (np.maximum(grouped, 0) / size).astype(np.float32), SMOOTHING / size)


def train(texts: DataFrame, vocabulary: np.ndarray, shares: Shares, size: int = 16, window: int = 2,
          rounds: int = 2, noise: int = 24, batch: int = 2048, rate: float = 0.12, seed: int = 3) -> Model:
    """Fit the model to the texts (key, text): every text is read once, in one of ``rounds``.

    In each round all tasks start from the same model and learn from their own
    texts, and the mean of their models, weighed by tokens, starts the next round.
    """
    words, rng = len(vocabulary), np.random.default_rng(seed)
    start = words + GROUPS + 2
    model = Model(rng.normal(0, 0.1, (start + 1, size)).astype(np.float32), np.ones((window, size), np.float32),
                  rng.normal(0, 0.01, (start + GROUPS, size + 1)).astype(np.float32))
    model.context[0] = model.target[0] = model.target[:, -1] = 0
    model.context[words + 2:-1] = model.target[words + 2:] = 0  # rarer words begin alike
    drawn = np.cumsum(np.append(shares.own, shares.grouped), dtype=np.float64)
    shapes, ends = [part.shape for part in model], np.cumsum([part.size for part in model])

    def unpack(flat: np.ndarray) -> Model:
        return Model(*[part.reshape(s).astype(np.float32) for part, s in zip(np.split(flat, ends[:-1]), shapes)])

    def draw_noise(draw: np.random.Generator) -> np.ndarray:
        at = np.searchsorted(drawn, draw.random(noise) * drawn[-1], "right")
        one, two = np.divmod(at - words, GROUPS)
        other = at >= words
        return np.stack([np.minimum(at, words) + 1, (words + 2 + one) * other, (words + 2 + GROUPS + two) * other])

    for turn in range(rounds):
        begin = texts.sparkSession.sparkContext.broadcast(np.concatenate([part.ravel() for part in model]))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, draw = unpack(begin.value), 0, np.random.default_rng([seed, turn])
            squares = [np.full(shape, 1e-4, np.float32) for shape in shapes]
            for part in batches:
                hashes, bounds = _tokens(part.column(0))
                rows = word_rows(hashes, vocabulary)
                contexts = _contexts(rows, bounds, window, start)
                for some in np.array_split(draw.permutation(len(hashes)), max(1, len(hashes) // batch)):
                    if len(some):
                        contrast(own, contexts[:, :, some], rows[:, some], draw_noise(draw), squares, rate)
                seen += len(hashes)
            if seen:
                flat = np.concatenate([values.ravel() for values in own]).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat), pa.array(np.full(len(flat), seen))],
                    ["place", "value", "seen"])

        means = (texts.where(F.pmod(F.xxhash64("key"), F.lit(rounds)) == turn).select("text")
                 .mapInArrow(learn, "place int, value double, seen long")
                 .groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas())
        if len(means):
            flat = np.empty(int(ends[-1]))
            flat[means.place] = means.value
            model = unpack(flat)
    return model


def word_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Places in the sorted vocabulary; its length for other words."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                vocabulary: int = 1023, frequent: int = 1 << 18) -> DataFrame:
    """Log-probabilities of every whole text under a model of the ``training`` texts.

    Tokens are the lower-cased (A-Z) words and an end for each text. A token's
    probability is its smoothed frequency times a weight that the model gives it
    after the two tokens before. The ``vocabulary`` most frequent words have
    vectors of their own; any other word's is the sum of one for all of those and two
    picked by its hash, so few words have the same. As context it has only the first of the two. Counts cover all training texts:
    those of up to ``frequent`` words go to every task, those of the others are joined.

    Returns one row per input row: id, n_tokens, n_known (seen in training),
    train_tokens, base_score and score, log10 probabilities under smoothed token
    frequencies and under the model. A null text is an empty one. Without
    training texts every token counts as unseen. The model is a mean over tasks,
    so ``score`` changes slightly with the partitions of the training texts.
    """
    training = training.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = reliable_checkpoint(count_words(training))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = total + SMOOTHING * (kinds + 1)
    top_words, top_counts = frequent_words(counts, frequent)
    order = np.argsort(top_words[:vocabulary])
    modelled = top_words[:vocabulary][order]
    shares = token_shares(counts, modelled, top_counts[:vocabulary][order], size)
    model = train(training, modelled, shares)
    order = np.argsort(top_words)
    shared = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), tuple(shares), modelled, top_words[order], np.append(top_counts[order], 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sizes, modelled, known, known_counts = shared.value
        model, shares = Model(*parts), Shares(*sizes)
        for batch in batches:
            hashes, bounds = _tokens(batch.column(1))
            rows = word_rows(hashes, modelled)
            contexts = _contexts(rows, bounds, len(model.position), len(model.context) - 1)
            gains, totals = np.concatenate([np.zeros((2, 0))] + [
                np.stack(log_gains(model, shares, contexts[:, :, k:k + 500_000], rows[:, k:k + 500_000])) / np.log(10)
                for k in range(0, len(hashes), 500_000)], axis=1)
            place = word_ids(hashes, known)
            common = place < len(known)
            base = np.where(common, np.log10(known_counts[place] + SMOOTHING), 0.0) - np.log10(size)
            sums = np.add.reduceat(np.stack([common, base, base + common * gains - totals], 1), bounds[:-1])
            rare = np.append(0, np.cumsum(~common))[bounds].astype(np.int32)
            words = pa.StructArray.from_arrays([pa.array(hashes[~common].view(np.int64)), pa.array(gains[~common])], ["word", "gain"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(bounds)), pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1]),
                pa.array(sums[:, 2]), pa.ListArray.from_arrays(pa.array(rare), words)],
                ["id", "tokens", "known", "base", "score", "rare"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = reliable_checkpoint(rows.mapInArrow(
        score, f"id {kind}, tokens long, known long, base double, score double, rare array<struct<word: long, gain: double>>"))
    scored = scored.withColumn("row", F.monotonically_increasing_id())  # fixed by the written table
    found = (scored.select("row", F.inline("rare")).join(counts, "word", "left")
             .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"), F.count("n").alias("seen"),
                                 F.sum(F.when(F.col("n").isNotNull(), F.col("gain"))).alias("gain")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more + F.coalesce("gain", F.lit(0.0))).alias("score"))
