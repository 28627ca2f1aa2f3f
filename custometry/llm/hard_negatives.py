"""Hard negatives for contrastive training: the threshold algorithm over blocks of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.session import reliable_checkpoint

#: Vector components that one task holds: 8,192 vectors of 64.
BLOCK_VALUES = 1 << 19
#: Larger components could overflow the scores.
LARGEST = 1 << 22


def best_in_windows(block: np.ndarray, lists: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                    lows: np.ndarray, highs: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores the ``count`` best allowed rows of ``block``, as (rows, scores).

    Column i of ``lists`` orders the rows by component i. All lists are read in
    step, each from the end that the anchor's sign prefers; every row met is
    scored whole. No row still unseen can score above the sum of the products
    where the lists stand. Reading ends when that sum is below the last place of
    every window, or below the window.
    """
    seen = np.zeros(len(block), bool)
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    depth, step = 0, 16
    while not seen.all():
        end = min(len(block), depth + step)
        met = np.where(anchor > 0, lists[::-1][depth:end], lists[depth:end])
        fresh = np.zeros(len(block), bool)
        fresh[met] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        fresh = fresh[allowed[fresh]]
        rows, scores = np.append(rows, fresh), np.append(scores, block[fresh] @ anchor)
        limit = int((block[met[-1], np.arange(len(anchor))] * anchor).sum())
        depth, step = end, 2 * step
        if all(limit < low or _last_place(scores, low, high, count) > limit for low, high in zip(lows, highs)):
            break
    best = []
    for low, high in zip(lows, highs):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:count]]
        best.append((rows[inside], scores[inside]))
    return best


def _last_place(scores: np.ndarray, low: int, high: int, count: int) -> float:
    """The ``count``-th best score from ``low`` to ``high``; minus infinity while there are fewer."""
    inside = scores[(scores >= low) & (scores <= high)]
    return -np.inf if len(inside) < count else int(np.partition(inside, len(inside) - count)[len(inside) - count])


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _cell(same_label: bool, count: int, percent: tuple[int, int] | None) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that searches one block of vectors for one group of anchors."""
    def search(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(anchors):
            width = max(vectors["vector"].map(len).max(), anchors["vector"].map(len).max())
            block, queries = _matrix(vectors["vector"], width), _matrix(anchors["vector"], width)
            lists = np.argsort(block, axis=0, kind="stable").astype(np.int32)
            ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
            for anchor, row in zip(queries, anchors.itertuples()):
                scores = np.asarray(row.scores, np.int64)
                lows, highs = np.full(len(scores), -2**62), np.full(len(scores), 2**62)
                if percent:
                    lows, highs = -(-scores * percent[0] // 100), scores * percent[1] // 100
                allowed = ((labels == row.label) == same_label) & (ids != row.id)
                best = best_in_windows(block, lists, ids, allowed, anchor, lows, highs, count)
                for positive, score, (rows, others) in zip(row.positives, scores, best):
                    found.append(pd.DataFrame({"anchor": row.id, "positive": positive, "positive_score": score,
                                               "id": ids[rows], "score": others}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "positive", "positive_score", "id", "score"])
    return search


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best-scoring vectors of other labels for each anchor and each of its positives.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down. Anchors are the rows where ``is_anchor`` holds. An
    anchor's positives are the ``positives`` best other vectors of its label. For
    each, the ``negatives`` best vectors of other labels are returned whose score
    lies within ``percent`` percent of the positive's. Equal scores rank by id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows without an id, label or vector and those with a null, NaN,
    infinite or overlarge component (4,194,304 and more after scaling) take no part. An empty vector scores 0,
    and so do the components that the shorter of two vectors lacks. Of rows that
    repeat an id, the one with the smallest label and vector counts.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = reliable_checkpoint(
        vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), whole.alias("vector"),
                                                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    kind = rows.schema["id"].dataType.simpleString()
    count, anchor_count, width = rows.agg(F.count("id"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    per_block = max(1, BLOCK_VALUES // max(1, width or 1))
    blocks, groups = (max(1, -(-n // per_block)) for n in (count, anchor_count))

    def part(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    def search(anchors: DataFrame, same_label: bool, keep: int, percent: tuple[int, int] | None) -> DataFrame:
        """Each anchor group meets each block once; the best of all blocks stay."""
        dealt = rows.select(*[F.col(c).alias(c) for c in ("id", "label", "vector")],
                            part(blocks).alias("block"), every(groups).alias("group"))
        asked = anchors.withColumn("group", part(groups)).withColumn("block", every(blocks))
        found = (dealt.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
                 .applyInPandas(_cell(same_label, keep, percent),
                                f"anchor {kind}, positive {kind}, positive_score long, id {kind}, score long"))
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    anchors = rows.where("is_anchor").drop("is_anchor")
    # The search for positives has one open window, named after the anchor itself.
    alike = search(anchors.select("*", F.array("id").alias("positives"), F.array(F.lit(0).cast("long")).alias("scores")),
                   True, positives, None)
    windows = alike.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("found")).select(
        F.col("anchor").alias("id"), F.col("found.id").alias("positives"), F.col("found.score").alias("scores"))
    return search(anchors.join(windows, "id"), False, negatives, percent).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
