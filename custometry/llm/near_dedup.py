"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.arrow_text import mix64, row_words
from custometry.llm.components import smallest_reachable
from custometry.session import reliable_checkpoint

#: Of two sets with a similarity of 0.75, 1 in 18,000 pairs shares none of 50 bands of 6.
BANDS, ROWS = 50, 6
#: Pairs from buckets of up to this many documents become rows; those of larger ones are compared inside tasks.
CROWDED = 8
#: Documents and shingles on each side of one such comparison.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 21
_SEEDS = np.random.default_rng(11).integers(0, 2**32, (2, BANDS * ROWS, 1), np.uint32, endpoint=False)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's runs of ``words`` words."""
    hashes, bounds = row_words(column)
    length = max(0, len(hashes) - words + 1)
    runs = np.zeros(length, np.uint64)
    for k in range(words):
        runs = mix64(runs + hashes[k:k + length])
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        else:  # a short text is one run, an empty one none
            whole = np.zeros(min(1, end - start), np.uint64)
            for k in range(start, end):
                whole = mix64(whole + hashes[k])
            yield whole


def signature(shingles: np.ndarray) -> bytes:
    """One byte of each of BANDS * ROWS minimum hashes."""
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 1024):
        np.minimum(low, ((short[k:k + 1024] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))).min(1), out=low)
    return (low * np.uint32(2654435769) >> np.uint32(24)).astype(np.uint8).tobytes()


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest equal hashes of ``compared`` at which a pair goes on.

    With fewer, the posterior probability (flat prior) that the pair reaches
    ``similarity`` is under ``miss``.
    """
    n, below = compared + 1, 0.0
    for equal in range(compared + 1):
        below += comb(n, equal) * similarity**equal * (1 - similarity)**(n - equal)
        if below >= miss:
            return equal
    return compared


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 75, words: int = 5, miss: float = 1e-5, batch: int = 50) -> DataFrame:
    """Group documents whose sets of word runs are at least ``percent`` percent alike.

    Words are lower-cased (A-Z) and parted by white space. Documents with equal
    sets are one node. Nodes that agree in a band of their MinHash signatures are
    candidates: first each with the smallest node of its bucket, which ties large
    groups together at a cost in proportion to their size, then those that a
    bucket still holds in different components. Crowded buckets are dealt into
    blocks and every two blocks compared in one task, which returns only links
    between components. Signatures are compared in
    batches; a pair is dropped once it is similar enough only with probability
    ``miss``, and the others are confirmed on their full sets.

    Returns one row per input row: id, n_shingles, component_id (the smallest id
    reachable by links, itself included), kept. Texts without words link with
    nothing; shorter ones than a run are one run. Repeated ids are one document;
    rows without an id have a null component and stay.
    """
    if not 75 <= percent <= 100:
        raise ValueError("the bands find pairs of 75 percent and more")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(part.column(1), words):
                sizes.append(len(shingles))
                keys.append(np.array([shingles.sum(), mix64(shingles).sum()], np.uint64).tobytes())
                signatures.append(signature(shingles))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n", "same", "signature"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    profiles = reliable_checkpoint(texts.mapInArrow(profile, f"id {kind}, n long, same binary, signature binary"))
    # Documents with equal sets: only the smallest goes on, the others are tied to it.
    usable = profiles.where("n > 0 AND id IS NOT NULL")
    first = reliable_checkpoint(usable.groupBy("same", "n").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    copies = (usable.select("id", "same", "n").join(first.where("copies > 1"), ["same", "n"])
              .select(F.col("node").alias("a"), F.col("id").alias("b")))
    nodes = reliable_checkpoint(
        usable.join(first.select(F.col("node").alias("id"), "same", "n"), ["id", "same", "n"]).select("id", "n", "signature")
        .dropDuplicates(["id"]))
    members = nodes.select("id", "n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * ROWS + 1, F.lit(ROWS))))).alias("band", "bucket"))
    buckets = reliable_checkpoint(members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("held"))
                                  .where("held > 1").drop("held"))
    members = reliable_checkpoint(members.join(buckets, "bucket"))
    alike = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent

    def confirmed(pairs: DataFrame) -> DataFrame:
        return reliable_checkpoint(_confirm(pairs, nodes, texts, percent, words, miss, batch))

    stars = confirmed(members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct())
    parts = smallest_reachable(stars)
    placed = reliable_checkpoint(members.join(parts, members.id == parts.node, "left").select(
        "band", "bucket", "pivot", "id", "n", F.coalesce("root", "id").alias("root")))
    # In each bucket, whoever is outside its largest component meets the others.
    largest = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"))
               .groupBy("bucket").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("roots"),
                                      F.sum("size").alias("held"), F.sum("shingles").alias("shingles"))
               .where("roots > 1"))
    open_ = reliable_checkpoint(placed.join(largest.drop("roots"), "bucket").where("id != pivot"))
    quiet, crowded = open_.where(F.col("held") <= CROWDED), open_.where(F.col("held") > CROWDED)
    rest = (quiet.where("root != main").alias("x").join(quiet.alias("y"), (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.root") != F.col("y.root")) & alike(F.col("x.n"), F.col("y.n"))
            & ((F.col("y.root") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    # The first links are already stars around their smallest node.
    links = parts.select(F.col("root").alias("a"), F.col("node").alias("b")).unionAll(confirmed(rest)).unionAll(copies)
    links = links.unionAll(_crowded_links(crowded, nodes, texts, percent, words, miss, batch))
    parts = smallest_reachable(links)
    return (profiles.select("id", "n").join(parts, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, words: int, miss: float,
             batch: int) -> DataFrame:
    """The pairs (a, b) that are at least ``percent`` percent alike."""
    steps = _batches(percent, miss, batch)

    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array) -> pa.Array:
        one, two = (np.array([np.frombuffer(x.as_buffer(), np.uint8) for x in side]).reshape(-1, BANDS * ROWS) for side in (a, b))
        left, equal = np.arange(len(one)), np.zeros(len(one), np.int64)
        for start, end, least in steps:
            equal[left] += (one[left, start:end] == two[left, start:end]).sum(1)
            left = left[equal[left] >= least]
        goes_on = np.zeros(len(one), bool)
        goes_on[left] = True
        return pa.array(goes_on)

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(x) + len(y) - len(np.union1d(x, y))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    def with_both(pairs: DataFrame, facts: DataFrame, fact: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(facts.select(F.col("id").alias(side), F.col(fact).alias(f"{fact}_{side}")), side)
        return pairs

    likely_pairs = reliable_checkpoint(
        with_both(pairs, nodes, "signature").where(likely("signature_a", "signature_b")).select("a", "b"))
    wanted = likely_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return with_both(likely_pairs, _full_sets(texts, wanted, words), "shingles").where(alike("shingles_a", "shingles_b")).select("a", "b")


def _batches(percent: int, miss: float, batch: int) -> list[tuple[int, int, int]]:
    """(start, end, fewest equal hashes up to there) of each signature batch."""
    ends = [min(k + batch, BANDS * ROWS) for k in range(0, BANDS * ROWS, batch)]
    return [(start, end, fewest_matches(end, percent / 100, miss)) for start, end in zip([0, *ends], ends)]


def _full_sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The shingles of the texts whose ids are ``wanted``."""
    @F.arrow_udf("binary")
    def full_set(text: pa.Array) -> pa.Array:
        return pa.array([shingles.tobytes() for shingles in shingle_sets(text, words)], pa.binary())

    return reliable_checkpoint(texts.join(wanted, "id").dropDuplicates(["id"]).select("id", full_set("text").alias("shingles")))


def _crowded_links(crowded: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, words: int, miss: float,
                   batch: int) -> DataFrame:
    """Links (a, b) that join different components inside crowded buckets."""
    kind = nodes.schema["id"].dataType.simpleString()
    parts = F.greatest(F.ceil(F.col("held") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    dealt = reliable_checkpoint(crowded.select("bucket", "band", "id", "n", "root", part.alias("part"), parts.alias("parts")))
    # A document lies in many buckets; its signature and shingles are put together once.
    profiles = _full_sets(texts, dealt.select("id").distinct(), words).join(nodes.select("id", "signature"), "id")
    return reliable_checkpoint(
        dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).join(profiles, "id")
        .select("bucket", "band", "id", "n", "root", "part", "signature", "shingles",
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .groupBy("bucket", "low", "high").applyInPandas(_compare_blocks(percent, _batches(percent, miss, batch)), f"a {kind}, b {kind}"))


def _compare_blocks(percent: int, steps: list[tuple[int, int, int]]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that links the documents of one block of a bucket with those of another.

    Pairs that already met in an earlier band are left to it. A link ties two
    components together, so their other pairs need no comparison.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy()
        part, low, high = rows["part"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
        root = np.unique(rows["root"].to_numpy(), return_inverse=True)[1]
        if root.any():
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
            band = int(rows["band"].iloc[0])
            shingles = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)[1]
            ends = np.cumsum(sizes)
            for i in np.flatnonzero(part == low):
                left = np.flatnonzero((part == high) & (root != root[i]) & ((low != high) | (np.arange(len(rows)) > i))
                                      & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent))
                equal = np.zeros(len(rows), np.int64)
                for start, end, least in steps:
                    equal[left] += (signatures[left, start:end] == signatures[i, start:end]).sum(1)
                    left = left[equal[left] >= least]
                met = (signatures[left, :band * ROWS] == signatures[i, :band * ROWS]).reshape(len(left), band, ROWS).all(2).any(1)
                left = left[~met]
                if len(left):
                    own = np.zeros(shingles.max() + 1, np.int64)
                    own[shingles[ends[i] - sizes[i]:ends[i]]] = 1
                    common = np.add.reduceat(own[shingles], ends - sizes)[left]
                    left = left[100 * common >= percent * (sizes[left] + sizes[i] - common)]
                for j in left:
                    if root[j] != root[i]:
                        found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                        root[root == root[j]] = root[i]
        return pd.DataFrame(found, columns=["a", "b"])
    return compare
