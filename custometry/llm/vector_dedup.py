"""Near-duplicate vectors by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.arrow_text import mix64
from custometry.llm.components import smallest_reachable
from custometry.llm.lattice import nearest_cells
from custometry.llm.text import join_spread
from custometry.session import reliable_checkpoint

#: Cell width and tables for links of cosine 0.9: each table finds three in ten
#: of the pairs just at 0.9, so 30 tables miss about one in 40,000 of those.
WIDTH, TABLES, PROBES = 2.0, 30, 8


def _unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _cells(vectors: np.ndarray, tables: int, width: float, probes: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table the vectors' own cell and the closest others, as 64-bit keys.

    A cell joins the lattice points of two random projections to 8 dimensions.
    """
    size = vectors.shape[1]
    for table in range(tables):
        rng = np.random.default_rng([seed, size, table])
        keys, far = [], []
        for _ in range(2):
            points, distances = nearest_cells(vectors @ rng.normal(size=(size, 8)) / width, 3)
            key = np.full(points.shape[:2], size * 1000 + table, np.uint64)
            for k in range(8):
                key = mix64(key + (2 * points[:, :, k]).astype(np.int64).astype(np.uint64))
            keys.append(key)
            far.append(distances)
        both = mix64(keys[0][:, :, None] + mix64(keys[1])[:, None, :]).reshape(len(vectors), -1)
        near = (far[0][:, :, None] + far[1][:, None, :]).reshape(len(vectors), -1)
        near[:, 0] = -1  # its own cell comes first
        closest = np.argpartition(near, probes, axis=1)[:, :probes + 1]
        closest = np.take_along_axis(closest, np.take_along_axis(near, closest, 1).argsort(1), 1)
        keys = np.take_along_axis(both, closest, 1)
        yield keys[:, 0], keys[:, 1:]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 tables: int = TABLES, width: float = WIDTH, probes: int = PROBES, seed: int = 5) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``.

    Equal vectors are one node. Each node lies in one lattice cell per table and
    meets the nodes of that cell and those whose own cells are among the
    ``probes`` closest. A 128-bit sketch of random signs turns away most chance
    meetings inside the join, and the cosine of the others is computed in double
    precision. Lower cosines need wider cells or more tables.

    Returns one row per input row: id, n_links (other rows linked directly),
    component_id (smallest id reachable, itself included), kept. Null and zero
    vectors, those with null or non-finite components, and rows without an id
    link with nothing. Vectors of different lengths never link.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = given.where(F.col("id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
    nodes = reliable_checkpoint(usable.groupBy("vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    placed = join_spread(usable, nodes.where("copies > 1"), ["vector"], "id", "left").select(
        "id", F.coalesce("node", "id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"))
    kind = nodes.schema["node"].dataType.simpleString()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes = part.column(1).value_lengths().to_numpy()
                for size in np.unique(sizes):
                    own = part.filter(pa.array(sizes == size))
                    unit = _unit(own.column(1).flatten().to_numpy().reshape(-1, size))
                    signs = unit @ np.random.default_rng([seed, size]).normal(size=(size, 128)) > 0
                    sketch = np.packbits(signs, axis=1).view(np.int64)
                    for home, others in _cells(unit, tables, width, probes, seed):
                        keys = np.concatenate([home[:, None], others], 1)
                        n, each = keys.shape
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(np.arange(each) == 0, n)),
                            own.column(0).take(pa.array(np.repeat(np.arange(n), each))),
                            pa.array(np.repeat(sketch[:, 0], each)), pa.array(np.repeat(sketch[:, 1], each))],
                            ["cell", "home", "node", "s1", "s2"])

    dealt = reliable_checkpoint(nodes.select("node", "vector").mapInArrow(
        cells, f"cell long, home boolean, node {kind}, s1 long, s2 long"))
    # Signs differ with probability angle / pi; five deviations more than expected are let through.
    share = np.arccos(cosine) / np.pi
    most = int(128 * share + 5 * np.sqrt(128 * share * (1 - share)))
    differ = (F.bit_count(F.col("x.s1").bitwiseXOR(F.col("y.s1"))) + F.bit_count(F.col("x.s2").bitwiseXOR(F.col("y.s2"))))
    met = (dealt.where("home").alias("x").join(dealt.alias("y"), (F.col("x.cell") == F.col("y.cell"))
           & (F.col("x.node") != F.col("y.node")) & (differ <= most))
           .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())

    @F.arrow_udf("double")
    def similarity(x: pa.Array, y: pa.Array) -> pa.Array:
        same = np.array([_cosine(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(x, y)], float)
        return pa.array(same)

    for side in "ab":
        met = met.join(nodes.select(F.col("node").alias(side), F.col("vector").alias(f"v{side}"),
                                    F.col("copies").alias(f"n{side}")), side)
    links = reliable_checkpoint(met.where(similarity("va", "vb") >= cosine).select("a", "b", "na", "nb"))
    linked = (links.select(F.col("a").alias("node"), F.col("nb").alias("n"))
              .unionAll(links.select(F.col("b").alias("node"), F.col("na").alias("n")))
              .groupBy("node").agg(F.sum("n").alias("links")))
    facts = smallest_reachable(links).join(linked, "node")
    found = (join_spread(placed, facts, ["node"], "id", "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    alone = given.where(~F.coalesce(F.col("id").isNotNull() & F.forall("vector", fine)
                                    & F.exists("vector", lambda x: x != 0), F.lit(False)))
    return (found.unionAll(alone.select("id", F.lit(0).cast("long"), F.col("id")))
            .withColumnRenamed("id", id_col)
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _cosine(a: np.ndarray, b: np.ndarray) -> float:
    if len(a) != len(b):
        return -1.0
    a, b = a / np.abs(a).max(), b / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))
