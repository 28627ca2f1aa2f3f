"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custometry.llm.text import word_count

#: Random offsets are multiples of this, so that sums with ranks stay exact.
_OFFSET_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: float) -> DataFrame:
    """Words each source shall give: (source, source_size, target, rate).

    ``sizes`` has one row per source. Weights are dealt to the sources in
    code-point order, a null source last, and start again when used up. Together
    the sources give ``share`` times all words. None gives more than
    ``max_repeats`` times its own size; what it cannot give goes to the others
    by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    cheapest = Window.partitionBy(F.lit(0)).orderBy("fills_at", F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes
               .withColumn("weight", F.element_at(
                   table, (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(max_repeats))
               .withColumn("fills_at", F.col("most") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(everything) * float(share)))
    # Sources fill up in the order of size over weight; `level` is the words per
    # weight left for a source and those after it once all before it are full.
    before = cheapest.rowsBetween(Window.unboundedPreceding, -1)
    onward = cheapest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (weighed
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward))
              .withColumn("level", F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level")))
                          .over(everything)))
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return levels.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_repeats: float = 2.0, seed: int = 17,
                cells_per_size: int = 1024,
                carry: Sequence[str] | None = None) -> DataFrame:
    """How often each document enters a mix of sources with the given weights.

    Every document of a source is expected equally often: the source's target
    over its size, see ``source_targets``. Those expectations are summed up along
    the source, one random offset is added, and a document is taken once for each
    whole number its stretch of the sum crosses. The documents lie in the order
    of their size, so that the words taken stay close to the target.

    Returns one row per input row: ``doc`` (a struct of the columns in ``carry``,
    all by default), size in words, source_size, target, copies. Reruns agree. A
    null source is a source of its own; null and empty texts have size 0. Rows
    that share an id, or have none, are told apart by their texts; those equal in
    both share the copies in any order.
    """
    # Cells of similar size, split by a hash of id and text, hold few documents each
    # even in a hot source; ranks are counted inside cells and summed over them.
    rows = (docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)]).alias("doc"),
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("mark"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("like", F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
        .withColumn("cell", F.pmod("mark", F.lit(cells_per_size)).cast("int")))
    cells = (rows.groupBy("source", "like", "cell")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")))
    along = Window.partitionBy("source").orderBy("like", "cell")
    starts = cells.select(
        "source", "like", "cell",
        (F.sum("n").over(along) - F.col("n")).alias("before"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_repeats)
    offset = ((F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_STEPS)) + F.lit(0.5)) / _OFFSET_STEPS)
    plan = (starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select(F.col("s.source").alias("p_source"), F.col("like").alias("p_like"), F.col("cell").alias("p_cell"),
                    "before", "source_size", "target", "rate"))
    in_cell = Window.partitionBy("source", "like", "cell").orderBy("size", "id", "mark")
    crossed = lambda rank: F.floor(rank * F.col("rate") + offset)
    return (rows.withColumn("place", F.row_number().over(in_cell))
            .join(plan, F.col("source").eqNullSafe(F.col("p_source"))
                  & (F.col("like") == F.col("p_like")) & (F.col("cell") == F.col("p_cell")))
            .withColumn("rank", F.col("before") + F.col("place"))
            .select("doc", "size", "source_size", "target",
                    (crossed(F.col("rank")) - crossed(F.col("rank") - 1)).cast("long").alias("copies")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as it is taken."""
    return (mix_sources(docs, **options)
            .where("copies > 0")
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("doc.*"))
