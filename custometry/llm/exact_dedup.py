"""Exact duplicates by most-significant-digit radix partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.llm.text import join_spread
from custometry.session import reliable_checkpoint


def group_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      carry: Sequence[str] = (), first_digit: int = 64, growth: int = 16) -> DataFrame:
    """Group documents whose texts are equal byte for byte.

    Documents are split by byte length and their first ``first_digit`` bytes, and
    the groups that remain by their next bytes, in digits ``growth`` times wider
    each time, until a group holds one document or its texts have ended. Only
    documents that still share a group keep their text and go on, so a corpus of
    distinct texts takes one pass. The texts themselves are compared, no digests.

    Returns one row per input row: id, the columns named in ``carry``, keep_id
    (the largest id of the group, whose row stays), group_size and kept. A null
    text equals an empty one. A row without an id stays only if no row of its
    group has one; rows that repeat an id stay or go together.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = (rows.withColumn("size", F.octet_length("text"))
            .withColumn("digit", F.substring(F.col("text").cast("binary"), 1, first_digit)))

    def split(rows: DataFrame, keys: list[str], name: str, read: int) -> DataFrame:
        """One more digit: ``read`` bytes are compared after it; who goes on keeps the text."""
        groups = (rows.groupBy(*keys)
                  .agg(F.max(name).alias("next"), F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1"))
        dealt = join_spread(rows, groups, keys, name, "left")
        more = F.col("n").isNotNull() & (F.col("size") > read)
        return reliable_checkpoint(dealt.withColumn("text", F.when(more, F.col("text"))).drop("digit"))

    read = first_digit
    done = split(rows, ["size", "digit"], "id", read).drop("next")
    results = [done.where("text IS NULL")]
    # The written table fixes the row numbers that name the groups from here on.
    active = (done.where("text IS NOT NULL")
              .select("id", "carried", "text", "size", F.monotonically_increasing_id().alias("row"),
                      F.col("size").cast("long").alias("group")))
    start, width = 0, first_digit * growth
    while not active.isEmpty():
        read = start + width
        dealt = active.withColumn("digit", F.substring(F.col("text").cast("binary"), start + 1, width))
        done = split(dealt, ["group", "digit"], "row", read)
        results.append(done.where("text IS NULL"))
        active = (done.where("text IS NOT NULL")
                  .select("id", "carried", "text", "size", "row", F.col("next").alias("group")))
        start, width = read, width * growth
    out = None
    for part in results:
        part = part.select(
            F.col("id").alias(id_col), *[F.col(f"carried.`{c}`") for c in carry],
            F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"))
        out = part if out is None else out.unionAll(part)
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
