"""Removal of lines that several documents share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.llm.text import WHITESPACE, ascii_lower, join_spread
from custometry.session import reliable_checkpoint


def _line_hash(line: Column, min_chars: int) -> Column:
    """128 bits of the normalised line, null for lines too short to compare.

    Two 64-bit hashes keep accidental matches out even among trillions of lines.
    """
    key = ascii_lower(F.btrim(line, F.lit(WHITESPACE)))
    return F.when(F.length(key) >= min_chars,
                  F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b")))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, min_documents: int = 2, carry: Sequence[str] = ()) -> DataFrame:
    """Keep each line shared by ``min_documents`` or more only in its smallest document.

    Lines are compared without surrounding white space and with A-Z lower-cased.
    Returns every row of ``docs`` as (id, text, n_lines, n_dropped) and the columns
    named in ``carry``, the text being the lines that stay, in their order. A null or empty text is one empty
    line and stays empty. Lines shorter than ``min_chars`` code points always
    stay, and so do repeats inside the smallest document. Rows that repeat an id
    count as one document of that id; rows without an id are left as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows that repeat an id may differ in text, so line positions belong to an id and a text.
    base = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"), F.split(text, "\n", -1).alias("lines"))
    held = (base.where(F.col("id").isNotNull())
            .select("id", "version", F.posexplode(F.transform("lines", lambda line: _line_hash(line, min_chars)))
                    .alias("position", "line"))
            .where(F.col("line").isNotNull())
            .select("id", "version", "position", "line.a", "line.b"))
    # Hashing all text costs far more than writing the hashes, which are read twice.
    held = reliable_checkpoint(held)
    counted = held.select("id", "a", "b").distinct() if min_documents > 2 else held
    shared = (counted.groupBy("a", "b")
              .agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
              .where((F.col("n") >= min_documents) & (F.col("keeper") < F.col("last")))
              .select("a", "b", "keeper"))
    lost = (join_spread(held, shared, ["a", "b"], "id")
            .where(F.col("id") != F.col("keeper"))
            .groupBy("id", "version").agg(F.collect_set("position").alias("lost")))
    # The difference of two arrays of numbers takes linear time, a search of each line in a list does not.
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost"))
    return (base.join(lost, ["id", "version"], "left")
            .withColumn("stay", F.when(F.col("lost").isNull(), F.col("lines"))
                        .otherwise(F.transform(positions, lambda at: F.get("lines", at))))
            .select(F.col("id").alias(id_col),
                    F.array_join("stay", "\n").alias(text_col), *[F.col(f"carried.`{c}`") for c in carry],
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped")))
