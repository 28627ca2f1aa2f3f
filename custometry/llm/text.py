"""Text expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def join_spread(rows: DataFrame, facts: DataFrame, on: Sequence[str], spread_by: str,
                how: str = "inner", spread: int = 16) -> DataFrame:
    """Join ``rows`` with one fact per key when a few keys may hold most rows.

    Rows of one key are dealt over ``spread`` shuffle keys by a hash of
    ``spread_by`` and each fact is repeated for all of them, so no task receives
    a whole hot key. ``facts`` should hold only the keys that matter.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
    repeated = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(repeated, [*on, "_part"], how).drop("_part")
