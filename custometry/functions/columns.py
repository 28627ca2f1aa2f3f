"""Scalar column expressions shared by the jobs. All are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice: str | Column = "invoice", marker: str = "C") -> Column:
    """True when the invoice number contains the (case-sensitive) marker.

    A null invoice is not a cancellation, so ``~is_cancelled`` keeps it.
    """
    return F.coalesce(col(invoice).contains(marker), F.lit(False))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole days from ``start`` to ``end``, rounded down (floor).

    Works on timestamps with a time of day: 12-09 12:50 to 12-11 00:00 is 1.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def midnight_after(ts: Column, days: int) -> Column:
    """Midnight of the calendar day ``days`` after the date of ``ts``."""
    return F.date_add(F.to_date(ts), days).cast("timestamp_ntz")


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    return (col(quantity) * col(price)).cast("double")


def round_half_even(c: Column, scale: int = 0) -> Column:
    return F.bround(c, scale)


def safe_divide(num: Column, den: Column) -> Column:
    """Division that yields NULL on a zero denominator instead of failing."""
    return F.try_divide(num, den)


def no_nulls(columns: list[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
