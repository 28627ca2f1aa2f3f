"""Cleaning presets for invoice lines.

The analyses clean differently and the presets keep those differences named:

* ``rfm``: drop rows with any null and cancelled invoices;
* ``rfm_priced``: ``rfm`` plus ``price > 0``;
* ``value``: ``rfm`` plus ``quantity > 0`` and ``price > 0`` (lifetime value).

Repeated rows are kept: each line counts every time it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.functions.columns import is_cancelled, line_total, no_nulls


def select_sheet(lines: DataFrame, sheet: str | None) -> DataFrame:
    """Rows of one yearly sheet; ``None`` keeps every sheet."""
    if sheet is None:
        return lines
    return lines.where(F.col("sheet") == F.lit(sheet))


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in ``subset``)."""
    return df.where(no_nulls(subset or df.columns))


def drop_cancellations(df: DataFrame, invoice: str = "invoice") -> DataFrame:
    return df.where(~is_cancelled(invoice))


def list_cancellations(df: DataFrame, invoice: str = "invoice") -> DataFrame:
    return df.where(is_cancelled(invoice))


def positive_lines(df: DataFrame) -> DataFrame:
    return df.where((F.col("quantity") > 0) & (F.col("price") > 0))


def with_line_total(df: DataFrame, name: str = "total_price") -> DataFrame:
    return df.withColumn(name, line_total())


def clean_lines(lines: DataFrame, preset: str = "rfm") -> DataFrame:
    """Apply a named cleaning preset (see module docstring)."""
    out = drop_cancellations(drop_missing(lines))
    if preset == "rfm":
        return out
    if preset == "rfm_priced":
        return out.where(F.col("price") > 0)
    if preset == "value":
        return positive_lines(out)
    raise ValueError(f"unknown cleaning preset {preset!r}")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace spaces and dots with underscores
    ("Customer ID" becomes "customer_id")."""
    return df.toDF(*[c.strip().lower().replace(" ", "_").replace(".", "_") for c in df.columns])


def select_columns(df: DataFrame, contains: str | None = None,
                   numeric: bool = False) -> DataFrame:
    """Project the columns whose name contains ``contains`` and/or that are numeric."""
    from pyspark.sql.types import NumericType

    keep = []
    for f in df.schema.fields:
        if contains is not None and contains not in f.name:
            continue
        if numeric and not isinstance(f.dataType, NumericType):
            continue
        keep.append(f.name)
    return df.select(*keep)
