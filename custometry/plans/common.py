"""Shared helpers for the job modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators.cleaning import clean_lines, select_sheet
from custometry.sources.tables import invoice_lines

DEFAULT_SHEET = "Year 2024"


def timestamp_param(value) -> Column | None:
    """A timestamp parameter (text, date or datetime) as a literal column."""
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def sheet_lines(spark: SparkSession, data_dir: str, sheet: str | None = DEFAULT_SHEET,
                preset: str | None = "rfm") -> DataFrame:
    """Invoice lines of one sheet (``None`` = all), cleaned by ``preset``."""
    lines = select_sheet(invoice_lines(spark, data_dir), sheet)
    return clean_lines(lines, preset) if preset else lines
