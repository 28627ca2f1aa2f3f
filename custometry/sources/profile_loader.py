"""Validated loading of the customer profile export.

The export is read with its declared schema. Every distinct row is checked;
rows failing any rule go to a quarantine table with the reasons, the others
become a typed table (dates as dates, order counts as whole numbers).
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.sources.tables import EVER_COLUMNS, PROFILE_DATE_COLUMNS

ID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Not below zero, without and with a fraction.
WHOLE_PATTERN = r"^([0-9]+|-0+)(\.0+)?\z"
AMOUNT_PATTERN = r"^([0-9]+(\.[0-9]+)?|-0+(\.0+)?)\z"
ORDER_COLUMNS = EVER_COLUMNS[:2]
VALUE_COLUMNS = EVER_COLUMNS[2:]


def _date(c: str) -> Column:
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def _checks() -> list[tuple[str, Column]]:
    """(reason, passes) for every validation rule; a null check counts as failed."""
    checks = [("bad master_id", F.col("master_id").rlike(ID_PATTERN))]
    for c in PROFILE_DATE_COLUMNS:
        checks.append((f"bad {c}", F.col(c).rlike(DATE_PATTERN) & _date(c).isNotNull()))
    checks.append(("first_order_date after last_order_date",
                   _date("first_order_date") <= _date("last_order_date")))
    for c in ORDER_COLUMNS:
        v = F.col(c)
        checks.append((f"bad {c}", ~F.isnan(v) & (v >= 0) & (v == F.floor(v))))
    for c in VALUE_COLUMNS:
        v = F.col(c)
        checks.append((f"bad {c}", ~F.isnan(v) & (v >= 0)))
    return checks


def validate(profiles: DataFrame) -> DataFrame:
    """Distinct rows with ``reasons``: null when valid, else the failed rules."""
    failed = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) for reason, ok in _checks()]
    reasons = F.concat_ws("; ", *failed)
    return profiles.dropDuplicates().withColumn(
        "reasons", F.when(reasons == "", F.lit(None).cast("string")).otherwise(reasons))


def typed(valid: DataFrame) -> DataFrame:
    """Valid rows with dates parsed and order counts as whole numbers."""
    return valid.withColumns({
        **{c: _date(c) for c in PROFILE_DATE_COLUMNS},
        **{c: F.col(c).cast("long") for c in ORDER_COLUMNS},
    }).select(
        "master_id", "order_channel", "last_order_channel", *PROFILE_DATE_COLUMNS,
        *ORDER_COLUMNS, *VALUE_COLUMNS, "interested_in_categories_12")


def broken_rules() -> dict[str, Column]:
    """For each reason to quarantine a record of a text export, whether it applies.

    A missing value breaks the rule of its column. Numbers are digits with an
    optional minus and an optional point and digits; '3.0' is whole.
    """
    dates = {c: F.when(F.col(c).rlike(DATE_PATTERN), _date(c)) for c in PROFILE_DATE_COLUMNS}
    broken = lambda columns, pattern: ~F.coalesce(
        reduce(and_, [F.col(c).rlike(pattern) for c in columns]), F.lit(False))
    return {
        "master_id": broken(["master_id"], ID_PATTERN),
        "date": reduce(or_, [day.isNull() for day in dates.values()]),
        "date_order": F.coalesce(dates["first_order_date"] > dates["last_order_date"], F.lit(False)),
        "order_count": broken(ORDER_COLUMNS, WHOLE_PATTERN),
        "value": broken(VALUE_COLUMNS, AMOUNT_PATTERN),
    }


def typed_records(valid: DataFrame) -> DataFrame:
    """Valid text records with dates, whole order counts and numeric values."""
    return valid.withColumns({
        **{c: _date(c) for c in PROFILE_DATE_COLUMNS},
        **{c: F.substring_index(c, ".", 1).try_cast("long") for c in ORDER_COLUMNS},
        **{c: F.col(c).cast("double") for c in VALUE_COLUMNS},
    })
