"""Preparation of omnichannel customer profiles.

A profile row holds online and offline order counts and spend. Preparation
adds the omnichannel totals (sums of both channels) and parses the four date
texts. Repeated export rows of one customer are copies and are kept once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.sources.tables import CUSTOMER_PROFILES_SCHEMA, PROFILE_DATE_COLUMNS

DATE_FORMAT = "yyyy-MM-dd"


def distinct_profiles(profiles: DataFrame, key: str = "master_id") -> DataFrame:
    """One row per customer; rows sharing an id are copies of each other."""
    return profiles.dropDuplicates([key])


def parse_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse every date column (by default those whose name contains 'date')."""
    columns = columns or [c for c in df.columns if "date" in c]
    return df.withColumns({c: F.try_to_date(F.col(c), DATE_FORMAT) for c in columns})


def with_totals(df: DataFrame) -> DataFrame:
    """Omnichannel totals: orders and spend of both channels added."""
    return df.withColumns({
        "order_num_total": F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline"),
        "customer_value_total": F.col("customer_value_total_ever_offline")
        + F.col("customer_value_total_ever_online"),
    })


def prepare(profiles: DataFrame) -> DataFrame:
    """Distinct profiles with omnichannel totals and parsed dates."""
    return parse_dates(with_totals(distinct_profiles(profiles)), PROFILE_DATE_COLUMNS)


def rfm_metrics(prepared: DataFrame, as_of=None) -> DataFrame:
    """Recency (days since the last order), frequency (orders) and monetary
    (spend) per profile; no shuffle beyond the scalar as-of default."""
    if as_of is None:
        as_of = F.date_add(prepared.agg(F.max("last_order_date")).scalar(), 2)
    return prepared.select(
        F.col("master_id").alias("customer_id"),
        F.datediff(as_of, F.col("last_order_date")).cast("long").alias("recency"),
        F.col("order_num_total").alias("frequency"),
        F.col("customer_value_total").alias("monetary"),
    )


def audience(segmented: DataFrame, profiles: DataFrame, segments: list[str],
             categories: list[str], key: str = "master_id") -> DataFrame:
    """Distinct ids whose segment is listed and whose interests contain any of
    ``categories`` (case-sensitive substrings)."""
    interested = F.lit(False)
    for c in categories:
        interested = interested | F.col("interested_in_categories_12").contains(c)
    members = segmented.where(F.col("segment").isin(segments)).select(
        F.col("customer_id").alias(key))
    wanted = profiles.where(interested).select(key)
    return members.join(wanted, key, "left_semi").distinct()


def refresh(table: DataFrame, export: DataFrame) -> DataFrame:
    """Typed profiles brought up to date by a later typed export, with a status per customer.

    Ids match whatever their case. A customer's record with the highest
    ``export_row`` replaces all of the old columns, nulls included. ``status`` is
    new, missing (from the export), updated or unchanged.
    """
    columns = [c for c in CUSTOMER_PROFILES_SCHEMA.names if c != "master_id"]
    customer = F.lower("master_id").alias("master_id")
    # The remaining columns only settle ties between rows with the same id or number.
    old = table.groupBy(customer).agg(F.max(F.struct("master_id", *columns)).alias("old"))
    new = export.groupBy(customer).agg(F.max(F.struct("export_row", *columns)).alias("new"))
    same = reduce(and_, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    status = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing")
              .when(same, "unchanged").otherwise("updated"))
    return old.join(new, "master_id", "full").select(
        "master_id", *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns],
        status.alias("status"))
