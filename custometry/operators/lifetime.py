"""Inputs of the lifetime models, per customer.

``recency_weeks`` is the span from first to last purchase and ``tenure_weeks``
the age from first purchase to the as-of time, both in whole days / 7;
``frequency`` counts purchases (invoices, or orders for profiles) and
``monetary_avg`` is the mean value per purchase.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.functions.columns import midnight_after, whole_days


def lifetime_summary(lines: DataFrame, as_of: Column | None = None,
                     customer: str = "customer_id", repeat_only: bool = True) -> DataFrame:
    """Summary from lines carrying ``total_price``; repeat buyers (frequency > 1) only."""
    per_invoice = lines.groupBy(customer, "invoice").agg(
        F.min("invoicedate").alias("_first"), F.max("invoicedate").alias("_last"),
        F.sum("total_price").alias("_spend"))
    per_customer = per_invoice.groupBy(customer).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("frequency"), F.sum("_spend").alias("_spend"))
    if as_of is None:
        per_customer = per_customer.persist(StorageLevel.MEMORY_AND_DISK)
        as_of = midnight_after(per_customer.agg(F.max("_last")).scalar(), 2)
    out = per_customer.select(
        customer,
        (whole_days("_first", "_last") / 7.0).alias("recency_weeks"),
        (whole_days("_first", as_of) / 7.0).alias("tenure_weeks"),
        "frequency",
        (F.col("_spend") / F.col("frequency")).alias("monetary_avg"),
    )
    return out.where(F.col("frequency") > 1) if repeat_only else out


def lifetime_summary_profiles(prepared: DataFrame, as_of: Column | None = None,
                              repeat_only: bool = True) -> DataFrame:
    """Summary from prepared profiles (totals and parsed dates), one row each."""
    if as_of is None:
        as_of = F.date_add(prepared.agg(F.max("last_order_date")).scalar(), 2)
    out = prepared.select(
        F.col("master_id").alias("customer_id"),
        (F.datediff("last_order_date", "first_order_date") / 7.0).alias("recency_weeks"),
        (F.datediff(as_of, "first_order_date") / 7.0).alias("tenure_weeks"),
        F.col("order_num_total").alias("frequency"),
        (F.col("customer_value_total") / F.col("order_num_total")).alias("monetary_avg"),
    )
    return out.where(F.col("frequency") > 1) if repeat_only else out
