"""Historical customer lifetime value by formula.

Per customer: distinct invoices, units and spend. Then, with N customers and
churn = 1 - (share of customers with more than one invoice):

    average_order_value = total_price / total_transaction
    purchase_frequency  = total_transaction / N
    profit_margin       = total_price * profit
    customer_value      = average_order_value * purchase_frequency
    cltv                = customer_value / churn * profit_margin

cltv is NULL when churn is 0 (everyone bought twice). Tiers are quartiles of
cltv labelled D (lowest) to A (highest).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.functions.columns import line_total
from custometry.operators.ordering import quantile_bins

TIER_LABELS = ["D", "C", "B", "A"]

VALUE_COLUMNS = ["total_transaction", "total_unit", "total_price", "average_order_value",
                 "purchase_frequency", "profit_margin", "customer_value", "cltv"]

# Tier reports list the value and spend statistics first.
TIER_REPORT_ORDER = ["cltv", "total_price", "total_transaction", "total_unit",
                     "average_order_value", "purchase_frequency", "profit_margin", "customer_value"]


def customer_totals(lines: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Distinct invoices, units and spend per customer.

    Aggregates per (customer, invoice) first so a customer with a huge
    number of lines is spread over many keys before the final step.
    """
    per_invoice = lines.groupBy(customer, "invoice").agg(
        F.sum("quantity").alias("_units"), F.sum(line_total()).alias("_spend"))
    return per_invoice.groupBy(customer).agg(
        F.count(F.lit(1)).cast("long").alias("total_transaction"),
        F.sum("_units").cast("long").alias("total_unit"),
        F.sum("_spend").cast("double").alias("total_price"),
    )


def repeat_churn(totals: DataFrame) -> DataFrame:
    """One row: customers, repeat customers, repeat rate and churn rate."""
    return totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_transaction") > 1).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.try_divide(F.col("repeat_customers"), F.col("customers"))
    ).withColumn("churn_rate", F.lit(1.0) - F.col("repeat_rate"))


def historical_cltv(totals: DataFrame, profit: float = 0.10) -> DataFrame:
    """Add the formula columns and the quartile tier ``segment``.

    N and churn are table-wide scalars, computed once as scalar subqueries.
    """
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    stats = repeat_churn(totals)
    n = stats.select("customers").scalar()
    churn = stats.select("churn_rate").scalar()
    valued = totals.withColumns({
        "average_order_value": F.col("total_price") / F.col("total_transaction"),
        "purchase_frequency": F.col("total_transaction") / n,
        "profit_margin": F.col("total_price") * F.lit(profit),
    }).withColumn(
        "customer_value", F.col("average_order_value") * F.col("purchase_frequency")
    ).withColumn(
        "cltv", F.try_divide(F.col("customer_value"), churn) * F.col("profit_margin"))
    valued = valued.persist(StorageLevel.MEMORY_AND_DISK)
    return quantile_bins(valued, "cltv", 4, "segment", labels=TIER_LABELS)


def tier_summary(valued: DataFrame, tier: str = "segment",
                 columns: list[str] | None = None) -> DataFrame:
    """Count, mean and sum of every numeric value column per tier, one pass."""
    columns = columns or TIER_REPORT_ORDER
    aggs = [F.count(F.lit(1)).alias("customers")]
    for c in columns:
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"),
                 F.sum(c).alias(f"{c}_sum")]
    return valued.groupBy(tier).agg(*aggs)


def minmax_scaled(df: DataFrame, column: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over non-null values; 0 when max = min."""
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    scaled = F.when(F.col(column).isNull(), F.lit(None).cast("double")) \
              .when(hi == lo, F.lit(0.0)) \
              .otherwise((F.col(column) - lo) / (hi - lo))
    return df.withColumn(out, scaled)
