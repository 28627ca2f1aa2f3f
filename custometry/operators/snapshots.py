"""RFM metrics as of several times in one pass.

A snapshot at time t uses the lines dated before t and measures recency to t.
Instead of re-reading the lines once per snapshot, each (customer, invoice,
time) row is tagged with the first snapshot it belongs to; per customer the
metrics then accumulate over snapshots with a window partitioned by customer
(at most one row per snapshot each), and each state is expanded to the
snapshots it is valid for. Scores are computed per snapshot with the grouped
quantile and rank operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.functions.columns import line_total, whole_days


def _first_snapshot(ts: Column, times: list[dt.datetime]) -> Column:
    """Index of the first snapshot time strictly after ``ts`` (null if none)."""
    expr = None
    for i, t in enumerate(times):
        cond = ts < F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def snapshot_metrics(lines: DataFrame, times: list[dt.datetime],
                     customer: str = "customer_id", snapshot: str = "snapshot") -> DataFrame:
    """(snapshot index, customer, recency, frequency, monetary) for every
    customer with purchases before each snapshot time; monetary > 0 only."""
    times = sorted(times)
    rows = (lines.groupBy(customer, "invoice", "invoicedate")
            .agg(F.sum(line_total()).alias("_spend"))
            .withColumn("_idx", _first_snapshot(F.col("invoicedate"), times))
            .where(F.col("_idx").isNotNull()))
    per_invoice_start = rows.groupBy(customer, "invoice").agg(F.min("_idx").alias("_idx"))
    new_invoices = per_invoice_start.groupBy(customer, "_idx").agg(
        F.count(F.lit(1)).alias("_new"))
    step = (rows.groupBy(customer, "_idx")
            .agg(F.sum("_spend").alias("_spend"), F.max("invoicedate").alias("_last"))
            .join(new_invoices, [customer, "_idx"], "left")
            .fillna(0, ["_new"]))
    w = Window.partitionBy(customer).orderBy("_idx")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = step.select(
        customer, "_idx",
        F.sum("_spend").over(running).alias("monetary"),
        F.sum("_new").over(running).cast("long").alias("frequency"),
        F.max("_last").over(running).alias("last_purchase"),
        F.coalesce(F.lead("_idx").over(w), F.lit(len(times))).alias("_next"))
    expanded = cum.withColumn(snapshot, F.explode(F.sequence(F.col("_idx"), F.col("_next") - 1)))
    as_of = F.element_at(F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
                                   for t in times]), F.col(snapshot) + 1)
    return (expanded.select(
        snapshot, customer,
        whole_days("last_purchase", as_of).alias("recency"),
        "frequency", F.col("monetary").cast("double").alias("monetary"))
        .where(F.col("monetary") > 0))
