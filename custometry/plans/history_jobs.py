"""Jobs over the whole history: combining the yearly sheets, incremental
customer totals, segment snapshots and migration, and fast approximations."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custometry.operators import rfm
from custometry.operators.cleaning import clean_lines as clean_preset
from custometry.operators.cleaning import drop_missing
from custometry.operators.returns import net_sales
from custometry.operators.snapshots import snapshot_metrics
from custometry.plans import rfm_jobs
from custometry.plans.common import DEFAULT_SHEET
from custometry.session import new_work_path, reliable_checkpoint
from custometry.sources.sinks import finished, write_once, write_table
from custometry.sources.tables import LINE_COLUMNS, invoice_lines

FIRST_SHEET = "Year 2023"
SECOND_SHEET = "Year 2024"
#: Invoices of several sheets that are broadcast, at about 60 bytes each.
MAX_SHARED_INVOICES = 5_000_000


def combined_lines(lines: DataFrame) -> DataFrame:
    """One history from all sheets: each distinct line (all columns but the
    sheet, nulls equal) appears as often as in the sheet holding it most, so
    lines copied into two sheets count once while true repeats stay.

    Equal lines have the same invoice. So only lines of invoices that occur in
    several sheets are compared; the others pass without a shuffle. If there are
    too many such invoices to broadcast, all lines are compared."""
    invoice, sheet = F.xxhash64("invoice").alias("_invoice"), F.xxhash64("sheet")
    shared = reliable_checkpoint(lines.groupBy(invoice).agg(F.min(sheet).alias("low"), F.max(sheet).alias("high"))
                                 .where("low != high").select("_invoice"))
    if shared.count() > MAX_SHARED_INVOICES:
        return _most_in_one_sheet(lines)
    marked = lines.withColumn("_invoice", invoice)
    return (marked.join(F.broadcast(shared), "_invoice", "left_anti").select(*LINE_COLUMNS)
            .unionAll(_most_in_one_sheet(marked.join(F.broadcast(shared), "_invoice", "left_semi"))))


def _most_in_one_sheet(lines: DataFrame) -> DataFrame:
    """Each distinct line as often as in the sheet holding it most."""
    per_sheet = lines.groupBy(*LINE_COLUMNS, "sheet").agg(F.count(F.lit(1)).alias("_n"))
    return (per_sheet.groupBy(*LINE_COLUMNS).agg(F.max("_n").alias("_n"))
            .withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(*LINE_COLUMNS))


def combine_yearly_sheets(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Combined history written as a table partitioned by invoice month."""
    combined = combined_lines(invoice_lines(spark, data_dir)).withColumn(
        "invoice_month", F.date_format("invoicedate", "yyyy-MM"))
    path = output or new_work_path(spark, "combined_lines")
    write_table(combined, path, partition_by=["invoice_month"])
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def _customer_totals(lines: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Totals per customer; ``only`` names the customers wanted. They are picked
    after lines are summed up per invoice, as there are far fewer invoices."""
    per_invoice = lines.groupBy("customer_id", "invoice").agg(
        F.sum("quantity").alias("_units"), F.sum(F.col("quantity") * F.col("price")).alias("_spend"),
        F.min("invoicedate").alias("_first"), F.max("invoicedate").alias("_last"))
    if only is not None:
        per_invoice = per_invoice.join(only, "customer_id", "left_semi")
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_transaction"),
        F.sum("_units").cast("long").alias("total_unit"),
        F.sum("_spend").cast("double").alias("total_price"),
        F.min("_first").alias("first_purchase"), F.max("_last").alias("last_purchase"))


def _sheet_ledger(lines: DataFrame, sheet: str) -> DataFrame:
    """Cleaned lines of one sheet."""
    return clean_preset(lines.where(F.col("sheet") == F.lit(sheet)), "value")


def build_totals(spark: SparkSession, lines: DataFrame, sheet: str, table: str) -> str:
    """Create version 1 of the totals table from one sheet; returns its path.

    The table folder holds the line ledger (the cleaned lines of every merged
    sheet) and the customer totals derived from it. Each part is written once,
    so re-running the step leaves the version as it is.
    """
    version = f"{table}/v1"
    written = spark.read.parquet(write_once(_sheet_ledger(lines, sheet), f"{version}/ledger"))
    write_once(_customer_totals(written), f"{version}/customers")
    return version


def merge_totals(spark: SparkSession, lines: DataFrame, sheet: str, previous: str,
                 version: str) -> str:
    """Upsert one more sheet into the table at ``previous``, writing ``version``.

    A line present in several sheets counts as often as in the sheet holding
    it most, so overlap copies are not double counted. Only customers with
    lines in the new sheet get new totals; the others are carried over.
    Every part of a version is written once: re-running a finished merge
    keeps it, and re-running an interrupted one completes the missing parts
    from the same inputs, so the result does not change. Nothing is deleted.
    """
    old = spark.read.parquet(finished(spark, f"{previous}/ledger")).where(F.col("sheet") != F.lit(sheet))
    new = _sheet_ledger(lines, sheet)
    ledger = spark.read.parquet(write_once(old.unionByName(new), f"{version}/ledger"))
    touched = new.select("customer_id").distinct()
    recomputed = _customer_totals(combined_lines(ledger), touched)
    carried = spark.read.parquet(finished(spark, f"{previous}/customers")).join(touched, "customer_id", "left_anti")
    write_once(carried.unionByName(recomputed), f"{version}/customers")
    return version


def incremental_customer_totals(spark: SparkSession, data_dir: str,
                                output: str | None = None) -> DataFrame:
    """Customer totals built from the first sheet, then merged with the second."""
    lines = invoice_lines(spark, data_dir)
    table = output or new_work_path(spark, "customer_totals")
    v1 = build_totals(spark, lines, FIRST_SHEET, table)
    v2 = merge_totals(spark, lines, SECOND_SHEET, v1, f"{table}/v2")
    return spark.read.parquet(finished(spark, f"{v2}/customers")).select(
        "customer_id", "total_transaction", "total_unit", "total_price",
        "first_purchase", "last_purchase")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who return, and their spend, in each month after the month of
    their first purchase; months without purchases included."""
    lines = clean_preset(combined_lines(invoice_lines(spark, data_dir)), "value")
    monthly = lines.groupBy("customer_id", F.trunc("invoicedate", "month").alias("month")).agg(
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"))
    # A customer has at most one row a month here, so the window stays small.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (monthly.withColumn("cohort", first).groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    last = active.agg(F.max("month")).scalar()
    grid = active.where("month = cohort").select(
        "cohort", F.col("customers").alias("cohort_size"),
        F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = F.coalesce("customers", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("month_number"), "cohort_size",
        found.alias("customers"), (found / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def sales_net_of_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale of the whole history with the units that credit notes took back
    and the revenue of those that customers kept."""
    return net_sales(drop_missing(combined_lines(invoice_lines(spark, data_dir))).where("price > 0"))


def _month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _segment_snapshots(lines: DataFrame, times: list[dt.datetime]) -> DataFrame:
    metrics = snapshot_metrics(lines, times).persist(StorageLevel.MEMORY_AND_DISK)
    scored = rfm.rfm_scores(metrics, "customer_id", ["snapshot"])
    return rfm.with_segments(scored)


def monthly_segment_snapshots(spark: SparkSession, data_dir: str,
                              first_month: str | None = None,
                              last_month: str | None = None) -> DataFrame:
    """Segment sizes and spend as of the first day of every month of the data.

    By default the months run from the month after the first kept line to
    the month of the last one.
    """
    lines = clean_preset(invoice_lines(spark, data_dir), "rfm")
    if first_month is None or last_month is None:
        lo, hi = lines.agg(F.min("invoicedate"), F.max("invoicedate")).collect()[0]
        start = dt.date(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        first = dt.date.fromisoformat(first_month) if first_month else start
        last = dt.date.fromisoformat(last_month) if last_month else dt.date(hi.year, hi.month, 1)
    else:
        first, last = dt.date.fromisoformat(first_month), dt.date.fromisoformat(last_month)
    times = _month_starts(first, last)
    segmented = _segment_snapshots(lines, times)
    month = F.element_at(F.array(*[F.lit(t.date()) for t in times]), F.col("snapshot") + 1)
    return (segmented.groupBy("snapshot", "segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary"))
            .select(month.alias("month"), "segment", "customers", "monetary"))


def segment_migration(spark: SparkSession, data_dir: str, t1: str = "2024-07-01 00:00:00",
                      t2: str = "2024-12-21 00:00:00") -> DataFrame:
    """Customers moving from each segment at ``t1`` to each segment at ``t2``
    ('none' when absent at one of them)."""
    lines = clean_preset(invoice_lines(spark, data_dir), "rfm")
    times = [dt.datetime.fromisoformat(t1), dt.datetime.fromisoformat(t2)]
    segmented = _segment_snapshots(lines, times).select("snapshot", "customer_id", "segment")
    before = segmented.where(F.col("snapshot") == 0).select(
        "customer_id", F.col("segment").alias("from_segment"))
    after = segmented.where(F.col("snapshot") == 1).select(
        "customer_id", F.col("segment").alias("to_segment"))
    return (before.join(after, "customer_id", "full")
            .select(F.coalesce("from_segment", F.lit("none")).alias("from_segment"),
                    F.coalesce("to_segment", F.lit("none")).alias("to_segment"))
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def approx_rfm_edges(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                     accuracy: int = 100_000) -> DataFrame:
    """Approximate quintile edges of recency and monetary in one aggregate pass.

    The ends are the exact minimum and maximum; inner edges interpolate
    between the approximate order statistics around each position.
    """
    metrics = rfm_jobs.rfm_metrics(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    n = metrics.count()
    rows = []
    if n == 0:
        return spark.createDataFrame(rows, "metric string, j int, edge double")
    probs, plan = [], []
    for j in range(1, 5):
        num = (n - 1) * j
        lo, rem = divmod(num, 5)
        hi = lo + (1 if rem else 0)
        plan.append((j, len(probs), len(probs) + 1, rem / 5.0))
        probs += [(lo + 0.5) / n, (hi + 0.5) / n]
    aggs = []
    for m in ("recency", "monetary"):
        aggs += [F.min(m).cast("double").alias(f"{m}_min"), F.max(m).cast("double").alias(f"{m}_max"),
                 F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(f"{m}_q")]
    row = metrics.agg(*aggs).collect()[0]
    for m in ("recency", "monetary"):
        q = row[f"{m}_q"]
        rows.append((m, 0, row[f"{m}_min"]))
        for j, a, b, frac in plan:
            rows.append((m, j, q[a] + frac * (q[b] - q[a])))
        rows.append((m, 5, row[f"{m}_max"]))
    return spark.createDataFrame(rows, "metric string, j int, edge double")


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per country."""
    return (invoice_lines(spark, data_dir).where(F.col("country").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")))
