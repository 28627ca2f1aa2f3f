"""Lifetime-value jobs on invoice lines: cleaning, historical CLTV and its
reports, outlier fences and capping, and the lifetime-model summary."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import cltv, lifetime, outliers
from custometry.operators.cleaning import clean_lines as clean_preset
from custometry.operators.cleaning import with_line_total
from custometry.operators.ordering import global_rank, quantile_bins, quantile_edges
from custometry.plans import rfm_jobs
from custometry.plans.common import DEFAULT_SHEET, sheet_lines, timestamp_param
from custometry.session import new_work_path
from custometry.sources.sinks import write_csv, write_table
from custometry.sources.tables import INVOICE_LINES_SCHEMA, invoice_lines

CAPPED_COLUMNS = ["quantity", "price"]


def clean_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cleaned lines of both sheets with line totals, written partitioned by sheet.

    Drops rows with any null, cancelled invoices and non-positive quantity or
    price. Returns the written table.
    """
    cleaned = with_line_total(clean_preset(invoice_lines(spark, data_dir), "value"))
    path = output or new_work_path(spark, "clean_lines")
    write_table(cleaned, path, partition_by=["sheet"])
    columns = [f.name for f in INVOICE_LINES_SCHEMA.fields] + ["total_price"]
    # The declared types keep sheet names made of digits as text.
    return spark.read.schema(cleaned.schema).parquet(path).select(*columns)


def value_lines(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    return sheet_lines(spark, data_dir, sheet, "value")


def historical_cltv(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                    profit: float = 0.10, output: str | None = None) -> DataFrame:
    """Whole historical CLTV job; with ``output`` also writes a headed CSV folder."""
    totals = cltv.customer_totals(value_lines(spark, data_dir, sheet))
    valued = cltv.historical_cltv(totals, profit)
    if output:
        write_csv(valued, output)
    return valued


def repeat_churn_rate(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    return cltv.repeat_churn(cltv.customer_totals(value_lines(spark, data_dir, sheet)))


def tier_summary(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    return cltv.tier_summary(historical_cltv(spark, data_dir, sheet))


def cltv_ranking(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """All customers by cltv, highest first, nulls last, ties by id."""
    valued = historical_cltv(spark, data_dir, sheet).select("customer_id", "cltv", "segment")
    keyed = valued.withColumns({
        "_null_last": F.col("cltv").isNull().cast("int"),
        "_neg_cltv": F.coalesce(-F.col("cltv"), F.lit(0.0)),
    }).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = global_rank(keyed, ["_null_last", "_neg_cltv", "customer_id"], "position")
    return ranked.select("position", "customer_id", "cltv", "segment")


def scaled_cltv(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """cltv min-max scaled to 0..1, then tiered; tiers equal the unscaled ones."""
    valued = historical_cltv(spark, data_dir, sheet).select("customer_id", "cltv")
    scaled = cltv.minmax_scaled(valued, "cltv", "scaled_cltv").persist(StorageLevel.MEMORY_AND_DISK)
    return quantile_bins(scaled, "scaled_cltv", 4, "segment", labels=cltv.TIER_LABELS)


def segment_tier_crosstab(spark: SparkSession, data_dir: str,
                          sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Customers and spend per (RFM segment, value tier) of the same sheet."""
    segments = rfm_jobs.rfm_segmentation(spark, data_dir, sheet).select("customer_id", "segment")
    tiers = historical_cltv(spark, data_dir, sheet).select(
        "customer_id", F.col("segment").alias("tier"), "total_price")
    return (segments.join(tiers, "customer_id")
            .groupBy("segment", "tier")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("total_price").alias("total_price")))


def _fences(spark: SparkSession, data_dir: str, sheet: str, q1: float, q3: float):
    lines = value_lines(spark, data_dir, sheet)
    return lines, outliers.fences(lines, CAPPED_COLUMNS, q1, q3)


def outlier_thresholds(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                       q1: float = 0.01, q3: float = 0.99) -> DataFrame:
    """Fences for line quantity and unit price from the 1st and 99th percentiles."""
    _, fence_map = _fences(spark, data_dir, sheet, q1, q3)
    return outliers.fences_frame(spark, fence_map)


def capped_lines(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                 q1: float = 0.01, q3: float = 0.99) -> DataFrame:
    lines, fence_map = _fences(spark, data_dir, sheet, q1, q3)
    capped = outliers.cap(lines, fence_map)
    return capped.withColumn("total_price", F.col("quantity") * F.col("price"))


def cap_outliers_lines(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                       q1: float = 0.01, q3: float = 0.99) -> DataFrame:
    """Cleaned lines with quantity and price capped at their rounded fences."""
    return capped_lines(spark, data_dir, sheet, q1, q3).select(
        "invoice", "stockcode", "customer_id", "invoicedate", "quantity", "price", "total_price")


def lifetime_summary(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                     as_of=None) -> DataFrame:
    """BG/NBD and Gamma-Gamma inputs per repeat customer from capped lines."""
    return lifetime.lifetime_summary(capped_lines(spark, data_dir, sheet),
                                     timestamp_param(as_of))


def box_stats(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Box-plot numbers for quantity and price, before and after capping."""
    raw = value_lines(spark, data_dir, sheet)
    capped = capped_lines(spark, data_dir, sheet)

    def long(df, stage):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(stage).alias("stage"),
                     F.col(c).cast("double").alias("value")) for c in CAPPED_COLUMNS])).alias("kv")
        ).select("kv.*")

    values = long(raw, "raw").unionByName(long(capped, "capped"))
    quart = quantile_edges(values, "value", [0.25, 0.5, 0.75], ["column", "stage"])
    rows = []
    for (c, stage), (q1, med, q3) in quart.items():
        iqr = q3 - q1
        rows.append((c, stage, q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    limits = spark.createDataFrame(
        rows, "column string, stage string, q1 double, median double, q3 double, "
              "lo double, hi double")
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    # limits has one row per (column, stage): four rows
    return (values.join(F.broadcast(limits), ["column", "stage"])
            .groupBy("column", "stage", "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
                 F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
                 F.count_if(~inside).alias("outliers")))
