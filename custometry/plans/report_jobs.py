"""Quick-look reports over the invoice-line table: profiles, product and
invoice summaries, top lists, cancellations and metric distributions."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import profiling
from custometry.operators.cleaning import list_cancellations as cancelled_rows
from custometry.operators.ordering import top_k
from custometry.plans import rfm_jobs
from custometry.plans.common import DEFAULT_SHEET, sheet_lines
from custometry.sources.tables import INVOICE_LINES_SCHEMA, invoice_lines

LINE_COLUMNS = [f.name for f in INVOICE_LINES_SCHEMA.fields]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(invoice_lines(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, largest first."""
    return profiling.null_counts(invoice_lines(spark, data_dir)).orderBy(
        F.col("nulls").desc(), "column")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of quantity, price and customer_id."""
    return profiling.describe(invoice_lines(spark, data_dir), ["quantity", "price", "customer_id"])


def classify_columns(spark: SparkSession, data_dir: str, cat_th: int = 10, car_th: int = 20,
                     exclude: list[str] | None = None) -> DataFrame:
    return profiling.classify_columns(invoice_lines(spark, data_dir), cat_th, car_th, exclude)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products, descriptions, invoices, customers and countries."""
    return invoice_lines(spark, data_dir).agg(
        F.count_distinct("stockcode").alias("stockcodes"),
        F.count_distinct("description").alias("descriptions"),
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"))


def country_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per country, most frequent first, with each country's share."""
    return profiling.value_counts(invoice_lines(spark, data_dir), "country").orderBy(
        F.col("lines").desc(), "country")


def _preview_order(descending: bool):
    order = []
    for c in ["invoicedate", "invoice", "stockcode", "quantity", "price", "description",
              "customer_id", "country", "sheet"]:
        nulls_first = c in ("description", "customer_id")
        col = F.col(c)
        if not descending:
            order.append(col.asc_nulls_first() if nulls_first else col.asc())
        else:
            order.append(col.desc_nulls_last() if nulls_first else col.desc())
    return order


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` lines in (invoicedate, invoice, ...) order."""
    lines = invoice_lines(spark, data_dir)
    head = top_k(lines, n, _preview_order(False)).withColumn("end", F.lit("head"))
    tail = top_k(lines, n, _preview_order(True)).withColumn("end", F.lit("tail"))
    cols = ["end", "position"] + LINE_COLUMNS
    return head.select(*cols).unionByName(tail.select(*cols))


def product_quantities(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                       k: int = 5) -> DataFrame:
    """The products sold in the largest total quantity."""
    lines = sheet_lines(spark, data_dir, sheet, preset=None)
    totals = (lines.where(F.col("description").isNotNull()).groupBy("description")
              .agg(F.sum("quantity").alias("quantity")))
    return top_k(totals, k, [F.col("quantity").desc(), F.col("description")]).select(
        "position", "description", "quantity")


def product_summary(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per description: units, summed unit price and non-null counts."""
    lines = sheet_lines(spark, data_dir, sheet, preset=None)
    return (lines.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.sum("quantity").alias("quantity"), F.sum("price").alias("price"),
        F.count("invoice").alias("invoice_count"), F.count("customer_id").alias("customer_count"),
        F.count("country").alias("country_count")))


def invoice_totals(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Revenue and kept lines per invoice, largest first."""
    lines = sheet_lines(spark, data_dir, sheet, "rfm")
    return (lines.groupBy("invoice")
            .agg(F.sum(F.col("quantity") * F.col("price")).alias("total_price"),
                 F.count(F.lit(1)).alias("lines"))
            .orderBy(F.col("total_price").desc(), "invoice"))


def top_lines(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
              k: int = 5) -> DataFrame:
    """The lines with the largest line total."""
    lines = sheet_lines(spark, data_dir, sheet, preset=None).withColumn(
        "total_price", F.col("quantity") * F.col("price"))
    order = [F.col("total_price").desc_nulls_last(), F.col("invoice"), F.col("stockcode"),
             F.col("description").asc_nulls_first(), F.col("quantity"), F.col("invoicedate"),
             F.col("price"), F.col("customer_id").asc_nulls_first(), F.col("country")]
    cols = ["position"] + [c for c in LINE_COLUMNS if c != "sheet"] + ["total_price"]
    return top_k(lines, k, order).select(*cols)


def list_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whose invoice contains an upper-case C."""
    return cancelled_rows(invoice_lines(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                   bins: int = 20) -> DataFrame:
    """Equal-width histograms of recency, frequency and monetary over customers."""
    metrics = rfm_jobs.rfm_metrics(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    return profiling.histograms(metrics, ["recency", "frequency", "monetary"], bins)


def minmax_scale(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Recency, frequency and monetary rescaled to 0..1 as clustering features."""
    from custometry.operators.clustering import minmax_features
    metrics = rfm_jobs.rfm_metrics(spark, data_dir, sheet)
    return minmax_features(metrics, ["monetary", "frequency", "recency"]).select(
        "customer_id", "monetary_scaled", "frequency_scaled", "recency_scaled")
