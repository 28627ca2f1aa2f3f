"""RFM jobs on invoice lines: metrics, scores, segments and their reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.columns import midnight_after
from custometry.operators import rfm
from custometry.operators.cleaning import clean_lines
from custometry.operators.ordering import global_rank
from custometry.plans.common import DEFAULT_SHEET, sheet_lines, timestamp_param
from custometry.session import new_work_path
from custometry.sources.sinks import write_csv
from custometry.sources.tables import invoice_lines

# Segments whose members are exported as id lists for campaign teams.
MEMBER_LIST_SEGMENTS = ["new_customers", "cant_loose_them", "need_attention"]


def rfm_metrics(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                as_of=None, preset: str = "rfm") -> DataFrame:
    """Recency, frequency and monetary per customer of one cleaned sheet."""
    lines = sheet_lines(spark, data_dir, sheet, preset)
    return rfm.rfm_metrics(lines, timestamp_param(as_of))


def rfm_scores(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
               as_of=None, preset: str = "rfm") -> DataFrame:
    """Quintile scores and RF / RFM codes per customer."""
    metrics = rfm_metrics(spark, data_dir, sheet, as_of, preset)
    return rfm.rfm_scores(metrics)


def rfm_segmentation(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                     as_of=None, output: str | None = None,
                     preset: str = "rfm") -> DataFrame:
    """Whole RFM job: clean one sheet, score, name segments, optionally save.

    With ``output`` the segment table is also written as a headed CSV folder.
    """
    segmented = rfm.with_segments(rfm_scores(spark, data_dir, sheet, as_of, preset))
    if output:
        write_csv(segmented, output)
    return segmented


def rfm_segmentation_priced(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                            as_of=None, output: str | None = None) -> DataFrame:
    """RFM segmentation that also drops lines with a non-positive unit price."""
    return rfm_segmentation(spark, data_dir, sheet, as_of, output, preset="rfm_priced")


def segment_summary(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                    as_of=None) -> DataFrame:
    """How many customers each segment holds and what they spend on average."""
    return rfm.segment_summary(rfm_segmentation(spark, data_dir, sheet, as_of))


def frequency_rank(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                   as_of=None) -> DataFrame:
    """Unique ascending rank by (frequency, customer_id)."""
    metrics = rfm_metrics(spark, data_dir, sheet, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = global_rank(metrics, ["frequency", "customer_id"], "rank")
    return ranked.select("customer_id", "frequency", "rank")


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default as-of time per sheet: midnight two days after the latest kept line."""
    kept = clean_lines(invoice_lines(spark, data_dir), "rfm")
    return (kept.groupBy("sheet").agg(F.max("invoicedate").alias("latest"))
            .withColumn("analysis_date", midnight_after(F.col("latest"), 2)))


def segment_member_lists(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                         as_of=None, output: str | None = None,
                         segments: list[str] | None = None) -> DataFrame:
    """Customer ids of selected segments, written as one headed CSV folder per
    segment under ``output`` (or a fresh work folder)."""
    segments = segments or MEMBER_LIST_SEGMENTS
    members = (rfm_segmentation(spark, data_dir, sheet, as_of)
               .where(F.col("segment").isin(segments))
               .select("segment", F.col("customer_id").cast("long")))
    write_csv(members, output or new_work_path(spark, "segment_members"), partition_by=["segment"])
    return members


def negative_monetary_audit(spark: SparkSession, data_dir: str,
                            sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Customers whose net spend is negative: the rows the RFM filter removes."""
    lines = sheet_lines(spark, data_dir, sheet, "rfm")
    return (lines.groupBy("customer_id")
            .agg(F.sum(F.col("quantity") * F.col("price")).alias("monetary"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("monetary") < 0))
