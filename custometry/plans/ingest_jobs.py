"""Ingest jobs: store workbooks and the validated profile table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import rfm
from custometry.operators.cleaning import clean_lines
from custometry.operators.profiles import refresh
from custometry.session import new_work_path
from custometry.sources import profile_loader
from custometry.sources.sinks import write_once, write_table
from custometry.sources.tables import (
    LINE_COLUMNS,
    PROFILE_EXPORTS,
    PROFILE_EXPORTS_SCHEMA,
    customer_profiles,
    invoice_lines,
    read_profiles_csv,
    read_table,
    store_workbooks,
)
from custometry.sources.workbooks import parse_workbooks

LINE_OUTPUT = ["path", "row_number", "invoice", "stockcode", "description", "quantity",
               "invoicedate", "price", "customer_id", "country"]


def ingest_workbook_files(spark: SparkSession, files: DataFrame, output: str, sheet: str | None = None) -> DataFrame:
    """Parse a binary-file listing of workbooks; parsed lines and quarantined
    files are written in one pass, partitioned by status."""
    parsed = parse_workbooks(files, sheet).withColumn(
        "status", F.when(F.col("error").isNull(), F.lit("parsed")).otherwise(F.lit("quarantined")))
    write_table(parsed, output, partition_by=["status"])
    return spark.read.parquet(output).where(F.col("status") == "parsed").select(*LINE_OUTPUT)


def ingest_workbooks(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Invoice lines from the store workbook files, read in parallel."""
    return ingest_workbook_files(spark, store_workbooks(spark, data_dir),
                                 output or new_work_path(spark, "store_lines"))


def load_yearly_worksheet(spark: SparkSession, files: DataFrame, sheet: str = "Year 2024",
                          output: str | None = None) -> DataFrame:
    """Invoice lines of the worksheet named ``sheet`` of every workbook in a binary-file listing.

    Workbooks without that worksheet are quarantined like unreadable ones. When
    none of them has it, the name must be wrong and the job fails.
    """
    path = output or new_work_path(spark, "yearly_lines")
    lines = ingest_workbook_files(spark, files, path, sheet).select(*LINE_COLUMNS)
    left_out = spark.read.parquet(path).where("status = 'quarantined'").count()
    if left_out == files.count():
        raise ValueError(f"no workbook has a worksheet named {sheet!r}")
    return lines


def load_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed, validated profile table; invalid rows are quarantined with reasons."""
    checked = profile_loader.validate(customer_profiles(spark, data_dir))
    path = output or new_work_path(spark, "profiles")
    status = F.when(F.col("reasons").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    write_table(checked.withColumn("status", status), f"{path}/checked", partition_by=["status"])
    staged = spark.read.parquet(f"{path}/checked")
    write_table(staged.where(F.col("status") == "quarantined").drop("status"), f"{path}/quarantine")
    write_table(profile_loader.typed(staged.where(F.col("status") == "valid")), f"{path}/profiles")
    return spark.read.parquet(f"{path}/profiles")


def with_broken_rules(records: DataFrame) -> DataFrame:
    """Exported text records with ``reasons``, the names of the rules that each one breaks."""
    rules = profile_loader.broken_rules()
    return records.withColumn("reasons", F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in rules.items()])))


def load_profile_exports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load a folder of headed CSV exports: records that break a rule go to
    ``quarantine`` with their reasons, the others become the typed ``profiles``."""
    checked = with_broken_rules(read_profiles_csv(spark, folder, PROFILE_EXPORTS_SCHEMA))
    path = output or new_work_path(spark, "profile_exports")
    write_table(checked.where(F.size("reasons") > 0), f"{path}/quarantine")
    write_table(profile_loader.typed_records(checked.where(F.size("reasons") == 0).drop("reasons")), f"{path}/profiles")
    return spark.read.parquet(f"{path}/profiles")


def refresh_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the typed profile table up to date from a later export.

    Under ``output``, ``profiles`` holds the table before, ``quarantine`` the
    export records that break a rule, with the rules, and ``refreshed`` the table
    after, with each customer's status. Each is written once: repeating the job,
    or running it again after an interruption, keeps the finished parts.
    """
    path = output or new_work_path(spark, "refreshed_profiles")
    valid = profile_loader.validate(customer_profiles(spark, data_dir)).where(F.col("reasons").isNull())
    table = spark.read.parquet(write_once(profile_loader.typed(valid), f"{path}/profiles"))
    checked = with_broken_rules(read_table(spark, data_dir, PROFILE_EXPORTS))
    write_once(checked.where(F.size("reasons") > 0), f"{path}/quarantine")
    export = profile_loader.typed_records(checked.where(F.size("reasons") == 0))
    return spark.read.parquet(write_once(refresh(table, export), f"{path}/refreshed"))


def profile_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many exported profile records validation quarantines, per reason."""
    rules = profile_loader.broken_rules()
    counts = read_table(spark, data_dir, PROFILE_EXPORTS).agg(
        F.count_if(reduce(or_, rules.values())).alias("quarantined"),
        *[F.count_if(broken).alias(reason) for reason, broken in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(reason).alias("reason"), F.col(reason).alias("records"), "quarantined") for reason in rules
    ])).alias("row")).select("row.*")


def all_channel_rfm_segmentation(spark: SparkSession, data_dir: str, as_of=None,
                                 output: str | None = None) -> DataFrame:
    """RFM segments over the whole invoice-line history together with the
    lines of the store workbooks, so branch purchases count in every
    customer's recency, frequency and spend.

    Lines copied into both yearly sheets count once; store lines are parsed
    (bad files quarantined) and written under ``output`` (or the work folder)
    before being combined.
    """
    from custometry.plans.common import timestamp_param
    from custometry.plans.history_jobs import combined_lines

    online = combined_lines(invoice_lines(spark, data_dir))
    stores = ingest_workbook_files(spark, store_workbooks(spark, data_dir),
                                   output or new_work_path(spark, "store_lines"))
    lines = clean_lines(online.unionByName(stores.select(*LINE_COLUMNS)), "rfm")
    metrics = rfm.rfm_metrics(lines, timestamp_param(as_of))
    return rfm.with_segments(rfm.rfm_scores(metrics))
