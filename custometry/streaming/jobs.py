"""Streaming customer metrics and daily country revenue.

Both jobs read invoice lines as an append-only file stream and run
checkpointed stateful aggregations in update mode; every micro-batch upserts
the changed keys' current values into an append-only table (see ``upsert``).
A stopped job restarts from its checkpoint without losing or double-counting
rows, and the tables do not depend on arrival order or batch split.

* Customer metrics: last purchase and spend per customer, and distinct
  invoices per customer (deduplicated on (customer, invoice) in state, so a
  customer with a huge number of invoices is never one collection).
* Country revenue: lines and net revenue per (country, calendar day); late
  lines update their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.functions.columns import is_cancelled, line_total, no_nulls
from custometry.session import new_work_path
from custometry.sources.tables import INVOICE_LINES, INVOICE_LINES_SCHEMA
from custometry.streaming.upsert import current, upsert

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap unless a provider was chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(query_df: DataFrame, checkpoint: str, handler) -> None:
    query = (query_df.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def run_customer_metrics(spark: SparkSession, lines: DataFrame, work: str) -> str:
    """Run both customer streams to the end of the available input; returns
    the folder holding the ``spend`` and ``invoices`` tables."""
    _use_rocksdb(spark)
    kept = lines.where(no_nulls(INVOICE_LINES_SCHEMA.fieldNames()) & ~is_cancelled("invoice"))
    spend = kept.groupBy("customer_id").agg(
        F.max("invoicedate").alias("last_purchase"), F.sum(line_total()).alias("monetary"))
    invoices = (kept.dropDuplicates(["customer_id", "invoice"])
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency")))

    def to_table(name):
        def handle(batch: DataFrame, batch_id: int) -> None:
            upsert(batch, f"{work}/{name}", batch_id)
        return handle

    _run(spend, f"{work}/_checkpoints/spend", to_table("spend"))
    _run(invoices, f"{work}/_checkpoints/invoices", to_table("invoices"))
    return work


def customer_metrics_table(spark: SparkSession, work: str) -> DataFrame:
    """Current customer metrics from the tables the streams keep."""
    spend = current(spark, f"{work}/spend", ["customer_id"])
    invoices = current(spark, f"{work}/invoices", ["customer_id"])
    return spend.join(invoices, "customer_id").select(
        "customer_id", "last_purchase", F.col("frequency").cast("long"),
        F.col("monetary").cast("double"))


def run_country_revenue(spark: SparkSession, lines: DataFrame, work: str) -> str:
    """Run the revenue stream to the end of the available input."""
    _use_rocksdb(spark)
    kept = lines.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    daily = kept.groupBy("country", F.to_date("invoicedate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_total()).alias("revenue"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{work}/revenue", batch_id)

    _run(daily, f"{work}/_checkpoints/revenue", handle)
    return work


def _source(data_dir: str) -> str:
    """A pattern that only the table matches: streams take a folder or a pattern, not a file."""
    return f"{data_dir.rstrip('/')}/{INVOICE_LINES}.parque[t]"


def streaming_rfm_metrics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per-customer last purchase, invoice count and spend kept by a stream."""
    work = work or new_work_path(spark, "stream_customers")
    run_customer_metrics(spark, line_stream(spark, _source(data_dir)), work)
    return customer_metrics_table(spark, work)


def streaming_country_revenue(spark: SparkSession, data_dir: str,
                              work: str | None = None) -> DataFrame:
    """Daily lines and net revenue per country kept by a stream."""
    work = work or new_work_path(spark, "stream_revenue")
    run_country_revenue(spark, line_stream(spark, _source(data_dir)), work)
    return country_revenue_table(spark, work)


def country_revenue_table(spark: SparkSession, work: str) -> DataFrame:
    """Current daily revenue per country from the table the stream keeps."""
    return current(spark, f"{work}/revenue", ["country", "day"]).select(
        "country", F.col("day").cast("date"), F.col("lines").cast("long"),
        F.col("revenue").cast("double"))
