from pyspark.sql import functions as F

from custometry.streaming import jobs, stream_sql
from custometry.sources.tables import invoice_lines
from tests.sql_compare import assert_same, duck


def test_streaming_tables_match_sql(spark, small_dir, scratch):
    assert_same(jobs.streaming_rfm_metrics(spark, small_dir, f"{scratch}/c"), duck(small_dir),
                stream_sql.STREAMING_RFM_METRICS)
    assert_same(jobs.streaming_country_revenue(spark, small_dir, f"{scratch}/r"), duck(small_dir),
                stream_sql.STREAMING_COUNTRY_REVENUE)


def test_restart_neither_loses_nor_double_counts(spark, small_dir, scratch):
    lines = invoice_lines(spark, small_dir)
    source = f"{scratch}/incoming"
    # Split the table into shuffled files that arrive in two waves.
    parts = lines.withColumn("_part", F.pmod(F.xxhash64("invoice", "stockcode", "quantity"), F.lit(6)))
    for p in range(3):
        parts.where(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(f"{source}/p{p}")
    work = f"{scratch}/state"
    stream = jobs.line_stream(spark, f"{source}/*", max_files_per_trigger=1)
    jobs.run_customer_metrics(spark, stream, work)
    jobs.run_country_revenue(spark, stream, work)
    for p in range(3, 6):
        parts.where(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(f"{source}/p{p}")
    jobs.run_customer_metrics(spark, jobs.line_stream(spark, f"{source}/*", 1), work)
    jobs.run_country_revenue(spark, jobs.line_stream(spark, f"{source}/*", 1), work)
    con = duck(small_dir)
    assert_same(jobs.customer_metrics_table(spark, work), con, stream_sql.STREAMING_RFM_METRICS)
    assert_same(jobs.country_revenue_table(spark, work), con, stream_sql.STREAMING_COUNTRY_REVENUE)


def test_streams_leave_neighbouring_folders_alone(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    for name in ("invoice_lines.parquet", "invoice_lines.parquet_old"):
        lines.write.parquet(f"{scratch}/data/{name}")
    one = jobs.streaming_country_revenue(spark, small_dir, f"{scratch}/a").groupBy().sum("lines").first()
    two = jobs.streaming_country_revenue(spark, f"{scratch}/data", f"{scratch}/b").groupBy().sum("lines").first()
    assert one == two
