import re

import pytest

from custometry.plans import cltv_jobs, rfm_jobs


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rfm_jobs.rfm_segmentation, rfm_jobs.frequency_rank,
                                 cltv_jobs.cltv_ranking])
def test_no_window_without_partition_key(spark, small_dir, job):
    plan = _executed_plan(job(spark, small_dir))
    specs = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    assert specs
    for first in specs:
        assert " ASC " not in first and " DESC " not in first, f"window without partition key: {first}"


def test_filters_reach_the_scan(spark, small_dir):
    plan = _executed_plan(rfm_jobs.rfm_metrics(spark, small_dir))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,Year 2024)" in plan


def test_same_result_at_other_partition_counts(spark, small_dir):
    def run():
        return sorted(map(tuple, rfm_jobs.rfm_segmentation(spark, small_dir).collect()))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_hot_customer_and_hot_frequency(spark, monkeypatch):
    # Made-up lines: one customer holds a third of all lines and most
    # customers share one frequency.
    from pyspark.sql import functions as F

    from custometry.operators import ordering, rfm
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 40)
    base = spark.range(0, 900).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 100).cast("long").alias("customer_id"),
        (F.col("id") % 400).cast("string").alias("invoice"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 3600).cast("timestamp_ntz").alias("invoicedate"),
        F.lit(2).cast("long").alias("quantity"), (F.col("id") % 7 + 1).cast("double").alias("price"))
    scored = rfm.rfm_scores(rfm.rfm_metrics(base)).collect()
    ranks = sorted((r["frequency"], r["customer_id"], r["frequency_score"]) for r in scored)
    n = len(ranks)
    for i, (_, _, score) in enumerate(ranks, start=1):
        assert score == max(1, -(-(i - 1) * 5 // (n - 1)))
