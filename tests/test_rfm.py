import datetime as dt

import pytest
from pyspark.sql import functions as F

from custometry.operators import rfm
from custometry.operators.ordering import global_rank, quantile_bins
from custometry.plans import rfm_jobs, rfm_sql
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("RFM_METRICS", rfm_jobs.rfm_metrics),
    ("RFM_SEGMENTATION", rfm_jobs.rfm_segmentation),
    ("RFM_SEGMENTATION_PRICED", rfm_jobs.rfm_segmentation_priced),
    ("SEGMENT_SUMMARY", rfm_jobs.segment_summary),
    ("FREQUENCY_RANK", rfm_jobs.frequency_rank),
    ("ANALYSIS_DATE", rfm_jobs.analysis_date),
    ("NEGATIVE_MONETARY_AUDIT", rfm_jobs.negative_monetary_audit),
])
def test_rfm_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(rfm_sql, name))


def test_recency_floors_partial_days(spark):
    df = spark.createDataFrame(
        [(1, "1", dt.datetime(2011, 12, 9, 12, 50), 1, 2.0)],
        "customer_id long, invoice string, invoicedate timestamp_ntz, quantity long, price double")
    out = rfm.rfm_metrics(df, F.lit("2011-12-11 00:00:00").cast("timestamp_ntz")).collect()
    assert out[0]["recency"] == 1


def test_frequency_ties_break_by_id(spark):
    df = spark.createDataFrame([(i, 3) for i in range(1, 8)], "customer_id long, frequency long")
    scores = {r["customer_id"]: r["frequency_score"]
              for r in rfm.frequency_scores(df, "customer_id").collect()}
    assert [scores[i] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2]], "x double")
    with pytest.raises(ValueError):
        quantile_bins(df, "x", 5, "bin")


def test_every_rf_code_has_one_segment(spark):
    codes = [(f"{r}{f}",) for r in range(1, 6) for f in range(1, 6)]
    got = {r[0]: r[1] for r in spark.createDataFrame(codes, "rf_score string")
           .withColumn("segment", rfm.segment_expr()).collect()}
    assert got["11"] == "hibernating" and got["15"] == "cant_loose_them"
    assert got["33"] == "need_attention" and got["41"] == "promising"
    assert got["51"] == "new_customers" and got["55"] == "champions"
    assert got["44"] == "loyal_customers" and got["42"] == "potential_loyalists"
    assert all(v is not None for v in got.values())


def test_global_rank_is_exact_with_many_buckets(spark, monkeypatch):
    from custometry.operators import ordering
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 50)
    df = spark.range(0, 1000).select(F.col("id").alias("customer_id"),
                                     (F.col("id") % 3).alias("frequency"))
    ranked = global_rank(df, ["frequency", "customer_id"]).collect()
    expected = sorted(((r["frequency"], r["customer_id"]) for r in ranked))
    by_key = {(r["frequency"], r["customer_id"]): r["rank"] for r in ranked}
    assert [by_key[k] for k in expected] == list(range(1, 1001))


def test_frequency_scores_count_customers_without_a_recency(spark):
    rows = [(i, None if i % 3 == 0 else i, i + 1, float(i)) for i in range(30)]
    scores = rfm.rfm_scores(spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double"))
    got = {r.customer_id: r.frequency_score for r in scores.collect()}
    assert got == {i: max(1, -(-i * 5 // 29)) for i in range(30)}
