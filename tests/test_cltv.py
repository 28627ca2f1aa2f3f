import pytest
from pyspark.sql import functions as F

from custometry.plans import cltv_jobs, cltv_sql
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("HISTORICAL_CLTV", cltv_jobs.historical_cltv),
    ("REPEAT_CHURN_RATE", cltv_jobs.repeat_churn_rate),
    ("CLTV_RANKING", cltv_jobs.cltv_ranking),
    ("SCALED_CLTV", cltv_jobs.scaled_cltv),
    ("OUTLIER_THRESHOLDS", cltv_jobs.outlier_thresholds),
    ("CAP_OUTLIERS_LINES", cltv_jobs.cap_outliers_lines),
    ("LIFETIME_SUMMARY", cltv_jobs.lifetime_summary),
    ("CLEAN_LINES", cltv_jobs.clean_lines),
    ("BOX_STATS", cltv_jobs.box_stats),
])
def test_cltv_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(cltv_sql, name))


def test_tier_summary_matches_sql(spark, odd_dir):
    cols = ["segment", "customers", "cltv_count", "cltv_mean", "cltv_sum", "total_price_count",
            "total_price_mean", "total_price_sum"]
    assert_same(cltv_jobs.tier_summary(spark, odd_dir).select(*cols), duck(odd_dir),
                cltv_sql.TIER_SUMMARY)


def test_zero_churn_gives_null_value(spark):
    from custometry.operators import cltv
    totals = spark.createDataFrame([(1, 2, 5, 10.0), (2, 3, 1, 4.0)],
                                   "customer_id long, total_transaction long, total_unit long, total_price double")
    rows = cltv.historical_cltv(totals).collect()
    assert all(r["cltv"] is None and r["segment"] is None for r in rows)


def test_cap_and_clamp_rules(spark):
    from custometry.operators import outliers
    df = spark.createDataFrame([(36.4,), (40.0,)], "x double")
    fence = {"x": (0.0, 0.0, 0.0, 36.5)}
    assert [r.x for r in outliers.cap(df, fence).collect()] == [36.4, 36.0]
    assert [r.x for r in outliers.clamp(df, fence).collect()] == [36.0, 36.0]


def test_sheet_names_of_digits_stay_text(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/invoice_lines.parquet").withColumn("sheet", F.lit("2023"))
    lines.write.parquet(f"{scratch}/data/invoice_lines.parquet")
    found = cltv_jobs.clean_lines(spark, f"{scratch}/data", output=f"{scratch}/out")
    assert dict(found.dtypes)["sheet"] == "string" and found.first().sheet == "2023"
