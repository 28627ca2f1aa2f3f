import pytest
from pyspark.sql import functions as F

from custometry.plans import profile_jobs, profile_sql
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("PREPARED_PROFILES", profile_jobs.prepare_profiles),
    ("RFM_SEGMENTATION_PROFILES", profile_jobs.rfm_segmentation_profiles),
    ("AUDIENCE_LOYAL_WOMEN", profile_jobs.audience_loyal_women),
    ("AUDIENCE_DISCOUNT", profile_jobs.audience_discount),
    ("AUDIENCE_MIN_SPEND", profile_jobs.audience_min_spend),
    ("CHANNEL_SUMMARY", profile_jobs.channel_summary),
    ("TOP_CUSTOMERS", profile_jobs.top_customers),
    ("CLAMP_OUTLIERS_PROFILES", profile_jobs.clamp_outliers_profiles),
    ("LIFETIME_SUMMARY_PROFILES", profile_jobs.lifetime_summary_profiles),
])
def test_profile_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(profile_sql, name))


def test_audience_csv_round_trip(spark, odd_dir, scratch):
    out = f"{scratch}/loyal"
    members = profile_jobs.audience_loyal_women(spark, odd_dir, output=out)
    back = spark.read.option("header", True).csv(out)
    assert sorted(r[0] for r in back.collect()) == sorted(r[0] for r in members.collect())


def test_profiles_without_orders_have_no_average(spark, odd_dir, scratch):
    profiles = spark.read.parquet(f"{odd_dir}/customer_profiles.parquet")
    idle = profiles.limit(1).withColumns({
        "master_id": F.lit("00000000-0000-0000-0000-000000000000"),
        "order_num_total_ever_online": F.lit(0.0), "order_num_total_ever_offline": F.lit(0.0)})
    profiles.unionByName(idle).write.parquet(f"{scratch}/data/customer_profiles.parquet")
    found = profile_jobs.audience_min_spend(spark, f"{scratch}/data", output=f"{scratch}/out")
    assert found.where("avg_spend IS NULL OR avg_spend <= 250").count() == 0


def test_segment_summary_covers_all_profiles(spark, odd_dir):
    segmented = profile_jobs.rfm_segmentation_profiles(spark, odd_dir).toPandas()
    want = segmented.groupby("segment")[["recency", "frequency", "monetary"]].mean()
    rows = profile_jobs.segment_summary_profiles(spark, odd_dir).collect()
    assert sum(r.customers for r in rows) == len(segmented) and len(rows) == len(want)
    for r in rows:
        assert [r.recency_mean, r.frequency_mean, r.monetary_mean] == pytest.approx(list(want.loc[r.segment]))
