"""Values of the ranking, correlation, prediction and profile reports, recomputed in pandas."""

import numpy as np
import pandas as pd
import pytest

from custometry.functions import lifetime_math
from custometry.operators import lifetime_models as lmod
from custometry.plans import cltv_jobs, cluster_jobs, model_jobs, profile_jobs, rfm_jobs
from custometry.sources.tables import customer_profiles


def frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_top_lists_are_the_first_of_all_customers(spark, small_dir):
    every = frame(model_jobs.expected_purchases(spark, small_dir))
    top = frame(model_jobs.top_expected_purchases(spark, small_dir))
    for weeks in (1, 4, 12, 24):
        column = f"expected_purchases_{weeks}w"
        first = every.sort_values([column, "customer_id"], ascending=[False, True]).head(10)
        found = top[top.horizon_weeks == weeks].sort_values("position")
        assert list(found.customer_id) == list(first.customer_id)
        assert np.allclose(found.expected_purchases, first[column])
    values = frame(model_jobs.predicted_cltv_fixed(spark, small_dir))
    best = frame(model_jobs.top_predicted_value(spark, small_dir))
    for ranking, column, k in (("order_value", "expected_order_value", 5), ("clv", "clv", 20)):
        first = values.sort_values([column, "customer_id"], ascending=[False, True]).head(k)
        found = best[best.ranking == ranking].sort_values("position")
        assert list(found.customer_id) == list(first.customer_id)


def test_correlation_of_order_values(spark, small_dir):
    rows = frame(profile_jobs.lifetime_summary_profiles(spark, small_dir))
    m, x = rows.monetary_avg.to_numpy(float), rows.frequency.to_numpy(float)
    expected = 6.25 * (15.44 + x * m) / (6.25 * x + 2.74)
    slope, intercept = np.polyfit(m, expected, 1)
    found = model_jobs.order_value_correlation(spark, small_dir).collect()[0]
    assert found.customers == len(rows)
    assert (found.correlation, found.slope, found.intercept) == pytest.approx(
        (np.corrcoef(m, expected)[0, 1], slope, intercept), rel=1e-6)


@pytest.mark.parametrize("job,months,horizons", [
    (model_jobs.predicted_cltv_transactions, 3, (1, 4, 12)), (model_jobs.predicted_cltv_profiles, 6, (12, 24))])
def test_predictions_follow_from_the_fitted_models(spark, small_dir, job, months, horizons):
    result = job(spark, small_dir)
    bg, gg = lmod.fit_bgnbd(result, 0.001).params, lmod.fit_gamma_gamma(result, 0.01).params
    rows = frame(result)
    x, m = rows.frequency.to_numpy(float), rows.monetary_avg.to_numpy(float)
    purchases = lambda weeks: lifetime_math.bgnbd_expected(
        weeks, x, rows.recency_weeks, rows.tenure_weeks, bg["r"], bg["alpha"], bg["a"], bg["b"])
    for weeks in horizons:
        assert np.allclose(rows[f"expected_purchases_{weeks}w"], purchases(weeks), rtol=1e-3)
    value = lifetime_math.gamma_gamma_expected(x, m, gg["p"], gg["q"], gg["v"])
    assert np.allclose(rows.expected_order_value, value, rtol=1e-3)
    clv = sum(value * (purchases(4.345 * i) - purchases(4.345 * (i - 1))) / 1.01 ** i for i in range(1, months + 1))
    assert np.allclose(rows.clv, clv, rtol=1e-3)
    assert list(rows.segment) == list(pd.qcut(rows.clv, 4, labels=["D", "C", "B", "A"]))


def test_profile_report(spark, small_dir):
    raw = frame(customer_profiles(spark, small_dir))
    found = frame(profile_jobs.profile_table(spark, small_dir)).set_index("column")
    assert list(found.index) == list(raw.columns)
    assert (found.rows == len(raw)).all() and list(found.nulls) == list(raw.isna().sum())
    names = ["min", "p05", "p50", "p95", "p99", "max"]
    for column in raw.columns:
        if raw[column].dtype == float:
            assert np.allclose(found.loc[column, names].astype(float), raw[column].quantile([0, 0.05, 0.5, 0.95, 0.99, 1]))
        else:
            assert found.loc[column, names].isna().all()


def test_segments_against_tiers(spark, small_dir):
    both = frame(rfm_jobs.rfm_segmentation(spark, small_dir))[["customer_id", "segment"]].merge(
        frame(cltv_jobs.historical_cltv(spark, small_dir)).rename(columns={"segment": "tier"})[["customer_id", "tier", "total_price"]])
    expected = both.groupby(["segment", "tier"]).total_price.agg(["size", "sum"])
    found = frame(cltv_jobs.segment_tier_crosstab(spark, small_dir)).set_index(["segment", "tier"]).loc[expected.index]
    assert list(found.customers) == list(expected["size"]) and np.allclose(found.total_price, expected["sum"])


def test_cluster_means(spark, small_dir, monkeypatch):
    # Labels made up for the test.
    labels = spark.createDataFrame([(1, 10, 2, 5.0, 1), (2, 20, 4, 7.0, 1), (3, 1, 9, 90.0, 2)],
                                   "customer_id long, recency long, frequency long, monetary double, cluster int")
    monkeypatch.setattr(cluster_jobs, "kmeans_segmentation_transactions", lambda *_: labels)
    found = sorted(map(tuple, cluster_jobs.cluster_summary(spark, small_dir).collect()))
    assert found == [(1, 2, 15.0, 3.0, 6.0), (2, 1, 1.0, 9.0, 90.0)]
