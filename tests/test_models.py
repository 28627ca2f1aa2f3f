import numpy as np
import pytest
from pyspark.sql import functions as F

from custometry.functions import lifetime_math as lm
from custometry.operators import lifetime_models as lmod
from custometry.plans import model_jobs, model_sql
from tests.sql_compare import assert_same, duck

R, ALPHA, A, B = 0.243, 4.414, 0.793, 2.426


def test_point_value():
    y = lm.bgnbd_expected(39, np.array([2.0]), np.array([30.43]), np.array([38.86]), R, ALPHA, A, B)
    assert abs(y[0] - 1.22603) < 5e-6


def test_euler_form_matches_direct_series():
    x = np.array([1.0, 2.0, 5.0]); tx = np.array([3.0, 20.0, 30.0]); age = np.array([10.0, 38.0, 40.0])
    t = 12.0
    c = A + B + x - 1
    z = t / (ALPHA + age + t)
    direct_h = (1 - z) ** (R + x) * lm.hyp2f1(R + x, B + x, c, z)
    direct = c / (A - 1) * (1 - direct_h) / (1 + A / (B + x - 1) * ((ALPHA + age) / (ALPHA + tx)) ** (R + x))
    assert np.allclose(lm.bgnbd_expected(t, x, tx, age, R, ALPHA, A, B), direct, rtol=1e-10)


def test_pmf_sums_to_one():
    ages = np.array([0.5, 10.0, 38.86, 120.0])
    total = sum(lm.bgnbd_pmf(k, ages, R, ALPHA, A, B) for k in range(600))
    assert np.allclose(total, 1.0, atol=1e-9)


def test_expected_purchases_grow_with_horizon(spark, odd_dir):
    rows = model_jobs.expected_purchases(spark, odd_dir).collect()
    assert rows
    for r in rows:
        ys = [r[f"expected_purchases_{w}w"] for w in (1, 4, 12, 24)]
        assert 0 <= ys[0] <= ys[1] <= ys[2] <= ys[3]


def test_calibration_columns_match_numpy(spark):
    df = spark.createDataFrame([(2, 5.0, 10.0), (3, 30.0, 38.86), (0, 0.0, 4.0)],
                               "frequency long, recency_weeks double, tenure_weeks double")
    got = {r["purchases"]: r for r in lmod.calibration(df, lmod.FIXED_BGNBD).collect()}
    ages = np.array([10.0, 38.86, 4.0])
    for k in range(7):
        assert got[k]["expected"] == pytest.approx(lm.bgnbd_pmf(k, ages, R, ALPHA, A, B).sum(), rel=1e-9)
    assert got[2]["actual"] == 1 and got[0]["actual"] == 1 and got[1]["actual"] == 0


def test_expected_order_value_matches_sql(spark, odd_dir):
    assert_same(model_jobs.expected_order_value(spark, odd_dir), duck(odd_dir),
                model_sql.EXPECTED_ORDER_VALUE)


def _simulate_bgnbd(n, r, alpha, a, b, horizon, rng):
    lam = rng.gamma(r, 1 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for i in range(n):
        t, x, last = 0.0, 0, 0.0
        while True:
            t += rng.exponential(1 / lam[i])
            if t > horizon:
                break
            x += 1
            last = t
            if rng.random() < p[i]:
                break
        rows.append((i, float(x), last, horizon))
    return rows


def test_bgnbd_fit_recovers_parameters(spark):
    # Simulated customers from known parameters, made up for this test.
    rng = np.random.default_rng(5)
    rows = _simulate_bgnbd(4000, 0.5, 6.0, 1.2, 3.0, 40.0, rng)
    df = spark.createDataFrame(rows, "customer_id long, frequency double, recency_weeks double, tenure_weeks double")
    fit = lmod.fit_bgnbd(df, penalizer=0.0)
    assert fit.params["r"] == pytest.approx(0.5, rel=0.25)
    assert fit.params["alpha"] == pytest.approx(6.0, rel=0.3)
    assert fit.params["a"] == pytest.approx(1.2, rel=0.5)


def test_gamma_gamma_fit_recovers_parameters_and_objective(spark):
    # Simulated spend from known parameters, made up for this test.
    rng = np.random.default_rng(11)
    p, q, v = 6.0, 4.0, 15.0
    nus = rng.gamma(q, 1 / v, 3000)
    xs = rng.integers(1, 8, 3000)
    ms = [rng.gamma(p * x, 1 / nu) / x for x, nu in zip(xs, nus)]
    df = spark.createDataFrame([(int(x), float(m)) for x, m in zip(xs, ms)],
                               "frequency long, monetary_avg double")
    fit = lmod.fit_gamma_gamma(df, penalizer=0.0)
    assert fit.params["p"] == pytest.approx(p, rel=0.25)
    assert fit.params["q"] == pytest.approx(q, rel=0.3)
    # the reported objective is the value at the reported parameters
    from math import lgamma, log
    pp, qq, vv = fit.params["p"], fit.params["q"], fit.params["v"]
    ll = [lgamma(pp * x + qq) - lgamma(pp * x) - lgamma(qq) + qq * log(vv) + (pp * x - 1) * log(m)
          + pp * x * log(x) - (pp * x + qq) * log(x * m + vv) for x, m in zip(xs, ms)]
    assert fit.objective == pytest.approx(-np.mean(ll), rel=1e-9)


def test_predicted_value_tiers_cover_customers(spark, odd_dir):
    df = model_jobs.predicted_cltv_fixed(spark, odd_dir)
    counts = {r["segment"]: r["count"] for r in df.groupBy("segment").count().collect()}
    assert set(counts) <= {"A", "B", "C", "D"} and sum(counts.values()) == df.count()
    assert df.where(F.col("clv") < 0).count() == 0


def test_unfinished_fit_is_an_error(spark, odd_dir):
    with pytest.raises(RuntimeError, match="did not converge"):
        lmod.fit_gamma_gamma(model_jobs._summary(spark, odd_dir), 0.01, max_iter=1)


def test_predicted_value_matches_numpy_recomputation(spark, odd_dir):
    rows = model_jobs.predicted_cltv_fixed(spark, odd_dir).collect()
    x = np.array([r["frequency"] for r in rows], dtype=float)
    tx = np.array([r["recency_weeks"] for r in rows])
    age = np.array([r["tenure_weeks"] for r in rows])
    m = np.array([r["monetary_avg"] for r in rows])

    def direct_y(t):
        c = A + B + x - 1
        z = t / (ALPHA + age + t)
        h = (1 - z) ** (R + x) * lm.hyp2f1(R + x, B + x, c, z)
        return c / (A - 1) * (1 - h) / (1 + A / (B + x - 1) * ((ALPHA + age) / (ALPHA + tx)) ** (R + x))

    value = 6.25 * (15.44 + x * m) / (6.25 * x + 3.74 - 1)
    f = 4.345
    clv = sum(value * (direct_y(i * f) - (direct_y((i - 1) * f) if i > 1 else 0.0)) / 1.01 ** i
              for i in range(1, 4))
    got = np.array([r["clv"] for r in rows])
    assert np.allclose(got, clv, rtol=1e-8)
    assert np.allclose([r["expected_purchases_12w"] for r in rows], direct_y(12.0), rtol=1e-8)


def test_tier_actions_add_up(spark, odd_dir):
    tiers = model_jobs.cltv_tier_actions(spark, odd_dir).collect()
    total = model_jobs.expected_sales_total(spark, odd_dir).first()
    assert sum(t.customers for t in tiers) == total.customers
    assert sum(t.expected_purchases_12w_sum for t in tiers) == pytest.approx(total.expected_purchases_12w)
    by_value = sorted(tiers, key=lambda t: t.clv_mean)
    assert [t.segment for t in by_value] == ["D", "C", "B", "A"]
    assert all(t.clv_mean * t.customers == pytest.approx(t.clv_sum) for t in tiers)


def test_backtest_counts_later_invoices(spark, small_dir):
    from custometry.operators.cleaning import clean_lines
    from custometry.plans.history_jobs import combined_lines
    from custometry.sources.tables import invoice_lines
    rows = model_jobs.purchase_forecast_backtest(spark, small_dir).collect()
    lines = clean_lines(combined_lines(invoice_lines(spark, small_dir)), "value").toPandas()
    early = lines[lines.invoicedate < "2024-07-01"].groupby("customer_id").invoice.nunique()
    early = early[early > 1]
    later = lines[(lines.invoicedate >= "2024-07-01") & (lines.invoicedate < "2024-09-23")].groupby("customer_id").invoice.nunique()
    actual = later.reindex(early.index).fillna(0).groupby(early).sum()
    assert {r.frequency: (r.customers, r.actual) for r in rows} == {
        x: (n, actual[x]) for x, n in early.value_counts().items()}
    assert all(r.expected > 0 for r in rows) and len({r.objective for r in rows}) == 1
