"""Predicted lifetime value: purchase and spend model forecasts, fits, the
calibration report and the whole prediction jobs."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import lifetime_models as lmod
from custometry.operators.cleaning import clean_lines, with_line_total
from custometry.operators.cltv import TIER_LABELS
from custometry.operators.lifetime import lifetime_summary
from custometry.operators.ordering import quantile_bins, top_k
from custometry.plans import cltv_jobs, history_jobs, profile_jobs, rfm_jobs
from custometry.plans.common import DEFAULT_SHEET, timestamp_param
from custometry.session import new_work_path
from custometry.sources.sinks import write_csv
from custometry.sources.tables import invoice_lines

log = logging.getLogger(__name__)

FORECAST_WEEKS = [1, 4, 12, 24]


def _summary(spark, data_dir, sheet=DEFAULT_SHEET):
    return cltv_jobs.lifetime_summary(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)


def _bgnbd(r, alpha, a, b):
    return lmod.BGNBDParams(r, alpha, a, b)


def _gg(p, q, v):
    return lmod.GammaGammaParams(p, q, v)


def expected_purchases(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                       r: float = 0.243, alpha: float = 4.414, a: float = 0.793,
                       b: float = 2.426) -> DataFrame:
    """Expected purchases per repeat customer in the next 1, 4, 12 and 24 weeks."""
    names = [f"expected_purchases_{w}w" for w in FORECAST_WEEKS]
    out = lmod.expected_purchases(_summary(spark, data_dir, sheet), FORECAST_WEEKS,
                                  _bgnbd(r, alpha, a, b), names)
    return out.select("customer_id", *names)


def expected_sales_total(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                         r: float = 0.243, alpha: float = 4.414, a: float = 0.793,
                         b: float = 2.426) -> DataFrame:
    """Company-wide expected purchases in the next 12 weeks."""
    out = lmod.expected_purchases(_summary(spark, data_dir, sheet), [12],
                                  _bgnbd(r, alpha, a, b), ["y12"])
    return out.agg(F.count(F.lit(1)).alias("customers"),
                   F.coalesce(F.sum("y12"), F.lit(0.0)).alias("expected_purchases_12w"))


def bgnbd_calibration(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                      r: float = 0.243, alpha: float = 4.414, a: float = 0.793,
                      b: float = 2.426, kmax: int = 6) -> DataFrame:
    """Actual against model-expected customers at each purchase count."""
    return lmod.calibration(_summary(spark, data_dir, sheet), _bgnbd(r, alpha, a, b), kmax)


def expected_order_value(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                         p: float = 6.25, q: float = 3.74, v: float = 15.44) -> DataFrame:
    """Observed and shrunken expected value per order of each repeat customer."""
    return _summary(spark, data_dir, sheet).select(
        "customer_id", F.col("monetary_avg").alias("observed_order_value"),
        lmod.expected_order_value(_gg(p, q, v)).alias("expected_order_value"))


def predicted_cltv_fixed(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                         months: int = 3, r: float = 0.243, alpha: float = 4.414,
                         a: float = 0.793, b: float = 2.426, p: float = 6.25, q: float = 3.74,
                         v: float = 15.44) -> DataFrame:
    """Discounted value over the next months at fixed model parameters, tiered."""
    valued = lmod.predicted_clv(
        _summary(spark, data_dir, sheet), months, _bgnbd(r, alpha, a, b), _gg(p, q, v),
        extra_horizons={"expected_purchases_4w": 4, "expected_purchases_12w": 12})
    valued = valued.persist(StorageLevel.MEMORY_AND_DISK)
    tiered = quantile_bins(valued, "clv", 4, "segment", labels=TIER_LABELS)
    return tiered.select("customer_id", "recency_weeks", "tenure_weeks", "frequency",
                         "monetary_avg", "expected_purchases_4w", "expected_purchases_12w",
                         "expected_order_value", "clv", "segment")


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer for campaigns: RFM segment, historical value tier,
    predicted value and the chance of still being active.

    Customers whom one of the three analyses leaves out have nulls in its columns.
    """
    segments = rfm_jobs.rfm_segmentation(spark, data_dir).select(
        "customer_id", "recency", "frequency", "monetary", "rfm_score", "segment")
    values = cltv_jobs.historical_cltv(spark, data_dir).select(
        "customer_id", "cltv", F.col("segment").alias("value_tier"))
    predicted = predicted_cltv_fixed(spark, data_dir).select(
        "customer_id", "expected_purchases_12w", F.col("clv").alias("predicted_clv"),
        F.col("segment").alias("predicted_tier"), lmod.alive_probability(lmod.FIXED_BGNBD).alias("alive_probability"))
    return segments.join(values, "customer_id", "full").join(predicted, "customer_id", "full")


def cltv_tier_actions(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    """Customers, expected purchases and expected value per predicted-value tier,
    to size campaigns; takes the parameters of ``predicted_cltv_fixed``."""
    valued = predicted_cltv_fixed(spark, data_dir, **parameters)
    figures = [c for c in valued.columns if c not in ("customer_id", "segment")]
    return valued.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *[total(c).alias(f"{c}_{name}") for c in figures for name, total in (("mean", F.avg), ("sum", F.sum))])


def top_expected_purchases(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                           k: int = 10) -> DataFrame:
    """The customers expected to buy most at each horizon (one top list each)."""
    values = expected_purchases(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for w in FORECAST_WEEKS:
        col = f"expected_purchases_{w}w"
        top = top_k(values, k, [F.col(col).desc(), F.col("customer_id")])
        parts.append(top.select(F.lit(w).alias("horizon_weeks"), "position", "customer_id",
                                F.col(col).alias("expected_purchases")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def top_predicted_value(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Top 5 by expected order value and top 20 by predicted lifetime value."""
    values = predicted_cltv_fixed(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    by_order = top_k(values, 5, [F.col("expected_order_value").desc(), F.col("customer_id")])
    by_clv = top_k(values, 20, [F.col("clv").desc(), F.col("customer_id")])
    cols = ["ranking", "position", "customer_id", "value"]
    return (by_order.select(F.lit("order_value").alias("ranking"), "position", "customer_id",
                            F.col("expected_order_value").alias("value")).select(*cols)
            .unionByName(by_clv.select(F.lit("clv").alias("ranking"), "position", "customer_id",
                                       F.col("clv").alias("value")).select(*cols)))


def order_value_correlation(spark: SparkSession, data_dir: str, p: float = 6.25,
                            q: float = 3.74, v: float = 15.44) -> DataFrame:
    """Correlation and least-squares line of expected on observed order value."""
    summary = profile_jobs.lifetime_summary_profiles(spark, data_dir)
    pairs = summary.select(F.col("monetary_avg").alias("m"),
                           lmod.expected_order_value(_gg(p, q, v)).alias("mv"))
    return pairs.agg(F.count(F.lit(1)).alias("customers"), F.corr("m", "mv").alias("correlation"),
                     F.regr_slope("mv", "m").alias("slope"),
                     F.regr_intercept("mv", "m").alias("intercept"))


def gamma_gamma_fit(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                    penalizer: float = 0.01) -> DataFrame:
    """Penalised ML parameters of the spend model and the objective there."""
    fit = lmod.fit_gamma_gamma(_summary(spark, data_dir, sheet), penalizer)
    for note in fit.warnings:
        log.warning(note)
    return spark.createDataFrame([(fit.params["p"], fit.params["q"], fit.params["v"], fit.objective)],
                                 "p double, q double, v double, objective double")


def bgnbd_fit(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
              penalizer: float = 0.001) -> DataFrame:
    """Penalised ML parameters of the purchase model and the objective there."""
    fit = lmod.fit_bgnbd(_summary(spark, data_dir, sheet), penalizer)
    for note in fit.warnings:
        log.warning(note)
    return spark.createDataFrame(
        [(fit.params["r"], fit.params["alpha"], fit.params["a"], fit.params["b"], fit.objective,
          fit.iterations, fit.converged)],
        "r double, alpha double, a double, b double, objective double, iterations int, "
        "converged boolean")


def purchase_forecast_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00",
                               penalizer: float = 0.001) -> DataFrame:
    """Fit the purchase model on the history before ``cutoff`` and compare its
    forecast of the next 12 weeks with what the same customers then bought,
    per number of earlier purchases."""
    history = clean_lines(history_jobs.combined_lines(invoice_lines(spark, data_dir)), "value")
    lines = with_line_total(history).persist(StorageLevel.MEMORY_AND_DISK)
    start = timestamp_param(cutoff)
    summary = lifetime_summary(lines.where(F.col("invoicedate") < start), start).persist(StorageLevel.MEMORY_AND_DISK)
    fit = lmod.fit_bgnbd(summary, penalizer, span=1.0)
    for note in fit.warnings:
        log.warning(note)
    forecast = lmod.expected_purchases(summary, [12], lmod.BGNBDParams(**fit.params), ["expected"])
    later = (lines.where((F.col("invoicedate") >= start) & (F.col("invoicedate") < start + F.expr("INTERVAL 84 DAYS")))
             .select("customer_id", "invoice").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("bought")))
    return (forecast.join(later, "customer_id", "left").groupBy("frequency")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("expected").alias("expected"),
                 F.coalesce(F.sum("bought"), F.lit(0)).alias("actual"))
            .withColumns({name: F.lit(fit.params[name]) for name in ("r", "alpha", "a", "b")})
            .withColumn("objective", F.lit(fit.objective)))


def _predict(summary: DataFrame, months: int, horizons: dict[str, float],
             bg_penalizer: float, gg_penalizer: float) -> DataFrame:
    bg = lmod.fit_bgnbd(summary, bg_penalizer)
    gg = lmod.fit_gamma_gamma(summary, gg_penalizer)
    for note in bg.warnings + gg.warnings:
        log.warning(note)
    log.info("purchase model %s, spend model %s", bg.params, gg.params)
    valued = lmod.predicted_clv(summary, months, lmod.BGNBDParams(**bg.params),
                                lmod.GammaGammaParams(**gg.params), extra_horizons=horizons)
    valued = valued.persist(StorageLevel.MEMORY_AND_DISK)
    return quantile_bins(valued, "clv", 4, "segment", labels=TIER_LABELS)


def predicted_cltv_transactions(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                                months: int = 3, output: str | None = None) -> DataFrame:
    """Whole prediction job on invoice lines: clean, cap, summarise, fit both
    models, forecast 1/4/12 weeks, order value and 3-month value, tier, save."""
    horizons = {"expected_purchases_1w": 1, "expected_purchases_4w": 4,
                "expected_purchases_12w": 12}
    result = _predict(_summary(spark, data_dir, sheet), months, horizons, 0.001, 0.01)
    result = result.select("customer_id", "recency_weeks", "tenure_weeks", "frequency",
                           "monetary_avg", *horizons, "expected_order_value", "clv", "segment")
    write_csv(result, output or new_work_path(spark, "predicted_cltv_transactions"))
    return result


def predicted_cltv_profiles(spark: SparkSession, data_dir: str, months: int = 6,
                            output: str | None = None) -> DataFrame:
    """Whole prediction job on profiles: 12- and 24-week purchases, order value,
    6-month value and tiers."""
    summary = profile_jobs.lifetime_summary_profiles(spark, data_dir).persist(
        StorageLevel.MEMORY_AND_DISK)
    horizons = {"expected_purchases_12w": 12, "expected_purchases_24w": 24}
    result = _predict(summary, months, horizons, 0.001, 0.01).select(
        "customer_id", "recency_weeks", "tenure_weeks", "frequency", "monetary_avg", *horizons,
        "expected_order_value", "clv", "segment")
    if output:
        write_csv(result, output)
    return result
