"""BG/NBD purchase and Gamma-Gamma spend models on Spark.

* Forecasts (expected purchases over one or more horizons) run in an
  Arrow-batched pandas UDF, because the conditional expectation needs a
  hypergeometric series that has no built-in equivalent.
* The purchase-count distribution behind the calibration report is plain
  column arithmetic: every model constant is computed once on the driver.
* Fits are penalised maximum likelihood (``operators.fitting``) over a compact
  table of customers grouped by their model inputs. Log-gamma terms depend
  only on the purchase count, so they are added on the driver from the
  (count -> customers) table, bounded by the number of distinct counts.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from custometry.functions import lifetime_math as lm
from custometry.operators.fitting import FitResult, minimise
from custometry.session import reliable_checkpoint

WEEKS_PER_MONTH = 4.345


@dataclass(frozen=True)
class BGNBDParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


# Published example parameters of both models, used as fixed defaults.
FIXED_BGNBD = BGNBDParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
FIXED_GAMMA_GAMMA = GammaGammaParams(p=6.25, q=3.74, v=15.44)


def expected_purchases(df: DataFrame, horizons: list[float], params: BGNBDParams,
                       names: list[str], x: str = "frequency", t_x: str = "recency_weeks",
                       age: str = "tenure_weeks") -> DataFrame:
    """Add one column per horizon: expected purchases in the next t weeks."""
    fields = [f"h{i}" for i in range(len(horizons))]
    schema = T.StructType([T.StructField(f, T.DoubleType()) for f in fields])
    hs = [float(h) for h in horizons]
    r, alpha, a, b = params.r, params.alpha, params.a, params.b

    @pandas_udf(schema)
    def forecast(xs: pd.Series, txs: pd.Series, ts: pd.Series) -> pd.DataFrame:
        xv, txv, tv = xs.to_numpy(float), txs.to_numpy(float), ts.to_numpy(float)
        return pd.DataFrame({f: lm.bgnbd_expected(h, xv, txv, tv, r, alpha, a, b)
                             for f, h in zip(fields, hs)})

    out = df.withColumn("_forecast", forecast(F.col(x).cast("double"), F.col(t_x).cast("double"),
                                              F.col(age).cast("double")))
    return out.select(*df.columns, *[F.col(f"_forecast.{f}").alias(n) for f, n in zip(fields, names)])


def expected_order_value(params: GammaGammaParams, x: str = "frequency",
                         m: str = "monetary_avg") -> Column:
    """Gamma-Gamma conditional expected value per purchase."""
    p, q, v = params.p, params.q, params.v
    return F.lit(p) * (F.lit(v) + F.col(x) * F.col(m)) / (F.lit(p) * F.col(x) + F.lit(q - 1.0))


def alive_probability(params: BGNBDParams, x: str = "frequency", t_x: str = "recency_weeks",
                      age: str = "tenure_weeks") -> Column:
    """Probability that a customer who has bought hasn't dropped out by now; 0 where the odds exceed a double."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    silence = F.pow((F.lit(alpha) + F.col(age)) / (F.lit(alpha) + F.col(t_x)), F.lit(r) + F.col(x))
    return F.lit(1.0) / (F.lit(1.0) + F.lit(a) / (F.lit(b - 1.0) + F.col(x)) * silence)


def pmf_column(k: int, params: BGNBDParams, age: str = "tenure_weeks") -> Column:
    """P(X(T) = k) per customer as column arithmetic (model constants inlined)."""
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    nb = lm.nb_coefficients(r, k)
    first, second = lm.beta_ratios(a, b, k)
    w = F.col(age) / (F.lit(alpha) + F.col(age))
    base = F.pow(F.lit(1.0) - w, F.lit(r))
    nb_k = F.lit(nb[k]) * F.pow(w, F.lit(float(k))) * base
    out = F.lit(first[k]) * nb_k
    if k > 0:
        cum = None
        for j in range(k):
            term = F.lit(nb[j]) * F.pow(w, F.lit(float(j)))
            cum = term if cum is None else cum + term
        out = out + F.lit(second[k]) * (F.lit(1.0) - cum * base)
    return out


def calibration(summary: DataFrame, params: BGNBDParams, kmax: int = 6,
                x: str = "frequency", age: str = "tenure_weeks") -> DataFrame:
    """Actual against expected customers at each purchase count 0..kmax."""
    aggs = []
    for k in range(kmax + 1):
        aggs += [F.count_if(F.col(x) == k).alias(f"a{k}"),
                 F.sum(pmf_column(k, params, age)).alias(f"e{k}")]
    row = summary.agg(*aggs)
    items = [F.struct(F.lit(k).alias("purchases"), F.col(f"a{k}").cast("long").alias("actual"),
                      F.coalesce(F.col(f"e{k}"), F.lit(0.0)).alias("expected"))
             for k in range(kmax + 1)]
    return row.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")


def predicted_clv(df: DataFrame, months: int, bgnbd: BGNBDParams, gg: GammaGammaParams,
                  discount: float = 0.01, weeks_per_month: float = WEEKS_PER_MONTH,
                  extra_horizons: dict[str, float] | None = None, out: str = "clv",
                  x: str = "frequency", t_x: str = "recency_weeks", age: str = "tenure_weeks",
                  m: str = "monetary_avg") -> DataFrame:
    """Discounted value over the next ``months``:
    sum_i M * (Y(i f) - Y((i-1) f)) / (1 + d)^i, f = weeks per month."""
    extra = dict(extra_horizons or {})
    month_names = [f"_y_month_{i}" for i in range(1, months + 1)]
    horizons = [i * weeks_per_month for i in range(1, months + 1)] + list(extra.values())
    with_y = expected_purchases(df, horizons, bgnbd, month_names + list(extra.keys()), x, t_x, age)
    value = expected_order_value(gg, x, m)
    total = None
    for i in range(1, months + 1):
        prev = F.lit(0.0) if i == 1 else F.col(month_names[i - 2])
        term = value * (F.col(month_names[i - 1]) - prev) / F.lit((1.0 + discount) ** i)
        total = term if total is None else total + term
    return with_y.withColumn("expected_order_value", value).withColumn(out, total).drop(*month_names)


def _count_table(stats: DataFrame) -> list[tuple[float, int]]:
    return [(float(r[0]), int(r[1])) for r in
            stats.groupBy("_x").agg(F.sum("_n")).collect()]


def _fixed(stats: DataFrame) -> DataFrame:
    """The model inputs for many passes: written to the shared checkpoint folder, so
    a lost executor costs a re-read and not the summary behind them, and cached."""
    return reliable_checkpoint(stats).persist(StorageLevel.MEMORY_AND_DISK)


def _converged(theta: np.ndarray, ok: bool, iterations: int) -> list[float]:
    if not ok:
        raise RuntimeError(f"the fit did not converge in {iterations} iterations; raise max_iter or the penalizer")
    return [float(v) for v in np.exp(theta)]


def _point_sums(stats: DataFrame, row_term, points: list[np.ndarray]) -> list[float]:
    """Sum of ``n * row_term(columns, params)`` over the statistics table for
    every parameter point, in one job: each task evaluates all points on its
    rows with numpy and Spark adds the per-task partial sums."""
    pts = [np.exp(np.asarray(p, dtype=float)) for p in points]
    columns = stats.columns

    def run(batches):
        acc = np.zeros(len(pts))
        for pdf in batches:
            cols = {c: pdf[c].to_numpy(dtype=float) for c in columns}
            with np.errstate(all="ignore"):
                for i, prm in enumerate(pts):
                    acc[i] += float(np.sum(cols["_n"] * row_term(cols, prm)))
        yield pd.DataFrame({"point": np.arange(len(pts), dtype=np.int32), "value": acc})

    sums = stats.mapInPandas(run, "point int, value double").groupBy("point").agg(F.sum("value"))
    return [value for _, value in sorted(map(tuple, sums.collect()))]


def _bgnbd_row_term(cols, prm):
    r, al, a, b = prm
    x, tx, age = cols["_x"], cols["_tx"], cols["_T"]
    a3 = -(r + x) * np.log(al + age)
    a4 = np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) - (r + x) * np.log(al + tx)
    return np.where(x > 0, np.logaddexp(a3, a4), a3)


def _gamma_gamma_row_term(cols, prm):
    p, q, v = prm
    x, m = cols["_x"], cols["_m"]
    return (p * x - 1) * np.log(m) - (p * x + q) * np.log(x * m + v)


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.001, x: str = "frequency",
              t_x: str = "recency_weeks", age: str = "tenure_weeks",
              max_iter: int = 200, span: float = 10.0) -> FitResult:
    """Penalised ML fit of (r, alpha, a, b); times are rescaled by span / max(T)
    during the fit and alpha is scaled back. Raises an error without convergence."""
    grouped = (summary.groupBy(x, t_x, age).agg(F.count(F.lit(1)).alias("_n"))
               .select(F.col(x).cast("double").alias("_x"), F.col(t_x).cast("double").alias("_tx"),
                       F.col(age).cast("double").alias("_T"), F.col("_n").cast("double")))
    max_age = grouped.agg(F.max("_T")).collect()[0][0]
    if not max_age:
        raise ValueError("no customers to fit")
    scale = span / max_age
    stats = _fixed(grouped.withColumns({"_tx": F.col("_tx") * scale, "_T": F.col("_T") * scale}))
    counts = _count_table(stats)
    n = sum(c for _, c in counts)

    def objective(points):
        sums = _point_sums(stats, _bgnbd_row_term, points)
        out = []
        for theta, row_sum in zip(points, sums):
            r, al, a, b = (float(v) for v in np.exp(theta))
            per_x = sum(c * (math.lgamma(r + xx) - math.lgamma(r) + r * math.log(al)
                             + math.lgamma(a + b) + math.lgamma(b + xx) - math.lgamma(b)
                             - math.lgamma(a + b + xx)) for xx, c in counts)
            val = -(per_x + row_sum) / n + penalizer * (r * r + al * al + a * a + b * b)
            out.append(val if math.isfinite(val) else math.inf)
        return out

    theta, f, iters, ok = minimise(objective, np.zeros(4), max_iter)
    stats.unpersist()
    r, al, a, b = _converged(theta, ok, iters)
    notes = []
    if a < 1e-6 or b < 1e-6:
        notes.append("degenerate BG/NBD fit: a or b is near zero (dropout barely identified)")
    for note in notes:
        warnings.warn(note, stacklevel=2)
    return FitResult({"r": r, "alpha": al / scale, "a": a, "b": b}, f, iters, ok, notes)


def fit_gamma_gamma(summary: DataFrame, penalizer: float = 0.01, x: str = "frequency",
                    m: str = "monetary_avg", max_iter: int = 200) -> FitResult:
    """Penalised ML fit of (p, q, v) on customers with x > 0 and m > 0.

    Objective: -mean(LL) + penalizer * (p^2 + q^2 + v^2). Raises an error without convergence.
    """
    stats = _fixed(summary.where((F.col(x) > 0) & (F.col(m) > 0))
                   .select(F.col(x).cast("double").alias("_x"), F.col(m).cast("double").alias("_m"),
                           F.lit(1.0).alias("_n")))
    counts = _count_table(stats)
    n = sum(c for _, c in counts)
    if n == 0:
        raise ValueError("no customers with positive frequency and spend")

    def objective(points):
        sums = _point_sums(stats, _gamma_gamma_row_term, points)
        out = []
        for theta, row_sum in zip(points, sums):
            p, q, v = (float(u) for u in np.exp(theta))
            per_x = sum(c * (math.lgamma(p * xx + q) - math.lgamma(p * xx) - math.lgamma(q)
                             + q * math.log(v) + p * xx * math.log(xx)) for xx, c in counts)
            val = -(per_x + row_sum) / n + penalizer * (p * p + q * q + v * v)
            out.append(val if math.isfinite(val) else math.inf)
        return out

    theta, f, iters, ok = minimise(objective, np.zeros(3), max_iter)
    stats.unpersist()
    p, q, v = _converged(theta, ok, iters)
    notes = []
    if q <= 1.0:
        notes.append("Gamma-Gamma q <= 1: the population mean order value is undefined")
    for note in notes:
        warnings.warn(note, stacklevel=2)
    return FitResult({"p": p, "q": q, "v": v}, f, iters, ok, notes)
