"""Closed forms of the BG/NBD purchase model and the Gamma-Gamma spend model.

Formulas follow Fader, Hardie and Lee, "Counting Your Customers the Easy Way"
(Marketing Science, 2005) and Fader and Hardie, "The Gamma-Gamma Model of
Monetary Value" (2013). Here x is the purchase count, t_x the time of the
last purchase, T the customer's age and m the mean purchase value.

These are vectorised numpy helpers, run inside Arrow-batched Spark tasks.
"""

from __future__ import annotations

import numpy as np

SERIES_TOL = 1e-15
MAX_SERIES_TERMS = 200_000


def hyp2f1(a, b, c, z):
    """Gauss hypergeometric series 2F1(a, b; c; z) for |z| < 1, elementwise.

    Terms are summed until every element's next term is negligible; fails
    loudly instead of returning an unconverged value.
    """
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z)))
    term = np.ones(z.shape)
    total = np.ones(z.shape)
    active = np.ones(z.shape, dtype=bool)
    k = 0
    while active.any():
        if k >= MAX_SERIES_TERMS:
            raise ArithmeticError("2F1 series did not converge; horizon too long for the data")
        term = np.where(active, term * (a + k) * (b + k) * z / ((c + k) * (k + 1.0)), 0.0)
        total = total + term
        k += 1
        active = np.abs(term) > SERIES_TOL * np.abs(total)
    return total


def bgnbd_expected(t, x, t_x, T, r, alpha, a, b):
    """E[purchases in (T, T + t] | x, t_x, T], FHL (2005) eq. 10.

    Uses the Euler transform 2F1(r+x, b+x; c; z) = (1-z)^(a-1-r-x)
    2F1(a+b-1-r, a-1; c; z), whose series converges quickly even for
    customers with very many purchases.
    """
    x = np.asarray(x, dtype=float)
    t_x = np.asarray(t_x, dtype=float)
    T = np.asarray(T, dtype=float)
    t = np.broadcast_to(np.asarray(t, dtype=float), x.shape)
    c = a + b + x - 1.0
    z = t / (alpha + T + t)
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        h = (1.0 - z) ** (a - 1.0) * hyp2f1(a + b - 1.0 - r, a - 1.0, c, z)
        ratio = ((alpha + T) / (alpha + t_x)) ** (r + x)
        denom = 1.0 + np.where(x > 0, a / (b + x - 1.0) * ratio, 0.0)
        out = c / (a - 1.0) * (1.0 - h) / denom
    return np.where(t <= 0, 0.0, out)


def nb_coefficients(r: float, kmax: int) -> list[float]:
    """Gamma(r + j) / (Gamma(r) j!) for j = 0..kmax, by recurrence."""
    out = [1.0]
    for j in range(1, kmax + 1):
        out.append(out[-1] * (r + j - 1) / j)
    return out


def beta_ratios(a: float, b: float, kmax: int) -> tuple[list[float], list[float]]:
    """B(a, b+k)/B(a, b) and B(a+1, b+k-1)/B(a, b) for k = 0..kmax."""
    first, second = [], []
    for k in range(kmax + 1):
        num = 1.0
        for i in range(k):
            num *= (b + i) / (a + b + i)
        first.append(num)
        if k == 0:
            second.append(0.0)
        else:
            val = a / (a + b + k - 1)
            for i in range(k - 1):
                val *= (b + i) / (a + b + i)
            second.append(val)
    return first, second


def bgnbd_pmf(k: int, T, r, alpha, a, b):
    """P(X(T) = k), the BG/NBD purchase-count distribution, FHL (2005) eq. 8."""
    T = np.asarray(T, dtype=float)
    w = T / (alpha + T)
    nb = nb_coefficients(r, k)
    first, second = beta_ratios(a, b, k)
    base = (1.0 - w) ** r
    nb_k = nb[k] * w ** k * base
    cum = sum(nb[j] * w ** j for j in range(k)) * base if k > 0 else 0.0
    return first[k] * nb_k + (second[k] * (1.0 - cum) if k > 0 else 0.0)


def gamma_gamma_expected(x, m, p, q, v):
    """Conditional expected mean purchase value p (v + x m) / (p x + q - 1)."""
    x = np.asarray(x, dtype=float)
    m = np.asarray(m, dtype=float)
    return p * (v + x * m) / (p * x + q - 1.0)
