"""Penalised maximum-likelihood fits where every objective evaluation is a
Spark aggregate.

The data enter only through sums over a compact sufficient-statistics table
(customers grouped by their model inputs, with a count), which stays on the
executors. The optimiser is quasi-Newton (BFGS) over log-parameters: each
iteration sends one job that evaluates, for several trial step lengths, the
objective and its central-difference stencil at once, so the step and the
next gradient cost a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

LOG_BOUNDS = (-25.0, 15.0)
STEP_LENGTHS = [1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001]
FD_STEP = 1e-5


@dataclass
class FitResult:
    params: dict[str, float]
    objective: float
    iterations: int
    converged: bool
    warnings: list[str] = field(default_factory=list)


BatchObjective = Callable[[list[np.ndarray]], list[float]]


def _stencil(theta: np.ndarray) -> list[np.ndarray]:
    pts = [theta]
    for i in range(len(theta)):
        for sgn in (1.0, -1.0):
            p = theta.copy()
            p[i] += sgn * FD_STEP
            pts.append(p)
    return pts


def _grad(values: list[float], d: int) -> np.ndarray:
    g = np.zeros(d)
    for i in range(d):
        g[i] = (values[1 + 2 * i] - values[2 + 2 * i]) / (2 * FD_STEP)
    return g


def minimise(objective: BatchObjective, theta0: np.ndarray, max_iter: int = 200,
             rel_tol: float = 1e-12) -> tuple[np.ndarray, float, int, bool]:
    """BFGS on a batch objective (a list of points in, their values out)."""
    lo, hi = LOG_BOUNDS
    theta = np.clip(np.asarray(theta0, dtype=float), lo, hi)
    d = len(theta)
    vals = objective(_stencil(theta))
    f, g = vals[0], _grad(vals, d)
    h_inv = np.eye(d)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        direction = -h_inv @ g
        if g @ direction >= 0:
            h_inv = np.eye(d)
            direction = -g
        points = []
        for s in STEP_LENGTHS:
            points.extend(_stencil(np.clip(theta + s * direction, lo, hi)))
        vals = objective(points)
        width = 2 * d + 1
        chosen = None
        for idx, s in enumerate(STEP_LENGTHS):
            fv = vals[idx * width]
            if math.isfinite(fv) and fv <= f + 1e-4 * s * (g @ direction):
                chosen = idx
                break
        if chosen is None:
            finite = [(vals[i * width], i) for i in range(len(STEP_LENGTHS))
                      if math.isfinite(vals[i * width])]
            best = min(finite) if finite else None
            if best is None or best[0] >= f:
                if not np.allclose(h_inv, np.eye(d)):
                    h_inv = np.eye(d)
                    continue
                converged = True
                break
            chosen = best[1]
        block = vals[chosen * width:(chosen + 1) * width]
        new_theta = np.clip(theta + STEP_LENGTHS[chosen] * direction, lo, hi)
        new_f, new_g = block[0], _grad(block, d)
        s_vec, y_vec = new_theta - theta, new_g - g
        sy = float(s_vec @ y_vec)
        if sy > 1e-18:
            rho = 1.0 / sy
            eye = np.eye(d)
            h_inv = (eye - rho * np.outer(s_vec, y_vec)) @ h_inv @ (eye - rho * np.outer(y_vec, s_vec)) \
                + rho * np.outer(s_vec, s_vec)
        change = abs(f - new_f)
        theta, f, g = new_theta, new_f, new_g
        if change <= rel_tol * (1.0 + abs(f)) and np.max(np.abs(g)) < 1e-6:
            converged = True
            break
        if change == 0.0:
            converged = True
            break
    return theta, f, it, converged
