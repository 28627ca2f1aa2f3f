"""Mean Euclidean distances to groups of customers, without forming pairs.

Points of each group are gathered in grid cells. The distance to a cell's mean is
never more than the mean distance to its points, and falls short of it by at most
their standard deviation, or, further away, by their variance over twice the
distance. So every mean distance lies between two known bounds; callers halve the
cells until the bounds are close enough. The number of cells depends on how widely
the points are spread, not on how many there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.session import reliable_checkpoint

#: Distances that a task holds at a time.
_AT_ONCE = 1_000_000
FIRST_WIDTH = 1 / 32
#: Shorter distances between features from 0 to 1 are rounding errors and count as 0.
SHORTEST = 1e-9


class Cells(NamedTuple):
    """Cells of all groups: means (cells x features), variances, and each one's share of its group (cells x groups)."""

    means: np.ndarray
    variance: np.ndarray
    share: np.ndarray
    reach: float  # no point is further from the mean of its cell


def in_cells(points: DataFrame, group: str, features: list[str], width: float) -> DataFrame:
    """One row per group and occupied cell: the group, n, the mean of each feature, and the total variance."""
    cell = [F.floor(F.col(c) / width).alias(f"_cell_{i}") for i, c in enumerate(features)]
    variance = sum((F.var_pop(c) for c in features[1:]), F.var_pop(features[0]))
    return (points.groupBy(group, *cell).agg(F.count(F.lit(1)).alias("n"), variance.alias("variance"), *[F.avg(c).alias(c) for c in features])
            .select(group, "n", "variance", *features))


def to_numpy(cells: DataFrame, group: str, groups: list, features: list[str], width: float) -> Cells:
    rows = cells.toPandas()
    share = (rows[group].to_numpy()[:, None] == np.array(groups, object)) * rows["n"].to_numpy(float)[:, None]
    return Cells(rows[features].to_numpy(float), rows["variance"].to_numpy(float), share / share.sum(0), width * len(features) ** 0.5)


def bounds(points: np.ndarray, variance: np.ndarray, reach: float, cells: Cells) -> np.ndarray:
    """Lower and upper bounds (points x 2 groups) of each point's mean distance to every group.

    A point may itself be the mean of a cell with this ``variance`` and ``reach``.
    """
    out = np.empty((len(points), 2 * cells.share.shape[1]))
    step = max(1, _AT_ONCE // max(1, len(cells.means)))
    for i in range(0, len(points), step):
        near = sum((points[i:i + step, c, None] - cells.means[:, c]) ** 2 for c in range(points.shape[1])) ** 0.5
        spread = variance[i:i + step, None] + cells.variance
        gap = np.maximum(near - reach - cells.reach, 1e-300)
        short = np.minimum(spread ** 0.5, spread / (2 * gap))
        out[i:i + step] = np.hstack([near @ cells.share, (near + short) @ cells.share])
    return out


def with_bounds(points: DataFrame, features: list[str], cells: Cells, reach: float = 0.0) -> DataFrame:
    """Add ``lows`` and ``highs``, the bounds of the mean distance to each group, to points or cells."""
    @F.pandas_udf("array<double>")
    def both(variance: pd.Series, *columns: pd.Series) -> pd.Series:
        return pd.Series(list(bounds(np.column_stack(columns).astype(float), variance.to_numpy(float), reach, cells)))

    groups = cells.share.shape[1]
    variance = F.col("variance") if "variance" in points.columns else F.lit(0.0)
    return (points.withColumn("_both", both(variance, *features))
            .withColumns({"lows": F.slice("_both", 1, groups), "highs": F.slice("_both", groups + 1, groups)}).drop("_both"))


def group_distances(points: DataFrame, group: str, features: list[str], error: float) -> tuple[list, np.ndarray]:
    """The groups, and the mean distance between the points of every two of them.

    Each is right to ``error`` as a share of the distance.
    """
    groups = sorted(row[0] for row in points.select(group).distinct().collect())
    width = FIRST_WIDTH
    while True:
        rows = reliable_checkpoint(in_cells(points, group, features, width))
        cells = to_numpy(rows, group, groups, features, width)
        sums = [F.sum(F.col("n") * F.col(side)[j]) / F.sum("n") for side in ("lows", "highs") for j in range(len(groups))]
        found = {row[0]: row[1:] for row in with_bounds(rows, features, cells, cells.reach).groupBy(group).agg(*sums).collect()}
        low, high = np.split(np.array([found[g] for g in groups]), 2, axis=1)
        apart = ~np.eye(len(groups), dtype=bool)
        if ((high - low)[apart] <= 2 * error * low[apart] + SHORTEST).all():
            return groups, (low + high) / 2
        width /= 2


def silhouettes(points: DataFrame, group: str, features: list[str], error: float) -> DataFrame:
    """``points`` with ``silhouette``, right to ``error``.

    With a, the mean distance to the other points of the own group, and b, the
    smallest mean distance to another group, it is (b - a) / max(a, b); 0 for a
    point alone in its group, for a single group, and where a and b are 0.
    """
    sizes = {row[0]: row[1] for row in points.groupBy(group).agg(F.count(F.lit(1))).collect()}
    groups = sorted(sizes)
    if len(groups) < 2:
        return points.withColumn("silhouette", F.lit(0.0))

    def value(a: str, b: str):
        return F.when(F.greatest(a, b) > SHORTEST, (F.col(b) - F.col(a)) / F.greatest(a, b)).otherwise(0.0)

    own = F.create_map(*[F.lit(x) for i, g in enumerate(groups) for x in (g, i)])[F.col(group)]
    others = {side: F.array_min(F.transform(side, lambda d, i: F.when(i != own, d))) for side in ("lows", "highs")}
    size = F.create_map(*[F.lit(x) for g in groups for x in (g, float(sizes[g]))])[F.col(group)]
    known, open_, width = None, points, FIRST_WIDTH
    while True:
        cells = to_numpy(in_cells(points, group, features, width), group, groups, features, width)
        # A group's mean distance counts the point itself, at no distance; the mean of the others is larger.
        judged = (with_bounds(open_, features, cells)
                  .withColumns({f"_a_{side}": F.get(side, own) * size / F.greatest(size - 1, F.lit(1.0)) for side in ("lows", "highs")}
                               | {f"_b_{side}": other for side, other in others.items()})
                  .withColumns({"_low": value("_a_highs", "_b_lows"), "_high": value("_a_lows", "_b_highs")}))
        judged = reliable_checkpoint(judged.select(
            *points.columns, F.when(size == 1, 0.0).otherwise((F.col("_low") + F.col("_high")) / 2).alias("silhouette"),
            ((size == 1) | (F.col("_high") - F.col("_low") <= 2 * error)).alias("_done")))
        done = judged.where("_done").drop("_done")
        known = done if known is None else known.unionAll(done)
        open_ = judged.where("NOT _done").select(points.columns)
        if open_.isEmpty():
            return known
        width /= 2
