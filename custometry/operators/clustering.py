"""Customer clustering on min-max scaled RFM features.

* ``minmax_features``: each feature to [0, 1]; a constant feature becomes 0.
* ``cheapest_means``: k-means fits for many k side by side, one to a task, over
  customers summed up in small cells.
* ``kmeans``: the cheapest of several seeded fits, followed by nearest-mean steps
  over all customers until none changes cluster. Clusters are numbered 1..k by their
  means in ascending feature order.
* ``bisecting``: a hierarchy of clusters, made by splitting one cluster at a time.
* ``inertia_curve`` / ``knee``: within-cluster squared distance per k and the
  knee of that curve (the largest gap below the chord of the normalised curve).
* ``dendrogram``: the splits of a split tree with sizes, means and heights.
* ``silhouette``: mean silhouette over all customers, by squared distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.operators.distances import group_distances
from custometry.session import reliable_checkpoint

FEATURES = ["monetary", "frequency", "recency"]
#: Cells that all customers are summed up in for the fits, at most.
MAX_CELLS = 20_000


def minmax_features(df: DataFrame, columns: list[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``<column><suffix>`` = (x - min) / (max - min), 0 when constant."""
    bounds = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(columns)],
                    *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(columns)]).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo_{i}"], bounds[f"hi_{i}"]
        if lo is None or hi == lo:
            out[c + suffix] = F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.lit(0.0))
        else:
            out[c + suffix] = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(out)


def _points(df: DataFrame, features: list[str]) -> DataFrame:
    """The customers with scaled features, alone and as a vector, ready for many passes."""
    scaled = [f"{c}_scaled" for c in features]
    fixed = reliable_checkpoint(minmax_features(df, features))
    return VectorAssembler(inputCols=scaled, outputCol="features").transform(fixed).persist(StorageLevel.MEMORY_AND_DISK)


def _sq_dist(cols: list[str], center) -> Column:
    expr = None
    for c, v in zip(cols, center):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        expr = term if expr is None else expr + term
    return expr


def nearest(cols: list[str], centers: list) -> Column:
    """struct(d = squared distance, j = index) of the nearest center."""
    found = [F.struct(_sq_dist(cols, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centers)]
    return F.least(*found) if len(found) > 1 else found[0]


@dataclass
class KMeansResult:
    labels: DataFrame          # input columns plus ``cluster`` (1..k)
    centers: list[list[float]]  # scaled feature means, in cluster order
    sizes: list[int]
    cost: float                # total within-cluster squared distance
    scaled: DataFrame | None = None  # labels with the scaled features kept


def _cells(points: DataFrame, cols: list[str]) -> DataFrame:
    """All customers in at most ``MAX_CELLS`` cells: the mean and number (``n``) of those in each.

    A cell holds equal customers only or, if there are too many different ones,
    those in the same box of the finest grid that has few enough boxes in use.
    """
    side, cell = 1024, [F.col(c) for c in cols]
    while points.select(*cell).distinct().limit(MAX_CELLS + 1).count() > MAX_CELLS:
        side, cell = side // 2, [F.floor(F.col(c) * side) for c in cols]
    return points.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in cols]).select(
        "n", *[F.col(f"mean_{c}").alias(c) for c in cols])


def _fit(x: np.ndarray, n: np.ndarray, k: int, seed: int, max_iter: int) -> tuple[np.ndarray, float]:
    """Up to ``k`` means of rows ``x`` that stand for ``n`` customers each, from well spread seeds, and their cost."""
    rng = np.random.default_rng(seed)
    means = x[rng.choice(len(x), 1, p=n / n.sum())]
    near = ((x - means[0]) ** 2).sum(1)
    while len(means) < k and near.any():
        tried = x[rng.choice(len(x), 5, p=near * n / (near @ n))]
        left = np.minimum(near[:, None], ((x[:, None] - tried) ** 2).sum(2))
        best = (n @ left).argmin()
        means, near = np.vstack([means, tried[best]]), left[:, best]
    for _ in range(max_iter):
        own = ((x[:, None] - means) ** 2).sum(2).argmin(1)
        size, before = np.bincount(own, n, len(means)), means
        sums = np.stack([np.bincount(own, n * column, len(means)) for column in x.T], 1)
        means = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], before)
        if np.abs(means - before).max() <= 1e-6:
            break
    return means, float(n @ ((x[:, None] - means) ** 2).sum(2).min(1))


def cheapest_means(points: DataFrame, cols: list[str], ks: list[int], n_init: int, max_iter: int,
                   base_seed: int) -> dict[int, list[list[float]]]:
    """For each k, the means of the best of ``n_init`` seeded fits; without customers there are none."""
    def fit(key, cells):
        cells = cells.sort_values(cols)
        means, cost = _fit(cells[cols].to_numpy(), cells["n"].to_numpy(float), *key, max_iter)
        return pd.DataFrame({"k": [key[0]], "cost": [cost], "means": [means.tolist()]})

    fits = points.sparkSession.createDataFrame([(k, base_seed + i) for k in ks for i in range(n_init)], "k int, seed int")
    done = (_cells(points, cols).crossJoin(F.broadcast(fits)).groupBy("k", "seed")
            .applyInPandas(fit, "k int, cost double, means array<array<double>>"))
    return {row.k: row.means for row in done.groupBy("k").agg(F.min_by("means", "cost").alias("means")).collect()}


def _costs(points: DataFrame, cols: list[str], means: dict[int, list[list[float]]]) -> dict[int, float]:
    """Squared distance of all customers to the nearest of the means, for each k, in one pass."""
    def cost(batches):
        for batch in batches:
            x = batch.to_numpy()
            yield pd.DataFrame([(k, ((x[:, None] - np.array(m)) ** 2).sum(2).min(1).sum()) for k, m in means.items()])

    found = points.select(*cols).mapInPandas(cost, "k int, cost double").groupBy("k").agg(F.sum("cost").alias("cost"))
    return {row.k: row.cost for row in found.collect()}


def polish(points: DataFrame, cols: list[str], centers: list[list[float]]) -> tuple[list[list[float]], list[int], float]:
    """Nearest-mean steps until the means stay: (means, sizes, cost).

    A cluster that loses all its customers is left out. Each step lowers the cost,
    except that sums over very many customers differ slightly from run to run; so
    the steps also end when all clusters keep their size and the cost no longer falls.
    """
    before = None
    while True:
        near = nearest(cols, centers)
        rows = (points.select(*cols, near.alias("near")).groupBy("near.j")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("near.d").alias("cost"), *[F.avg(c).alias(c) for c in cols])
                .orderBy("j").collect())
        means = [[row[c] for c in cols] for row in rows]
        sizes, cost = [row["n"] for row in rows], float(sum(row["cost"] for row in rows))
        settled = len(means) == len(centers) and np.allclose(means, centers, rtol=0, atol=1e-13)
        if settled or (before and before[0] == sizes and cost >= before[1]):
            return centers, sizes, cost
        before, centers = (sizes, cost), means


def kmeans(df: DataFrame, k: int = 6, features: list[str] | None = None, n_init: int = 10,
           max_iter: int = 300, base_seed: int = 1) -> KMeansResult:
    """Best of ``n_init`` seeded k-means fits on min-max scaled ``features``.

    With fewer than ``k`` distinct customers there are fewer clusters, and without
    customers there are none.
    """
    features = features or FEATURES
    points = _points(df, features)
    return _kmeans(points, k, [f"{c}_scaled" for c in features], n_init, max_iter, base_seed)


def _kmeans(points: DataFrame, k: int, scaled: list[str], n_init: int, max_iter: int, base_seed: int) -> KMeansResult:
    return _clusters(points, scaled, cheapest_means(points, scaled, [k], n_init, max_iter, base_seed).get(k))


def _clusters(points: DataFrame, scaled: list[str], centers: list[list[float]] | None) -> KMeansResult:
    """The customers labelled by k-means that starts from ``centers``."""
    if not centers:
        unlabelled = points.withColumn("cluster", F.lit(0))
        return KMeansResult(labels=unlabelled.drop("features", *scaled), centers=[], sizes=[], cost=0.0, scaled=unlabelled)
    centers, sizes, cost = polish(points, scaled, centers)
    order = sorted(range(len(centers)), key=lambda j: centers[j])
    centers = [centers[j] for j in order]
    labelled = points.withColumn("cluster", nearest(scaled, centers).getField("j") + 1)
    return KMeansResult(labels=labelled.drop("features", *scaled), centers=centers, sizes=[sizes[j] for j in order],
                        cost=cost, scaled=labelled)


def kmeans_sweep(df: DataFrame, ks: list[int], features: list[str] | None = None, n_init: int = 1,
                 max_iter: int = 300, base_seed: int = 1) -> dict[int, KMeansResult]:
    """A separate k-means result for each k, over features scaled once."""
    features = features or FEATURES
    points, scaled = _points(df, features), [f"{c}_scaled" for c in features]
    means = cheapest_means(points, scaled, ks, n_init, max_iter, base_seed)
    return {k: _clusters(points, scaled, means.get(k)) for k in ks}


def bisecting(df: DataFrame, k: int = 5, features: list[str] | None = None, seed: int = 1) -> DataFrame:
    """``df`` with ``cluster`` (1..k): clusters from the top of a hierarchy of splits.

    All customers start in one cluster, and clusters are split in two until there
    are ``k``, or none can be split. They are numbered by their means.
    """
    features = features or FEATURES
    scaled = [f"{c}_scaled" for c in features]
    points = _points(df, features)
    labelled = BisectingKMeans(k=k, seed=seed, predictionCol="leaf").fit(points).transform(points)
    means = labelled.groupBy("leaf").agg(*[F.avg(c).alias(c) for c in scaled]).orderBy(*scaled).collect()
    number = F.create_map(*[F.lit(x) for i, row in enumerate(means) for x in (row["leaf"], i + 1)]) if means else F.lit(None)
    return labelled.withColumn("cluster", number[F.col("leaf")]).drop("leaf", "features", *scaled)


def split_tree(df: DataFrame, k: int = 5, features: list[str] | None = None, n_init: int = 3) -> DataFrame:
    """``df`` with ``path`` and ``cluster`` (1..k): nested groups from repeated 2-means splits.

    The group with the largest squared distance to its mean is split next, until
    there are ``k`` groups or each holds only equal customers. Side 0 of a split
    has the smaller mean.
    """
    features = features or FEATURES
    scaled = [f"{c}_scaled" for c in features]
    points = _points(df, features)
    side = {"": F.lit(True)}  # the customers of each group, as a condition
    cost = {"": total_variance_cost(points, scaled)}
    while len(side) < k and max(cost.values()) > 0:
        path = max(cost, key=lambda group: (cost[group], group))
        group = points.where(side[path])
        halves = _kmeans(group, 2, scaled, n_init, 300, 1)
        if len(halves.centers) < 2:  # equal but for rounding
            cost[path] = 0.0
            continue
        held, _ = side.pop(path), cost.pop(path)
        for j in (0, 1):
            side[f"{path}{j}"] = held & (nearest(scaled, halves.centers).getField("j") == j)
            cost[f"{path}{j}"] = total_variance_cost(points.where(side[f"{path}{j}"]), scaled)
    order = sorted(side)
    label = F.coalesce(*[F.when(side[path], F.struct(F.lit(path).alias("path"), F.lit(i + 1).alias("cluster")))
                         for i, path in enumerate(order)])
    return points.withColumn("_group", label).select(*df.columns, "_group.path", "_group.cluster")


def dendrogram(df: DataFrame, features: list[str] | None = None, error: float = 0.005) -> list[tuple]:
    """The splits behind ``path`` (from ``split_tree``), without their customers.

    Each is (path, customers of side 0, of side 1, scaled feature means of side 0,
    of side 1, height). The height is the mean distance between a customer of one
    side and one of the other, right to ``error`` as a share of it.
    """
    scaled = [f"{c}_scaled" for c in features or FEATURES]
    points = reliable_checkpoint(minmax_features(df, features or FEATURES).select("path", *scaled))
    rows = {row.path: row for row in points.groupBy("path").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in scaled]).collect()}
    if len(rows) < 2:
        return []
    groups, distance = group_distances(points, "path", scaled, error)
    size, means = np.array([rows[g].n for g in groups]), np.array([[rows[g][c] for c in scaled] for g in groups])
    splits = []
    for top in sorted({g[:n] for g in groups for n in range(len(g))}):
        zero, one = ([i for i, g in enumerate(groups) if g.startswith(top + side)] for side in "01")
        height = size[zero] @ distance[np.ix_(zero, one)] @ size[one] / size[zero].sum() / size[one].sum()
        splits.append((top, int(size[zero].sum()), int(size[one].sum()), np.average(means[zero], 0, size[zero]).tolist(),
                       np.average(means[one], 0, size[one]).tolist(), float(height)))
    return splits


def total_variance_cost(df: DataFrame, cols: list[str]) -> float:
    """k = 1 cost: n times the sum of population variances."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.var_pop(c).alias(c) for c in cols]).collect()[0]
    return float(row["n"] * sum((row[c] or 0.0) for c in cols))


def inertia_curve(df: DataFrame, k_values: list[int], features: list[str] | None = None,
                  n_init: int = 1, max_iter: int = 300, base_seed: int = 1) -> list[tuple[int, float]]:
    """(k, cost) for each k: the fits see all customers summed up in cells, the costs are those of every single one."""
    features = features or FEATURES
    points, scaled = _points(df, features), [f"{c}_scaled" for c in features]
    several = [k for k in k_values if k > 1]
    costs = _costs(points, scaled, cheapest_means(points, scaled, several, n_init, max_iter, base_seed))
    if 1 in k_values:
        costs[1] = total_variance_cost(points, scaled)
    points.unpersist()
    return [(k, costs.get(k, 0.0)) for k in k_values]


def knee(curve: list[tuple[int, float]]) -> int | None:
    """Knee of a decreasing convex curve: the largest gap below the chord of
    the curve normalised to the unit square (the Kneedle rule)."""
    if len(curve) < 3:
        return None
    xs = np.array([c[0] for c in curve], dtype=float)
    ys = np.array([c[1] for c in curve], dtype=float)
    if ys.max() == ys.min():
        return None
    xn = (xs - xs.min()) / (xs.max() - xs.min())
    yn = (ys - ys.min()) / (ys.max() - ys.min())
    gap = (1.0 - xn) - yn
    i = int(np.argmax(gap))
    return int(xs[i]) if gap[i] > 0 else None


def silhouette(labelled: DataFrame, label: str = "cluster") -> float:
    """Mean silhouette of labelled ``features`` vectors over all rows, by squared distance; 0 for a single cluster."""
    if labelled.select(label).distinct().count() < 2:
        return 0.0
    return ClusteringEvaluator(predictionCol=label, distanceMeasure="squaredEuclidean").evaluate(labelled)
