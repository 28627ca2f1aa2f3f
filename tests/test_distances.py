"""Mean distances to groups against all pairs of made-up customers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from custometry.operators import clustering
from custometry.operators.distances import group_distances, silhouettes
from custometry.plans import cluster_jobs


def pairwise(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))


def brute_silhouettes(x, labels):
    d, out = pairwise(x), []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1 or own.all():
            out.append(0.0)
            continue
        a, b = d[i, own].sum() / (own.sum() - 1), min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.array(out)


@pytest.fixture(scope="module")
def made_up(spark):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0.2, 0.05, (150, 2)), rng.normal(0.3, 0.1, (150, 2)), 0.9 + rng.normal(0, 1e-4, (60, 2)),
                        np.full((40, 2), 0.25), [[0.0, 1.0]], 0.9002 + rng.normal(0, 1e-5, (30, 2))])
    labels = np.repeat([1, 2, 3, 1, 4, 5], [150, 150, 60, 40, 1, 30])
    return x, labels, spark.createDataFrame([(i, int(c), *map(float, p)) for i, (p, c) in enumerate(zip(x, labels))],
                                            "id int, cluster int, x double, y double")


def test_silhouettes_stay_within_their_error(made_up):
    x, labels, points = made_up
    got = {r.id: r.silhouette for r in silhouettes(points, "cluster", ["x", "y"], 0.005).collect()}
    assert len(got) == len(x)
    assert np.abs(np.array([got[i] for i in range(len(x))]) - brute_silhouettes(x, labels)).max() <= 0.005


def test_silhouettes_without_other_groups_or_distances(made_up):
    points = made_up[2]
    assert {r.silhouette for r in silhouettes(points.withColumn("cluster", F.lit(1)), "cluster", ["x", "y"], 0.01).collect()} == {0.0}
    equal = points.withColumns({"x": F.lit(0.5), "y": F.lit(0.5)})
    assert {r.silhouette for r in silhouettes(equal, "cluster", ["x", "y"], 0.01).collect()} == {0.0}
    assert silhouettes(points.where("false"), "cluster", ["x", "y"], 0.01).count() == 0


def test_group_distances_stay_within_their_error(made_up):
    x, labels, points = made_up
    groups, found = group_distances(points, "cluster", ["x", "y"], 0.005)
    d = pairwise(x)
    for i, a in enumerate(groups):
        for j, b in enumerate(groups):
            if a != b:
                assert found[i, j] == pytest.approx(d[np.ix_(labels == a, labels == b)].mean(), rel=0.005)


def test_silhouette_job_equals_all_pairs(spark, odd_dir):
    rows = cluster_jobs.customer_silhouettes(spark, odd_dir, n_init=2).toPandas().sort_values("customer_id")
    metrics = cluster_jobs._customers(spark, odd_dir, "Year 2024")
    x = clustering.minmax_features(metrics, clustering.FEATURES).toPandas().sort_values("customer_id")
    expected = brute_silhouettes(x[[f"{c}_scaled" for c in clustering.FEATURES]].to_numpy(float), rows.cluster.to_numpy())
    assert np.abs(rows.silhouette.to_numpy() - expected).max() <= 0.01
    assert rows.mean_silhouette.nunique() == 1 and rows.mean_silhouette.iloc[0] == pytest.approx(rows.silhouette.mean())


def test_dendrogram_rows_place_every_customer(spark, odd_dir):
    splits = {r.path: r for r in cluster_jobs.split_tree_dendrogram(spark, odd_dir).collect()}
    assert len(splits) == 9 and "" in splits
    metrics = cluster_jobs._customers(spark, odd_dir, "Year 2024")
    x = clustering.minmax_features(metrics, clustering.FEATURES).toPandas()[[f"{c}_scaled" for c in clustering.FEATURES]].to_numpy(float)
    members = {"": np.arange(len(x))}
    for path in sorted(splits, key=len):
        row, held = splits[path], x[members[path]]
        zero = np.linalg.norm(held - row.mean_0, axis=1) <= np.linalg.norm(held - row.mean_1, axis=1)
        sides = held[zero], held[~zero]
        members[path + "0"], members[path + "1"] = members[path][zero], members[path][~zero]
        assert (row.customers_0, row.customers_1) == tuple(map(len, sides))
        assert np.allclose(row.mean_0, sides[0].mean(0)) and np.allclose(row.mean_1, sides[1].mean(0))
        assert row.height == pytest.approx(np.sqrt(((sides[0][:, None] - sides[1][None]) ** 2).sum(2)).mean(), rel=0.01)
