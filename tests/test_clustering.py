import numpy as np
import pytest
from pyspark.sql import functions as F

from custometry.operators import clustering


def _blobs(spark, n_per=60, seed=3):
    # Three well separated groups of made-up customers.
    rng = np.random.default_rng(seed)
    rows, cid = [], 0
    for cx, cy, cz in [(0.1, 0.1, 0.1), (0.9, 0.2, 0.5), (0.5, 0.9, 0.9)]:
        for _ in range(n_per):
            rows.append((cid, float(cx + rng.normal(0, 0.02)), float(cy + rng.normal(0, 0.02)),
                         float(cz + rng.normal(0, 0.02))))
            cid += 1
    return spark.createDataFrame(rows, "customer_id long, monetary double, frequency double, recency double")


def test_minmax_constant_feature_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = clustering.minmax_features(df, ["a", "b"]).collect()
    assert [r["a_scaled"] for r in rows] == [0.0, 1.0] and [r["b_scaled"] for r in rows] == [0.0, 0.0]


def test_kmeans_finds_blobs_and_is_a_lloyd_fixed_point(spark):
    df = _blobs(spark)
    res = clustering.kmeans(df, k=3, n_init=4)
    labels = res.labels.toPandas()
    assert sorted(labels.groupby("cluster").size().tolist()) == [60, 60, 60]
    scaled = clustering.minmax_features(res.labels, clustering.FEATURES).toPandas()
    cols = [f"{c}_scaled" for c in clustering.FEATURES]
    means = scaled.groupby("cluster")[cols].mean()
    x = scaled[cols].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = means.index.to_numpy()[d.argmin(axis=1)]
    assert (nearest == scaled["cluster"].to_numpy()).all()
    # clusters are numbered by their means in ascending feature order
    assert list(means.sort_values(cols).index) == sorted(means.index)


def test_silhouette_matches_brute_force(spark):
    scaled = clustering.kmeans(_blobs(spark, n_per=15), k=3, n_init=2).scaled
    pdf = scaled.toPandas()
    x, lab = np.array([v.toArray() for v in pdf["features"]]), pdf["cluster"].to_numpy()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert clustering.silhouette(scaled) == pytest.approx(float(np.mean(s)), rel=1e-9)
    assert clustering.silhouette(scaled.withColumn("cluster", F.lit(1))) == 0


def test_fewer_distinct_customers_than_clusters(spark):
    df = spark.createDataFrame([(i, float(i % 2), 1.0, 3.0) for i in range(8)],
                               "customer_id long, monetary double, frequency double, recency double")
    result = clustering.kmeans(df, k=4, n_init=2)
    assert result.sizes == [4, 4] and result.cost == 0


def test_knee_of_a_convex_curve():
    curve = [(k, 100.0 / k) for k in range(1, 20)]
    assert clustering.knee(curve) in (3, 4, 5)


def test_bisecting_separates_blobs(spark):
    labels = clustering.bisecting(_blobs(spark), k=3).toPandas()
    assert (labels["cluster"] - 1).isin(range(3)).all()
    assert labels.groupby(labels["customer_id"] // 60)["cluster"].nunique().tolist() == [1, 1, 1]
    assert labels["cluster"].nunique() == 3


def test_comparison_counts_every_customer(spark, odd_dir):
    from custometry.plans import cluster_jobs, rfm_jobs
    rows = cluster_jobs.compare_clusterings(spark, odd_dir).collect()
    assert sum(r.customers for r in rows) == rfm_jobs.rfm_metrics(spark, odd_dir).count()
    assert {r.hierarchical_cluster for r in rows} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("job", ["kmeans_segmentation_transactions", "kmeans_segmentation_profiles"])
def test_kmeans_job_keeps_every_customer_at_its_nearest_mean(spark, odd_dir, job):
    from custometry.plans import cluster_jobs
    labels = getattr(cluster_jobs, job)(spark, odd_dir, n_init=3)
    scaled = clustering.minmax_features(labels, clustering.FEATURES).toPandas()
    cols = [f"{c}_scaled" for c in clustering.FEATURES]
    means = scaled.groupby("cluster")[cols].mean()
    assert sorted(means.index) == list(range(1, 7))
    x = scaled[cols].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), scaled["cluster"].to_numpy() - 1]
    assert (own <= d.min(axis=1) + 1e-12).all()


def test_profile_report_adds_up(spark, odd_dir):
    from custometry.plans import cluster_jobs
    report = cluster_jobs.kmeans_cluster_report_profiles(spark, odd_dir, n_init=2).collect()
    customers = cluster_jobs._profile_customers(spark, odd_dir)
    scaled = clustering.minmax_features(customers, ["monetary"]).agg(F.count("*"), F.sum("monetary_scaled")).first()
    assert sum(r.customers for r in report) == scaled[0]
    assert sum(r.customers * r.monetary_scaled_mean for r in report) == pytest.approx(scaled[1])


def test_profile_elbow_lies_below_the_line(spark, odd_dir):
    from custometry.plans import cluster_jobs
    rows = cluster_jobs.kmeans_elbow_profiles(spark, odd_dir, k_max=7, elbow_to=6, n_init=1).orderBy("k").collect()
    cost = {r.k: r.cost for r in rows}
    assert list(cost) == [1, 2, 3, 4, 5, 6, 7] and cost[1] > cost[2] > cost[7] > 0
    gap = {k: cost[2] + (cost[6] - cost[2]) * (k - 2) / 4 - cost[k] for k in range(2, 7)}
    assert [r.k for r in rows if r.elbow] == [max(gap, key=gap.get)]


def test_split_tree_sides_are_nearest(spark, odd_dir):
    from custometry.plans import cluster_jobs
    rows = cluster_jobs.customer_split_tree(spark, odd_dir).toPandas()
    assert rows.customer_id.is_unique and sorted(rows.cluster.unique()) == [1, 2, 3, 4, 5]
    paths = sorted(rows.path.unique())
    assert len(paths) == 5 and not any(b.startswith(a) for a in paths for b in paths if a != b)
    assert (rows.cluster == rows.path.map(lambda path: paths.index(path) + 1)).all()
    raw = rows[["monetary", "frequency", "recency"]].astype(float)
    points = ((raw - raw.min()) / (raw.max() - raw.min())).to_numpy()
    for top in {path[:n] for path in paths for n in range(len(path))}:
        zero, one = (rows.path.str.startswith(top + side).to_numpy() for side in "01")
        means = points[zero].mean(0), points[one].mean(0)
        assert tuple(means[0]) < tuple(means[1])
        for own, mean, other in ((zero, *means), (one, *means[::-1])):
            assert (np.linalg.norm(points[own] - mean, axis=1) <= np.linalg.norm(points[own] - other, axis=1) + 1e-9).all()



@pytest.mark.parametrize("customers", [0, 1, 5])
def test_equal_few_or_no_customers(spark, customers):
    df = spark.createDataFrame([(i, 2.0, 1.0, 3.0) for i in range(customers)],
                               "customer_id long, monetary double, frequency double, recency double")
    result = clustering.kmeans(df, k=6, n_init=2)
    assert [r.cluster for r in result.labels.collect()] == [1] * customers and sum(result.sizes) == customers


def _jobs(spark, name, work):
    """What ``work`` returns, and how many Spark jobs it ran."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_cost_curve_finds_every_group_in_few_jobs(spark):
    # 20 made-up groups of 40 close customers; one of them has 2,000.
    rng = np.random.default_rng(5)
    spots = [(x, y, z) for x in range(5) for y in range(2) for z in range(2)]
    rows = [tuple(float(c + rng.normal(0, 0.01)) for c in spot) for i, spot in enumerate(spots) for _ in range(40 if i else 2000)]
    df = spark.createDataFrame(rows, "monetary double, frequency double, recency double")
    ks = list(range(1, 23))
    curve, jobs = _jobs(spark, "curve", lambda: dict(clustering.inertia_curve(df, ks, n_init=3)))
    assert list(curve) == ks and curve[20] < 1 < curve[19] and jobs < 40


def test_cells_hold_all_customers(spark, monkeypatch):
    df = clustering.minmax_features(_blobs(spark), clustering.FEATURES)
    cols = [f"{c}_scaled" for c in clustering.FEATURES]
    whole = df.agg(*[F.sum(c) for c in cols]).first()
    for most in (180, 50):
        monkeypatch.setattr(clustering, "MAX_CELLS", most)
        cells = clustering._cells(df, cols).toPandas()
        assert len(cells) <= most and cells.n.sum() == 180
        assert (cells[cols].mul(cells.n, axis=0)).sum().tolist() == pytest.approx(list(whole))
    means = clustering.cheapest_means(df, cols, [3], 2, 300, 1)
    assert clustering._costs(df, cols, means)[3] == pytest.approx(clustering.kmeans(df.drop(*cols), 3, n_init=2).cost, rel=0.01)


def test_sweep_fits_all_numbers_of_clusters_together(spark, monkeypatch):
    asked, fit = [], clustering.cheapest_means
    monkeypatch.setattr(clustering, "cheapest_means", lambda points, cols, ks, *rest: asked.append(ks) or fit(points, cols, ks, *rest))
    results = clustering.kmeans_sweep(_blobs(spark), [2, 3, 4], n_init=2)
    assert asked == [[2, 3, 4]] and [len(r.sizes) for r in results.values()] == [2, 3, 4]
    assert results[3].sizes == [60, 60, 60] and results[2].cost > results[3].cost > results[4].cost
