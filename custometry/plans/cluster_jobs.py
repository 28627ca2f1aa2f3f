"""Clustering jobs: k-means segments of invoice-line and profile customers,
the cost curve, the elbow, silhouettes, and segments from a hierarchy of splits."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import clustering
from custometry.operators.distances import silhouettes
from custometry.operators.profiles import prepare, rfm_metrics as profile_metrics
from custometry.plans import rfm_jobs
from custometry.plans.common import DEFAULT_SHEET
from custometry.session import reliable_checkpoint
from custometry.sources.tables import customer_profiles

log = logging.getLogger(__name__)

FEATURES = clustering.FEATURES


def _customers(spark, data_dir, sheet):
    return rfm_jobs.rfm_metrics(spark, data_dir, sheet).persist(StorageLevel.MEMORY_AND_DISK)


def _profile_customers(spark, data_dir):
    return profile_metrics(prepare(customer_profiles(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)


def _report(result: clustering.KMeansResult, what: str) -> None:
    log.info("%s: k-means cost %.6g, cluster means %s, sizes %s", what, result.cost,
             result.centers, result.sizes)


def kmeans_result_transactions(spark: SparkSession, data_dir: str, k: int = 6,
                               sheet: str = DEFAULT_SHEET, n_init: int = 10) -> clustering.KMeansResult:
    """Labels, cluster means and total within-cluster squared distance."""
    result = clustering.kmeans(_customers(spark, data_dir, sheet), k, FEATURES, n_init)
    _report(result, "invoice-line customers")
    return result


def kmeans_segmentation_transactions(spark: SparkSession, data_dir: str, k: int = 6,
                                     sheet: str = DEFAULT_SHEET, n_init: int = 10) -> DataFrame:
    """k-means cluster (1..k) of every RFM customer of one sheet."""
    result = kmeans_result_transactions(spark, data_dir, k, sheet, n_init)
    return result.labels.select("customer_id", "recency", "frequency", "monetary", "cluster")


def kmeans_cluster_report(spark: SparkSession, data_dir: str, k: int = 6,
                          sheet: str = DEFAULT_SHEET, n_init: int = 10) -> DataFrame:
    """Per k-means cluster: size, scaled feature means and the total
    within-cluster squared distance of the labelling (same on every row)."""
    return _cluster_report(spark, kmeans_result_transactions(spark, data_dir, k, sheet, n_init))


def _cluster_report(spark: SparkSession, result: clustering.KMeansResult) -> DataFrame:
    rows = [(i + 1, result.sizes[i], *map(float, result.centers[i]), result.cost)
            for i in range(len(result.centers))]
    return spark.createDataFrame(
        rows, "cluster int, customers bigint, monetary_scaled_mean double, "
              "frequency_scaled_mean double, recency_scaled_mean double, total_inertia double")


def kmeans_segmentation_profiles(spark: SparkSession, data_dir: str, k: int = 6,
                                 n_init: int = 10) -> DataFrame:
    """k-means cluster (1..k) of every profile customer."""
    result = clustering.kmeans(_profile_customers(spark, data_dir), k, FEATURES, n_init)
    _report(result, "profile customers")
    return result.labels.select("customer_id", "recency", "frequency", "monetary", "cluster")


def kmeans_cluster_report_profiles(spark: SparkSession, data_dir: str, k: int = 6, n_init: int = 10) -> DataFrame:
    """``kmeans_cluster_report`` for profile customers."""
    return _cluster_report(spark, clustering.kmeans(_profile_customers(spark, data_dir), k, FEATURES, n_init))


def cluster_summary(spark: SparkSession, data_dir: str, k: int = 6,
                    sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Size and mean unscaled metrics of each k-means cluster."""
    labels = kmeans_segmentation_transactions(spark, data_dir, k, sheet)
    return labels.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"), F.avg("monetary").alias("monetary_mean"))


def kmeans_inertia_curve(spark: SparkSession, data_dir: str, k_max: int = 29,
                         sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Within-cluster squared distance of k-means fits for k = 1..k_max."""
    curve = clustering.inertia_curve(_customers(spark, data_dir, sheet), list(range(1, k_max + 1)))
    return spark.createDataFrame(curve, "k int, inertia double")


def kmeans_elbow(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 19,
                 sheet: str = DEFAULT_SHEET) -> DataFrame:
    """The cost curve over k_min..k_max with the chosen (knee) k flagged."""
    return _elbow(spark, _customers(spark, data_dir, sheet), k_min, k_max)


def kmeans_elbow_profiles(spark: SparkSession, data_dir: str, k_max: int = 29, elbow_from: int = 2,
                          elbow_to: int = 19, n_init: int = 3) -> DataFrame:
    """The k-means cost of profile customers for 1..k_max clusters. The elbow is the
    k whose cost lies furthest below the line between those of elbow_from and elbow_to."""
    curve = clustering.inertia_curve(_profile_customers(spark, data_dir), list(range(1, k_max + 1)), n_init=n_init)
    costs = dict(curve)
    slope = (costs[elbow_to] - costs[elbow_from]) / (elbow_to - elbow_from)
    best = max(range(elbow_from, elbow_to + 1),
               key=lambda k: (costs[elbow_from] + slope * (k - elbow_from) - costs[k], -k))
    return spark.createDataFrame([(k, cost, k == best) for k, cost in curve], "k int, cost double, elbow boolean")


def _elbow(spark: SparkSession, customers: DataFrame, k_min: int, k_max: int) -> DataFrame:
    curve = clustering.inertia_curve(customers, list(range(k_min, k_max + 1)))
    best = clustering.knee(curve)
    rows = [(k, cost, k == best) for k, cost in curve]
    return spark.createDataFrame(rows, "k int, inertia double, elbow boolean")


def kmeans_silhouette_sweep(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 9,
                            sheet: str = DEFAULT_SHEET, n_init: int = 1) -> DataFrame:
    """Mean silhouette of a separate k-means fit for each k."""
    results = clustering.kmeans_sweep(_customers(spark, data_dir, sheet), list(range(k_min, k_max + 1)), FEATURES, n_init)
    rows = [(k, clustering.silhouette(result.scaled), result.cost) for k, result in results.items()]
    return spark.createDataFrame(rows, "k int, silhouette double, inertia double")


def bisecting_segmentation(spark: SparkSession, data_dir: str, n_clusters: int = 5,
                           sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Cluster (1..n) of every RFM customer from a hierarchy of splits, numbered by their means."""
    return clustering.bisecting(_customers(spark, data_dir, sheet), n_clusters, FEATURES).select(
        "customer_id", "recency", "frequency", "monetary", "cluster")


def compare_clusterings(spark: SparkSession, data_dir: str, k: int = 6, n_clusters: int = 5,
                        sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Customers per (k-means cluster, hierarchical cluster) pair."""
    km = kmeans_segmentation_transactions(spark, data_dir, k, sheet).select(
        "customer_id", F.col("cluster").alias("kmeans_cluster"))
    hc = bisecting_segmentation(spark, data_dir, n_clusters, sheet).select(
        "customer_id", F.col("cluster").alias("hierarchical_cluster"))
    return (km.join(hc, "customer_id").groupBy("kmeans_cluster", "hierarchical_cluster")
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_split_tree(spark: SparkSession, data_dir: str, k: int = 5, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Nested groups of all RFM customers: ``path`` tells the side (0 or 1) a
    customer took in each split of their group, ``cluster`` numbers the groups."""
    return clustering.split_tree(_customers(spark, data_dir, sheet), k, FEATURES).select(
        "customer_id", "recency", "frequency", "monetary", "path", "cluster")


def split_tree_dendrogram(spark: SparkSession, data_dir: str, k: int = 10, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Every split of the customers into nested groups: both sides' sizes and means, and the distance between them."""
    customers = clustering.split_tree(_customers(spark, data_dir, sheet), k, FEATURES)
    return spark.createDataFrame(clustering.dendrogram(customers, FEATURES), (
        "path string, customers_0 bigint, customers_1 bigint, mean_0 array<double>, mean_1 array<double>, height double"))


def customer_silhouettes(spark: SparkSession, data_dir: str, k: int = 6, sheet: str = DEFAULT_SHEET,
                         n_init: int = 10, error: float = 0.005) -> DataFrame:
    """How well each customer fits their k-means cluster, by plain distance, and the mean over all customers."""
    scaled = [f"{c}_scaled" for c in FEATURES]
    labelled = reliable_checkpoint(kmeans_result_transactions(spark, data_dir, k, sheet, n_init).scaled.select(
        "customer_id", "cluster", *scaled))
    judged = silhouettes(labelled, "cluster", scaled, error).select("customer_id", F.col("cluster").cast("int").alias("cluster"), "silhouette")
    return judged.crossJoin(F.broadcast(judged.agg(F.avg("silhouette").alias("mean_silhouette"))))
