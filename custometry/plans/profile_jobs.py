"""Jobs on the omnichannel customer-profile export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import lifetime, outliers, profiles, rfm
from custometry.operators.ordering import quantile_edges, top_k
from custometry.session import new_work_path
from custometry.sources.sinks import write_csv
from custometry.sources.tables import EVER_COLUMNS, customer_profiles

# Campaign audiences: the segments and interest categories each one targets.
LOYAL_SEGMENTS = ["champions", "loyal_customers"]
WOMEN_CATEGORY = ["KADIN"]
DISCOUNT_SEGMENTS = ["cant_loose_them", "hibernating", "new_customers"]
DISCOUNT_CATEGORIES = ["ERKEK", "COCUK"]
MIN_AVERAGE_SPEND = 250.0


def prepare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profiles with omnichannel totals and parsed dates."""
    prepared = profiles.prepare(customer_profiles(spark, data_dir))
    return prepared.select(
        "master_id", "order_channel", "last_order_channel", "first_order_date",
        "last_order_date", "last_order_date_online", "last_order_date_offline",
        "order_num_total", "customer_value_total", "interested_in_categories_12")


def rfm_segmentation_profiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whole RFM job on profiles: totals, metrics, scores and segments."""
    prepared = prepare_profiles(spark, data_dir)
    as_of_col = F.lit(as_of).cast("date") if as_of is not None else None
    metrics = profiles.rfm_metrics(prepared, as_of_col)
    return rfm.with_segments(rfm.rfm_scores(metrics, id_col="customer_id"))


def segment_summary_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many profile customers each RFM segment holds, and their mean metrics."""
    return rfm.segment_summary(rfm_segmentation_profiles(spark, data_dir))


def _audience(spark, data_dir, segments, categories, output, name):
    raw = customer_profiles(spark, data_dir)
    members = profiles.audience(rfm_segmentation_profiles(spark, data_dir), raw,
                                segments, categories)
    return members, (output or new_work_path(spark, name))


def audience_loyal_women(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Loyal customers (champions, loyal) who shop the women's category; CSV id list."""
    members, path = _audience(spark, data_dir, LOYAL_SEGMENTS, WOMEN_CATEGORY, output,
                              "audience_loyal_women")
    write_csv(members, path)
    return members


def audience_discount(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lapsed or new customers interested in men's or children's lines; CSV id list."""
    members, path = _audience(spark, data_dir, DISCOUNT_SEGMENTS, DISCOUNT_CATEGORIES, output,
                              "audience_discount")
    write_csv(members, path)
    return members


def audience_min_spend(spark: SparkSession, data_dir: str, output: str | None = None,
                       min_average: float = MIN_AVERAGE_SPEND) -> DataFrame:
    """The loyal women's audience restricted to an average order above 250."""
    members, path = _audience(spark, data_dir, LOYAL_SEGMENTS, WOMEN_CATEGORY, output,
                              "audience_min_spend")
    spend = prepare_profiles(spark, data_dir).select(
        "master_id", F.try_divide("customer_value_total", "order_num_total").alias("avg_spend"))
    result = members.join(spend, "master_id").where(F.col("avg_spend") > min_average)
    write_csv(result, path)
    return result


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, orders and spend per first-order channel, with per-customer means."""
    return (prepare_profiles(spark, data_dir).groupBy("order_channel")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("order_num_total").alias("orders"),
                 F.sum("customer_value_total").alias("spend"))
            .withColumns({"orders_mean": F.col("orders") / F.col("customers"),
                          "spend_mean": F.col("spend") / F.col("customers")}))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top customers by total spend and by total orders."""
    prepared = prepare_profiles(spark, data_dir).select(
        "master_id", "order_num_total", "customer_value_total")
    by_spend = top_k(prepared, k, [F.col("customer_value_total").desc(), F.col("master_id")])
    by_orders = top_k(prepared, k, [F.col("order_num_total").desc(), F.col("master_id")])
    cols = ["ranking", "position", "master_id", "order_num_total", "customer_value_total"]
    return (by_spend.withColumn("ranking", F.lit("spend")).select(*cols)
            .unionByName(by_orders.withColumn("ranking", F.lit("orders")).select(*cols)))


def clamp_outliers_profiles(spark: SparkSession, data_dir: str, q1: float = 0.05,
                            q3: float = 0.95) -> DataFrame:
    """Clamp the four lifetime columns to rounded 5% / 95% fences."""
    distinct = profiles.distinct_profiles(customer_profiles(spark, data_dir))
    distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
    fence_map = outliers.fences(distinct, EVER_COLUMNS, q1, q3)
    return outliers.clamp(distinct, fence_map).select("master_id", *EVER_COLUMNS)


def capped_profiles(spark: SparkSession, data_dir: str, q1: float = 0.01,
                    q3: float = 0.99) -> DataFrame:
    """Distinct profiles with the lifetime columns capped at rounded 1% / 99% fences."""
    distinct = profiles.distinct_profiles(customer_profiles(spark, data_dir))
    distinct = distinct.persist(StorageLevel.MEMORY_AND_DISK)
    fence_map = outliers.fences(distinct, EVER_COLUMNS, q1, q3)
    return outliers.cap(distinct, fence_map)


def lifetime_summary_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime-model inputs per profile after capping; repeat buyers only."""
    capped = profiles.parse_dates(profiles.with_totals(capped_profiles(spark, data_dir)))
    as_of = F.date_add(capped.agg(F.max("last_order_date")).scalar(), 2)
    kept = capped.where((F.col("order_num_total") != 0) & (F.col("customer_value_total") != 0))
    return lifetime.lifetime_summary_profiles(kept, as_of)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, nulls and quantiles of every profile column, as stored."""
    raw = customer_profiles(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    numeric = [f.name for f in raw.schema.fields
               if f.dataType.typeName() in ("double", "float", "long", "integer", "short", "decimal")]
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns]).collect()[0]
    stats = {}
    if numeric:
        long = raw.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
            for c in numeric])).alias("kv")).select("kv.*")
        stats = quantile_edges(long, "value", [0, 0.05, 0.5, 0.95, 0.99, 1], ["column"])
    rows = []
    for f in raw.schema.fields:
        q = stats.get((f.name,), [None] * 6)
        rows.append((f.name, f.dataType.simpleString(), int(counts["_rows"]),
                     int(counts[f.name]), *q))
    return spark.createDataFrame(
        rows, "column string, data_type string, rows bigint, nulls bigint, min double, "
              "p05 double, p50 double, p95 double, p99 double, max double")
