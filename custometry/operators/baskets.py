"""Market baskets: invoice x product quantities, item sets, frequent item
sets and association rules.

Baskets keep the raw lines of one country: cancelled invoices stay (they
net items out and may leave an empty basket, which still counts in the
support denominator). An item is in a basket when its net quantity on the
invoice is positive.

Frequent item sets come from Spark's parallel FP-growth; support is then
checked exactly as ``count / n``. Rules list every split of a frequent set of
two or more items into antecedent and consequent (not only single-item
consequents), and the lift bound is tested on integer counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_matrix(lines: DataFrame) -> DataFrame:
    """Net quantity per (invoice, description); absent pairs mean 0."""
    return (lines.where(F.col("description").isNotNull())
            .groupBy("invoice", "description")
            .agg(F.sum("quantity").cast("long").alias("quantity")))


def baskets(matrix: DataFrame) -> DataFrame:
    """Per invoice, the sorted items with positive net quantity (maybe none)."""
    return (matrix.groupBy("invoice")
            .agg(F.sort_array(F.collect_list(
                F.when(F.col("quantity") > 0, F.col("description")))).alias("items"))
            .withColumn("size", F.size("items").cast("int")))


def frequent_itemsets(basket_df: DataFrame, min_support: float,
                      n: int | None = None) -> DataFrame:
    """Item sets contained in at least ``min_support`` of all baskets.

    FP-growth runs with a hair lower threshold so that no set on the boundary
    is lost to rounding; the exact rule ``baskets / n >= min_support`` is
    applied afterwards.
    """
    if n is None:
        n = basket_df.count()
    if n == 0:
        return basket_df.sparkSession.createDataFrame(
            [], "items array<string>, size int, baskets bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9),
                     minConfidence=1.0).fit(basket_df.select("items"))
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"),
                                     F.col("freq").cast("long").alias("baskets"))
    return (sets.withColumn("support", F.col("baskets") / F.lit(float(n)))
            .where(F.col("support") >= F.lit(min_support))
            .select("items", F.size("items").cast("int").alias("size"), "baskets", "support"))


def _counted_rules(itemsets: DataFrame, n: int, min_lift: float) -> DataFrame:
    """Every antecedent -> consequent split of each frequent set of 2+ items, with basket counts.

    Splits are enumerated by bit masks over the sorted items; antecedent and
    consequent counts come from joins with the item-set table (every subset
    of a frequent set is frequent). Rules are kept when
    n * count(A u C) >= min_lift * count(A) * count(C).
    """
    counts = itemsets.select("items", "baskets")
    splits = (itemsets.where(F.col("size") >= 2)
              .withColumn("mask", F.explode(F.sequence(
                  F.lit(1).cast("long"), F.expr("shiftleft(1L, size) - 2"))))
              .select(
                  F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedent"),
                  F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequent"),
                  F.col("baskets").alias("n_ac")))
    ante = counts.withColumnsRenamed({"items": "antecedent", "baskets": "n_a"})
    cons = counts.withColumnsRenamed({"items": "consequent", "baskets": "n_c"})
    rules = splits.join(ante, "antecedent").join(cons, "consequent")
    big = "decimal(38,0)"
    if min_lift == 1.0:
        lift_ok = (F.lit(n).cast(big) * F.col("n_ac").cast(big)
                   >= F.col("n_a").cast(big) * F.col("n_c").cast(big))
    else:
        lift_ok = F.lit(float(n)) * F.col("n_ac") >= F.lit(min_lift) * F.col("n_a") * F.col("n_c")
    return rules.where(lift_ok)


def association_rules(itemsets: DataFrame, n: int, min_lift: float = 1.0) -> DataFrame:
    """Support, confidence, lift, leverage and conviction of every rule that reaches ``min_lift``."""
    nd = F.lit(float(n))
    s_a, s_c, s_ac = F.col("n_a") / nd, F.col("n_c") / nd, F.col("n_ac") / nd
    confidence = F.col("n_ac") / F.col("n_a")
    return _counted_rules(itemsets, n, min_lift).select(
        "antecedent", "consequent",
        s_a.alias("antecedent_support"), s_c.alias("consequent_support"), s_ac.alias("support"),
        confidence.alias("confidence"),
        (confidence / s_c).alias("lift"),
        (s_ac - s_a * s_c).alias("leverage"),
        F.when(F.col("n_ac") == F.col("n_a"), F.lit(None).cast("double"))
         .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - confidence)).alias("conviction"))


def owned_products(lines: DataFrame) -> DataFrame:
    """(customer_id, description) of the products that customers bought and kept."""
    return (lines.where("customer_id IS NOT NULL AND description IS NOT NULL").groupBy("customer_id", "description")
            .agg(F.sum("quantity").alias("kept")).where("kept > 0").select("customer_id", "description"))


def recommend(owned: DataFrame, itemsets: DataFrame, n: int, top: int, min_lift: float = 1.0) -> DataFrame:
    """The ``top`` products that rules with a single consequent suggest to each customer.

    An index from product to antecedents finds the antecedents a customer owns
    part of; those owned whole suggest their consequents, best confidence first,
    then by name. Owned products are never suggested.
    """
    rules = _counted_rules(itemsets, n, min_lift).where(F.size("consequent") == 1)
    # Confidence in two whole numbers of 30 bits each: unlike a double it tells apart all ratios of up to a billion baskets.
    rules = rules.select("antecedent", F.col("consequent")[0].alias("description"),
                         F.struct(F.expr("(n_ac * 1073741824L) div n_a").alias("high"), F.expr("((n_ac * 1073741824L) % n_a * 1073741824L) div n_a").alias("low"),
                                  (F.col("n_ac") / F.col("n_a")).alias("value")).alias("confidence"))
    index = rules.select("antecedent").distinct().select("antecedent", F.explode("antecedent").alias("description"))
    whole = (owned.join(index, "description").groupBy("customer_id", "antecedent").agg(F.count(F.lit(1)).alias("held"))
             .where(F.col("held") == F.size("antecedent")))
    suggested = (whole.join(rules, "antecedent").groupBy("customer_id", "description").agg(F.max("confidence").alias("confidence"))
                 .join(owned, ["customer_id", "description"], "left_anti"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "description")
    return (suggested.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
            .select("customer_id", "position", "description", F.col("confidence.value").alias("confidence")))


def follow_ons(lines: DataFrame, min_support: float) -> DataFrame:
    """Pairs of products where customers bought the second on a later visit than the first.

    A customer follows when the first purchase of one product lies before the
    last purchase of the other, so two times per customer and product are all
    that is kept. Both products of a pair must reach ``min_support`` on their
    own, which leaves few products before customers' pairs are counted; the
    count starts in the task that finds them, so pairs are never written.
    """
    seen = (lines.groupBy("customer_id", "description")
            .agg(F.min("invoicedate").alias("first"), F.max("invoicedate").alias("last"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    n = seen.select("customer_id").distinct().count()
    share = lambda column: F.col(column) / F.lit(float(n))
    products = (seen.groupBy("description").agg(F.count(F.lit(1)).alias("buyers")).where(share("buyers") >= min_support)
                .persist(StorageLevel.MEMORY_AND_DISK))
    common = seen.join(products.select("description"), "description", "left_semi")
    pairs = (common.select("customer_id", F.col("description").alias("first_product"), "first")
             .join(common.select("customer_id", F.col("description").alias("next_product"), "last"), "customer_id")
             .where("first < last AND first_product != next_product")
             .groupBy("first_product", "next_product").agg(F.count(F.lit(1)).alias("followers"))
             .where(share("followers") >= min_support))
    big = "decimal(38,0)"
    return (pairs.join(products.withColumnRenamed("description", "first_product"), "first_product")
            .join(products.withColumnsRenamed({"description": "next_product", "buyers": "next_buyers"}), "next_product")
            .where(F.col("followers").cast(big) * F.lit(n).cast(big) >= F.col("buyers").cast(big) * F.col("next_buyers").cast(big))
            .withColumn("confidence", F.col("followers") / F.col("buyers"))
            .select("first_product", "next_product", "buyers", "next_buyers", "followers",
                    share("followers").alias("support"), "confidence",
                    (F.col("confidence") / share("next_buyers")).alias("lift")))
