"""Market-basket jobs for one country's invoices."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custometry.operators import baskets as bk
from custometry.plans.common import DEFAULT_SHEET
from custometry.plans.history_jobs import combined_lines
from custometry.session import new_work_path, reliable_checkpoint
from custometry.sources.sinks import write_table
from custometry.operators.cleaning import clean_lines, select_sheet
from custometry.sources.tables import invoice_lines

DEFAULT_COUNTRY = "United Kingdom"
DEFAULT_MIN_SUPPORT = 0.02


def country_lines(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    lines = select_sheet(invoice_lines(spark, data_dir), sheet)
    return lines.where(F.col("country") == F.lit(country))


def basket_matrix(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Long form of the invoice x product matrix: net quantity per pair."""
    return bk.basket_matrix(country_lines(spark, data_dir, sheet, country))


def baskets(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
            country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Sorted item set of every invoice of one country."""
    return bk.baskets(basket_matrix(spark, data_dir, sheet, country))


def _baskets_cached(spark, data_dir, sheet, country):
    b = baskets(spark, data_dir, sheet, country).persist(StorageLevel.MEMORY_AND_DISK)
    return b, b.count()


def frequent_itemsets(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                      country: str = DEFAULT_COUNTRY,
                      min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Product sets bought together in at least ``min_support`` of the baskets."""
    basket_df, n = _baskets_cached(spark, data_dir, sheet, country)
    return bk.frequent_itemsets(basket_df, min_support, n)


def basket_rules(spark: SparkSession, data_dir: str, sheet: str = DEFAULT_SHEET,
                 country: str = DEFAULT_COUNTRY, min_support: float = DEFAULT_MIN_SUPPORT,
                 min_lift: float = 1.0, output: str | None = None) -> DataFrame:
    """Whole basket job: baskets, frequent sets and rules; both tables are written."""
    basket_df, n = _baskets_cached(spark, data_dir, sheet, country)
    itemsets = bk.frequent_itemsets(basket_df, min_support, n).persist(StorageLevel.MEMORY_AND_DISK)
    out = output or new_work_path(spark, "basket_rules")
    write_table(itemsets, f"{out}/itemsets")
    rules = bk.association_rules(spark.read.parquet(f"{out}/itemsets"), n, min_lift)
    write_table(rules, f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def product_recommendations(spark: SparkSession, data_dir: str, n: int = 3, sheet: str = DEFAULT_SHEET,
                            country: str = DEFAULT_COUNTRY, min_support: float = DEFAULT_MIN_SUPPORT,
                            min_lift: float = 1.0) -> DataFrame:
    """Up to ``n`` products for each customer that go with what they already bought."""
    basket_df, count = _baskets_cached(spark, data_dir, sheet, country)
    itemsets = reliable_checkpoint(bk.frequent_itemsets(basket_df, min_support, count))
    owned = reliable_checkpoint(bk.owned_products(country_lines(spark, data_dir, sheet, country)))
    return bk.recommend(owned, itemsets, count, n, min_lift)


def follow_on_products(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Products that buyers of another product come back for, over the whole history."""
    return bk.follow_ons(clean_lines(combined_lines(invoice_lines(spark, data_dir)), "value"), min_support)
