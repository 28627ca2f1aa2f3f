"""Table profiling: overviews, null counts, descriptive statistics, column
classes, distinct counts, frequency tables and histograms.

Every report is one or two aggregate passes over the table; per-column work
is unpivoted into rows and grouped, not looped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custometry.operators.ordering import quantile_edges

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def unpivot_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows of the given numeric columns, values as double."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("kv")).select("kv.*")


def table_overview(df: DataFrame) -> DataFrame:
    """Column, 1-based ordinal, type name, total rows and non-null count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(c).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("ordinal"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_nn_{i}").alias("non_null"))
        for i, c in enumerate(df.columns)])
    return counts.select(F.explode(pairs).alias("kv")).select("kv.*")


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls (NaN included) per column and their share of rows."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_is_missing(df, c)).alias(f"_n_{i}")
                      for i, c in enumerate(df.columns)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n_{i}").alias("nulls"),
                 F.try_divide(F.col(f"_n_{i}"), F.col("_rows")).alias("share"))
        for i, c in enumerate(df.columns)])
    return counts.select(F.explode(pairs).alias("kv")).select("kv.*")


DESCRIBE_PROBS = [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def describe(df: DataFrame, columns: list[str] | None = None,
             probs: list[float] | None = None) -> DataFrame:
    """Count, mean, sample std, min, percentiles and max per numeric column."""
    columns = columns or numeric_columns(df)
    probs = probs or DESCRIBE_PROBS
    long = unpivot_numeric(df, columns).where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    edges = quantile_edges(long, "value", probs, ["column"])
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    rows = [(c, *edges.get((c,), [None] * len(probs))) for c in columns]
    spark = df.sparkSession
    pct = spark.createDataFrame(rows, "column string, " + ", ".join(f"{n} double" for n in names))
    # pct has one row per described column
    return moments.join(F.broadcast(pct), "column").select(
        "column", "count", "mean", "std", "min", *names, "max")


def classify_columns(df: DataFrame, cat_th: int = 10, car_th: int = 20,
                     exclude: list[str] | None = None) -> DataFrame:
    """Label columns categorical, numeric or cardinal (high-cardinality text).

    Text with more than ``car_th`` distinct values is cardinal, other text is
    categorical; other columns are categorical below ``cat_th`` distinct values
    and numeric otherwise. ``exclude`` is compared ignoring case.
    """
    skip = {c.lower() for c in (exclude or [])}
    columns = [c for c in df.columns if c.lower() not in skip]
    counts = df.agg(*[F.count_distinct(c).alias(f"_d_{i}") for i, c in enumerate(columns)])
    items = []
    for i, c in enumerate(columns):
        d = F.col(f"_d_{i}")
        if isinstance(df.schema[c].dataType, T.StringType):
            kind = F.when(d > car_th, "cardinal").otherwise("categorical")
        else:
            kind = F.when(d < cat_th, "categorical").otherwise("numeric")
        items.append(F.struct(F.lit(c).alias("column"), d.cast("long").alias("distinct"),
                              kind.alias("kind")))
    return counts.select(F.explode(F.array(*items)).alias("kv")).select("kv.*")


def value_counts(df: DataFrame, column: str, count_name: str = "lines") -> DataFrame:
    """Rows per non-null value and their share of rows with a value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.withColumn("share", F.col(count_name) / total)


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms; every (metric, bin) row appears, empty ones too.

    Bin i covers [min + (i-1) w, min + i w) with w = (max - min) / bins; the
    last bin also holds the maximum, and all values fall in bin 1 when
    max = min.
    """
    long = unpivot_numeric(df, columns).withColumnRenamed("column", "metric") \
        .where(F.col("value").isNotNull())
    bounds = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins

    def lower_of(b):
        return F.col("lo") + (b - 1) * width

    guess = F.least(F.greatest(F.floor(F.try_divide(F.col("value") - F.col("lo"), width)) + 1,
                               F.lit(1)), F.lit(bins))
    fixed = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
             .when((guess > 1) & (F.col("value") < lower_of(guess)), guess - 1)
             .when((guess < bins) & (F.col("value") >= lower_of(guess + 1)), guess + 1)
             .otherwise(guess))
    # bounds has one row per metric
    counted = (long.join(F.broadcast(bounds), "metric")
               .withColumn("bin", fixed.cast("int"))
               .groupBy("metric", "bin").agg(F.count(F.lit(1)).alias("customers")))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (grid.join(counted, ["metric", "bin"], "left")
            .select("metric", "bin", lower_of(F.col("bin")).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))
