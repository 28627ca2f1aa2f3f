"""Outlier fences and the two capping rules.

Fences from quantiles q1, q3 with d = q3 - q1: low = q1 - 1.5 d, up = q3 + 1.5 d.

* ``cap``: a value beyond a fence becomes that fence rounded half to even to a
  whole number (so order counts stay whole); others are unchanged.
* ``clamp``: fences are rounded first, then values are clamped to them.

All columns' quantiles come from one grouped histogram pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custometry.operators.ordering import quantile_edges


def fences(df: DataFrame, columns: list[str], q1: float = 0.01, q3: float = 0.99,
           factor: float = 1.5) -> dict[str, tuple[float, float, float, float]]:
    """``{column: (q1, q3, low, up)}`` from exact interpolated quantiles."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("kv")).select("kv.column", "kv.value")
    edges = quantile_edges(long, "value", [q1, q3], ["column"])
    out = {}
    for c in columns:
        if (c,) not in edges:
            continue
        lo_q, hi_q = edges[(c,)]
        d = hi_q - lo_q
        out[c] = (lo_q, hi_q, lo_q - factor * d, hi_q + factor * d)
    return out


def fences_frame(spark, fence_map: dict) -> DataFrame:
    rows = [(c, *map(float, v)) for c, v in fence_map.items()]
    return spark.createDataFrame(rows, "column string, q1 double, q3 double, low double, up double")


def cap(df: DataFrame, fence_map: dict) -> DataFrame:
    """Replace values beyond a raw fence by the fence rounded half to even."""
    changes = {}
    for c, (_, _, low, up) in fence_map.items():
        v = F.col(c)
        changes[c] = (F.when(v < F.lit(low), F.bround(F.lit(low), 0))
                      .when(v > F.lit(up), F.bround(F.lit(up), 0))
                      .otherwise(v.cast("double"))).cast("double")
    return df.withColumns(changes)


def clamp(df: DataFrame, fence_map: dict) -> DataFrame:
    """Clamp values to fences that are rounded half to even first."""
    changes = {}
    for c, (_, _, low, up) in fence_map.items():
        lo_r, up_r = F.bround(F.lit(low), 0), F.bround(F.lit(up), 0)
        v = F.col(c)
        changes[c] = (F.when(v < lo_r, lo_r).when(v > up_r, up_r)
                      .otherwise(v.cast("double"))).cast("double")
    return df.withColumns(changes)
