"""Exact global ordering at scale: ranks, running sums, quantiles and bins.

``Window.orderBy`` without a partition key moves every row into one task. The
functions here avoid that:

1. sample the sort keys (a bounded sample, at most ``MAX_BUCKETS * SAMPLES``
   rows) and choose range boundaries on the driver;
2. tag each row with its range bucket, a JVM-side comparison tree;
3. count or sum each bucket (one small aggregate with at most
   ``MAX_BUCKETS`` rows) and turn that into per-bucket offsets;
4. run a window partitioned by bucket and add the bucket offset.

Sort keys always end in a unique column (a customer id), so a hot value, such
as a frequency shared by a third of all customers, is split across buckets by
the id. Results are exact; only the bucket sizes depend on the sample.

Quantile edges are read from a value histogram (``groupBy(value).count()``)
ranked the same way, so repeated values cost nothing and no single task ever
holds all distinct values.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MIN_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 1024
SAMPLES_PER_BUCKET = 40
_SEED = 20240601
_BUCKET = "_order_bucket"
BROADCAST_MAX_ROWS = 100_000


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               rows: int | None = None) -> DataFrame:
    """Join a per-group table, broadcasting it only when it has at most
    ``BROADCAST_MAX_ROWS`` rows (``rows`` when known, else counted); larger
    tables take a regular shuffle join."""
    if rows is None:
        rows = small.count()
    side = F.broadcast(small) if rows <= BROADCAST_MAX_ROWS else small
    return df.join(side, on, how)


def _lex_greater(cols: list[str], types: list, values: tuple) -> Column:
    """(cols) > (values) in lexicographic order."""
    expr = None
    for c, t, v in reversed(list(zip(cols, types, values))):
        lit = F.lit(v).cast(t)
        gt = F.col(c) > lit
        expr = gt if expr is None else gt | ((F.col(c) == lit) & expr)
    return expr


def _bucket_expr(cols: list[str], types: list, bounds: list[tuple]) -> Column:
    """Bucket index of each row: a balanced comparison tree over ``bounds``."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_lex_greater(cols, types, bounds[mid]), build(mid + 1, hi)) \
                .otherwise(build(lo, mid))

    return build(0, len(bounds))


def range_buckets(df: DataFrame, order_cols: list[str], n: int | None = None,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[Column, int]:
    """A bucket column that splits ``df`` into contiguous ranges of ``order_cols``.

    Returns the expression and the number of buckets: at least two (so the
    window below always has a real partition key), up to the default
    parallelism for mid-size inputs, and one per ``rows_per_bucket`` rows
    beyond that.
    """
    if n is None:
        n = df.count()
    parallel = df.sparkSession.sparkContext.defaultParallelism
    buckets = min(MAX_BUCKETS, max(2, math.ceil(n / rows_per_bucket),
                                   min(parallel, math.ceil(n / MIN_ROWS_PER_BUCKET))))
    if n < 2:
        return F.lit(0), 1
    types = [df.schema[c].dataType for c in order_cols]
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    sample = sorted(tuple(r) for r in
                    df.select(*order_cols).sample(False, fraction, _SEED).collect())
    bounds: list[tuple] = []
    for i in range(1, buckets):
        b = sample[min(len(sample) - 1, i * len(sample) // buckets)]
        if not bounds or b > bounds[-1]:
            bounds.append(b)
    return _bucket_expr(order_cols, types, bounds), len(bounds) + 1


def _offsets_column(df: DataFrame, weight: Column) -> Column:
    counts = dict(tuple(r) for r in df.groupBy(_BUCKET).agg(F.sum(weight)).collect())
    offsets, running = [], 0
    for b in range(max(counts, default=0) + 1):
        offsets.append(running)
        running += int(counts.get(b) or 0)
    if len(offsets) <= 1:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                        F.col(_BUCKET) + 1)


def global_rank(df: DataFrame, order_cols: list[str], out: str = "rank",
                descending: bool = False, n: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n, the position of each row when sorted by ``order_cols``.

    ``order_cols`` must be non-null and should end in a unique key; ties left
    in the key get distinct, arbitrary ranks. ``descending`` sorts the first
    key descending and the rest ascending (for 'highest first' rankings).
    The input is read several times: persist it first if it is expensive.
    """
    work = df
    keys = list(order_cols)
    if descending:
        work = work.withColumn("_neg_key", -F.col(order_cols[0]))
        keys = ["_neg_key"] + keys[1:]
    bucket, nb = range_buckets(work, keys, n)
    work = work.withColumn(_BUCKET, bucket)
    offset = _offsets_column(work, F.lit(1)) if nb > 1 else F.lit(0).cast("long")
    w = Window.partitionBy(_BUCKET).orderBy(*keys)
    out_df = work.withColumn(out, (offset + F.row_number().over(w)).cast("long"))
    return out_df.drop(_BUCKET, "_neg_key")


def global_cumsum(df: DataFrame, order_cols: list[str], weight: str,
                  out: str = "_cum", n: int | None = None) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``weight`` in ``order_cols`` order.

    ``n`` is the row count of ``df`` when already known (saves a pass).
    """
    bucket, nb = range_buckets(df, order_cols, n)
    work = df.withColumn(_BUCKET, bucket)
    offset = _offsets_column(work, F.col(weight)) if nb > 1 else F.lit(0).cast("long")
    w = (Window.partitionBy(_BUCKET).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return work.withColumn(out, (offset + F.sum(weight).over(w)).cast("long")).drop(_BUCKET)


def grouped_rank(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 out: str = "rank", n: int | None = None) -> DataFrame:
    """Rank within each group (1..n_g) without a window per group.

    One global rank over (group, keys), minus each group's first rank, taken
    from a per-group aggregate (one row per group, broadcast when small).
    """
    if not group_cols:
        return global_rank(df, order_cols, out, n=n)
    ranked = global_rank(df, list(group_cols) + list(order_cols), "_grank", n=n)
    starts = ranked.groupBy(*group_cols).agg(F.min("_grank").alias("_gstart"))
    return (join_small(ranked, starts, list(group_cols))
            .withColumn(out, (F.col("_grank") - F.col("_gstart") + 1).cast("long"))
            .drop("_grank", "_gstart"))


def _exact_position(n: int, prob) -> tuple[int, Fraction]:
    """0-based floor index and fraction of the interpolation point (n-1)*prob."""
    pos = (n - 1) * (prob if isinstance(prob, Fraction) else Fraction(repr(prob)))
    lo = math.floor(pos)
    return lo, pos - lo


def quantile_edges(df: DataFrame, value: str, probs: list,
                   group_cols: list[str] | None = None) -> dict[tuple, list[float]]:
    """Exact, linearly interpolated quantiles of ``value`` (nulls ignored).

    The quantile at probability p is the value at 0-based sorted position
    (n-1)*p, interpolated between its neighbours; this matches the usual
    'linear' definition. ``probs`` may hold floats (read as exact decimals)
    or Fractions. Returns ``{group_tuple: [edge per prob]}``; ungrouped input
    uses the key ``()``.
    Only a bounded number of values reaches the driver: two per
    (group, prob) plus one total per group.
    """
    group_cols = list(group_cols or [])
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_w")))
    hist = hist.persist()
    try:
        stats = hist.groupBy(*group_cols).agg(F.sum("_w"), F.count(F.lit(1))).collect()
        totals = {tuple(r[:-2]): int(r[-2]) for r in stats if r[-2]}
        hist_rows = sum(int(r[-1]) for r in stats)
        if not totals:
            return {}
        starts, running = {}, 0
        for g in sorted(totals):
            starts[g] = running
            running += totals[g]
        needed: dict[tuple, dict[int, None]] = {}
        plan = {}
        for g, n in totals.items():
            plan[g] = []
            for p in probs:
                lo, frac = _exact_position(n, p)
                hi = lo + (1 if frac > 0 else 0)
                plan[g].append((starts[g] + lo, starts[g] + hi, frac))
                needed.setdefault(g, {})[starts[g] + lo] = None
                needed[g][starts[g] + hi] = None
        cum = global_cumsum(hist, group_cols + [value], "_w", "_cum", n=hist_rows)
        inside = (F.col("_cum") - F.col("_w") <= F.col("_t")) & (F.col("_cum") > F.col("_t"))
        if not group_cols:
            hit = F.lit(False)
            for i in sorted(needed.get((), {})):
                hit = hit | ((F.col("_cum") - F.col("_w") <= i) & (F.col("_cum") > i))
            found = cum.where(hit).select("_cum", "_w", value).collect()
        else:
            schema = ", ".join(f"`{c}` {hist.schema[c].dataType.simpleString()}" for c in group_cols)
            targets = df.sparkSession.createDataFrame(
                [tuple(g) + (i,) for g, idx in needed.items() for i in idx], schema + ", _t long")
            rows = sum(len(idx) for idx in needed.values())
            found = (join_small(cum, targets, group_cols, rows=rows).where(inside)
                     .select("_cum", "_w", value).distinct().collect())
        ranges = sorted((int(r[0]) - int(r[1]), int(r[0]), r[2]) for r in found)

        def at(i: int):
            for start, end, v in ranges:
                if start <= i < end:
                    return v
            raise RuntimeError(f"order statistic {i} not found")

        result = {}
        for g, items in plan.items():
            edges = []
            for lo_i, hi_i, frac in items:
                lo_v, hi_v = at(lo_i), at(hi_i)
                if frac == 0:
                    edges.append(float(lo_v))
                else:
                    edges.append(float(lo_v) + float(frac) * (float(hi_v) - float(lo_v)))
            result[g] = edges
        return result
    finally:
        hist.unpersist()


def equal_bin_probs(k: int) -> list[Fraction]:
    """Probabilities 0, 1/k, ..., 1 of k equal-frequency bins."""
    return [Fraction(j, k) for j in range(k + 1)]


def check_distinct_edges(edges: list[float], what: str) -> None:
    for a, b in zip(edges, edges[1:]):
        if a == b:
            raise ValueError(
                f"bin edges of {what} are not unique ({edges}); "
                "too many equal values for this number of bins")


def bin_expr(value: str | Column, edges: list[float]) -> Column:
    """Bin 1..k of a value: the smallest b with value <= edge b (edges e0..ek)."""
    v = F.col(value) if isinstance(value, str) else value
    k = len(edges) - 1
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for b in range(1, k):
        expr = expr.when(v <= F.lit(edges[b]), F.lit(b))
    return expr.otherwise(F.lit(k))


def bins_from_edges(df: DataFrame, value: str, edges: dict[tuple, list[float]], out: str,
                    group_cols: list[str] | None = None,
                    labels: list[str] | None = None) -> DataFrame:
    """Bin 1..k of ``value`` (or its label) from per-group edges e0..ek.

    Repeated edges raise ``ValueError``; null values and groups without
    edges get a null bin. Ungrouped edges become literals in the expression;
    grouped ones are attached by a broadcast join of the small edge table
    (one row per group).
    """
    group_cols = list(group_cols or [])
    for g, e in edges.items():
        check_distinct_edges(e, f"{value}{'' if not g else ' in group ' + str(g)}")
    if not group_cols:
        e = edges.get((), None)
        res = df.withColumn(out, bin_expr(value, e) if e else F.lit(None).cast("int"))
    else:
        k = len(next(iter(edges.values()))) - 1 if edges else 1
        spark = df.sparkSession
        schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in group_cols)
        schema += ", " + ", ".join(f"_e{j} double" for j in range(k + 1))
        rows = [tuple(g) + tuple(float(x) for x in e) for g, e in edges.items()]
        edge_df = spark.createDataFrame(rows, schema)
        v = F.col(value)
        col = F.when(v.isNull(), F.lit(None).cast("int"))
        for b in range(1, k):
            col = col.when(v <= F.col(f"_e{b}"), F.lit(b))
        col = col.otherwise(F.lit(k))
        res = (join_small(df, edge_df, group_cols, "left", rows=len(rows))
               .withColumn(out, F.when(F.col("_e0").isNull(), F.lit(None).cast("int"))
                           .otherwise(col))
               .drop(*[f"_e{j}" for j in range(k + 1)]))
    if labels is not None:
        res = res.withColumn(out, F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(out)))
    return res


def quantile_bins(df: DataFrame, value: str, k: int, out: str,
                  group_cols: list[str] | None = None,
                  labels: list[str] | None = None) -> DataFrame:
    """Equal-frequency bins of ``value`` at exact interpolated edges.

    Ties share a bin (bins are by value, not by rank). Repeated edges raise
    ``ValueError``. Null values get a null bin. ``labels`` maps bin 1..k to
    names.
    """
    group_cols = list(group_cols or [])
    edges = quantile_edges(df, value, equal_bin_probs(k), group_cols)
    return bins_from_edges(df, value, edges, out, group_cols, labels)


def top_k(df: DataFrame, k: int, order: list[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Planned as a take-ordered (per-partition top-k, then a merge of at most
    k rows per partition); the position window only sees those k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
