"""Recency, frequency and monetary (RFM) metrics, scores and segments.

Metrics per customer from cleaned invoice lines:

* ``recency``: whole days (rounded down) from the last purchase to the as-of time;
* ``frequency``: distinct invoices;
* ``monetary``: total spend (sum of quantity x price).

Scores are quintiles: recency 5 (most recent) to 1, monetary 1 to 5 at exact
interpolated quantile edges, and frequency from the unique rank of
(frequency, customer id), since frequency has too many ties for value bins.
The segment is named from the recency and frequency scores only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.functions.columns import line_total, midnight_after, whole_days
from custometry.operators.ordering import (
    bins_from_edges,
    equal_bin_probs,
    global_rank,
    grouped_rank,
    join_small,
    quantile_edges,
)

# RF code patterns (recency score digit, then frequency score digit) and the
# segment each one names; together they cover all 25 codes exactly once.
SEGMENT_PATTERNS = {
    r"[1-2][1-2]": "hibernating",
    r"[1-2][3-4]": "at_risk",
    r"[1-2]5": "cant_loose_them",
    r"3[1-2]": "about_to_sleep",
    r"33": "need_attention",
    r"[3-4][4-5]": "loyal_customers",
    r"41": "promising",
    r"51": "new_customers",
    r"[4-5][2-3]": "potential_loyalists",
    r"5[4-5]": "champions",
}

SCORE_BINS = 5


def default_as_of(lines: DataFrame, ts: str = "invoicedate") -> Column:
    """Midnight two days after the latest purchase, as a scalar subquery."""
    return midnight_after(lines.agg(F.max(ts)).scalar(), 2)


def invoice_level(lines: DataFrame, customer: str = "customer_id",
                  extra_groups: list[str] | None = None) -> DataFrame:
    """One row per (customer, invoice): last time and spend.

    Aggregating on the pair first spreads a customer with a huge number of
    lines over many keys before the per-customer step.
    """
    keys = list(extra_groups or []) + [customer, "invoice"]
    return lines.groupBy(*keys).agg(
        F.max("invoicedate").alias("_last"),
        F.sum(line_total()).alias("_spend"),
    )


def rfm_metrics(lines: DataFrame, as_of: Column | None = None,
                customer: str = "customer_id", positive_only: bool = True) -> DataFrame:
    """Per-customer recency, frequency and monetary from cleaned lines.

    ``as_of`` defaults to midnight two days after the latest line. Customers
    with ``monetary <= 0`` are dropped unless ``positive_only`` is False.
    """
    per_invoice = invoice_level(lines, customer)
    per_customer = per_invoice.groupBy(customer).agg(
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_spend").alias("monetary"),
    )
    if as_of is None:
        # Every kept line has a customer, so the latest purchase over customers
        # is the latest line; reading it from the cached customer table avoids
        # a second scan of the lines.
        per_customer = per_customer.persist(StorageLevel.MEMORY_AND_DISK)
        as_of = midnight_after(per_customer.agg(F.max("last_purchase")).scalar(), 2)
    out = (per_customer.select(
        customer,
        whole_days("last_purchase", as_of).alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    ))
    if positive_only:
        out = out.where(F.col("monetary") > 0)
    return out


def frequency_scores(metrics: DataFrame, id_col: str, group_cols: list[str] | None = None,
                     k: int = SCORE_BINS, out: str = "frequency_score",
                     n_rows: int | None = None,
                     group_sizes: dict[tuple, int] | None = None) -> DataFrame:
    """Score = max(1, ceil((rank - 1) * k / (n - 1))) over the unique rank of
    (frequency, id) ascending, per group. ``n_rows`` is the known row count
    and ``group_sizes`` the known customers per group, when available."""
    group_cols = list(group_cols or [])
    if not group_cols:
        if n_rows is None:
            n_rows = metrics.count()
        ranked = global_rank(metrics, ["frequency", id_col], "_frank", n=n_rows)
        n = F.lit(n_rows)
    elif group_sizes is None:
        ranked = grouped_rank(metrics, group_cols, ["frequency", id_col], "_frank", n=n_rows)
        sizes = metrics.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        ranked = join_small(ranked, sizes, group_cols)
        n = F.col("_n")
    else:
        # Groups come first in the global order, so each group's ranks start
        # right after the customers of all earlier groups.
        rows, start = [], 0
        for g in sorted(group_sizes):
            rows.append(tuple(g) + (start, group_sizes[g]))
            start += group_sizes[g]
        schema = ", ".join(f"`{c}` {metrics.schema[c].dataType.simpleString()}" for c in group_cols)
        starts = metrics.sparkSession.createDataFrame(rows, schema + ", _start long, _n long")
        ranked = global_rank(metrics, group_cols + ["frequency", id_col], "_grank", n=start)
        ranked = (join_small(ranked, starts, group_cols, rows=len(rows))
                  .withColumn("_frank", F.col("_grank") - F.col("_start"))
                  .drop("_grank", "_start"))
        n = F.col("_n")
    score = F.ceil(F.try_divide((F.col("_frank") - 1) * k, n - 1))
    return (ranked.withColumn(out, F.greatest(F.lit(1), F.coalesce(score, F.lit(1))).cast("int"))
            .drop("_frank", "_n"))


def rfm_scores(metrics: DataFrame, id_col: str = "customer_id",
               group_cols: list[str] | None = None) -> DataFrame:
    """Add recency, frequency and monetary scores and the RF / RFM codes."""
    group_cols = list(group_cols or [])
    base = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    edges = metric_edges(base, ["recency", "monetary"], group_cols)
    scored = bins_from_edges(base, "recency", edges["recency"], "_rbin", group_cols)
    scored = bins_from_edges(scored, "monetary", edges["monetary"], "monetary_score", group_cols)
    # Customers without a recency or spend are ranked by frequency too.
    sizes = {tuple(row)[:-1]: row["count"] for row in base.groupBy(*group_cols).count().collect()}
    scored = frequency_scores(scored, id_col, group_cols, n_rows=sum(sizes.values()),
                              group_sizes=sizes if group_cols else None)
    return scored.select(
        *base.columns,
        (F.lit(SCORE_BINS + 1) - F.col("_rbin")).cast("int").alias("recency_score"),
        "frequency_score",
        F.col("monetary_score").cast("int").alias("monetary_score"),
    ).withColumns({
        "rf_score": F.concat(F.col("recency_score").cast("string"),
                             F.col("frequency_score").cast("string")),
        "rfm_score": F.concat(F.col("recency_score").cast("string"),
                              F.col("frequency_score").cast("string"),
                              F.col("monetary_score").cast("string")),
    })


def metric_edges(metrics: DataFrame, columns: list[str], group_cols: list[str],
                 k: int = SCORE_BINS) -> dict:
    """Quantile edges of several metrics in one grouped histogram pass.

    Returns ``{metric: {group: edges}}``.
    """
    long = metrics.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_metric"), F.col(c).cast("double").alias("_value"))
        for c in columns])).alias("_kv")).select(*group_cols, "_kv.*")
    probs = equal_bin_probs(k)
    found = quantile_edges(long, "_value", probs, ["_metric"] + list(group_cols))
    out: dict = {c: {} for c in columns}
    for key, edges in found.items():
        out[key[0]][tuple(key[1:])] = edges
    return out


def segment_expr(rf_score: str = "rf_score",
                 patterns: dict[str, str] | None = None) -> Column:
    """Segment name from the two-digit RF code; the first matching pattern wins."""
    patterns = patterns or SEGMENT_PATTERNS
    expr = None
    for pattern, name in patterns.items():
        cond = F.col(rf_score).rlike(f"^{pattern}$")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_segments(scored: DataFrame, out: str = "segment") -> DataFrame:
    return scored.withColumn(out, segment_expr())


def segment_summary(segmented: DataFrame, segment: str = "segment") -> DataFrame:
    """Customers and mean recency, frequency and monetary per segment."""
    return segmented.groupBy(segment).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"),
    )
