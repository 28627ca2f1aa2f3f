"""SQL statements (DuckDB dialect) stating the results of the history jobs, used to test them."""

# Lines of both sheets with no null in any column and no 'C' in invoice.
KEPT_ALL_SHEETS = """
SELECT * FROM invoice_lines
WHERE sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
"""

COMBINE_YEARLY_SHEETS = """
WITH per_sheet AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
         sheet, count(*) AS n
  FROM invoice_lines
  GROUP BY ALL
),
copies AS (
  SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country, max(n) AS n
  FROM per_sheet GROUP BY invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
)
SELECT invoice, stockcode, description, quantity, invoicedate, price, customer_id, country
FROM copies, range(n) r(k)
"""

INCREMENTAL_CUSTOMER_TOTALS = f"""
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_unit, sum(quantity * price) AS total_price,
       min(invoicedate) AS first_purchase, max(invoicedate) AS last_purchase
FROM ({COMBINE_YEARLY_SHEETS})
WHERE invoice IS NOT NULL AND stockcode IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoicedate IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
GROUP BY customer_id
"""


def _segments_at(times_sql: str) -> str:
    """Per snapshot time t (column t of ``times_sql``): RFM segments of the
    lines dated before t, scored among that snapshot's customers."""
    return f"""
WITH kept AS ({KEPT_ALL_SHEETS}),
times AS ({times_sql}),
agg AS (
  SELECT t, customer_id, max(invoicedate) AS last_purchase, count(DISTINCT invoice) AS frequency,
         sum(quantity * price) AS monetary
  FROM kept JOIN times ON kept.invoicedate < times.t
  GROUP BY t, customer_id HAVING sum(quantity * price) > 0
),
r AS (
  SELECT t, customer_id, CAST(floor(date_diff('microsecond', last_purchase, t) / 86400000000.0) AS BIGINT) AS recency,
         frequency, monetary FROM agg
),
cnt AS (SELECT t, count(*) AS n FROM r GROUP BY t),
rv AS (SELECT t, recency AS v, row_number() OVER (PARTITION BY t ORDER BY recency) - 1 AS i FROM r),
mv AS (SELECT t, monetary AS v, row_number() OVER (PARTITION BY t ORDER BY monetary) - 1 AS i FROM r),
pos AS (SELECT cnt.t, j, ((n - 1) * j) // 5 AS lo, ((n - 1) * j) % 5 AS rem FROM cnt, range(0, 6) q(j)),
re AS (
  SELECT pos.t, j, CAST(a.v AS DOUBLE) + (rem / 5.0) * (CAST(b.v AS DOUBLE) - CAST(a.v AS DOUBLE)) AS e
  FROM pos JOIN rv a ON a.t = pos.t AND a.i = pos.lo
           JOIN rv b ON b.t = pos.t AND b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
me AS (
  SELECT pos.t, j, a.v + (rem / 5.0) * (b.v - a.v) AS e
  FROM pos JOIN mv a ON a.t = pos.t AND a.i = pos.lo
           JOIN mv b ON b.t = pos.t AND b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
fr AS (SELECT t, customer_id, row_number() OVER (PARTITION BY t ORDER BY frequency, customer_id) AS rk FROM r),
s AS (
  SELECT r.*,
    CAST(6 - (1 + (SELECT count(*) FROM re WHERE re.t = r.t AND j BETWEEN 1 AND 4 AND r.recency > re.e)) AS VARCHAR)
    || CAST(CAST(greatest(1, coalesce(ceil((fr.rk - 1) * 5.0 / nullif(cnt.n - 1, 0)), 1)) AS INTEGER) AS VARCHAR) AS rf_score
  FROM r JOIN fr USING (t, customer_id) JOIN cnt USING (t)
)
SELECT t, customer_id, monetary, CASE
  WHEN regexp_full_match(rf_score, '[1-2][1-2]') THEN 'hibernating'
  WHEN regexp_full_match(rf_score, '[1-2][3-4]') THEN 'at_risk'
  WHEN regexp_full_match(rf_score, '[1-2]5') THEN 'cant_loose_them'
  WHEN regexp_full_match(rf_score, '3[1-2]') THEN 'about_to_sleep'
  WHEN regexp_full_match(rf_score, '33') THEN 'need_attention'
  WHEN regexp_full_match(rf_score, '[3-4][4-5]') THEN 'loyal_customers'
  WHEN regexp_full_match(rf_score, '41') THEN 'promising'
  WHEN regexp_full_match(rf_score, '51') THEN 'new_customers'
  WHEN regexp_full_match(rf_score, '[4-5][2-3]') THEN 'potential_loyalists'
  WHEN regexp_full_match(rf_score, '5[4-5]') THEN 'champions'
END AS segment
FROM s
"""


MONTHLY_SEGMENT_SNAPSHOTS = f"""
SELECT CAST(t AS DATE) AS month, segment, count(*) AS customers, sum(monetary) AS monetary
FROM ({_segments_at("SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS t")})
GROUP BY ALL
"""

SEGMENT_MIGRATION = f"""
WITH seg AS ({_segments_at("SELECT * FROM (VALUES (TIMESTAMP '2024-07-01 00:00:00'), (TIMESTAMP '2024-12-21 00:00:00')) v(t)")}),
a AS (SELECT customer_id, segment FROM seg WHERE t = TIMESTAMP '2024-07-01 00:00:00'),
b AS (SELECT customer_id, segment FROM seg WHERE t = TIMESTAMP '2024-12-21 00:00:00')
SELECT coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment,
       count(*) AS customers
FROM a FULL JOIN b USING (customer_id)
GROUP BY ALL
"""
