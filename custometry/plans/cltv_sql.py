"""SQL statements (DuckDB dialect) stating the results of the lifetime-value jobs, used to test them."""

# Lines of the default sheet kept for value analysis.
VALUE_LINES = """
SELECT * FROM invoice_lines
WHERE sheet = 'Year 2024'
  AND sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
"""

CLEAN_LINES = """
SELECT *, CAST(quantity * price AS DOUBLE) AS total_price FROM invoice_lines
WHERE sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, CAST(count(DISTINCT invoice) AS BIGINT) AS total_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_unit, CAST(sum(quantity * price) AS DOUBLE) AS total_price
FROM ({VALUE_LINES}) GROUP BY customer_id
"""

REPEAT_CHURN_RATE = f"""
SELECT count(*) AS customers, count(*) FILTER (WHERE total_transaction > 1) AS repeat_customers,
       (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS repeat_rate,
       1 - (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS churn_rate
FROM ({CUSTOMER_TOTALS})
"""

# Formula columns, then quartile tiers at exact interpolated edges.
HISTORICAL_CLTV = f"""
WITH t AS ({CUSTOMER_TOTALS}),
s AS (SELECT count(*) AS n, 1 - (count(*) FILTER (WHERE total_transaction > 1)) / count(*) AS churn FROM t),
v AS (
  SELECT t.*, total_price / total_transaction AS average_order_value,
         total_transaction / n AS purchase_frequency, total_price * 0.10 AS profit_margin,
         (total_price / total_transaction) * (total_transaction / n) AS customer_value,
         CASE WHEN churn = 0 THEN NULL
              ELSE ((total_price / total_transaction) * (total_transaction / n)) / churn * (total_price * 0.10) END AS cltv
  FROM t, s
),
cnt AS (SELECT count(cltv) AS n FROM v),
ov AS (SELECT cltv AS x, row_number() OVER (ORDER BY cltv) - 1 AS i FROM v WHERE cltv IS NOT NULL),
pos AS (SELECT j, ((n - 1) * j) // 4 AS lo, ((n - 1) * j) % 4 AS rem FROM range(0, 5) r(j), cnt WHERE n > 0),
e AS (
  SELECT j, a.x + (rem / 4.0) * (b.x - a.x) AS e
  FROM pos JOIN ov a ON a.i = pos.lo JOIN ov b ON b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
)
SELECT v.*, CASE WHEN cltv IS NULL THEN NULL
  ELSE ['D', 'C', 'B', 'A'][1 + (SELECT count(*) FROM e WHERE j BETWEEN 1 AND 3 AND v.cltv > e.e)] END AS segment
FROM v
"""

TIER_SUMMARY = f"""
SELECT segment, count(*) AS customers,
  count(cltv) AS cltv_count, avg(cltv) AS cltv_mean, sum(cltv) AS cltv_sum,
  count(total_price) AS total_price_count, avg(total_price) AS total_price_mean, sum(total_price) AS total_price_sum,
  count(total_transaction) AS total_transaction_count, avg(total_transaction) AS total_transaction_mean,
  sum(total_transaction) AS total_transaction_sum
FROM ({HISTORICAL_CLTV}) GROUP BY segment
"""

CLTV_RANKING = f"""
SELECT row_number() OVER (ORDER BY cltv DESC NULLS LAST, customer_id) AS position, customer_id, cltv, segment
FROM ({HISTORICAL_CLTV})
"""

SCALED_CLTV = f"""
WITH h AS ({HISTORICAL_CLTV}), b AS (SELECT min(cltv) AS lo, max(cltv) AS hi FROM h)
SELECT customer_id, cltv,
  CASE WHEN cltv IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (cltv - lo) / (hi - lo) END AS scaled_cltv,
  segment
FROM h, b
"""

OUTLIER_THRESHOLDS = f"""
WITH l AS ({VALUE_LINES}),
q AS (
  SELECT 'quantity' AS "column", quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS q1,
         quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q3 FROM l
  UNION ALL
  SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM l
)
SELECT "column", q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q
"""

CAP_OUTLIERS_LINES = f"""
WITH l AS ({VALUE_LINES}),
f AS (
  SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS qa, quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS qb,
         quantile_cont(price, 0.01) AS pa, quantile_cont(price, 0.99) AS pb FROM l
),
g AS (SELECT qa - 1.5 * (qb - qa) AS qlow, qb + 1.5 * (qb - qa) AS qup,
             pa - 1.5 * (pb - pa) AS plow, pb + 1.5 * (pb - pa) AS pup FROM f),
c AS (
  SELECT invoice, stockcode, customer_id, invoicedate,
    CASE WHEN quantity < qlow THEN round_even(qlow, 0) WHEN quantity > qup THEN round_even(qup, 0)
         ELSE CAST(quantity AS DOUBLE) END AS quantity,
    CASE WHEN price < plow THEN round_even(plow, 0) WHEN price > pup THEN round_even(pup, 0)
         ELSE price END AS price
  FROM l, g
)
SELECT *, quantity * price AS total_price FROM c
"""

LIFETIME_SUMMARY = f"""
WITH c AS ({CAP_OUTLIERS_LINES}),
as_of AS (SELECT CAST(CAST(max(invoicedate) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS t FROM c),
p AS (
  SELECT customer_id, min(invoicedate) AS f, max(invoicedate) AS l,
         count(DISTINCT invoice) AS frequency, sum(total_price) AS spend
  FROM c GROUP BY customer_id
)
SELECT customer_id,
  floor(date_diff('microsecond', f, l) / 86400000000.0) / 7.0 AS recency_weeks,
  floor(date_diff('microsecond', f, as_of.t) / 86400000000.0) / 7.0 AS tenure_weeks,
  CAST(frequency AS BIGINT) AS frequency, spend / frequency AS monetary_avg
FROM p, as_of WHERE frequency > 1
"""

BOX_STATS = f"""
WITH v AS (
  SELECT 'quantity' AS "column", 'raw' AS stage, CAST(quantity AS DOUBLE) AS x FROM ({VALUE_LINES})
  UNION ALL SELECT 'price', 'raw', price FROM ({VALUE_LINES})
  UNION ALL SELECT 'quantity', 'capped', quantity FROM ({CAP_OUTLIERS_LINES})
  UNION ALL SELECT 'price', 'capped', price FROM ({CAP_OUTLIERS_LINES})
),
q AS (
  SELECT "column", stage, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL
)
SELECT q."column", q.stage, q1, median, q3,
  min(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING ("column", stage)
GROUP BY q."column", q.stage, q1, median, q3
"""
