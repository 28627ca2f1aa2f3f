"""SQL statements (DuckDB dialect) stating the results of the RFM jobs, used to test them.

Each constant states in plain SQL what the matching job returns, over the
input tables registered as views under their own names. Quantile edges are
computed with exact integer positions, as the jobs do.
"""

# Lines of the default sheet with no null in any column and no 'C' in invoice.
KEPT_LINES = """
SELECT * FROM invoice_lines
WHERE sheet = 'Year 2024'
  AND sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
"""

RFM_METRICS = f"""
WITH kept AS ({KEPT_LINES}),
as_of AS (SELECT CAST(CAST(max(invoicedate) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS t FROM kept),
cust AS (
  SELECT customer_id, max(invoicedate) AS last_purchase,
         count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
  FROM kept GROUP BY customer_id
)
SELECT customer_id,
       CAST(floor(date_diff('microsecond', last_purchase, as_of.t) / 86400000000.0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary
FROM cust, as_of
WHERE monetary > 0
"""

# Scores: value bins at exact interpolated quintile edges for recency and
# monetary, rank-based bins for frequency.
RFM_SCORES = f"""
WITH m AS ({RFM_METRICS}),
cnt AS (SELECT count(*) AS n FROM m),
rv AS (SELECT recency AS v, row_number() OVER (ORDER BY recency) - 1 AS i FROM m),
mv AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) - 1 AS i FROM m),
pos AS (
  SELECT j, ((n - 1) * j) // 5 AS lo, ((n - 1) * j) % 5 AS rem
  FROM range(0, 6) t(j), cnt
),
re AS (
  SELECT j, CAST(a.v AS DOUBLE) + (rem / 5.0) * (CAST(b.v AS DOUBLE) - CAST(a.v AS DOUBLE)) AS e
  FROM pos JOIN rv a ON a.i = pos.lo
           JOIN rv b ON b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
me AS (
  SELECT j, a.v + (rem / 5.0) * (b.v - a.v) AS e
  FROM pos JOIN mv a ON a.i = pos.lo
           JOIN mv b ON b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
fr AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS r FROM m),
s AS (
  SELECT m.*,
    CAST(6 - (1 + (SELECT count(*) FROM re WHERE j BETWEEN 1 AND 4 AND m.recency > re.e)) AS INTEGER) AS recency_score,
    CAST(greatest(1, coalesce(ceil((fr.r - 1) * 5.0 / nullif(cnt.n - 1, 0)), 1)) AS INTEGER) AS frequency_score,
    CAST(1 + (SELECT count(*) FROM me WHERE j BETWEEN 1 AND 4 AND m.monetary > me.e) AS INTEGER) AS monetary_score
  FROM m JOIN fr USING (customer_id), cnt
)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rf_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score
FROM s
"""

SEGMENT_CASE = """
CASE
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
END
"""

RFM_SEGMENTATION = f"SELECT *, {SEGMENT_CASE} AS segment FROM ({RFM_SCORES})"

RFM_SEGMENTATION_PRICED = RFM_SEGMENTATION.replace(
    "AND NOT contains(invoice, 'C')", "AND NOT contains(invoice, 'C') AND price > 0")

SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM ({RFM_SEGMENTATION}) GROUP BY segment
"""

FREQUENCY_RANK = f"""
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS rank
FROM ({RFM_METRICS})
"""

ANALYSIS_DATE = """
SELECT sheet, max(invoicedate) AS latest,
       CAST(CAST(max(invoicedate) AS DATE) + INTERVAL 2 DAY AS TIMESTAMP) AS analysis_date
FROM invoice_lines
WHERE sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
GROUP BY sheet
"""

SEGMENT_MEMBER_LISTS = f"""
SELECT segment, customer_id FROM ({RFM_SEGMENTATION})
WHERE segment IN ('new_customers', 'cant_loose_them', 'need_attention')
"""

NEGATIVE_MONETARY_AUDIT = f"""
SELECT customer_id, sum(quantity * price) AS monetary, count(*) AS lines
FROM ({KEPT_LINES}) GROUP BY customer_id HAVING sum(quantity * price) < 0
"""
