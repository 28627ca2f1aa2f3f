"""SQL statements (DuckDB dialect) stating the results of the profile jobs, used to test them."""

PREPARED_PROFILES = """
SELECT master_id, order_channel, last_order_channel,
  CAST(first_order_date AS DATE) AS first_order_date, CAST(last_order_date AS DATE) AS last_order_date,
  CAST(last_order_date_online AS DATE) AS last_order_date_online,
  CAST(last_order_date_offline AS DATE) AS last_order_date_offline,
  order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
  customer_value_total_ever_offline + customer_value_total_ever_online AS customer_value_total,
  interested_in_categories_12
FROM (SELECT DISTINCT * FROM customer_profiles)
"""

# Scores as for invoice lines: value bins at exact quintile edges for recency
# and monetary, rank bins of (frequency, master_id) for frequency.
RFM_SEGMENTATION_PROFILES = f"""
WITH p AS ({PREPARED_PROFILES}),
as_of AS (SELECT max(last_order_date) + INTERVAL 2 DAY AS t FROM p),
m AS (
  SELECT master_id AS customer_id, CAST(date_diff('day', last_order_date, CAST(as_of.t AS DATE)) AS BIGINT) AS recency,
         order_num_total AS frequency, customer_value_total AS monetary
  FROM p, as_of
),
cnt AS (SELECT count(*) AS n FROM m),
rv AS (SELECT recency AS v, row_number() OVER (ORDER BY recency) - 1 AS i FROM m),
mv AS (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) - 1 AS i FROM m),
pos AS (SELECT j, ((n - 1) * j) // 5 AS lo, ((n - 1) * j) % 5 AS rem FROM range(0, 6) t(j), cnt),
re AS (
  SELECT j, CAST(a.v AS DOUBLE) + (rem / 5.0) * (CAST(b.v AS DOUBLE) - CAST(a.v AS DOUBLE)) AS e
  FROM pos JOIN rv a ON a.i = pos.lo JOIN rv b ON b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
me AS (
  SELECT j, a.v + (rem / 5.0) * (b.v - a.v) AS e
  FROM pos JOIN mv a ON a.i = pos.lo JOIN mv b ON b.i = pos.lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END
),
fr AS (SELECT customer_id, row_number() OVER (ORDER BY frequency, customer_id) AS r FROM m),
s AS (
  SELECT m.*,
    CAST(6 - (1 + (SELECT count(*) FROM re WHERE j BETWEEN 1 AND 4 AND m.recency > re.e)) AS INTEGER) AS recency_score,
    CAST(greatest(1, coalesce(ceil((fr.r - 1) * 5.0 / nullif(cnt.n - 1, 0)), 1)) AS INTEGER) AS frequency_score,
    CAST(1 + (SELECT count(*) FROM me WHERE j BETWEEN 1 AND 4 AND m.monetary > me.e) AS INTEGER) AS monetary_score
  FROM m JOIN fr USING (customer_id), cnt
),
c AS (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rf_score,
         CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score
  FROM s
)
SELECT *, CASE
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
FROM c
"""

AUDIENCE_LOYAL_WOMEN = f"""
SELECT DISTINCT s.customer_id AS master_id
FROM ({RFM_SEGMENTATION_PROFILES}) s JOIN customer_profiles p ON p.master_id = s.customer_id
WHERE s.segment IN ('champions', 'loyal_customers') AND contains(p.interested_in_categories_12, 'KADIN')
"""

AUDIENCE_DISCOUNT = f"""
SELECT DISTINCT s.customer_id AS master_id
FROM ({RFM_SEGMENTATION_PROFILES}) s JOIN customer_profiles p ON p.master_id = s.customer_id
WHERE s.segment IN ('cant_loose_them', 'hibernating', 'new_customers')
  AND (contains(p.interested_in_categories_12, 'ERKEK') OR contains(p.interested_in_categories_12, 'COCUK'))
"""

AUDIENCE_MIN_SPEND = f"""
SELECT a.master_id, p.customer_value_total / p.order_num_total AS avg_spend
FROM ({AUDIENCE_LOYAL_WOMEN}) a JOIN ({PREPARED_PROFILES}) p USING (master_id)
WHERE p.customer_value_total / p.order_num_total > 250
"""

CHANNEL_SUMMARY = f"""
SELECT order_channel, count(*) AS customers, sum(order_num_total) AS orders,
       sum(customer_value_total) AS spend, sum(order_num_total) / count(*) AS orders_mean,
       sum(customer_value_total) / count(*) AS spend_mean
FROM ({PREPARED_PROFILES}) GROUP BY order_channel
"""

TOP_CUSTOMERS = f"""
WITH p AS ({PREPARED_PROFILES})
SELECT * FROM (
  SELECT 'spend' AS ranking, CAST(row_number() OVER (ORDER BY customer_value_total DESC, master_id) AS INTEGER) AS position,
         master_id, order_num_total, customer_value_total FROM p
  UNION ALL
  SELECT 'orders', CAST(row_number() OVER (ORDER BY order_num_total DESC, master_id) AS INTEGER),
         master_id, order_num_total, customer_value_total FROM p
) WHERE position <= 10
"""

# Clamp to fences rounded half to even from the 5% and 95% quantiles.
CLAMP_OUTLIERS_PROFILES = """
WITH p AS (SELECT DISTINCT * FROM customer_profiles),
q AS (
  SELECT quantile_cont(order_num_total_ever_online, 0.05) AS a1, quantile_cont(order_num_total_ever_online, 0.95) AS a3,
         quantile_cont(order_num_total_ever_offline, 0.05) AS b1, quantile_cont(order_num_total_ever_offline, 0.95) AS b3,
         quantile_cont(customer_value_total_ever_offline, 0.05) AS c1, quantile_cont(customer_value_total_ever_offline, 0.95) AS c3,
         quantile_cont(customer_value_total_ever_online, 0.05) AS d1, quantile_cont(customer_value_total_ever_online, 0.95) AS d3
  FROM p
),
f AS (
  SELECT round_even(a1 - 1.5 * (a3 - a1), 0) AS alo, round_even(a3 + 1.5 * (a3 - a1), 0) AS ahi,
         round_even(b1 - 1.5 * (b3 - b1), 0) AS blo, round_even(b3 + 1.5 * (b3 - b1), 0) AS bhi,
         round_even(c1 - 1.5 * (c3 - c1), 0) AS clo, round_even(c3 + 1.5 * (c3 - c1), 0) AS chi,
         round_even(d1 - 1.5 * (d3 - d1), 0) AS dlo, round_even(d3 + 1.5 * (d3 - d1), 0) AS dhi
  FROM q
)
SELECT master_id,
  least(greatest(order_num_total_ever_online, alo), ahi) AS order_num_total_ever_online,
  least(greatest(order_num_total_ever_offline, blo), bhi) AS order_num_total_ever_offline,
  least(greatest(customer_value_total_ever_offline, clo), chi) AS customer_value_total_ever_offline,
  least(greatest(customer_value_total_ever_online, dlo), dhi) AS customer_value_total_ever_online
FROM p, f
"""

# Cap at raw 1% / 99% fences, writing the rounded fence; then the summary.
LIFETIME_SUMMARY_PROFILES = """
WITH p AS (SELECT DISTINCT * FROM customer_profiles),
q AS (
  SELECT quantile_cont(order_num_total_ever_online, 0.01) AS a1, quantile_cont(order_num_total_ever_online, 0.99) AS a3,
         quantile_cont(order_num_total_ever_offline, 0.01) AS b1, quantile_cont(order_num_total_ever_offline, 0.99) AS b3,
         quantile_cont(customer_value_total_ever_offline, 0.01) AS c1, quantile_cont(customer_value_total_ever_offline, 0.99) AS c3,
         quantile_cont(customer_value_total_ever_online, 0.01) AS d1, quantile_cont(customer_value_total_ever_online, 0.99) AS d3
  FROM p
),
f AS (
  SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi, b1 - 1.5 * (b3 - b1) AS blo, b3 + 1.5 * (b3 - b1) AS bhi,
         c1 - 1.5 * (c3 - c1) AS clo, c3 + 1.5 * (c3 - c1) AS chi, d1 - 1.5 * (d3 - d1) AS dlo, d3 + 1.5 * (d3 - d1) AS dhi
  FROM q
),
c AS (
  SELECT master_id, CAST(first_order_date AS DATE) AS first_order_date, CAST(last_order_date AS DATE) AS last_order_date,
    CASE WHEN order_num_total_ever_online < alo THEN round_even(alo, 0) WHEN order_num_total_ever_online > ahi THEN round_even(ahi, 0) ELSE order_num_total_ever_online END
    + CASE WHEN order_num_total_ever_offline < blo THEN round_even(blo, 0) WHEN order_num_total_ever_offline > bhi THEN round_even(bhi, 0) ELSE order_num_total_ever_offline END AS orders,
    CASE WHEN customer_value_total_ever_offline < clo THEN round_even(clo, 0) WHEN customer_value_total_ever_offline > chi THEN round_even(chi, 0) ELSE customer_value_total_ever_offline END
    + CASE WHEN customer_value_total_ever_online < dlo THEN round_even(dlo, 0) WHEN customer_value_total_ever_online > dhi THEN round_even(dhi, 0) ELSE customer_value_total_ever_online END AS value
  FROM p, f
),
as_of AS (SELECT max(last_order_date) + INTERVAL 2 DAY AS t FROM c)
SELECT master_id AS customer_id,
  date_diff('day', first_order_date, last_order_date) / 7.0 AS recency_weeks,
  date_diff('day', first_order_date, CAST(as_of.t AS DATE)) / 7.0 AS tenure_weeks,
  orders AS frequency, value / orders AS monetary_avg
FROM c, as_of
WHERE orders <> 0 AND value <> 0 AND orders > 1
"""
