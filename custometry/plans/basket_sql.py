"""SQL statements (DuckDB dialect) stating the results of the basket jobs, used to test them."""

from custometry.plans.history_sql import COMBINE_YEARLY_SHEETS

BASKET_MATRIX = """
SELECT invoice, description, CAST(sum(quantity) AS BIGINT) AS quantity
FROM invoice_lines
WHERE sheet = 'Year 2024' AND country = 'United Kingdom' AND description IS NOT NULL
GROUP BY invoice, description
"""

BASKETS = f"""
SELECT invoice, coalesce(list_sort(list(description) FILTER (WHERE quantity > 0)), []) AS items,
       CAST(coalesce(len(list(description) FILTER (WHERE quantity > 0)), 0) AS INTEGER) AS size
FROM ({BASKET_MATRIX}) GROUP BY invoice
"""

# Pairs of products where the second was bought later than the first, by 2% of customers or more.
FOLLOW_ON_PRODUCTS = f"""
WITH kept AS (
  SELECT customer_id, description, invoicedate FROM ({COMBINE_YEARLY_SHEETS})
  WHERE COLUMNS(*) IS NOT NULL AND NOT contains(invoice, 'C') AND quantity > 0 AND price > 0
),
n AS (SELECT count(DISTINCT customer_id) AS n FROM kept),
bought AS (SELECT description, count(DISTINCT customer_id) AS buyers FROM kept GROUP BY description),
times AS (SELECT DISTINCT customer_id, description, invoicedate FROM kept),
pairs AS (
  SELECT a.description AS first_product, b.description AS next_product, count(DISTINCT a.customer_id) AS followers
  FROM times a JOIN times b ON a.customer_id = b.customer_id AND a.invoicedate < b.invoicedate AND a.description <> b.description
  GROUP BY ALL
)
SELECT first_product, next_product, f.buyers, s.buyers AS next_buyers, followers, followers / n AS support,
       followers / f.buyers AS confidence, (followers / f.buyers) / (s.buyers / n) AS lift
FROM pairs JOIN bought f ON f.description = first_product JOIN bought s ON s.description = next_product, n
WHERE followers / n >= 0.02 AND followers * n >= f.buyers * s.buyers
"""
