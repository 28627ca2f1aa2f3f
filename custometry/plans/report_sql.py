"""SQL statements (DuckDB dialect) stating the results of the report jobs, used to test them."""

NULL_COUNTS = """
SELECT "column", nulls, nulls / rows AS share FROM (
  SELECT unnest(['sheet', 'invoice', 'stockcode', 'description', 'quantity', 'invoicedate', 'price',
                 'customer_id', 'country']) AS "column",
         unnest([count(*) - count(sheet), count(*) - count(invoice), count(*) - count(stockcode),
                 count(*) - count(description), count(*) - count(quantity), count(*) - count(invoicedate),
                 count(*) - count(price) + count(*) FILTER (WHERE isnan(price)), count(*) - count(customer_id),
                 count(*) - count(country)]) AS nulls,
         count(*) AS rows
  FROM invoice_lines
)
"""

DISTINCT_COUNTS = """
SELECT count(DISTINCT stockcode) AS stockcodes, count(DISTINCT description) AS descriptions,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT country) AS countries
FROM invoice_lines
"""

COUNTRY_VALUE_COUNTS = """
SELECT country, count(*) AS lines, count(*) / sum(count(*)) OVER () AS share
FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
"""

DESCRIBE_COLUMNS = """
WITH v AS (
  SELECT 'quantity' AS "column", CAST(quantity AS DOUBLE) AS x FROM invoice_lines WHERE quantity IS NOT NULL
  UNION ALL SELECT 'price', price FROM invoice_lines WHERE price IS NOT NULL
  UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines WHERE customer_id IS NOT NULL
)
SELECT "column", count(*) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.10) AS p10, quantile_cont(x, 0.25) AS p25,
  quantile_cont(x, 0.50) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.90) AS p90,
  quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99, max(x) AS max
FROM v GROUP BY "column"
"""

PRODUCT_QUANTITIES = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, description) AS INTEGER) AS position, description, quantity
FROM (SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity FROM invoice_lines
      WHERE sheet = 'Year 2024' AND description IS NOT NULL GROUP BY description)
QUALIFY position <= 5
"""

PRODUCT_SUMMARY = """
SELECT description, CAST(sum(quantity) AS BIGINT) AS quantity, sum(price) AS price,
       count(invoice) AS invoice_count, count(customer_id) AS customer_count, count(country) AS country_count
FROM invoice_lines WHERE sheet = 'Year 2024' AND description IS NOT NULL GROUP BY description
"""

INVOICE_TOTALS = """
SELECT invoice, sum(quantity * price) AS total_price, count(*) AS lines
FROM invoice_lines
WHERE sheet = 'Year 2024'
  AND sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
GROUP BY invoice
ORDER BY total_price DESC, invoice
"""

TOP_LINES = """
SELECT CAST(row_number() OVER (ORDER BY quantity * price DESC NULLS LAST, invoice, stockcode,
         description NULLS FIRST, quantity, invoicedate, price, customer_id NULLS FIRST, country) AS INTEGER) AS position,
       invoice, stockcode, description, quantity, invoicedate, price, customer_id, country,
       quantity * price AS total_price
FROM invoice_lines WHERE sheet = 'Year 2024'
QUALIFY position <= 5
"""

LIST_CANCELLATIONS = "SELECT * FROM invoice_lines WHERE contains(invoice, 'C')"

PREVIEW_ROWS = """
SELECT * FROM (
  SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY invoicedate, invoice, stockcode, quantity, price,
           description NULLS FIRST, customer_id NULLS FIRST, country, sheet) AS INTEGER) AS position, *
  FROM invoice_lines
  UNION ALL
  SELECT 'tail', CAST(row_number() OVER (ORDER BY invoicedate DESC, invoice DESC, stockcode DESC, quantity DESC,
           price DESC, description DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC, sheet DESC) AS INTEGER), *
  FROM invoice_lines
) WHERE position <= 5
"""
