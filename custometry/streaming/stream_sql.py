"""SQL statements (DuckDB dialect) stating the results of the final tables the streams keep."""

STREAMING_RFM_METRICS = """
SELECT customer_id, max(invoicedate) AS last_purchase, count(DISTINCT invoice) AS frequency,
       sum(quantity * price) AS monetary
FROM invoice_lines
WHERE sheet IS NOT NULL AND invoice IS NOT NULL AND stockcode IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoicedate IS NOT NULL
  AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
  AND NOT contains(invoice, 'C')
GROUP BY customer_id
"""

STREAMING_COUNTRY_REVENUE = """
SELECT country, CAST(invoicedate AS DATE) AS day, count(*) AS lines, sum(quantity * price) AS revenue
FROM invoice_lines WHERE quantity IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
"""
