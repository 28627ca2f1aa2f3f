"""SQL statements (DuckDB dialect) stating the results of the closed-form model jobs."""

from custometry.plans.cltv_sql import LIFETIME_SUMMARY

EXPECTED_ORDER_VALUE = f"""
SELECT customer_id, monetary_avg AS observed_order_value,
       6.25 * (15.44 + frequency * monetary_avg) / (6.25 * frequency + 3.74 - 1) AS expected_order_value
FROM ({LIFETIME_SUMMARY})
"""

