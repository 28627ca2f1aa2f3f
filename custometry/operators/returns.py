"""Cancelled units taken out of the sales that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custometry.functions.columns import is_cancelled

GOODS = ["customer_id", "stockcode", "price"]


def net_sales(lines: DataFrame) -> DataFrame:
    """Sales with the units that later credit notes took back.

    Each credited unit cancels the latest sold unit of the same customer,
    product and price that isn't cancelled yet, so units form a stack: sales
    put units on top, credits take them off, and credits that find it empty do
    nothing. Of a sale, those units stay that the height of the stack never
    falls below again. Heights are running sums and minima, so no units are
    paired. Lines are added up per invoice before the windows, which hold one
    customer's purchases of one product at one price and spill to disk.

    Expects lines without nulls. Returns one row per invoice, time, customer,
    product and price with quantity, cancelled and revenue.
    """
    sale = (F.col("quantity") > 0) & ~is_cancelled("invoice")
    credit = (F.col("quantity") < 0) & is_cancelled("invoice")
    # Dealt by customer and product, lines need no other shuffle, neither to be added up nor for the windows.
    moves = (lines.where(sale | credit).repartition("customer_id", "stockcode")
             .groupBy(*GOODS, "invoicedate", credit.alias("credit"), F.when(sale, F.col("invoice")).alias("invoice"))
             .agg(F.sum("quantity").alias("quantity")))
    goods = Window.partitionBy(*GOODS)
    forth = goods.orderBy("invoicedate", "credit", "invoice")
    back = goods.orderBy(F.desc("invoicedate"), F.desc("credit"), F.desc("invoice"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    kept = F.greatest(F.lit(0), F.col("lowest_later") - F.col("height_before"))
    return (moves.withColumn("total", F.sum("quantity").over(forth.rowsBetween(*so_far)))
            .withColumn("height", F.col("total") - F.least(F.lit(0), F.min("total").over(forth.rowsBetween(*so_far))))
            .withColumn("height_before", F.lag("height", 1, 0).over(forth))
            .withColumn("lowest_later", F.min("height").over(back.rowsBetween(*so_far)))
            .where(~F.col("credit"))
            .select("invoice", "invoicedate", *GOODS, "quantity", (F.col("quantity") - kept).alias("cancelled"),
                    (kept * F.col("price")).alias("revenue")))
