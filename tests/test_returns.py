"""Cancelled units against a version that handles one unit at a time, on lines made up for the test."""

import datetime as dt
import random
from collections import Counter

from custometry.operators.returns import net_sales
from custometry.plans import history_jobs

SCHEMA = "invoice string, stockcode string, quantity long, invoicedate timestamp_ntz, price double, customer_id long"


def unit_by_unit(lines):
    """(units sold, units cancelled) per sale."""
    key = lambda line: (line[5], line[1], line[4])
    units = [[line[3], line[0], key(line), False] for line in lines if line[2] > 0 and "C" not in line[0] for _ in range(line[2])]
    for line in sorted((x for x in lines if x[2] < 0 and "C" in x[0]), key=lambda x: x[3]):
        for _ in range(-line[2]):
            open_units = [u for u in units if u[2] == key(line) and u[0] <= line[3] and not u[3]]
            if open_units:
                max(open_units, key=lambda u: u[:2])[3] = True
    sold, cancelled = Counter(), Counter()
    for day, invoice, goods, gone in units:
        sold[invoice, day, *goods] += 1
        cancelled[invoice, day, *goods] += gone
    return {sale: (n, cancelled[sale]) for sale, n in sold.items()}


def test_credits_cancel_the_latest_units_sold_before(spark):
    rng = random.Random(5)
    lines = []
    for i in range(1500):
        credit = rng.random() < 0.45
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 25))
        quantity = rng.randint(1, 6) * (-1 if credit else 1) * (-1 if rng.random() < 0.03 else 1)
        lines.append((f"{'C' if credit else ''}{rng.randint(100, 400)}", rng.choice("AB"), quantity, day,
                      rng.choice([1.5, 2.0]), rng.randint(1, 8)))
    found = net_sales(spark.createDataFrame(lines, SCHEMA)).collect()
    expected = unit_by_unit(lines)
    assert len(found) == len(expected) and any(0 < gone < n for n, gone in expected.values())
    assert {(r.invoice, r.invoicedate, r.customer_id, r.stockcode, r.price): (r.quantity, r.cancelled) for r in found} == expected
    assert all(r.revenue == (r.quantity - r.cancelled) * r.price for r in found)
    assert net_sales(spark.createDataFrame([], SCHEMA)).count() == 0


def test_net_sales_of_the_whole_history(spark, odd_dir):
    found = history_jobs.sales_net_of_cancellations(spark, odd_dir)
    assert found.where("cancelled < 0 OR cancelled > quantity OR revenue < 0").count() == 0
    assert found.where("cancelled > 0").count() > 0
    assert found.count() == found.select("invoice", "invoicedate", "customer_id", "stockcode", "price").distinct().count()


def test_lines_are_dealt_out_once(spark):
    plan = net_sales(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
