from itertools import combinations

import pytest
from pyspark.sql import functions as F

from custometry.operators import baskets as bk
from custometry.plans import basket_jobs, basket_sql
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("BASKET_MATRIX", basket_jobs.basket_matrix),
    ("BASKETS", basket_jobs.baskets),
    ("FOLLOW_ON_PRODUCTS", basket_jobs.follow_on_products),
])
def test_basket_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(basket_sql, name))


def test_small_baskets_give_all_itemsets_and_rules(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a", "b", "c"],), (["a"],), ([],)],
                               "items array<string>")
    sets = bk.frequent_itemsets(df, 0.5)
    assert sets.count() == 7
    rules = bk.association_rules(sets, 4)
    assert rules.count() == 12
    r = rules.where(F.array_join("antecedent", ",") == "b").where(
        F.array_join("consequent", ",") == "a").collect()[0]
    assert r["confidence"] == 1.0 and r["conviction"] is None
    assert r["lift"] == pytest.approx(4 / 3)


def test_itemsets_match_brute_force(spark, small_dir):
    basket_df = basket_jobs.baskets(spark, small_dir)
    rows = [set(r["items"]) for r in basket_df.collect()]
    n = len(rows)
    support = 0.01
    expected = {}
    items = sorted({i for b in rows for i in b})
    frontier = [(i,) for i in items]
    while frontier:
        nxt = []
        for s in frontier:
            c = sum(1 for b in rows if set(s) <= b)
            if c / n >= support:
                expected[s] = c
                nxt.append(s)
        cand = set()
        for a, b in combinations(nxt, 2):
            u = tuple(sorted(set(a) | set(b)))
            if len(u) == len(a) + 1:
                cand.add(u)
        frontier = sorted(cand)
    got = {tuple(r["items"]): r["baskets"] for r in bk.frequent_itemsets(basket_df, support, n).collect()}
    assert got == expected


def test_rules_respect_lift_bound(spark, small_dir):
    rules = basket_jobs.basket_rules(spark, small_dir, min_support=0.005)
    assert rules.where(F.col("lift") < 1 - 1e-12).count() == 0


@pytest.mark.parametrize("min_support", [0.02])
def test_recommendations_equal_a_search_of_all_rules(spark, odd_dir, min_support):
    rules = [r for r in basket_jobs.basket_rules(spark, odd_dir, min_support=min_support).collect() if len(r.consequent) == 1]
    kept = {}
    for r in basket_jobs.country_lines(spark, odd_dir).where("customer_id IS NOT NULL AND description IS NOT NULL").collect():
        kept.setdefault(r.customer_id, {}).setdefault(r.description, []).append(r.quantity)
    expected = []
    for customer, products in kept.items():
        owned = {p for p, quantities in products.items() if sum(quantities) > 0}
        best = {}
        for r in rules:
            if owned.issuperset(r.antecedent) and r.consequent[0] not in owned:
                best[r.consequent[0]] = max(best.get(r.consequent[0], 0), r.confidence)
        ranked = sorted(best.items(), key=lambda item: (-round(item[1], 12), item[0]))[:3]
        expected += [(customer, i, product, pytest.approx(c)) for i, (product, c) in enumerate(ranked, 1)]
    got = basket_jobs.product_recommendations(spark, odd_dir, min_support=min_support).collect()
    assert sorted(map(tuple, got)) == sorted(expected, key=lambda row: row[:2])
    assert len(got) > 10
