"""Approximate, sampled and learned results checked against exact answers."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

import brute as B
from kassa.plans import  products, receipts
from kassa.plans.views import with_receipt_measures


def test_distinct_customer_estimates(spark, medium):
    rows = with_receipt_measures(receipts.read_table(spark, medium, "shopping_rows"))
    exact = {
        (r["sale_date"], r["mall"]): r["n"]
        for r in rows.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "mall").agg(
            F.countDistinct("customer_id").alias("n")).collect()
    }
    got = {(r["sale_date"], r["mall"]): r["customers"] for r in receipts.approx_distinct_customers_by_mall_day(spark, medium).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.1 * n


def test_price_quantiles_rank_error(spark, medium):
    prices = defaultdict(list)
    for r in B.read(f"{medium}/shopping_rows.parquet"):
        if r["price"] is not None and not math.isnan(r["price"]):
            prices[r["category"]].append(r["price"])
    for r in receipts.approx_price_quantiles_by_category(spark, medium).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["count"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < r[name]) + 1
            hi = sum(1 for v in values if v <= r[name])
            assert r[name] in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters(spark, medium):
    counts = Counter(v.strip(" \t\n\r\f\v") for r in B.read(f"{medium}/order_rows.parquet") if (v := r["product_id"]) is not None)
    n = sum(counts.values())
    got = {r["product_id"]: r["estimated_rows"] for r in products.heavy_hitter_products(spark, medium).collect()}
    for p, f in counts.items():
        if f > 0.01 * n:
            assert p in got
        if p in got:
            assert f >= 0.009 * n and got[p] <= f and f - got[p] <= 0.001 * n


def _baskets(tables):
    out = defaultdict(set)
    for r in B.read(f"{tables}/order_rows.parquet"):
        k = B.customer_key(r["customer_id"])
        p = r["product_id"]
        if k is None or p is None or not p.strip(" \t\n\r\f\v").lstrip("+-").isdigit():
            continue
        out[k].add(int(p.strip(" \t\n\r\f\v")))
    return out


def test_frequent_sets_and_rules_match_brute_force(spark, small):
    baskets = _baskets(small)
    c = len(baskets)
    sets = Counter()
    for items in baskets.values():
        for size in (1, 2, 3):
            for combo in combinations(sorted(items), size):
                sets[combo] += 1
    want = {k: v for k, v in sets.items() if v / c >= 0.005}
    got = {tuple(r["items"]): r["baskets"] for r in products.frequent_product_sets(spark, small).collect()}
    assert got == want
    rules = {(r["antecedent"], r["consequent"]): (r["pair_baskets"], round(r["confidence"], 9), round(r["lift"], 6))
             for r in products.product_affinity_pairs(spark, small).collect()}
    want_rules = {}
    for combo, n in sets.items():
        if len(combo) == 2 and n / c >= 0.002:
            a, b = combo
            for x, y in ((a, b), (b, a)):
                conf = n / sets[(x,)]
                want_rules[(x, y)] = (n, round(conf, 9), round(conf / (sets[(y,)] / c), 6))
    assert rules == want_rules
