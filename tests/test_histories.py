"""Customer versions with their sales, and recommendations, against brute force."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kassa.operators import recommend
from kassa.operators.asof import as_of_join
from kassa.plans import customers, products
from kassa.plans.views import order_rows, typed_orders


def low(x):
    return (x is not None, x or "")


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def orders(spark, tables):
    return typed_orders(order_rows(spark, tables)).collect()


def test_sales_of_customer_versions(spark, tables, orders):
    steps = defaultdict(dict)
    for r in spark.read.parquet(f"{tables}/customer_rows.parquet").collect():
        now = (r.source, r.state)
        steps[r.id][r.created_at] = max(steps[r.id].get(r.created_at, now), now, key=lambda x: tuple(map(low, x)))
    versions = {}
    for customer, times in steps.items():
        kept = []
        for time, now in sorted(times.items()):
            if not kept or kept[-1][1] != now:
                kept.append((time, now))
        versions[customer] = kept
    sales = defaultdict(lambda: [0, Decimal("0.00")])
    for o in orders:
        if o.created_at and o.customer_key in versions:
            kept = versions[o.customer_key]
            at = max((i for i, (time, _) in enumerate(kept) if time <= o.created_at), default=0)
            sales[o.customer_key, at][0] += 1
            sales[o.customer_key, at][1] += o.total or 0
    expected = [
        (customer, time, kept[i + 1][0] if i + 1 < len(kept) else None, *now, *sales[customer, i])
        for customer, kept in versions.items() for i, (time, now) in enumerate(kept)
    ]
    got = [tuple(r) for r in customers.customer_history_sales(spark, tables).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and sum(r[5] for r in got) > 0


def test_versions_reach_a_hot_key_in_all_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        time = F.timestamp_seconds(F.col("id") * 10)
        facts = spark.range(2000).select(F.lit(7).alias("k"), time.alias("t"), "id").union(spark.createDataFrame([(None, dt.datetime(2020, 1, 1), -1), (9, None, -2), (8, dt.datetime(2020, 1, 1), -3)], "k int, t timestamp, id long"))
        versions = spark.createDataFrame([(7, None, "a"), (7, 500, "b"), (9, 0, "c")], "key int, since long, name string").withColumn("since", F.timestamp_seconds("since"))
        out = as_of_join(facts, versions, "k", "t", "key", "since")
        parts = out.select(F.spark_partition_id()).distinct().count()
        assert {r.id: r.name for r in out.collect()} == {i: "a" if i < 50 else "b" for i in range(2000)} and parts > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("cells,shared", [(recommend.CELLS, recommend.SHARED_PAIRS), (50, 3000)])
def test_recommendations(spark, tables, orders, monkeypatch, cells, shared):
    monkeypatch.setattr(recommend, "CELLS", cells)
    monkeypatch.setattr(recommend, "SHARED_PAIRS", shared)
    baskets, holding, both = defaultdict(set), defaultdict(int), defaultdict(int)
    for o in orders:
        if o.customer_key is not None and o.product_id is not None:
            baskets[o.customer_key].add(o.product_id)
    for basket in baskets.values():
        for a in basket:
            holding[a] += 1
            for b in basket:
                both[a, b] += 1
    expected = {}
    for customer, basket in baskets.items():
        scores = []
        for b in holding.keys() - basket:
            found = [both[a, b] / math.sqrt(holding[a] * holding[b]) for a in basket if (a, b) in both]
            if found:
                scores.append((-round(math.fsum(found), 6), b))
        for rank, (score, b) in enumerate(sorted(scores)[:5], 1):
            expected[customer, rank] = b, -score
    got = {(r.customer_key, r["rank"]): (r.product_id, r.score) for r in products.product_recommendations(spark, tables).collect()}
    assert got.keys() == expected.keys() and got
    assert all(got[x][1] == pytest.approx(expected[x][1], abs=1.1e-6) for x in got)
    assert sum(got[x][0] != expected[x][0] for x in got) <= len(got) // 1000  # sums that differ in the last digit may swap ties
