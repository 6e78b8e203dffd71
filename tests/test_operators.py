"""Operators on small made-up tables, against direct computation."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from kassa.operators import profiling
from kassa.operators.baskets import basket_vectors, frequent_items, item_baskets, pair_counts, triple_counts
from kassa.operators.dedup import pick_by_key
from kassa.operators.ranking import with_position, with_running_max
from kassa.operators.sketches import misra_gries


def test_with_position_is_gap_free_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "d int, k string")
    got = with_position(df, [F.col("d").asc_nulls_last(), F.col("k").asc()], partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted((r["position"], r["d"], r["k"]) for r in got) == [(i, d, k) for i, (d, k) in enumerate(ordered)]


def test_running_max_over_earlier_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "t int, v int")
    got = {r["t"]: r["m"] for r in with_running_max(df, [F.col("t")], "v", "m", partitions=5).collect()}
    best = None
    for t, v in rows:
        assert got[t] == best
        best = v if best is None else max(best, v)


def test_pick_by_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (1, 2, "c"), (2, None, "z")], "k int, o int, v string")
    got = {r["k"]: r["v"] for r in pick_by_key(df, ["k"], [F.col("o"), F.col("v")]).collect()}
    assert got == {1: "c", 2: "z"}


def test_duplicate_rows_and_profiles(spark):
    rows = [("a", None), ("a", None), ("a", None), ("b", 1.0)]
    df = spark.createDataFrame(rows, "s string, x double")
    assert profiling.count_duplicate_rows(df).first().asDict() == {"rows": 4, "duplicate_rows": 2}
    empty = spark.createDataFrame([], "s string, x double")
    assert profiling.count_duplicate_rows(empty).first().asDict() == {"rows": 0, "duplicate_rows": 0}
    nan = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "x double")
    assert profiling.count_nulls(nan).first()["null_count"] == 2


def test_describe_numeric_matches_pandas_rules(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    r = profiling.describe_numeric(df, ["x"]).first()
    assert (r["count"], r["mean"], round(r["std"], 6), r["p25"], r["p50"], r["p75"]) == (4, 2.5, 1.290994, 1.75, 2.5, 3.25)


def test_misra_gries_bounds(spark):
    rng = np.random.default_rng(11)
    values = [str(v) for v in rng.zipf(1.3, 20_000) % 5000]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "p string").repartition(6)
    k = 100
    est, totals = misra_gries(df, "p", k)
    n = totals.first()[0]
    assert n == len(values)
    exact = Counter(values)
    got = {r["item"]: r["estimate"] for r in est.collect()}
    for item, f in exact.items():
        e = got.get(item, 0)
        assert e <= f and f - e <= n / (k + 1)


def test_pair_and_triple_counts_match_brute_force(spark):
    rng = random.Random(9)
    baskets = {b: set(rng.sample(range(12), rng.randint(1, 6))) for b in range(300)}
    pairs = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "b long, i int")
    distinct, c = item_baskets(pairs, "b", "i")
    items = frequent_items(distinct, "i", 1)
    m = items.count()
    idx = {r["i"]: r["idx"] for r in items.collect()}
    vectors = basket_vectors(distinct, "b", "i", items)
    got = {(r["i"], r["j"]): r["baskets"] for r in pair_counts(vectors, m).collect()}
    want = Counter()
    for items_ in baskets.values():
        for a, b in combinations(sorted(idx[x] for x in items_), 2):
            want[(a, b)] += 1
    assert got == dict(want)
    for least in (1, 25):  # all pairs, and the frequent ones
        frequent = {pair for pair, n in want.items() if n >= least}
        triples = Counter()
        for items_ in baskets.values():
            for triple in combinations(sorted(idx[x] for x in items_), 3):
                triples[triple] += set(combinations(triple, 2)) <= frequent
        given = spark.createDataFrame(sorted(frequent), "i long, j long")
        found = {(r["x"], r["y"], r["z"]): r["baskets"] for r in triple_counts(vectors, m, given).collect()}
        assert found and found == +triples
    assert c == len(baskets)


def test_salted_dimension_join_equals_plain_join(spark):
    from kassa.operators.joins import dimension_join

    # Made-up facts for the test: key 1 is hot, key 9 has no dimension row, key 2 has two.
    facts = spark.createDataFrame([(i, 1 if i % 3 else 2 + (i % 2) * 7) for i in range(300)], "partition long, k long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "id long, v string")
    plain = sorted(tuple(r) for r in facts.join(dim, facts["k"] == dim["id"]).select("partition", "v").collect())
    salted = dimension_join(facts, dim, "k", "id", salt_buckets=5, salt_from=["partition"])
    assert sorted(tuple(r) for r in salted.select("partition", "v").collect()) == plain
    assert "_salt" not in salted.columns


def test_sessions_with_a_hot_key_cross_partitions(spark):
    import datetime as dt

    from kassa.operators.sessions import session_starts

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, base + dt.timedelta(minutes=10 * i), i) for i in range(400)]  # one long session
    rows += [(1, base + dt.timedelta(days=3, minutes=45 * i), 1000 + i) for i in range(5)]  # five separate ones
    rows += [(2, base + dt.timedelta(minutes=m), 2000 + m) for m in (0, 29, 60)]
    df = spark.createDataFrame(rows, "k long, t timestamp, o long")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        tagged = session_starts(df, "k", "t", 1800, tie=["o"])
        sizes = sorted(r["n"] for r in tagged.groupBy("session").agg(F.count(F.lit(1)).alias("n")).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sizes == sorted([400, 1, 1, 1, 1, 1, 2, 1])


def test_running_sum_with_a_group_spanning_partitions(spark):
    from kassa.operators.ranking import with_running_sum

    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([None, 1, 2, 5])) for i in range(600)]
    rows += [("hot", i, 1) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = {(r["g"], r["t"]): r["s"] for r in with_running_sum(df, ["g"], "t", "v", "s", partitions=9).collect()}
    running = {}
    for g, t, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            running[g] = running.get(g, 0) + v
        assert got[(g, t)] == running.get(g)


def test_profile_all_equals_the_single_profiles(spark, odd):
    from kassa.plans.datasets import normalised_receipts
    from kassa.sources import read_table

    dated = normalised_receipts(read_table(spark, odd, "shopping_rows"))
    together = profiling.profile_all(dated, ["age", "quantity", "price"], "invoice_date")
    singles = {
        "nulls": profiling.count_nulls(dated), "columns": profiling.profile_columns(dated),
        "numeric": profiling.describe_numeric(dated, ["age", "quantity", "price"]),
        "dates": profiling.describe_dates(dated, "invoice_date"),
    }
    from compare import compare

    for name, df in singles.items():
        # Partial aggregates merge in a different order; float sums may differ in the last digits.
        assert compare(together[name], df.toPandas()) is None, name
