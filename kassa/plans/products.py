"""Product analytics over the orders file: heavy hitters and basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import cut_lineage
from kassa.functions import clean_text, customer_key, integer_value
from kassa.operators.baskets import basket_vectors, frequent_items, item_baskets, pair_counts, triple_counts
from kassa.operators.recommend import best_items, common_baskets
from kassa.operators.sketches import misra_gries
from kassa.plans.views import order_rows


def heavy_hitter_products(spark: SparkSession, tables_dir: str, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Products on more than ``share`` of order rows, from a Misra-Gries summary.

    With ``k`` counters an estimate undercounts by at most n/(k+1) and never
    overcounts, so reporting estimates above ``share - 1/k`` of n finds every
    product above ``share`` and none far below it.
    """
    rows = order_rows(spark, tables_dir, ["product_id"], dedup=False).select(clean_text("product_id").alias("product_id"))
    estimates, totals = misra_gries(rows, "product_id", k)
    n = totals.first()[0] or 0
    slack = n / (k + 1)
    return estimates.where(F.col("estimate") > F.lit(share * n - slack)).select(
        F.col("item").alias("product_id"), F.col("estimate").alias("estimated_rows")
    )


def _basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = order_rows(spark, tables_dir, ["customer_id", "product_id"], dedup=False)
    return rows.select(
        customer_key("customer_id").alias("basket"), integer_value("product_id", "int").alias("item")
    )


def _min_baskets(share: float, c: int) -> int:
    # smallest count with count / c >= share, robust to float rounding
    need = math.ceil(share * c - 1e-9)
    return max(need, 1)


def _prepare(spark, tables_dir, share):
    distinct, c = item_baskets(_basket_pairs(spark, tables_dir), "basket", "item")
    distinct = cut_lineage(distinct)
    items = cut_lineage(frequent_items(distinct, "item", _min_baskets(share, c)))
    m = items.count()
    vectors = cut_lineage(basket_vectors(distinct, "basket", "item", items)) if m else None
    return c, items, m, vectors


def frequent_product_sets(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Product sets of 1 to 3 items in at least ``share`` of customer baskets."""
    c, items, m, vectors = _prepare(spark, tables_dir, share)
    schema = "items array<int>, size int, baskets bigint, support double"
    if not m:
        return spark.createDataFrame([], schema)
    min_b = _min_baskets(share, c)
    idx = items.select(F.col("idx").alias("i"), F.col("item").alias("a"))
    singles = items.select(F.array(F.col("item")).alias("items"), F.lit(1).alias("size"), "baskets")
    pairs = cut_lineage(pair_counts(vectors, m).where(F.col("baskets") >= min_b))
    pair_sets = pairs.join(F.broadcast(idx), "i").join(
        F.broadcast(idx.select(F.col("i").alias("j"), F.col("a").alias("b"))), "j"
    ).select(F.array_sort(F.array("a", "b")).alias("items"), F.lit(2).alias("size"), "baskets")
    named = triple_counts(vectors, m, pairs).where(F.col("baskets") >= min_b)
    for place in ("x", "y", "z"):
        named = named.join(F.broadcast(idx.select(F.col("i").alias(place), F.col("a").alias(f"item_{place}"))), place)
    triples = named.select(F.array_sort(F.array("item_x", "item_y", "item_z")).alias("items"), F.lit(3).alias("size"), "baskets")
    sets = singles.unionByName(pair_sets).unionByName(triples)
    return sets.select(
        F.col("items").cast("array<int>"), F.col("size").cast("int"), F.col("baskets").cast("long"),
        (F.col("baskets") / F.lit(c)).alias("support"),
    )


def product_affinity_pairs(spark: SparkSession, tables_dir: str, share: float = 0.002) -> DataFrame:
    """Association rules between two products bought by the same customers:
    pair support count, confidence and lift, in both directions."""
    c, items, m, vectors = _prepare(spark, tables_dir, share)
    schema = "antecedent int, consequent int, pair_baskets bigint, confidence double, lift double"
    if not m:
        return spark.createDataFrame([], schema)
    pairs = pair_counts(vectors, m).where(F.col("baskets") >= _min_baskets(share, c))
    idx = items.select("idx", "item", F.col("baskets").alias("item_baskets"))
    named = pairs.join(F.broadcast(idx.select(F.col("idx").alias("i"), F.col("item").alias("a"), F.col("item_baskets").alias("na"))), "i").join(
        F.broadcast(idx.select(F.col("idx").alias("j"), F.col("item").alias("b"), F.col("item_baskets").alias("nb"))), "j"
    )
    both = named.select(F.col("a").alias("ante"), F.col("b").alias("cons"), F.col("na").alias("n_ante"), F.col("nb").alias("n_cons"), "baskets").unionByName(
        named.select(F.col("b").alias("ante"), F.col("a").alias("cons"), F.col("nb").alias("n_ante"), F.col("na").alias("n_cons"), "baskets")
    )
    conf = F.col("baskets") / F.col("n_ante")
    return both.select(
        F.col("ante").cast("int").alias("antecedent"), F.col("cons").cast("int").alias("consequent"),
        F.col("baskets").cast("long").alias("pair_baskets"), conf.alias("confidence"),
        (conf / (F.col("n_cons") / F.lit(c))).alias("lift"),
    )


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products that a customer hasn't bought, by what customers with similar baskets bought.

    Two products are as similar as the cosine of their baskets: those holding
    both, divided by the root of the product of those holding each.  A product
    scores the sum of its similarities to all products of the customer.
    """
    schema = "customer_key bigint, rank int, product_id int, score double"
    distinct = cut_lineage(item_baskets(_basket_pairs(spark, tables_dir), "basket", "item")[0])
    items = cut_lineage(frequent_items(distinct, "item", 1))
    m = items.count()
    if not m:
        return spark.createDataFrame([], schema)
    vectors = cut_lineage(basket_vectors(distinct, "basket", "item", items))
    held = items.select("idx", F.col("baskets").alias("n"))
    pairs = common_baskets(vectors, m).join(held.toDF("i", "n_i"), "i").join(held.toDF("j", "n_j"), "j")
    similar = cut_lineage(pairs.select("i", "j", (F.col("baskets") / F.sqrt(F.col("n_i") * F.col("n_j"))).alias("similarity")))
    return best_items(vectors, "basket", similar, m, k).join(items.select("idx", "item"), "idx").select(
        F.col("basket").alias("customer_key"), "rank", F.col("item").alias("product_id"), "score"
    )


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = [
    "heavy_hitter_products",
    "frequent_product_sets",
    "product_affinity_pairs",
    "product_recommendations",
]
