"""Exact frequent pair and itemset mining over rows of ``basket`` and ``item``."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.operators.lookup import join_lookup
from tallyloom.operators.ranking import top_per_group
from tallyloom.sources.scratch import store

# Baskets with more items than this are never collected into a single row.
WIDE_BASKET_THRESHOLD = 256


def find_frequent_pairs(
    df: DataFrame, min_baskets: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_baskets`` baskets.

    Each pair has its count (``together``), ``support``, confidence in both directions and ``lift``.
    Infrequent items are pruned first. Baskets with more than ``wide`` items are processed
    separately, and their counts are still exact.
    """
    basket_items = store(df.select("basket", "item").dropna().distinct())
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    basket_count, max_size = basket_sizes.agg(F.count("*"), F.max("size")).first()
    frequent_items = store(
        _count_baskets_per_item(basket_items).filter(F.col("baskets") >= min_baskets)
    )
    candidate_items = join_lookup(
        basket_items, frequent_items.select("item"), "item", "basket"
    )

    if max_size is None or max_size <= wide:
        pair_counts = _count_pairs(_generate_narrow_pairs(candidate_items))
    else:
        wide_sizes = store(basket_sizes.filter(F.col("size") > wide))
        narrow_pairs = _generate_narrow_pairs(
            candidate_items.join(wide_sizes, "basket", "left_anti")
        )
        wide_items = basket_items.join(wide_sizes, "basket")
        pair_counts = _count_pairs_with_wide_baskets(
            narrow_pairs, wide_items, min_baskets, wide
        )
    pairs = pair_counts.filter(F.col("together") >= min_baskets)
    for item_col, other_col in ("ab", "ba"):
        pairs = join_lookup(
            pairs,
            frequent_items.toDF(item_col, f"with_{item_col}"),
            item_col,
            other_col,
        )
    return pairs.select(
        "a",
        "b",
        "together",
        ratio("together", F.lit(basket_count)).alias("support"),
        ratio("together", "with_a").alias("confidence_a_to_b"),
        ratio("together", "with_b").alias("confidence_b_to_a"),
        (ratio("together", "with_a") * ratio(F.lit(basket_count), "with_b")).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: float = 0.0
) -> DataFrame:
    """Return all itemsets that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Identical baskets are collapsed into one weighted row. Each iteration extends only the frequent
    itemsets in a basket by one item, which avoids enumerating all of the basket's subsets.
    """
    basket_items = store(df.select("basket", "item").dropna().distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    frequent_items = store(
        _count_baskets_per_item(basket_items).filter(F.col("baskets") >= min_count)
    )
    baskets = _collect_sorted_items(
        join_lookup(basket_items, frequent_items, "item", "basket"), "basket"
    )
    weighted_baskets = store(baskets.filter("size(items) > 1").groupBy("items").count())

    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    candidates = _extend_itemsets(
        weighted_baskets.selectExpr(
            "slice(items, 1, 0) AS items", "items AS rest", "count"
        )
    )
    while True:
        candidates = _extend_itemsets(candidates)
        itemset_counts = candidates.groupBy("items").agg(
            F.sum("count").alias("baskets")
        )
        level = store(itemset_counts.filter(F.col("baskets") >= min_count))
        levels.append(level)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if level.count() <= len(levels):
            break
        candidates = store(
            join_lookup(candidates, level.select("items"), "items", "rest")
        )
    support = ratio("baskets", F.lit(basket_count))
    return reduce(DataFrame.unionByName, levels).withColumn("support", support)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for each remaining item in ``rest``."""
    return candidates.selectExpr("*", "posexplode(rest) AS (at, item)").selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, at + 2, size(rest)) AS rest",
        "count",
    )


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.count("*").alias("baskets"))


def _collect_sorted_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def _generate_narrow_pairs(basket_items: DataFrame) -> DataFrame:
    exploded = _collect_sorted_items(basket_items, "basket").selectExpr(
        "items", "posexplode(items) AS (at, a)"
    )
    return exploded.selectExpr("a", "explode(slice(items, at + 2, size(items))) AS b")


def _count_pairs_with_wide_baskets(
    narrow_pairs: DataFrame, wide_items: DataFrame, min_baskets: int, wide: int
) -> DataFrame:
    """Count all pairs that can reach ``min_baskets``, without expanding the widest baskets.

    Candidate generation excludes each item from its ``min_baskets - 1`` widest baskets. A pair that
    shares ``min_baskets`` baskets is still generated from the narrowest one, since both items occur
    in enough wider ones. Candidates are then looked up in the excluded baskets to get exact counts.
    """
    excluded = store(
        top_per_group(wide_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1)
    )
    wide_pairs = _generate_pairs_by_block(
        wide_items.join(excluded, ["basket", "item"], "left_anti"), wide
    )
    partial_counts = store(_count_pairs(narrow_pairs.unionByName(wide_pairs)))

    excluded_counts = (
        partial_counts.selectExpr("a", "b", "stack(2, a, b, b, a) AS (item, partner)")
        .join(excluded, "item")
        .join(
            wide_items.selectExpr("basket", "item AS partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(F.count_distinct("basket").alias("together"))
    )
    return (
        partial_counts.unionByName(excluded_counts)
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs, splitting each wide basket into blocks to distribute it across tasks."""
    items_with_block = basket_items.selectExpr(
        "*", f"ceil(size / {block_size}) AS blocks"
    ).selectExpr("*", "pmod(xxhash64(item), blocks) AS block")
    blocks = _collect_sorted_items(items_with_block, "basket", "blocks", "block")
    replicated_blocks = blocks.selectExpr(
        "basket", "items AS visiting", "explode(sequence(0, blocks - 1)) AS block"
    )
    return (
        replicated_blocks.join(blocks, ["basket", "block"])
        .selectExpr("items", "explode(visiting) AS a")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
    )
