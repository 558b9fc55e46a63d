"""Product recommendations based on market basket association rules.

A product's score is its share of all purchases plus the strength of every rule that suggests it
from a product the customer owns. If no rule applies, products rank by popularity alone. The top
products are therefore always either suggested by a rule or among the most popular that the customer
doesn't own, so no other customer-product pairs need to be scored.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.operators.baskets import find_frequent_pairs
from tallyloom.operators.lookup import join_lookup
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.operators.ranking import top_per_group, replicate_rows
from tallyloom.plans.purchases.orders import customer_orders
from tallyloom.sources.scratch import store

# Scores are summed as integer multiples of this value, so rankings don't depend on row order.
_SCORE_RESOLUTION = 1e-12


def recommend(
    purchases: DataFrame,
    items: DataFrame,
    as_of: date,
    k: int = 10,
    min_orders: int = 2,
    min_strength: float = 0.02,
) -> DataFrame:
    """Return each customer's top ``k`` products among those only others had bought by ``as_of``.

    A rule's products must co-occur in at least ``min_orders`` baskets, and the rule must raise the
    purchase probability by at least ``min_strength``.
    """
    orders = customer_orders(purchases, as_of).select("order_id", "customer_id")
    order_items = (
        items.filter("product_id IS NOT NULL")
        .select("order_id", "product_id")
        .distinct()
    )
    purchased_items = store(order_items.join(orders, "order_id"))
    owned = store(purchased_items.select("customer_id", "product_id").distinct())
    popularity = store(_rank_by_popularity(owned))
    product_shares = popularity.selectExpr("product_id AS suggested", "share")
    rules = _mine_association_rules(purchased_items, min_orders, min_strength)
    rules = store(join_lookup(rules, product_shares, "suggested", "product_id"))

    rule_candidates = join_lookup(owned, rules, "product_id", "customer_id").selectExpr(
        "customer_id", "suggested AS product_id", "strength", "share"
    )
    ranks = replicate_rows(
        owned.groupBy("customer_id").count(), F.col("count") + k
    ).drop("count")
    popular_candidates = join_lookup(ranks, popularity, "place", "customer_id").drop(
        "place"
    )
    candidates = (
        rule_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(
            owned.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr(
                f"(coalesce(sum(strength), 0) + max(share)) * {_SCORE_RESOLUTION} AS score"
            ),
            F.expr("count(is_owned) = 0 AS is_new"),
        )
        .filter("is_new")
    )
    order_by = [F.desc("score"), "product_id"]
    top_k = top_per_group(candidates, ["customer_id"], order_by, k, "list_rank")
    return top_k.select("customer_id", "list_rank", "product_id", "score")


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Return each product's purchase ``share`` and zero-based rank (``place``).

    Ties go to the lower product ID.
    """
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = fold_ordered(
        buyer_counts.withColumn("rarity", -F.col("buyers")),
        keys=[],
        order=["rarity", "product_id"],
        before={"place": total(F.lit(1))},
        overall={"everything": total("buyers")},
    )
    share = F.floor(ratio("buyers", "everything") / _SCORE_RESOLUTION).alias("share")
    return ranked.select("product_id", "place", share)


def _mine_association_rules(
    purchased_items: DataFrame, min_orders: int, min_strength: float
) -> DataFrame:
    """Return rules whose strength is their confidence minus the support of ``suggested``."""
    basket_items = purchased_items.selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    directed_pairs = find_frequent_pairs(basket_items, min_orders).selectExpr(
        "lift",
        """stack(2, a, b, confidence_a_to_b, b, a, confidence_b_to_a)
           AS (product_id, suggested, confidence)""",
    )
    strength = F.expr("confidence - confidence / lift")
    rules = directed_pairs.filter(strength >= min_strength)
    return rules.select(
        "product_id",
        "suggested",
        F.floor(strength / _SCORE_RESOLUTION).alias("strength"),
    )
