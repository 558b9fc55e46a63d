"""Contact suggestions based on common contacts.

Enumerating all pairs of a hub's contacts is quadratic in its degree. However, candidates who have
the same set of hubs, and share no other contacts with a user, differ only in their contact count.
Each such group is therefore ranked once, and only its top candidates are considered for each user.
The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.operators.ordered import fold_ordered, total
from tallyloom.operators.ranking import top_per_group, replicate_rows
from tallyloom.operators.skew import salted_join
from tallyloom.plans.messenger.conversations import with_user_pair
from tallyloom.sources.scratch import store


def suggest_contacts(
    messages: DataFrame, k: int = 10, hub_contacts: int = 100
) -> DataFrame:
    """Return each user's top ``k`` suggestions, excluding anyone they have exchanged messages with.

    Contacts are users who have both messaged each other. Candidates are ranked by
    ``common_contacts``, then by Jaccard similarity of the contact sets, then by lowest id.
    ``hub_contacts`` is the degree above which a user is a hub; it affects only performance.
    """
    pairs = with_user_pair(messages).groupBy("user_a", "user_b")
    edges = store(
        pairs.agg(F.expr("any(from_a) AND any(NOT from_a) AS is_mutual")).selectExpr(
            "stack(2, user_a, user_b, user_b, user_a) AS (user_id, other)", "is_mutual"
        )
    )
    degrees = edges.groupBy("user_id").agg(
        F.count_if("is_mutual").alias("contacts"), F.count("*").alias("acquaintances")
    )
    hub_flags = degrees.selectExpr(
        "user_id AS other", f"contacts > {hub_contacts} AS is_hub"
    )
    mutual_edges = store(
        salted_join(edges.filter("is_mutual"), hub_flags, ["other"], "user_id")
    )
    hubs = F.sort_array(F.collect_list(F.when(F.col("is_hub"), F.col("other")))).alias(
        "hubs"
    )
    users = store(mutual_edges.groupBy("user_id").agg(hubs).join(degrees, "user_id"))

    adjacency = (
        mutual_edges.filter("NOT is_hub")
        .groupBy("other")
        .agg(F.collect_list("user_id").alias("all"))
    )
    two_hop_pairs = adjacency.selectExpr("all", "explode(all) AS user_id").selectExpr(
        "user_id", "explode(all) AS other", "1 AS shared"
    )
    candidates = (
        two_hop_pairs.unionByName(
            _hub_group_candidates(users, k), allowMissingColumns=True
        )
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("user_id", "other")
        .agg(F.count("shared").alias("shared"), F.count("is_mutual").alias("known"))
        .filter("known = 0 AND user_id != other")
    )
    other_users = users.selectExpr(
        "user_id AS other", "hubs AS their_hubs", "contacts AS theirs"
    )
    enriched = salted_join(candidates, users, ["user_id"], "other")
    scored = (
        salted_join(enriched, other_users, ["other"], "user_id")
        .withColumn(
            "common_contacts",
            F.expr("shared + size(array_intersect(hubs, their_hubs))"),
        )
        .withColumn("either", F.expr("contacts + theirs - common_contacts"))
        .withColumn("contact_overlap", ratio("common_contacts", "either"))
    )
    score_cols = ["common_contacts", "contact_overlap"]
    top_k = top_per_group(
        scored, ["user_id"], [*map(F.desc, score_cols), "other"], k, "list_rank"
    )
    return top_k.select(
        "user_id", "list_rank", F.col("other").alias("suggested_id"), *score_cols
    )


def _hub_group_candidates(users: DataFrame, k: int) -> DataFrame:
    """Select each user's top candidates from every group with which they share a hub.

    Takes enough per group to leave ``k`` after excluding the user and their conversation partners.
    """
    hub_neighbours = users.filter("size(hubs) > 0")
    row_count = total(F.lit(1))
    ranked = fold_ordered(
        hub_neighbours, ["hubs"], ["contacts", "user_id"], before={"place": row_count}
    )
    ranked = ranked.selectExpr("hubs AS their_hubs", "place", "user_id AS other")
    groups = hub_neighbours.groupBy("hubs").count().withColumn("hub", F.explode("hubs"))
    group_pairs = groups.drop("count").join(
        groups.withColumnRenamed("hubs", "their_hubs"), "hub"
    )
    user_groups = salted_join(
        hub_neighbours, group_pairs.drop("hub").distinct(), ["hubs"], "user_id"
    )
    rank_slots = replicate_rows(
        user_groups, F.least(F.col("acquaintances") + k + 1, "count")
    )
    candidates = salted_join(rank_slots, ranked, ["their_hubs", "place"], "user_id")
    return candidates.select("user_id", "other")
