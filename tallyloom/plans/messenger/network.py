"""Graph analysis of messenger users. System accounts are treated as regular users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import zero_if_null
from tallyloom.operators.distinct import count_distinct_events
from tallyloom.operators.graph.communities import detect_communities
from tallyloom.operators.graph.components import connected_components
from tallyloom.operators.graph.pagerank import pagerank
from tallyloom.plans.messenger.conversations import with_user_pair
from tallyloom.sources.scratch import store


def mutual_links(messages: DataFrame) -> DataFrame:
    """Return one edge ``a < b`` for each pair of users who have both messaged each other."""
    pairs = with_user_pair(messages).groupBy("user_a", "user_b")
    mutual = pairs.agg(F.expr("any(from_a) AND any(NOT from_a) AS is_mutual")).filter(
        "is_mutual"
    )
    return mutual.selectExpr("user_a AS a", "user_b AS b")


def find_connected_components(messages: DataFrame) -> DataFrame:
    """Find connected components over mutual edges, each labelled with its lowest user id."""
    components = connected_components(mutual_links(messages))
    return components.toDF("user_id", "component_id", "component_size")


def circles(messages: DataFrame) -> DataFrame:
    """Detect connected communities of users whose mutual edges are mostly internal."""
    edges = store(mutual_links(messages))
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("user_id"))
    degrees = endpoints.groupBy("user_id").agg(F.count("*").alias("contacts"))
    members = detect_communities(edges).selectExpr(
        "vertex AS user_id", "group AS community_id"
    )
    return degrees.join(members, "user_id")


def influence(
    messages: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each user's PageRank over sender-to-receiver edges weighted by message count."""
    non_self_messages = messages.filter("sender_id != receiver_id")
    pair_counts = count_distinct_events(
        non_self_messages,
        "message_id",
        ["sender_id", "receiver_id"],
        {"weight": "true"},
    )
    edges = store(pair_counts.toDF("source", "target", "weight"))
    in_degrees = edges.groupBy(F.col("target").alias("vertex")).count()
    return (
        pagerank(edges, damping, tolerance)
        .join(in_degrees, "vertex", "left")
        .select(
            F.col("vertex").alias("user_id"),
            zero_if_null("count").alias("distinct_senders"),
            F.col("score").alias("influence"),
        )
    )
