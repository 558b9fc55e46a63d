"""Messenger jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.messenger import conversations, network, suggestions
from tallyloom.sources.tables import load


def messenger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message, sender and receiver counts, and messages per sender."""
    return conversations.activity(load(spark, data_dir, "messages"), "day")


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact graph: message counts per user pair and direction, with a mutual flag."""
    return conversations.contact_pairs(load(spark, data_dir, "messages"))


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each message to the next one in the opposite direction."""
    return conversations.reply_latency(load(spark, data_dir, "messages"))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mutual contact graph."""
    return network.find_connected_components(load(spark, data_dir, "messages"))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return network.circles(load(spark, data_dir, "messages"))


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank, weighted by message count, to within 1%."""
    return network.influence(load(spark, data_dir, "messages"))


def contact_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest up to ``k`` new contacts per user, ranked by common contacts."""
    return suggestions.suggest_contacts(load(spark, data_dir, "messages"), k)
