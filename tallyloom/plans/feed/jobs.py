"""Feed jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.feed import anomalies, content, habits
from tallyloom.sources.tables import load, load_all


def feed_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily views, likes, active users, distinct posts and likes per view."""
    return content.engagement(load(spark, data_dir, "feed_actions"), "day")


def top_posts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most viewed posts, with their likes, reach and topic."""
    return content.top_posts(*load_all(spark, data_dir, "feed_actions", "posts"), k)


def author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, views, likes and distinct viewers per author."""
    return content.author_reach(*load_all(spark, data_dir, "feed_actions", "posts"))


def post_age_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how post engagement decays after publication, by topic."""
    return content.engagement_by_age(
        *load_all(spark, data_dir, "feed_actions", "posts")
    )


def feed_first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest event per user, post and action."""
    return content.first_actions(load(spark, data_dir, "feed_actions"))


def like_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to its preceding view and compute the delay between them."""
    return content.attribute_likes(load(spark, data_dir, "feed_actions"))


def stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's ratio of daily to trailing 7-day active users (DAU/WAU)."""
    daily = habits.stickiness(load(spark, data_dir, "feed_actions"), days=7)
    return daily.withColumnRenamed("window_users", "weekly_users")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of feed users, with cohorts defined by first active week."""
    weekly = habits.retention(load(spark, data_dir, "feed_actions"), "week")
    return weekly.withColumnsRenamed(
        {"cohort": "cohort_week", "periods_since": "weeks_since"}
    )


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost feed users per week."""
    weekly = habits.lifecycle(load(spark, data_dir, "feed_actions"), "week")
    return weekly.withColumnRenamed("period", "week_start")


def feed_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each user's feed activity with an inactivity timeout of ``gap_minutes``."""
    return habits.sessions(load(spark, data_dir, "feed_actions"), gap_minutes)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily users, views and likes per OS, relative to the preceding week."""
    return anomalies.metric_anomalies(
        *load_all(spark, data_dir, "feed_actions", "user_profiles")
    )
