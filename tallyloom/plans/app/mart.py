"""The audience mart: daily feed and messenger usage by audience slice."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of
from tallyloom.operators.distinct import count_distinct_events
from tallyloom.plans.app.activity import or_unknown
from tallyloom.sources.versioned import VersionedTable

# Bounds are inclusive. Ages outside these bands are treated as invalid.
AGE_BANDS = [(14, 24), (25, 34), (35, 49), (50, 100)]
DIMENSIONS = ["os", "channel", "age_band"]
COUNTS = ["views", "likes", "messages_sent", "messages_received", "contacts_written"]


def age_band(column: str = "age") -> Column:
    bands = (
        F.when(F.col(column).between(low, high), f"{low}-{high}")
        for low, high in AGE_BANDS
    )
    return F.coalesce(*bands)


def audience_mart(
    feed: DataFrame, messages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count active users and their actions per day, ``dimension`` and ``slice``.

    Every user is in one slice of each dimension, so daily totals match across dimensions.
    Users who only received messages contribute to the counts but are not active users.
    """
    daily_user_counts = count_distinct_events(
        _facts(feed, messages),
        "about",
        by=["user_id", "activity_date"],
        conditions={measure: f"fact = '{measure}'" for measure in COUNTS},
        also={"active_users": (F.max, F.expr("if(fact = 'messages_received', 0, 1)"))},
    )
    measures = ["active_users", *COUNTS]
    return (
        daily_user_counts.join(
            profiles.withColumn("age_band", age_band()), "user_id", "left"
        )
        .unpivot(["activity_date", *measures], DIMENSIONS, "dimension", "slice")
        .groupBy("activity_date", "dimension", or_unknown("slice"))
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def rebuild_mart(
    feed: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Atomically rebuild the mart's partitions for ``days``, and return the full mart.

    Without ``days``, all days found in the logs are rebuilt. Other partitions are unchanged.
    """
    if days is not None:
        feed, messages = (
            log.filter(day_of("ts").isin(list(days))) for log in (feed, messages)
        )
    mart_df = audience_mart(feed, messages, profiles)
    table = VersionedTable(
        feed.sparkSession, path, mart_df.schema, "activity_date", gather=True
    )
    table.replace_partitions(mart_df, clear=days or ())
    return table.read()


def _facts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the fact rows to count per user and day. ``about`` holds the event or contact id."""
    feed_facts = feed.selectExpr(
        "ts",
        "user_id",
        "CASE action WHEN 'view' THEN 'views' WHEN 'like' THEN 'likes' ELSE 'other' END AS fact",
        "event_id AS about",
    )
    message_facts = messages.selectExpr(
        "ts",
        """stack(3, sender_id, 'messages_sent', message_id,
                    sender_id, 'contacts_written', receiver_id,
                    receiver_id, 'messages_received', message_id)""",
    )
    facts = feed_facts.union(message_facts).dropna(subset=["user_id", "about"])
    return facts.withColumn("activity_date", day_of("ts"))
