"""A unified view of both logs. Any feed action or sent message counts as user activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of

UNKNOWN = "unknown"
FEED_KIND = "if(action IN ('view', 'like'), action, 'other')"


def app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs without deduplicating, adding a ``kind`` of view, like, other or message.

    Each log has its own id sequence, so an event's key is ``kind`` and ``event_id`` together.
    """
    feed_events = feed.selectExpr(
        f"{FEED_KIND} AS kind", "event_id", "user_id", "ts", "received_at"
    )
    message_events = messages.selectExpr(
        "'message'", "message_id", "sender_id", "ts", "received_at"
    )
    return feed_events.union(message_events).withColumn("activity_date", day_of("ts"))


def user_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``app_events`` with a non-null ``user_id``."""
    return app_events(feed, messages).filter("user_id IS NOT NULL")


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per user and active day."""
    return user_events(feed, messages).select("user_id", "activity_date").distinct()


def or_unknown(attribute: str) -> Column:
    """Return a profile column, defaulting to ``UNKNOWN`` if the value or profile is missing."""
    return F.coalesce(attribute, F.lit(UNKNOWN)).alias(attribute)
