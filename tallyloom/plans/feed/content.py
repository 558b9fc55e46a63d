"""View and like metrics for feed content.

Action matching is case-sensitive, so ``VIEW`` is neither a view nor a like. All metrics count
duplicate events once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio
from tallyloom.functions.periods import Grain, micros_between, period_start
from tallyloom.operators.dedupe import dedupe, drop_duplicates_by_id
from tallyloom.operators.distinct import count_distinct_ids
from tallyloom.operators.grouping import aggregate_with_single_shuffle
from tallyloom.operators.lookup import join_lookup
from tallyloom.operators.ordered import fold_ordered, max_fold

# Post age bands, each mapped to its exclusive upper bound.
AGE_BANDS = {
    "before": timedelta(0),
    "0-1h": timedelta(hours=1),
    "1-6h": timedelta(hours=6),
    "6-24h": timedelta(days=1),
    "1-3d": timedelta(days=3),
    "3-7d": timedelta(days=7),
}
OLDEST_BAND = "7d+"


def view_and_like_ids() -> dict[str, Column]:
    """Return the id expressions that ``count_distinct_ids`` needs to count views and likes."""
    return {
        "views": F.expr("if(action = 'view', event_id, NULL)"),
        "likes": F.expr("if(action = 'like', event_id, NULL)"),
    }


def engagement(feed: DataFrame, grain: Grain = "day") -> DataFrame:
    """Count views, likes, active users and distinct posts per period."""
    period = period_start("ts", grain).alias("activity_date")
    counts = count_distinct_ids(
        feed, [period], **view_and_like_ids(), users="user_id", posts="post_id"
    )
    return counts.withColumn("likes_per_view", ratio("likes", "views"))


def top_posts(feed: DataFrame, posts: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most viewed posts, breaking ties by lowest post id.

    Deleted posts are kept with a null topic. Likes and viewers are counted only for the top ``k``.
    """
    views = feed.filter("action = 'view' AND post_id IS NOT NULL")
    rank_order = [F.desc("views"), "post_id"]
    top_k = (
        count_distinct_ids(views, ["post_id"], views="event_id")
        .orderBy(*rank_order)
        .limit(k)
    )
    counts = count_distinct_ids(
        feed.join(F.broadcast(top_k), "post_id", "left_semi"),
        ["post_id"],
        **view_and_like_ids(),
        viewers=F.expr("if(action = 'view', user_id, NULL)"),
    )
    topics = posts.join(F.broadcast(top_k), "post_id", "left_semi")
    return counts.join(topics, "post_id", "left").select(
        "post_id",
        F.row_number().over(Window.orderBy(*rank_order)).alias("view_rank"),
        "topic",
        "views",
        "likes",
        "viewers",
        ratio("likes", "views").alias("likes_per_view"),
    )


def author_reach(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Count posts, views, likes and distinct viewers per author."""
    post_authors = posts.filter("author_id IS NOT NULL").select("post_id", "author_id")
    events = _join_posts(feed, post_authors, "user_id")
    counts = count_distinct_ids(
        events.unionByName(post_authors, allowMissingColumns=True),
        ["author_id"],
        posts=F.expr("if(event_id IS NULL, post_id, NULL)"),
        **view_and_like_ids(),
        viewers=F.expr("if(action = 'view', user_id, NULL)"),
    )
    return counts.withColumn("likes_per_view", ratio("likes", "views"))


def engagement_by_age(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Count views and likes per topic and post age band, excluding deleted posts."""
    band_cases = [
        F.when(F.col("age") < F.lit(end), name) for name, end in AGE_BANDS.items()
    ]
    age_band = F.coalesce(*band_cases, F.lit(OLDEST_BAND)).alias("age_band")
    events = _join_posts(feed, posts.select("post_id", "topic", "published_at"), "ts")
    events_with_age = events.withColumn("age", F.col("ts") - F.col("published_at"))
    counts = count_distinct_ids(
        events_with_age, ["topic", age_band], **view_and_like_ids(), posts="post_id"
    )
    topic_views = F.sum("views").over(Window.partitionBy("topic"))
    return counts.withColumns(
        {
            "likes_per_view": ratio("likes", "views"),
            "view_share": ratio("views", topic_views),
        }
    )


def first_actions(feed: DataFrame) -> DataFrame:
    """Return the earliest event and the total occurrence count per user, post and action."""
    keys = ["user_id", "post_id", "action"]

    def get_first_with_count(df: DataFrame) -> DataFrame:
        events = drop_duplicates_by_id(
            df, "event_id", *keys, "ts", "received_at", sort_by=keys
        )
        return dedupe(events, keys, ["ts", "event_id"], count_as="occurrences")

    first_events = aggregate_with_single_shuffle(feed, keys, get_first_with_count)
    return first_events.select(*keys, "event_id", "ts", "received_at", "occurrences")


def attribute_likes(feed: DataFrame) -> DataFrame:
    """Attribute each like to the user's latest view of the post at or before the like, if any.

    Likes with a null user or post are kept but remain unmatched.
    """
    event_filter = "action = 'like' OR action = 'view' AND user_id IS NOT NULL AND post_id IS NOT NULL"
    is_like = F.expr("action = 'like' AS is_like")
    events = drop_duplicates_by_id(
        feed.filter(event_filter), "event_id", "user_id", "post_id", "ts", is_like
    )
    with_latest_view = fold_ordered(
        events,
        keys=["user_id", "post_id"],
        order=["ts", "is_like", "event_id"],
        before={"view": max_fold(F.expr("if(is_like, NULL, struct(ts, event_id))"))},
    )
    return with_latest_view.filter("is_like").select(
        F.col("event_id").alias("like_id"),
        "user_id",
        "post_id",
        F.col("ts").alias("liked_at"),
        F.col("view.event_id").alias("view_id"),
        micros_between("view.ts", "ts").alias("delay_us"),
    )


def _join_posts(feed: DataFrame, posts: DataFrame, *extra_cols: str) -> DataFrame:
    """Join view and like events to ``posts``, also keeping ``extra_cols`` from the feed."""
    events = feed.filter("action IN ('view', 'like')")
    projected = events.select("event_id", "post_id", "action", *extra_cols)
    return join_lookup(projected, posts, "post_id", "event_id")
