"""Approximate rolling active users from daily HyperLogLog sketches.

Daily distinct user counts are not additive, but sketches can be merged. The logs are therefore read
once, and any window is then computed from the sketches alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.series import get_period_bounds
from tallyloom.plans.app.activity import user_events

# 2**16 registers take at most 64 KB per day and give a standard error of 0.4%.
REGISTER_BITS = 16


def daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a ``sketch`` of active users for each day with activity."""
    grouped_by_date = user_events(feed, messages).groupBy("activity_date")
    return grouped_by_date.agg(
        F.hll_sketch_agg("user_id", REGISTER_BITS).alias("sketch")
    )


def merge_sketches(existing_sketches: DataFrame, new_sketches: DataFrame) -> DataFrame:
    """Merge both tables into one sketch per day. Users present in both are counted once."""
    grouped_by_date = existing_sketches.unionByName(new_sketches).groupBy(
        "activity_date"
    )
    return grouped_by_date.agg(F.hll_union_agg("sketch").alias("sketch"))


def rolling_audience(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct ``users`` for the rolling windows ending on each day.

    ``is_full`` is false for windows that start before the first sketch.
    """
    first_day, last_day = get_period_bounds(sketches, "activity_date")
    window_size = F.explode(F.lit(list(window_days))).alias("window_days")
    replicated_sketches = sketches.select("*", window_size).selectExpr(
        "sketch",
        "window_days",
        "activity_date",
        "explode(sequence(0, window_days - 1)) AS ahead",
    )
    # Add a row with a null sketch for each day and window size, so empty windows are preserved.
    date_spine = (
        sketches.agg(F.min("activity_date").alias("activity_date"))
        .select("*", window_size, F.datediff(last_day, "activity_date").alias("span"))
        .selectExpr(
            "window_days", "activity_date", "explode(sequence(0, span)) AS ahead"
        )
    )
    return (
        replicated_sketches.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("activity_date", F.date_add("activity_date", "ahead"))
        .filter(F.col("activity_date") <= last_day)
        .groupBy("activity_date", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
        .select(
            "activity_date",
            "window_days",
            (F.datediff("activity_date", first_day) + 1 >= F.col("window_days")).alias(
                "is_full"
            ),
            "users",
        )
    )
