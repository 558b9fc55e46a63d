"""Active users, audience breakdowns and retention. All counts are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import zero_if_null, ratio
from tallyloom.functions.periods import Grain, day_of, period_start
from tallyloom.operators.distinct import (
    count_bits,
    count_distinct_events,
    bitmap_bit_mask,
    bitmap_word_index,
)
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.series import get_period_bounds
from tallyloom.plans.app.activity import app_events, or_unknown, user_days, user_events
from tallyloom.sources.scratch import store


def active_users(
    feed: DataFrame,
    messages: DataFrame,
    grains: Sequence[Grain] = ("day", "week", "month"),
) -> DataFrame:
    """Count feed, messenger and app-wide active users per period, at daily grain or coarser."""
    periods = [
        F.struct(
            F.lit(g).alias("grain"),
            period_start("activity_date", g).alias("period_start"),
        )
        for g in grains
    ]
    period_bitmaps = (
        _user_bitmaps(feed, messages)
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "word")
        .agg(F.bit_or("feed").alias("feed"), F.bit_or("messenger").alias("messenger"))
    )
    services = {"feed": "feed", "messenger": "messenger", "app": "feed | messenger"}
    return (
        period_bitmaps.groupBy("grain", "period_start")
        .agg(
            *(
                count_bits(F.expr(bitmap)).alias(service)
                for service, bitmap in services.items()
            )
        )
        .unpivot(["grain", "period_start"], list(services), "service", "users")
        .filter("users > 0")
        .select("service", "grain", "period_start", "users")
    )


def overlap(feed: DataFrame, messages: DataFrame, grain: Grain = "day") -> DataFrame:
    """Count the users of only the feed, only the messenger, and both, per period."""
    segments = {
        "feed_only": "feed & ~messenger",
        "messenger_only": "messenger & ~feed",
        "both_services": "feed & messenger",
    }
    return (
        _user_bitmaps(feed, messages, grain)
        .groupBy("activity_date")
        .agg(
            *(
                count_bits(F.expr(bitmap)).alias(segment)
                for segment, bitmap in segments.items()
            )
        )
    )


def _user_bitmaps(
    feed: DataFrame, messages: DataFrame, grain: Grain = "day"
) -> DataFrame:
    """Build active-user bitmaps per period and service, with 64 users per word."""
    return (
        user_events(feed, messages)
        .withColumn("bit", bitmap_bit_mask("user_id"))
        .groupBy(
            period_start("ts", grain).alias("activity_date"),
            bitmap_word_index("user_id").alias("word"),
        )
        .agg(
            F.expr("bit_or(if(kind = 'message', 0, bit)) AS feed"),
            F.expr("bit_or(if(kind = 'message', bit, 0)) AS messenger"),
        )
    )


def active_days_distribution(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each month's users by number of active days, with the share having at least that many.

    An average hides whether the app has a core of daily users or only many occasional ones.
    """
    month_window = Window.partitionBy("month_start")
    cumulative_users = F.sum("users").over(month_window.orderBy(F.desc("active_days")))
    return (
        user_events(feed, messages)
        .groupBy("user_id", period_start("ts", "month").alias("month_start"))
        .agg(
            F.expr(
                "bit_count(bit_or(shiftleft(1L, day(activity_date)))) AS active_days"
            )
        )
        .groupBy("month_start", "active_days")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "share_at_least", ratio(cumulative_users, F.sum("users").over(month_window))
        )
    )


def breakdown(
    feed: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    dims: Sequence[str] = ("segment", "country", "os"),
) -> DataFrame:
    """Count users and actions for every combination of profile dimensions, with all subtotals.

    ``grouping_level`` has one bit for each of ``dims``, most significant first, set when that
    dimension is rolled up. This distinguishes a subtotal from a group whose value is null.
    """
    action_filters = {
        "feed_events": "kind != 'message'",
        "messages_sent": "kind = 'message'",
    }
    per_user = count_distinct_events(
        user_events(feed, messages), "event_id", ["user_id"], action_filters
    )
    per_user = per_user.withColumn("active_users", F.lit(1))
    # Each user is in one finest-grain group, so counts are additive and can be summed before cubing.
    measures = ["active_users", *action_filters]
    sums = [F.sum(measure).alias(measure) for measure in measures]
    preaggregated = per_user.join(profiles, "user_id", "left").groupBy(*dims).agg(*sums)
    level = F.grouping_id().cast("int").alias("grouping_level")
    return (
        preaggregated.cube(*dims)
        .agg(level, *sums)
        .select("grouping_level", *dims, *measures)
    )


def top_audience_changes(
    feed: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    dims: Sequence[str] = ("country", "os"),
    k: int = 3,
) -> DataFrame:
    """Return each day's top ``k`` audience slices by absolute week-over-week change in users."""
    daily_counts = store(
        user_days(feed, messages)
        .join(profiles, "user_id", "left")
        .groupBy("activity_date", *map(or_unknown, dims))
        .count()
    )
    # Emit each count for its own date and for a week later, when the slice may have no users.
    stack_expr = "stack(2, activity_date, count, 0L, activity_date + 7, 0L, count)"
    first_day, last_day = get_period_bounds(daily_counts, "activity_date")
    changes = (
        daily_counts.selectExpr(
            *dims, f"{stack_expr} AS (activity_date, users, users_week_ago)"
        )
        .filter(F.col("activity_date").between(F.date_add(first_day, 7), last_day))
        .groupBy("activity_date", *dims)
        .agg(
            F.sum("users").alias("users"),
            F.sum("users_week_ago").alias("users_week_ago"),
        )
        .withColumn("user_change", F.expr("users - users_week_ago"))
        .filter("user_change != 0")
        .withColumn(
            "total_change",
            F.sum("user_change").over(Window.partitionBy("activity_date")),
        )
    )
    order_by = [F.abs("user_change").desc(), *dims]
    return top_per_group(changes, ["activity_date"], order_by, k, "driver_rank").select(
        "activity_date", "driver_rank", *changes.columns[1:]
    )


def retention_after_signup(
    feed: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    by: str = "channel",
    max_days: int = 30,
) -> DataFrame:
    """Compute day-N retention for weekly sign-up cohorts, for N from 0 to ``max_days``.

    A user is eligible for day N only if the logs cover both their registration and that day.
    """
    first_day, last_day = get_period_bounds(app_events(feed, messages), "activity_date")
    signup_date = day_of("registered_at")
    cohort_users = profiles.filter(signup_date.between(first_day, last_day)).select(
        "user_id",
        signup_date.alias("joined_on"),
        F.least(F.datediff(last_day, signup_date), F.lit(max_days)).alias(
            "days_observed"
        ),
        # Wrapping the join key in a struct makes the join null-safe.
        F.struct(
            by, period_start(signup_date, "week").alias("registration_week")
        ).alias("cohort"),
    )
    eligible_counts = (
        cohort_users.groupBy("cohort", "days_observed")
        .count()
        .selectExpr(
            "cohort", "count", "explode(sequence(0, days_observed)) AS days_since"
        )
        .groupBy("cohort", "days_since")
        .agg(F.sum("count").alias("eligible_users"))
    )
    active_counts = (
        user_days(feed, messages)
        .join(cohort_users, "user_id")
        .withColumn("days_since", F.datediff("activity_date", "joined_on"))
        .filter(F.col("days_since").between(0, max_days))
        .groupBy("cohort", "days_since")
        .count()
    )
    return eligible_counts.join(active_counts, ["cohort", "days_since"], "left").select(
        "cohort.*",
        "days_since",
        "eligible_users",
        zero_if_null("count").alias("active_users"),
        ratio(zero_if_null("count"), "eligible_users").alias("retention"),
    )
