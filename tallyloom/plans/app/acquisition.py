"""Cost per acquired user and per retained user, by channel and campaign."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_money, ratio
from tallyloom.functions.periods import day_of
from tallyloom.operators.lookup import join_lookup
from tallyloom.plans.app.activity import app_events, user_days


def attribute_users(
    users: DataFrame, clicks: DataFrame, lookback: timedelta
) -> DataFrame:
    """Assign each user a ``channel`` and ``campaign_id`` using last-click attribution.

    The attribution window runs from ``lookback`` before registration up to registration, inclusive.
    Ties go to the higher click id. Users without a qualifying click keep their profile's channel
    and have no campaign.
    """
    registrations = users.select("user_id", "registered_at")
    last_clicks = (
        join_lookup(clicks.drop("received_at"), registrations, "user_id", "click_id")
        .filter(
            F.expr("registered_at - ts").between(F.lit(timedelta(0)), F.lit(lookback))
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("ts", "click_id", "channel", "campaign_id")).alias("click"))
    )
    channel_expr = "if(click IS NULL, channel, click.channel) AS channel"
    attributed = users.join(last_clicks, "user_id", "left")
    return attributed.selectExpr(
        "user_id", "registered_at", channel_expr, "click.campaign_id"
    )


def channel_payback(
    spend: DataFrame,
    clicks: DataFrame,
    profiles: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    lookback: timedelta = timedelta(days=7),
    retention_window: tuple[int, int] = (7, 13),
) -> DataFrame:
    """Compute cost, users and retention per channel and campaign, with channel subtotals.

    ``is_total`` marks the subtotals. Only spend and sign-ups within the logs' date range count.
    ``retention_window`` is an inclusive range of days since registration. A user is retained if
    active on any day in it, and eligible if the logs cover all of it.
    """
    date_bounds = (
        app_events(feed, messages)
        .agg(F.min("activity_date"), F.max("activity_date"))
        .first()
    )
    new_users = profiles.filter(day_of("registered_at").between(*date_bounds))
    days_since_signup = F.datediff("activity_date", day_of("registered_at"))
    retained_activity = (
        user_days(feed, messages)
        .join(new_users, "user_id")
        .filter(days_since_signup.between(*retention_window))
    )
    users = (
        attribute_users(new_users, clicks, lookback)
        .join(
            retained_activity.selectExpr("user_id", "true AS came_back").distinct(),
            "user_id",
            "left",
        )
        .withColumn(
            "is_eligible",
            F.date_add(day_of("registered_at"), retention_window[1]) <= date_bounds[1],
        )
    )
    costs = spend.filter(F.col("spend_date").between(*date_bounds)).distinct()
    grouping_sets = [["channel", "campaign_id"], ["channel"]]
    return (
        users.unionByName(costs, allowMissingColumns=True)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (F.grouping("campaign_id") == 1).alias("is_total"),
            sum_money("cost").alias("cost"),
            F.count("user_id").alias("users"),
            F.count_if("is_eligible").alias("eligible_users"),
            F.expr("count_if(is_eligible AND came_back) AS retained_users"),
        )
        .withColumn("cost_per_user", ratio("cost", "users"))
        .withColumn("retention", ratio("retained_users", "eligible_users"))
        .withColumn("cost_per_retained_user", ratio("cost_per_user", "retention"))
    )
