"""Estimate the incremental app usage from an advertising campaign.

A campaign drives sign-ups through one channel on the days it runs. The counterfactual baseline
assumes the channel's usual sign-up volume on those days, with the same activity by cohort age as
its earlier sign-ups. The impact is the campaign cohorts' usage above that baseline. No trend is
extrapolated, so the forecast error decays with cohort activity instead of growing over time.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import zero_if_null, ratio
from tallyloom.functions.periods import day_of
from tallyloom.functions.tails import normal_critical_value
from tallyloom.models.linear import DECIMALS
from tallyloom.operators.distinct import count_distinct_events
from tallyloom.operators.series import fill_calendar
from tallyloom.plans.app.activity import user_events
from tallyloom.sources.scratch import store

MIN_FITTED_DAYS = 7


def estimate_campaign_impact(
    feed: DataFrame,
    messages: DataFrame,
    profiles: DataFrame,
    start: date,
    channel: str = "ads",
    campaign_days: int = 1,
    half_life_days: float = 7,
    alpha: float = 0.05,
) -> DataFrame:
    """Return observed, expected and added usage per ``metric`` and logged day from ``start``.

    The metrics are users and actions. Baseline sign-ups are an exponentially weighted mean of all
    earlier logged days, with a half-life of ``half_life_days``. ``added_low`` and ``added_high``
    bound a confidence interval that covers variance in both sign-ups and user activity. Estimates
    are null with less than a week of history.
    """
    cohort = F.datediff(day_of("registered_at"), F.lit(start)).alias("cohort")
    signups = profiles.filter(F.col("channel") == channel).select("user_id", cohort)
    signups = signups.filter(F.col("cohort") < campaign_days)
    usage = store(_aggregate_usage_by_cohort(user_events(feed, messages), signups))
    daily_totals = store(_compute_daily_totals(usage, start))
    baseline = _estimate_baseline_usage(
        daily_totals, usage, signups, campaign_days, half_life_days
    )

    added = F.col("recruited") - F.col("ordinary")
    margin = normal_critical_value(alpha) * F.sqrt("variance")
    estimates = {
        "expected": F.col("observed") - added,
        "added": added,
        "added_low": added - margin,
        "added_high": added + margin,
        "cumulative_added": F.sum(added).over(
            Window.partitionBy("metric").orderBy("day")
        ),
    }
    has_history = F.col("first_day") <= -MIN_FITTED_DAYS
    return daily_totals.join(baseline, ["metric", "day"]).select(
        "metric",
        "activity_date",
        "observed",
        *(
            F.when(has_history, F.round(e, DECIMALS)).alias(name)
            for name, e in estimates.items()
        ),
    )


def _aggregate_usage_by_cohort(events: DataFrame, signups: DataFrame) -> DataFrame:
    """Sum per-user values and their squares by metric, day and cohort.

    Users not in ``signups`` have a null cohort.
    """
    action_filters = {"in_feed": "kind != 'message'", "sent": "kind = 'message'"}
    return (
        count_distinct_events(
            events, "event_id", ["user_id", "activity_date"], action_filters
        )
        .join(signups, "user_id", "left")
        .selectExpr(
            "*", "stack(2, 'users', 1L, 'actions', in_feed + sent) AS (metric, value)"
        )
        .groupBy("metric", "activity_date", "cohort")
        .agg(F.sum("value").alias("value"), F.sum(F.pow("value", 2)).alias("squares"))
    )


def _compute_daily_totals(usage: DataFrame, start: date) -> DataFrame:
    """Compute daily usage overall (``observed``) and for the campaign cohorts (``recruited``).

    ``level`` is the ratio of all other users' usage to its centred 7-day moving average, which
    captures weekends and outages.
    """
    totals = usage.groupBy("metric", "activity_date").agg(
        F.sum("value").alias("observed"),
        F.expr("sum(if(cohort >= 0, value, 0)) AS recruited"),
    )
    window = Window.partitionBy("metric").orderBy("day")
    other_usage = F.expr("observed - recruited")
    return (
        fill_calendar(totals, "activity_date", "day", by=["metric"])
        .withColumn("day", F.datediff("activity_date", F.lit(start)))
        .withColumn(
            "level",
            zero_if_null(
                ratio(other_usage, F.avg(other_usage).over(window.rowsBetween(-3, 3)))
            ),
        )
        .withColumn("first_day", F.min("day").over(window))
    )


def _estimate_baseline_usage(
    daily_totals: DataFrame,
    usage: DataFrame,
    signups: DataFrame,
    campaign_days: int,
    half_life_days: float,
) -> DataFrame:
    """Estimate the campaign cohorts' baseline (``ordinary``) and ``variance`` by metric and day."""
    # Include every cohort at every logged age, even those with no sign-ups or activity.
    cohort_grid = (
        daily_totals.withColumn("cohort", F.explode(F.sequence("first_day", "day")))
        .filter(F.col("cohort") < campaign_days)
        .join(
            signups.groupBy("cohort").agg(F.count("*").alias("signups")),
            "cohort",
            "left",
        )
        .join(usage, ["metric", "activity_date", "cohort"], "left")
        .fillna(0)
    )
    is_pre_campaign = F.col("cohort") < 0
    age_window = Window.partitionBy("metric", F.expr("day - cohort"))
    exposure, value, squares = (
        F.sum(F.when(is_pre_campaign, F.expr(sql))).over(age_window)
        for sql in ("signups * level", "value", "squares")
    )
    weight = F.when(
        is_pre_campaign & F.expr("day = cohort"),
        F.pow(2, F.col("cohort") / half_life_days),
    )
    weighted_sums = (
        F.sum(weight * n).over(Window.partitionBy("metric"))
        for n in (F.col("signups"), 1)
    )
    scale = zero_if_null(ratio(ratio(*weighted_sums) * F.col("level"), exposure))
    return (
        cohort_grid.withColumns(
            {"ordinary": scale * value, "variance": scale * (1 + scale) * squares}
        )
        .filter(~is_pre_campaign)
        .groupBy("metric", "day")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("variance").alias("variance"))
    )
