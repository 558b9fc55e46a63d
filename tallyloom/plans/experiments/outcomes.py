"""Per-unit outcome metrics computed from website events.

Each unit's observation window lasts ``hours`` from its first assignment (start inclusive, end
exclusive), so all units are observed for equally long regardless of when they enrolled. Units
with no events are kept, with zero-valued metrics.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_money, ratio
from tallyloom.operators.intervals import join_within_windows
from tallyloom.operators.series import get_period_bounds
from tallyloom.plans.experiments.arms import ARMS
from tallyloom.plans.experiments.assignment import enrolled_units
from tallyloom.sources.scratch import store

UNIT_COLUMNS = ["user_id", "variant", "assigned_at"]
# Website steps in order of increasing funnel depth.
STEPS = ("view", "click", "signup", "purchase")
FUNNEL = ("view", "click", "purchase")


def unit_metrics(
    assignments: DataFrame, site_events: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute each unit's views, clicks, purchases, revenue and ``converted`` flag."""
    return _aggregate_per_unit(
        assignments,
        site_events.filter(F.col("step").isin(*FUNNEL)),
        timedelta(0),
        timedelta(hours=hours),
        *(F.expr(f"count_if(step = '{step}') AS {step}s") for step in FUNNEL),
        sum_money(F.expr("if(step = 'purchase', revenue, 0)")).alias("revenue"),
    ).withColumn("converted", F.col("purchases") > 0)


def unit_purchases(
    assignments: DataFrame, site_events: DataFrame, hours: int = 24
) -> DataFrame:
    """Compute each unit's ``revenue`` and ``converted`` flag, reading only purchase events."""
    purchases = site_events.filter("step = 'purchase'")
    return unit_metrics(assignments, purchases, hours).select(
        *UNIT_COLUMNS, "revenue", "converted"
    )


def revenue_with_history(
    assignments: DataFrame,
    site_events: DataFrame,
    hours: int = 24,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute each unit's ``revenue`` and its pre-assignment ``earlier_revenue``."""
    return _aggregate_per_unit(
        assignments,
        site_events.filter("step = 'purchase'"),
        timedelta(days=-lookback_days),
        timedelta(hours=hours),
        sum_money(F.expr("if(ts >= assigned_at, revenue, 0)")).alias("revenue"),
        sum_money(F.expr("if(ts < assigned_at, revenue, 0)")).alias("earlier_revenue"),
    )


def furthest_steps(
    assignments: DataFrame, site_events: DataFrame, hours: int = 24
) -> DataFrame:
    """Return the deepest step each unit reached, regardless of event order, or ``none``."""
    depth = F.coalesce(
        F.max(F.array_position(F.lit(list(STEPS)), F.col("step"))), F.lit(0)
    )
    furthest_step = F.get(F.lit(["none", *STEPS]), depth.cast("int")).alias(
        "furthest_step"
    )
    return _aggregate_per_unit(
        assignments, site_events, timedelta(0), timedelta(hours=hours), furthest_step
    )


def funnel(
    assignments: DataFrame,
    site_events: DataFrame,
    steps: Sequence[str] = FUNNEL,
    hours: int = 24,
) -> DataFrame:
    """Count the units per arm that reach each step strictly after reaching the previous one."""
    step_units = store(
        _windows(enrolled_units(assignments), timedelta(0), timedelta(hours=hours))
    )
    units_by_step = [
        step_units.select("variant", F.lit(0).alias("step_number"), "user_id")
    ]
    for step_number, step in enumerate(steps, start=1):
        events = site_events.filter(F.col("step") == step).select("user_id", "ts")
        step_units = store(
            join_within_windows(events, step_units, "user_id")
            .groupBy("user_id", "variant", "closes")
            .agg((F.min("ts") + F.lit(timedelta(microseconds=1))).alias("opens"))
        )
        units_by_step.append(
            step_units.select("variant", F.lit(step_number), "user_id")
        )

    # Add a null-user placeholder per arm and step so that steps with no users stay in the output.
    placeholder_rows = assignments.sparkSession.range(
        len(steps) + 1, numPartitions=1
    ).select(F.explode(F.lit(ARMS)), F.col("id").cast("int"), F.lit(None))
    step_window = Window.partitionBy("variant").orderBy("step_number")
    return (
        reduce(DataFrame.union, [*units_by_step, placeholder_rows])
        .groupBy("variant", "step_number")
        .agg(F.count("user_id").alias("users"))
        .select(
            "variant",
            "step_number",
            F.get(F.lit(list(steps)), F.col("step_number") - 1).alias("step"),
            "users",
            ratio("users", F.first("users").over(step_window)).alias("share_of_arm"),
            ratio("users", F.lag("users").over(step_window)).alias("share_of_previous"),
        )
        .filter("step_number > 0")
    )


def _windows(units: DataFrame, start: timedelta, end: timedelta) -> DataFrame:
    assigned_at = F.col("assigned_at")
    bounds = {"opens": assigned_at + F.lit(start), "closes": assigned_at + F.lit(end)}
    return units.withColumns(bounds)


def _aggregate_per_unit(
    assignments: DataFrame,
    events: DataFrame,
    start: timedelta,
    end: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each unit's distinct events between two offsets from its assignment time.

    A placeholder row is added per unit so that units with no events stay in the output.
    """
    units = enrolled_units(assignments)
    min_assigned_at, max_assigned_at = get_period_bounds(assignments, "assigned_at")
    in_time_range = F.col("ts").between(
        min_assigned_at + F.lit(start), max_assigned_at + F.lit(end)
    )
    events = events.filter(in_time_range).select(
        "event_id", "user_id", "step", "revenue", "ts"
    )
    bin_days = max((end - start).days, 1)
    unit_events = join_within_windows(
        events, _windows(units, start, end), "user_id", bin_days
    )
    return (
        unit_events.unionByName(units, allowMissingColumns=True)
        .groupBy(*UNIT_COLUMNS)
        .agg(*aggregates)
    )
