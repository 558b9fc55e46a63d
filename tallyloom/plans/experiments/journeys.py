"""Clickstream analysis of transitions between website steps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import exact_mean, ratio
from tallyloom.operators.dedupe import drop_duplicates_by_id
from tallyloom.operators.ordered import fold_ordered, lowest
from tallyloom.plans.experiments.outcomes import STEPS


def transitions(site_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Compute the count, share and mean duration of each step-to-step transition.

    Each user's events are ordered by timestamp, then event id. If no step follows within
    ``gap_minutes``, the session ends and the next step is ``exit``.
    """
    valid_events = site_events.filter(
        F.col("user_id").isNotNull() & F.col("step").isin(*STEPS)
    )
    with_next_event = fold_ordered(
        drop_duplicates_by_id(valid_events, "event_id", "user_id", "ts", "step"),
        keys=["user_id"],
        order=["ts", "event_id"],
        after={"next": lowest(F.struct("ts", "event_id", "step"))},
    )
    gap = F.col("next.ts") - F.col("ts")
    is_same_session = gap <= F.lit(timedelta(minutes=gap_minutes))
    next_step = F.when(is_same_session, F.col("next.step")).otherwise("exit")
    return (
        with_next_event.groupBy("step", next_step.alias("next_step"))
        .agg(
            F.count("*").alias("events"),
            exact_mean(F.when(is_same_session, gap.cast("decimal(18,6)"))).alias(
                "mean_seconds"
            ),
        )
        .withColumn(
            "share", ratio("events", F.sum("events").over(Window.partitionBy("step")))
        )
    )
