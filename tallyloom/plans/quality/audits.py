"""Audits of event log delivery and referential integrity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.functions.periods import day_of, interval_micros
from tallyloom.operators.distinct import count_distinct_events


def delivery_audit(
    events: DataFrame,
    id_col: str,
    user_col: str,
    late_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Report duplicates, missing users, late arrivals and forward clock skew per day of ``ts``.

    ``deliveries`` counts raw rows; all other counts are deduplicated by event id.
    """
    delay = F.col("received_at") - F.col("ts")
    flagged = events.withColumns(
        {"event_date": day_of("ts"), "is_late": delay > F.lit(late_after)}
    )
    conditions = {
        "event_count": "true",
        "missing_user": f"{user_col} IS NULL",
        "late_events": "is_late",
        "clock_ahead_events": "received_at < ts",
    }
    extra_aggs = {"deliveries": (F.sum, F.lit(1)), "max_delay": (F.max, delay)}
    return count_distinct_events(
        flagged, id_col, ["event_date"], conditions, extra_aggs
    ).select(
        "event_date",
        "deliveries",
        *conditions,
        interval_micros("max_delay").alias("max_delay_us"),
    )


def orphan_audit(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Return one row counting foreign keys in ``child`` that are null or missing from ``parent``.

    Both inputs must contain only the key column. Rows are pre-aggregated by key, so each key
    appears once in the join.
    """
    key_counts = child.toDF("id").groupBy("id").count()
    parent_keys = parent.toDF("id").distinct().withColumn("is_known", F.lit(True))
    is_orphan = F.expr("id IS NOT NULL AND is_known IS NULL")
    return key_counts.join(parent_keys, "id", "left").agg(
        sum_or_zero("count").alias("row_count"),
        sum_or_zero(F.when(F.col("id").isNull(), F.col("count"))).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )
