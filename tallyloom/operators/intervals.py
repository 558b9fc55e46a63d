"""Sessionization, overlap detection and range joins using equi-joins and time-bounded windows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.periods import day_of, floor_minutes
from tallyloom.operators.distinct import TIME_SPAN_AGGREGATES, count_distinct_events
from tallyloom.session import shuffle_partitions


def aggregate_bursts(
    events: DataFrame, key: str, gap_minutes: int, conditions: Mapping[str, str]
) -> DataFrame:
    """Aggregate events into ``first_ts``, ``last_ts`` and counts per key and time bucket.

    Each SQL condition yields a count of the distinct ``event_id`` values that match it. A bucket is
    as long as the session gap, so its events always belong to the same session. Each key produces
    at most one row per bucket, regardless of its event volume.
    """
    if gap_minutes < 1:
        raise ValueError("the gap between sessions must be at least a minute")
    bucketed = events.withColumn("_slot", floor_minutes("ts", gap_minutes))
    return count_distinct_events(
        bucketed, "event_id", [key, "_slot"], conditions, TIME_SPAN_AGGREGATES
    ).drop("_slot")


def sessionize_spans(spans: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Merge each key's spans that are at most ``gap_minutes`` apart into sessions numbered from 1.

    A span runs from ``first_ts`` to ``last_ts`` and may be a burst or an existing session. Its
    other columns are treated as counts and summed.
    """
    count_columns = [
        name for name in spans.columns if name not in (key, "first_ts", "last_ts")
    ]
    window = Window.partitionBy(key).orderBy("first_ts")
    max_prev_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_ts") <= max_prev_end + F.lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        spans.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("_starts").over(window))
        .groupBy(key, "session_number")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )


def join_within_windows(
    events: DataFrame, windows: DataFrame, key: str, bin_days: int = 1
) -> DataFrame:
    """Join events to time windows on ``key`` where ``opens <= ts < closes``.

    A date bin is added to the join key, which spreads a hot key's events across partitions and
    prunes windows that can't match. ``bin_days`` should be roughly the length of a window.
    Events are deduplicated before the join, so pass only the required columns.
    """

    def date_bin(ts_column: str) -> Column:
        return F.floor(F.unix_date(day_of(ts_column)) / bin_days)

    binned = windows.withColumn(
        "_bin", F.explode(F.sequence(date_bin("opens"), date_bin("closes")))
    )
    joined = (
        events.distinct().withColumn("_bin", date_bin("ts")).join(binned, [key, "_bin"])
    )
    return joined.filter("opens <= ts AND ts < closes").drop("_bin")


def find_overlapping_pairs(spans: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return each pair of overlapping spans per key once, as ``earlier`` and ``later`` structs.

    A span covers the integers in ``[start, end)``. Two spans overlap if and only if one contains
    the other's start, so starts are joined to covered positions. The cost scales with the number of
    overlapping pairs rather than quadratically with the number of spans per key.
    """
    spans = spans.filter("start < end")
    span = F.struct(*(name for name in spans.columns if name != key))
    # Positions after the latest start can't match, so stop there to bound very long spans.
    last_position = F.least(F.col("end") - 1, spans.agg(F.max("start")).scalar())
    exploded = spans.withColumn("_last", last_position).select(
        key, F.explode(F.sequence("start", "_last")).alias("_at"), span.alias("earlier")
    )
    starts = spans.select(key, F.col("start").alias("_at"), span.alias("later"))
    is_ordered = (
        f"earlier.start < later.start OR earlier.{id_column} < later.{id_column}"
    )
    # Even a small input can produce a very large number of pairs, so always repartition.
    partitioned = exploded.repartition(
        shuffle_partitions(spans.sparkSession), key, "_at"
    )
    return partitioned.join(starts, [key, "_at"]).filter(is_ordered).drop("_at")
