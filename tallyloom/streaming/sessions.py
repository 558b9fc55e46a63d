"""Streaming sessionization of feed and messenger events."""

from contextlib import nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import within_interval, day_of, floor_minutes
from tallyloom.operators.intervals import sessionize_spans
from tallyloom.plans.app.activity import user_events
from tallyloom.sources.scratch import cached_on_disk
from tallyloom.sources.versioned import Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import SeenIds, union_with_sign

SESSIONS_SCHEMA = """user_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, feed_events bigint,
    messages_sent bigint, end_date date, sign bigint"""


class AppSessions:
    """Incrementally maintained user sessions, stored in the ``sessions`` table under ``path``.

    An event is included if its device time is within ``tolerance`` of its arrival time. A late
    event can extend a session or merge two, so each batch merges its events with the recent
    sessions of the affected users. The table is a changelog: a ``sign`` of 1 inserts a session,
    -1 retracts it, and ``read`` returns the net result. Unlike ``session_window``, which would
    delay every session until the tolerance has passed, this makes open sessions queryable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = 30,
        tolerance: timedelta = timedelta(hours=24),
    ):
        self._path = path
        self._gap_minutes = gap_minutes
        self._tolerance = tolerance
        self._seen = SeenIds(spark, f"{path}/seen")
        self._sessions = VersionedTable(
            spark,
            f"{path}/sessions",
            SESSIONS_SCHEMA,
            partition_by="end_date",
            gather=True,
        )

    def read(self) -> DataFrame:
        return _net_changes(self._sessions.read()).drop("end_date", "sign")

    def start(
        self, feed: DataFrame, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        within_tolerance = within_interval("ts", "received_at", self._tolerance)
        # Duplicates of an event share its arrival date, so ids are deduplicated within that day.
        events = (
            user_events(feed, messages)
            .filter(within_tolerance)
            .selectExpr(
                "cast(date(received_at) AS timestamp_ntz) AS window_start",
                "if(kind = 'message', kind, 'feed') AS kind",
                "event_id AS id",
                "user_id",
                "ts",
            )
        )
        return [
            start_foreach_batch(
                events, f"{self._path}/checkpoint", self._merge, trigger
            )
        ]

    def _merge(self, events: DataFrame, batch: Batch) -> None:
        new_ids = self._seen.add(events, batch)
        # New spans and existing sessions are both reused, so cache them. Partitioning both by
        # user lets them merge without another shuffle.
        new_spans = self._spans_of(new_ids.among(events)).repartition("user_id")
        with cached_on_disk(new_spans):
            days = self._days_reached(new_spans)
            user_changelog = (
                self._sessions.read(days)
                .join(new_spans, "user_id", "semi")
                .repartition("user_id")
            )
            existing = _net_changes(user_changelog).drop("end_date", "sign")
            # With no existing sessions, caching would hide the empty relation from the optimizer.
            with cached_on_disk(existing) if days else nullcontext():
                merged = sessionize_spans(
                    existing.unionByName(new_spans), "user_id", self._gap_minutes
                )
                changes = _net_changes(
                    union_with_sign(existing, merged.drop("session_number"))
                )
                self._sessions.append(
                    changes.withColumn("end_date", day_of("last_ts")), batch
                )
        self._sessions.compact(_net_changes)

    def _spans_of(self, events: DataFrame) -> DataFrame:
        # Events in the same gap-sized time bucket share a session, so pre-aggregating them
        # leaves few spans even for a hot user.
        time_bucket = floor_minutes("ts", self._gap_minutes).alias("slot")
        return (
            events.groupBy("user_id", time_bucket)
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.expr("count_if(kind = 'feed') AS feed_events"),
                F.expr("count_if(kind = 'message') AS messages_sent"),
            )
            .drop("slot")
        )

    def _days_reached(self, spans: DataFrame) -> list[date]:
        """Return the partitions whose sessions may end late enough to merge with a span."""
        stored_days = self._sessions.partitions()
        lookback_day = day_of(
            F.col("first_ts") - F.lit(timedelta(minutes=self._gap_minutes))
        )
        if stored_days and (
            earliest := spans.select(lookback_day.alias("day")).orderBy("day").first()
        ):
            return [day for day in stored_days if day >= earliest.day]
        return []


def _net_changes(signed: DataFrame) -> DataFrame:
    """Sum ``sign`` per distinct row, dropping rows whose inserts and retractions cancel out."""
    netted = signed.groupBy(*signed.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return netted.filter("sign != 0")
