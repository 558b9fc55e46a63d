"""An incrementally refreshed table of activity per user and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.hashing import fingerprint
from tallyloom.functions.periods import day_of
from tallyloom.operators.distinct import TIME_SPAN_AGGREGATES, count_distinct_events
from tallyloom.plans.app.activity import user_events
from tallyloom.sources.scratch import MaterializedTable
from tallyloom.sources.versioned import Batch, VersionedTable

EVENTS_SCHEMA = (
    "kind string, event_id bigint, user_id bigint, ts timestamp_ntz, activity_date date"
)
USER_DAYS_SCHEMA = """user_id bigint, activity_date date, views bigint, likes bigint,
    messages_sent bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"""
COUNTS = {
    "views": "kind = 'view'",
    "likes": "kind = 'like'",
    "messages_sent": "kind = 'message'",
}


class DailyActivity:
    """Maintains the ``user_days`` aggregate table and its source ``events`` under ``path``.

    Duplicates can't be detected from counts alone, so the events are stored as well, with the same
    daily partitioning. A load recomputes only the partitions it has rows for.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Logs are already roughly time-ordered, so only the shuffled counts need ``gather``.
        self._events = VersionedTable(
            spark, f"{path}/events", EVENTS_SCHEMA, "activity_date"
        )
        self._user_days = VersionedTable(
            spark, f"{path}/user_days", USER_DAYS_SCHEMA, "activity_date", gather=True
        )

    def read(self) -> DataFrame:
        return self._user_days.read()

    def finished_loads(self) -> list[str]:
        return [batch.source for batch in self._user_days.finished_batches()]

    def apply(self, load_name: str, feed: DataFrame, messages: DataFrame) -> None:
        """Apply a load, unless one with the same name has already completed. Loads may overlap.

        The recomputed partitions and the load record are committed atomically. If a run stops
        before the commit, the table is unchanged and the next run completes the load.
        """
        self._take_in(user_events(feed, messages), Batch(load_name))

    def apply_by_arrival(
        self, feed: DataFrame, messages: DataFrame, load_starts: Sequence[date]
    ) -> None:
        """Split the logs by arrival date at ``load_starts`` and apply the pending loads.

        Each load is named by its content fingerprint. The logs are read once to compute the
        fingerprints, and again to stage the pending loads.
        """
        start_dates = F.lit(list(load_starts)).cast("array<date>")
        load_index = F.size(
            F.filter(start_dates, lambda start: start <= day_of("received_at"))
        )
        events = user_events(feed, messages).select(
            *self._events.schema.names, load_index.alias("load")
        )
        fingerprints = (
            events.groupBy("load").agg(fingerprint(self._events.schema.names)).collect()
        )
        pending = {
            index: Batch(name)
            for index, name in sorted(fingerprints)
            if name not in self.finished_loads()
        }
        if pending:
            with MaterializedTable(
                events.filter(F.col("load").isin(*pending)), partition_by=["load"]
            ) as staged:
                for index, batch in pending.items():
                    self._take_in(staged.filter(F.col("load") == index), batch)

    def _take_in(self, events: DataFrame, batch: Batch) -> None:
        if self._user_days.has(batch):
            return
        # Re-appending events from an interrupted run is safe: duplicates are counted once.
        self._events.append(events)
        affected_events = self._events.read(
            self._events.partitions(written_in=self._events.version)
        )
        counts = count_distinct_events(
            affected_events,
            "event_id",
            ["user_id", "activity_date"],
            COUNTS,
            TIME_SPAN_AGGREGATES,
        )
        self._user_days.replace_partitions(counts, batch)
