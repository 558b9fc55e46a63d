"""Streaming feed engagement metrics over tumbling windows (15 minutes by default)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.numbers import ratio
from tallyloom.functions.periods import within_interval, floor_minutes
from tallyloom.plans.app.activity import FEED_KIND
from tallyloom.sources.versioned import Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import SeenIds, merge_totals

WINDOWS_SCHEMA = """day date, window_start timestamp_ntz, views bigint, likes bigint, users bigint,
    likes_per_view double"""


class FeedEngagement:
    """Counts views, likes and exact distinct users per window in ``windows`` under ``path``.

    An event is counted if its device timestamp is within ``tolerance`` of ``received_at``,
    regardless of how late its file arrives. All other events are quarantined in ``off_time``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 15,
        tolerance: timedelta = timedelta(hours=1),
    ):
        self._path = path
        self._window_minutes = window_minutes
        self._tolerance = tolerance
        self._seen = SeenIds(spark, f"{path}/seen")
        self._windows = VersionedTable(
            spark, f"{path}/windows", WINDOWS_SCHEMA, "day", gather=True
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("day")

    def start(
        self, feed: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        is_on_time = within_interval("ts", "received_at", self._tolerance)
        windowed_ids = feed.filter(is_on_time).select(
            floor_minutes("ts", self._window_minutes).alias("window_start"),
            F.expr(f"stack(2, {FEED_KIND}, event_id, 'user', user_id) AS (kind, id)"),
        )
        quarantine_writer = (
            feed.filter(~is_on_time).writeStream.trigger(**trigger).format("parquet")
        )
        checkpoint_dir = f"{self._path}/checkpoints"
        return [
            start_foreach_batch(
                windowed_ids.dropna(),
                f"{checkpoint_dir}/windows",
                self._update,
                trigger,
            ),
            quarantine_writer.start(
                f"{self._path}/off_time",
                checkpointLocation=f"{checkpoint_dir}/off_time",
            ),
        ]

    def _update(self, windowed_ids: DataFrame, batch: Batch) -> None:
        new_ids = self._seen.add(windowed_ids, batch)
        deltas = new_ids.counts(views="view", likes="like", users="user")
        window_totals = merge_totals(
            self._windows.read(new_ids.days), deltas, ["day", "window_start"]
        )
        window_metrics = window_totals.withColumn(
            "likes_per_view", ratio("likes", "views")
        )
        self._windows.replace_partitions(window_metrics, batch)
