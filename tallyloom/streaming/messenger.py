"""Streaming aggregation of hourly messenger activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import day_of, period_start
from tallyloom.sources.versioned import Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import SeenIds

HOURLY_SCHEMA = "day date, window_start timestamp_ntz, messages bigint, senders binary, receivers binary"
SKETCH_COLUMNS = {"senders": "sender_id", "receivers": "receiver_id"}
# 2**14 registers take at most 16 KB per sketch and give a standard error of 0.8%.
REGISTER_BITS = 14


class MessengerActivity:
    """Exact message counts and approximate distinct senders and receivers per hour.

    The ``hours`` table under ``path`` stores senders and receivers as HyperLogLog sketches.
    Late rows are merged into them and are never dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._seen = SeenIds(spark, f"{path}/seen")
        self._hours = VersionedTable(
            spark, f"{path}/hours", HOURLY_SCHEMA, "day", gather=True
        )

    def read(self) -> DataFrame:
        estimates = (F.hll_sketch_estimate(name).alias(name) for name in SKETCH_COLUMNS)
        return self._hours.read().select("window_start", "messages", *estimates)

    def start(
        self, messages: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        events = messages.select(
            period_start("ts", "hour").alias("window_start"),
            F.lit("message").alias("kind"),
            F.col("message_id").alias("id"),
            *SKETCH_COLUMNS.values(),
        )
        return [
            start_foreach_batch(
                events, f"{self._path}/checkpoint", self._upsert, trigger
            )
        ]

    def _upsert(self, events: DataFrame, batch: Batch) -> None:
        new_ids = self._seen.add(events, batch)
        affected_events = events.withColumn("day", day_of("window_start")).filter(
            F.col("day").isin(new_ids.days)
        )
        sketches = affected_events.groupBy("day", "window_start").agg(
            *(
                F.hll_sketch_agg(id_col, REGISTER_BITS).alias(name)
                for name, id_col in SKETCH_COLUMNS.items()
            )
        )
        increments = new_ids.counts(messages="message").join(
            sketches, ["day", "window_start"]
        )
        merged = (
            self._hours.read(new_ids.days)
            .unionByName(increments)
            .groupBy("day", "window_start")
            .agg(
                F.sum("messages").alias("messages"),
                *(F.hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS),
            )
        )
        self._hours.replace_partitions(merged, batch)
