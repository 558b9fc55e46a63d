"""Streaming totals for the running experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import day_of
from tallyloom.plans.experiments.outcomes import unit_purchases
from tallyloom.sources.keyed_log import KeyedLog
from tallyloom.sources.scratch import MaterializedTable
from tallyloom.sources.versioned import COMPACT_EVERY, Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import adjust_totals, union_with_sign

# All rows have a user_id. Assignments populate variant and assigned_at, and purchases the rest.
FACTS_SCHEMA = """user_id bigint, variant string, assigned_at timestamp_ntz, event_id bigint, step string,
    revenue decimal(18,2), ts timestamp_ntz"""
TOTALS_SCHEMA = """variant string, assignment_date date, users bigint, conversions bigint,
    revenue decimal(38,2)"""


class ExperimentMonitor:
    """Aggregates users, conversions and revenue per variant and assignment date.

    Late data can change a user's outcome: an earlier assignment shifts their conversion window and
    a second variant excludes them. Assignments and purchases are therefore retained in ``facts``.
    Each micro-batch computes the old and new outcomes for the affected users only and applies the
    delta to ``totals`` under ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: int = 24,
        compact_every: int = COMPACT_EVERY,
    ):
        self._path = path
        self._hours = hours
        self._schema = StructType.fromDDL(FACTS_SCHEMA)
        self._facts = KeyedLog(
            spark,
            f"{path}/facts",
            self._schema,
            "user_id",
            DataFrame.distinct,
            compact_every,
        )
        self._totals = VersionedTable(
            spark, f"{path}/totals", TOTALS_SCHEMA, "assignment_date"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def start(
        self,
        assignments: DataFrame,
        site_events: DataFrame,
        trigger: Trigger = AVAILABLE_NOW,
    ) -> list[StreamingQuery]:
        purchases = site_events.filter("step = 'purchase' AND user_id IS NOT NULL")
        facts = assignments.unionByName(purchases, allowMissingColumns=True)
        facts = facts.select(*self._schema.names)
        return [
            start_foreach_batch(
                facts, f"{self._path}/checkpoint", self._update, trigger
            )
        ]

    def _update(self, new_facts: DataFrame, batch: Batch) -> None:
        # Commit the totals first: the delta can only be computed before the new facts are appended.
        with MaterializedTable(self._facts.matching(new_facts)) as existing_facts:
            deltas = self._outcomes(
                union_with_sign(existing_facts, existing_facts.unionByName(new_facts))
            )
            adjust_totals(self._totals, ["variant", "assignment_date"], deltas, batch)
        self._facts.add(new_facts, batch)

    def _outcomes(self, signed_facts: DataFrame) -> DataFrame:
        """Compute outcomes, treating a user before and after the batch as separate units."""
        facts = signed_facts.withColumn("user_id", F.struct("user_id", "sign"))
        assignments = facts.filter("variant IS NOT NULL")
        return unit_purchases(assignments, facts, self._hours).select(
            "user_id.sign",
            "variant",
            day_of("assigned_at").alias("assignment_date"),
            F.lit(1).alias("users"),
            F.col("converted").cast("int").alias("conversions"),
            "revenue",
        )
