"""Streaming booking totals per hotel and arrival month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.periods import period_start
from tallyloom.plans.bookings.changes import (
    change_states,
    latest_states,
    snapshot_states,
    open_state_log,
)
from tallyloom.sources.scratch import MaterializedTable
from tallyloom.sources.versioned import Batch, VersionedTable
from tallyloom.streaming.queries import AVAILABLE_NOW, Trigger, start_foreach_batch
from tallyloom.streaming.tallies import adjust_totals, union_with_sign

GROUP_KEYS = ["hotel", "month_start"]
TOTALS_SCHEMA = """hotel string, month_start date, bookings bigint, cancellations bigint,
    nights_sold bigint, expected_revenue decimal(38,2)"""


class BookingTotals:
    """Aggregates bookings, cancellations, nights and expected revenue in ``totals`` under ``path``.

    Each micro-batch looks up the changed bookings in ``states``, retracts their previous
    contributions from the totals and adds the new ones. Only the affected months are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._states = open_state_log(spark, f"{path}/states")
        self._totals = VersionedTable(
            spark, f"{path}/totals", TOTALS_SCHEMA, "month_start"
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def begin_with(self, snapshot: DataFrame) -> None:
        """Load the initial bookings snapshot once. A different snapshot is rejected afterwards."""
        self._states.start_with(states := snapshot_states(snapshot))
        deltas = _contributions(states.withColumn("sign", F.lit(1)))
        adjust_totals(self._totals, GROUP_KEYS, deltas, Batch("snapshot"))

    def start(
        self, changes: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                changes, f"{self._path}/checkpoint", self._update, trigger
            )
        ]

    def _update(self, changes: DataFrame, batch: Batch) -> None:
        # Commit the totals first: the previous states are unavailable once the changes are applied.
        incoming_states = change_states(changes)
        with MaterializedTable(
            latest_states(self._states.matching(changes))
        ) as previous_states:
            signed_states = union_with_sign(
                previous_states,
                latest_states(previous_states.unionByName(incoming_states)),
            )
            adjust_totals(
                self._totals, GROUP_KEYS, _contributions(signed_states), batch
            )
        self._states.add(incoming_states, batch)


def _contributions(states: DataFrame) -> DataFrame:
    return states.filter("NOT is_deleted").select(
        "sign",
        "hotel",
        period_start("arrival_date", "month").alias("month_start"),
        F.lit(1).alias("bookings"),
        F.expr("if(is_canceled, 1, 0) AS cancellations"),
        F.expr("if(is_canceled, 0, coalesce(nights, 0L)) AS nights_sold"),
        F.expr(
            "if(is_canceled, 0, coalesce(nights * nightly_rate, 0)) AS expected_revenue"
        ),
    )
