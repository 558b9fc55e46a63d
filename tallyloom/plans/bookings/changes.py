"""Apply change data capture (CDC) records to the bookings table.

Changes can be late or duplicated. They are ordered by ``changed_at`` and then ``change_id``, with
the initial snapshot first. Each change holds the full booking row, so the latest change wins.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.hashing import fingerprint
from tallyloom.operators.dedupe import dedupe
from tallyloom.operators.ordered import fold_slices, max_fold, lowest, total
from tallyloom.operators.skew import slice_groups
from tallyloom.sources.keyed_log import KeyedLog, bucket_of
from tallyloom.sources.schemas import (
    BOOKING_FIELDS,
    BOOLEAN,
    ID,
    INTEGER,
    TIMESTAMP,
    SCHEMAS,
    build_schema,
)
from tallyloom.sources.versioned import COMPACT_EVERY, Batch, VersionedTable

# Booking state. Snapshot rows have null changed_at and change_id, so they sort before any change.
STATE_SCHEMA = build_schema(
    booking_id=ID,
    **BOOKING_FIELDS,
    is_deleted=BOOLEAN,
    changed_at=TIMESTAMP,
    change_id=ID,
)
STATE_ORDER = ["changed_at", "change_id"]
VERSIONED_COLUMNS = ["arrival_date", "nights", "nightly_rate", "is_canceled"]
_STORED_SCHEMA = StructType(
    [*SCHEMAS["bookings"], *build_schema(last_change_id=ID, bucket=INTEGER)]
)


def snapshot_states(bookings: DataFrame) -> DataFrame:
    return bookings.selectExpr(
        "booking_id",
        *BOOKING_FIELDS,
        "false AS is_deleted",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "cast(NULL AS bigint) AS change_id",
    )


def change_states(changes: DataFrame) -> DataFrame:
    return changes.withColumn("is_deleted", F.expr("change_kind = 'delete'")).select(
        *STATE_SCHEMA.names
    )


def latest_states(states: DataFrame) -> DataFrame:
    return dedupe(states, ["booking_id"], STATE_ORDER, last=True)


def open_state_log(
    spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY
) -> KeyedLog:
    """Open the log used to look up the latest state by ``booking_id``."""
    return KeyedLog(
        spark, path, STATE_SCHEMA, "booking_id", latest_states, compact_every
    )


class BookingTable:
    """The ``bookings`` table under ``path``, updated by CDC batches applied in any order.

    Deleted bookings are removed, so any job can read the table directly. Columns missing from the
    change log are null. All changes, including tombstones, are stored separately in
    ``booking_states`` to detect stale, late-arriving changes. Each batch rewrites only the
    affected buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACT_EVERY
    ):
        self._bookings = VersionedTable(
            spark, f"{path}/bookings", _STORED_SCHEMA, "bucket", gather=True
        )
        self._states = open_state_log(spark, f"{path}/booking_states", compact_every)

    def start(self, bookings: DataFrame) -> None:
        """Write the initial snapshot once. Raise ``FileExistsError`` if a different one exists."""
        self._bookings.start_with(_as_bookings(snapshot_states(bookings)))

    def apply(self, changes: DataFrame) -> None:
        """Atomically merge a batch of changes, skipping it if it was already applied."""
        batch = Batch(changes.agg(fingerprint(changes.columns)).first()[0])
        if self._bookings.has(batch):
            return
        self._states.add(change_states(changes), batch)
        latest = latest_states(self._states.matching(changes))
        bucketed_changes = changes.withColumn("bucket", bucket_of("booking_id"))
        buckets = self._bookings.partitions_of(bucketed_changes)
        unchanged = self._bookings.read(buckets).join(latest, "booking_id", "anti")
        upserts = _as_bookings(latest.filter("NOT is_deleted"))
        self._bookings.replace_partitions(
            unchanged.unionByName(upserts), batch, clear=buckets
        )

    def read(self) -> DataFrame:
        """Return the current bookings, each with the ID of its latest change, if any."""
        return self._bookings.read().select(
            "booking_id", *BOOKING_FIELDS, "last_change_id"
        )


def _as_bookings(states: DataFrame) -> DataFrame:
    metadata_columns = {
        "last_change_id": F.col("change_id"),
        "bucket": bucket_of("booking_id"),
    }
    return states.withColumns(metadata_columns).to(_STORED_SCHEMA.toNullable())


def version_history(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each booking's arrival date, nights, rate and cancellation.

    Only a change to these tracked columns creates a new version. A delete closes the current
    version without opening another. Versions from the snapshot have a null ``valid_from``.
    """
    tracked = F.expr(
        f"if(is_deleted, NULL, struct({', '.join(VERSIONED_COLUMNS)})) AS terms"
    )
    columns = ["booking_id", *STATE_ORDER, tracked]
    distinct_changes = change_states(changes).select(*columns).distinct()
    states = snapshot_states(bookings).select(*columns).union(distinct_changes)

    keys_and_order = (["booking_id"], STATE_ORDER)
    with_change_flag = fold_slices(
        slice_groups(states, *keys_and_order),
        *keys_and_order,
        before={"previous": max_fold(F.struct(*STATE_ORDER, "terms"))},
    ).withColumn("differs", F.expr("NOT (terms <=> previous.terms)"))
    is_new_version = F.expr("differs AND terms IS NOT NULL")
    versioned = fold_slices(
        with_change_flag,
        *keys_and_order,
        before={"earlier_versions": total(is_new_version.cast("int"))},
        after={"valid_to": lowest(F.expr("if(differs, changed_at, NULL)"))},
    )
    return versioned.filter(is_new_version).selectExpr(
        "booking_id",
        "int(earlier_versions + 1) AS version_number",
        "terms.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
