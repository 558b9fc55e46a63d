"""Ingest the app's raw JSON log into typed feed and message tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from tallyloom.functions.parsing import parse_json_object, strict_cast
from tallyloom.functions.periods import day_of
from tallyloom.plans.app.activity import UNKNOWN
from tallyloom.session import using_settings
from tallyloom.sources.ledger import iter_pending_batches, filter_new_lines
from tallyloom.sources.schemas import DATE, ID, TIMESTAMP, SCHEMAS, TEXT, build_schema
from tallyloom.sources.scratch import cached
from tallyloom.sources.versioned import VersionedTable

KINDS = ["view", "like", "message"]
ID_COLUMNS = ["event_id", "user_id", "target_id"]

# Ids may be quoted, so fields are read as strings and cast afterwards.
RAW_EVENT_SCHEMA = build_schema(
    event_id=TEXT,
    kind=TEXT,
    user_id=TEXT,
    target_id=TEXT,
    ts=TEXT,
    client=VariantType(),
)
EVENT_FIELDS = {
    "event_id": ID,
    "kind": TEXT,
    "user_id": ID,
    "target_id": ID,
    "ts": TIMESTAMP,
    "os": TEXT,
}
QUARANTINE_SCHEMA = build_schema(
    line_id=ID, received_at=TIMESTAMP, status=TEXT, raw_line=TEXT
)
LEDGER_SCHEMA = StructType([*QUARANTINE_SCHEMA, *build_schema(**EVENT_FIELDS)])

# Filter condition and column renames applied to the loaded events for each target table.
TARGETS = {
    "feed_actions": ("kind != 'message'", {"target_id": "post_id", "kind": "action"}),
    "messages": (
        "kind = 'message'",
        {"event_id": "message_id", "user_id": "sender_id", "target_id": "receiver_id"},
    ),
}

# Spark keeps the last duplicate key in a struct, but by default rejects duplicates in a variant.
_ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields, with its first validation error, if any, in ``fault``.

    The error codes are ``malformed`` (not a single complete JSON object), ``bad_id``, ``bad_kind``
    and ``bad_ts``. A missing field fails its check, and unknown fields are ignored.
    """
    os_expr = "try_variant_get(raw.client, '$.os')"
    parsed = lines.withColumn(
        "raw", parse_json_object("raw_line", RAW_EVENT_SCHEMA)
    ).withColumns(
        {
            **{name: strict_cast(f"raw.{name}", ID) for name in ID_COLUMNS},
            "kind": F.col("raw.kind"),
            "ts": strict_cast("raw.ts", TIMESTAMP),
            "os": F.expr(
                f"if(schema_of_variant({os_expr}) = 'STRING', string({os_expr}), '{UNKNOWN}')"
            ),
        }
    )
    error_code = (
        F.when(F.col("raw").isNull(), "malformed")
        .when(F.expr(" OR ".join(f"{name} IS NULL" for name in ID_COLUMNS)), "bad_id")
        .when(F.col("kind").isNull() | ~F.col("kind").isin(KINDS), "bad_kind")
        .when(F.col("ts").isNull(), "bad_ts")
    )
    return parsed.withColumn("fault", error_code).selectExpr(
        "line_id",
        "received_at",
        "fault",
        "if(fault IS NULL, NULL, raw_line) AS raw_line",
        *EVENT_FIELDS,
    )


def assign_load_status(validated: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Set each line's ``status`` to its error code, ``loaded`` or ``repeat``.

    The first valid line of a new event is ``loaded``, and its duplicates are ``repeat``. Only
    loaded lines keep their fields. The deduplicated lines are joined back on ``line_id`` rather
    than ``event_id``, so a heavily retried event does not skew the join.
    """
    lines_to_load = (
        validated.filter("fault IS NULL")
        .groupBy("event_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(existing_events, "event_id", "left_anti")
        .select("line_id", F.lit(True).alias("wins"))
    )
    return validated.join(lines_to_load, "line_id", "left").selectExpr(
        "line_id",
        "received_at",
        "coalesce(fault, if(wins, 'loaded', 'repeat')) AS status",
        "raw_line",
        *(f"if(wins, {name}, NULL) AS {name}" for name in EVENT_FIELDS),
    )


def load_log(lines: DataFrame, path: str) -> DataFrame:
    """Incrementally load new lines, and return the status and fields of all lines so far.

    Under ``path``, ``feed_actions`` and ``messages`` are partitioned by event date, ``quarantine``
    holds the raw invalid lines, and ``ledger`` records the status of every line. Events are
    deduplicated across loads, so a retried event is never loaded twice.
    """
    spark = lines.sparkSession
    ledger = VersionedTable(spark, f"{path}/ledger", LEDGER_SCHEMA)
    new_lines = filter_new_lines(lines, ledger)
    with using_settings(spark, _ALLOW_DUPLICATE_KEYS), cached(
        parse_and_validate_lines(new_lines)
    ) as validated:
        line_count, min_id, max_id = validated.agg(
            F.count("*"), F.min("event_id"), F.max("event_id")
        ).first()
        if line_count:
            # Event ids increase over time, so a range filter lets the scan skip older ledger files.
            ledger_in_range = ledger.read().filter(
                F.col("event_id").between(min_id, max_id)
            )
            existing_events = ledger_in_range.filter("status = 'loaded'")
            ledger.append(assign_load_status(validated, existing_events))

    for name, (condition, column_renames) in TARGETS.items():
        schema = StructType([*SCHEMAS[name], *build_schema(os=TEXT, event_date=DATE)])
        table = VersionedTable(
            spark, f"{path}/{name}", schema, "event_date", gather=True
        )
        for batch_df, batch in iter_pending_batches(ledger, table):
            events = batch_df.filter(condition).withColumnsRenamed(column_renames)
            table.append(events.withColumn("event_date", day_of("ts")), batch)

    quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
    for batch_df, batch in iter_pending_batches(ledger, quarantine):
        quarantine.append(batch_df.filter("status NOT IN ('loaded', 'repeat')"), batch)
    return ledger.read().select("line_id", "status", *EVENT_FIELDS)
