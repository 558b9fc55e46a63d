"""Ingest CSV exports from an external booking agent into a typed bookings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.parsing import split_csv_fields, unquote_csv_field
from tallyloom.operators.conform import conform
from tallyloom.operators.dedupe import dedupe
from tallyloom.sources.ledger import iter_pending_batches, filter_new_lines
from tallyloom.sources.schemas import (
    BOOKING_FIELDS,
    ID,
    INTEGER,
    SCHEMAS,
    TEXT,
    build_schema,
)
from tallyloom.sources.versioned import Batch, VersionedTable

HEADER_START = "Booking ID,"
DEFAULTS = {"country": "unknown"}

# Field order matches the column order of the CSV export.
RECORD_SCHEMA = build_schema(
    required="booking_id hotel booked_on arrival_date is_canceled",
    booking_id=ID,
    **BOOKING_FIELDS,
)
QUARANTINE_SCHEMA = build_schema(line_id=ID, file_name=TEXT, status=TEXT, raw_line=TEXT)
LEDGER_SCHEMA = StructType(
    [
        *build_schema(line_id=ID, file_name=TEXT, fault=TEXT, raw_line=TEXT),
        *RECORD_SCHEMA,
    ]
)
BOOKINGS_SCHEMA = StructType(
    [*SCHEMAS["bookings"], *build_schema(line_id=ID, arrival_year=INTEGER)]
)


def parse_and_validate_records(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed records, skipping headers and empty lines.

    ``fault`` is null for valid records, ``bad_shape`` for a wrong field count or malformed quoting,
    and ``bad_value`` for a field that doesn't match its type or an empty required field.
    """
    records = lines.filter(
        (F.col("raw_line") != "") & ~F.col("raw_line").startswith(HEADER_START)
    )
    tokenized = records.withColumn(
        "fields", split_csv_fields("raw_line", len(RECORD_SCHEMA))
    )
    raw_fields = {
        name: unquote_csv_field(F.col("fields")[i])
        for i, name in enumerate(RECORD_SCHEMA.names)
    }
    return conform(
        tokenized, raw_fields, RECORD_SCHEMA, DEFAULTS, keep=tokenized.columns
    ).selectExpr(
        "line_id",
        "file_name",
        "CASE WHEN fields IS NULL THEN 'bad_shape' WHEN NOT is_valid THEN 'bad_value' END AS fault",
        "if(fault IS NULL, NULL, raw_line) AS raw_line",
        *RECORD_SCHEMA.names,
    )


def load_exports(lines: DataFrame, path: str) -> DataFrame:
    """Incrementally load new lines and return the status and values of all ingested records.

    Under ``path``, ``bookings`` holds each booking's latest valid record, partitioned by arrival
    year; ``quarantine`` holds the raw invalid lines; and ``ledger`` holds every record. A record
    is ``loaded`` while it is in ``bookings``, and ``superseded`` once a later line replaces it.
    """
    spark = lines.sparkSession
    ledger = VersionedTable(spark, f"{path}/ledger", LEDGER_SCHEMA)
    new_records = parse_and_validate_records(filter_new_lines(lines, ledger))
    if not new_records.isEmpty():
        ledger.append(new_records)

    bookings = VersionedTable(
        spark, f"{path}/bookings", BOOKINGS_SCHEMA, partition_by="arrival_year"
    )
    for records, batch in iter_pending_batches(ledger, bookings):
        _upsert_bookings(bookings, records.filter("fault IS NULL"), batch)

    quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
    for records, batch in iter_pending_batches(ledger, quarantine):
        invalid_records = records.filter("fault IS NOT NULL")
        quarantine.append(invalid_records.withColumnRenamed("fault", "status"), batch)

    status = "coalesce(fault, if(booking_id IS NULL, 'superseded', 'loaded')) AS status"
    joined = (
        ledger.read()
        .select("line_id", "fault")
        .join(bookings.read(), "line_id", "left")
    )
    return joined.selectExpr("line_id", status, *RECORD_SCHEMA.names)


def _upsert_bookings(
    bookings: VersionedTable, records: DataFrame, batch: Batch
) -> None:
    """Upsert records, rewriting both their new and previous ``arrival_year`` partitions."""
    records = records.withColumn("arrival_year", F.year("arrival_date")).to(
        BOOKINGS_SCHEMA.toNullable()
    )
    existing = bookings.read().join(
        records.select("booking_id").distinct(), "booking_id", "semi"
    )
    affected_years = bookings.partitions_of(records.unionByName(existing))
    candidates = bookings.read(affected_years).unionByName(records)
    latest = dedupe(candidates, ["booking_id"], ["line_id"], last=True)
    bookings.replace_partitions(latest, batch, clear=affected_years)
