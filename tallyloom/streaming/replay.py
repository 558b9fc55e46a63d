"""Replay stored tables through a streaming job, for backfills or testing on historical data.

Rows are not modified. Each table is only split into chunks (deliveries) in arrival order.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.hashing import fingerprint
from tallyloom.functions.periods import epoch, seconds_between
from tallyloom.session import shuffle_partitions
from tallyloom.sources.folders import Folder
from tallyloom.sources.schemas import TIMESTAMP
from tallyloom.sources.scratch import store
from tallyloom.streaming.queries import read_stream

# The column that defines arrival order for each table.
ARRIVAL_COLUMNS = {
    "feed_actions": "received_at",
    "messages": "received_at",
    "site_events": "received_at",
    "assignments": "assigned_at",
    "booking_changes": "change_id",
}
# Large tables are split into more deliveries than requested to keep batch sizes manageable.
MAX_ROWS_PER_TASK = 5_000_000


def replay(
    tables: Mapping[str, DataFrame],
    folder: Folder,
    start_queries: Callable[..., Sequence[StreamingQuery]],
    deliveries: int,
) -> None:
    """Feed the tables to ``inbox/<table>`` one delivery at a time, running the job after each.

    ``start_queries`` receives one stream per table. An interrupted replay resumes where it left
    off, and a later replay in the same folder delivers only the rows added since.
    """
    if deliveries < 1:
        raise ValueError("a replay needs at least one delivery")
    streams = []
    for table_name, df in tables.items():
        folder.make(f"inbox/{table_name}")
        _stage_new_rows(df, table_name, folder, deliveries)
        streams.append(
            read_stream(df.sparkSession, folder / f"inbox/{table_name}", table_name)
        )

    pending = {
        table_name: _pending_deliveries(folder, table_name) for table_name in tables
    }
    for _ in range(max(1, *map(len, pending.values()))):
        for table_name, queue in pending.items():
            if queue:
                increment, delivery = queue.pop(0)
                folder.move(
                    f"pending/{table_name}/{increment}/{delivery}",
                    f"inbox/{table_name}/{increment}-{delivery}",
                )
        await_all(start_queries(*streams))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, stopping the rest if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def with_deliveries(df: DataFrame, arrival_col: Column, deliveries: int) -> DataFrame:
    """Add a ``delivery`` column by binary search over approximate quantiles of ``arrival_col``."""
    quantiles = F.expr(
        f"array({', '.join(f'{n / deliveries}D' for n in range(1, deliveries + 1))})"
    )
    upper_bounds = df.agg(
        F.percentile_approx(arrival_col, quantiles, 30 * deliveries)
    ).scalar()
    bucketed = df.withColumns(
        {"_ends": upper_bounds, "_arrival": arrival_col, "delivery": F.lit(0)}
    )
    for step in (2**bit for bit in reversed(range(deliveries.bit_length()))):
        exceeds_bound = f"get(_ends, delivery + {step - 1}) < _arrival"
        bucketed = bucketed.withColumn(
            "delivery", F.expr(f"delivery + if({exceeds_bound}, {step}, 0)")
        )
    return bucketed.select(*df.columns, "delivery")


def _stage_new_rows(
    df: DataFrame, table_name: str, folder: Folder, deliveries: int
) -> None:
    """Write rows not yet staged to a new increment, named after the table's fingerprint."""
    spark = df.sparkSession
    increments = folder.names_in(f"pending/{table_name}")
    content_hash, row_count = df.agg(fingerprint(df.columns), F.count("*")).first()
    if any(increment.partition("-")[2] == content_hash for increment in increments):
        return
    if increments:
        reader = spark.read.schema(df.schema).option("recursiveFileLookup", "true")
        already_staged = reader.parquet(
            folder / f"pending/{table_name}", folder / f"inbox/{table_name}"
        )
        row_count = (df := store(df.exceptAll(already_staged))).count()

    arrival_col = F.col(ARRIVAL_COLUMNS[table_name])
    if df.schema[ARRIVAL_COLUMNS[table_name]].dataType == TIMESTAMP:
        arrival_col = seconds_between(epoch(), arrival_col)
    deliveries = max(
        deliveries,
        math.ceil(row_count / (shuffle_partitions(spark) * MAX_ROWS_PER_TASK)),
    )
    temp_dir = f"pending/_{table_name}-{uuid.uuid4().hex}"
    with_deliveries(df, arrival_col, deliveries).write.partitionBy("delivery").parquet(
        folder / temp_dir
    )
    folder.make(f"pending/{table_name}")
    folder.move(temp_dir, f"pending/{table_name}/{len(increments):06}-{content_hash}")


def _pending_deliveries(folder: Folder, table_name: str) -> list[tuple[str, str]]:
    increments = folder.names_in(f"pending/{table_name}")
    pending = [
        (increment, delivery)
        for increment in increments
        for delivery in folder.names_in(f"pending/{table_name}/{increment}")
    ]
    return sorted(
        pending, key=lambda entry: (entry[0], int(entry[1].partition("=")[2]))
    )
