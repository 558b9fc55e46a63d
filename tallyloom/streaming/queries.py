"""Helpers for reading raw tables as streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.versioned import Batch

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """The Parquet files that appear anywhere under ``path``, with a raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_foreach_batch(
    stream: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each non-empty micro-batch.

    The stream must be stateless, as the handler may evaluate a batch many times or not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            batch_handler(batch_df, Batch("stream", batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
