"""Parquet, CSV and JSON Lines readers and writers that round-trip data losslessly."""

import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.session import using_settings

Format = Literal["parquet", "csv", "json"]
FORMATS: tuple[Format, ...] = ("parquet", "csv", "json")

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # Defaults to NUL, which causes NUL characters to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    # An explicit separator stops the reader from normalizing line breaks inside quoted values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# CSV and JSON truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# File open overhead dominates small writes, so limit AQE coalescing to keep them parallel.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def read_table(
    spark: SparkSession,
    path: str,
    fmt: Format = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a file or directory. CSV and JSON require a schema because inference is unreliable."""
    reader = spark.read.format(fmt).options(**_options(fmt))
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt != "parquet":
        raise ValueError(f"reading {fmt} needs a declared schema")
    if fmt == "csv":
        # An unquoted empty field is null and a quoted one is an empty string. The reader only
        # distinguishes them if nullValue is a sentinel that never occurs in the data.
        reader = reader.options(multiLine="true", nullValue=uuid.uuid4().hex)
    return reader.load(path)


def write_files(
    df: DataFrame,
    path: str,
    fmt: Format = "parquet",
    partition_by: Sequence[str] = (),
    gather: bool = False,
) -> None:
    """Write a DataFrame to a new directory, failing if the path exists.

    Each task writes one file per output partition it has rows for, which can produce many small
    files. Set ``gather`` to rebalance first, so that a small partition is written as a single file
    while a very large one is still split across tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if gather else df
    writer = (
        output_df.write.format(fmt).options(**_options(fmt)).partitionBy(*partition_by)
    )
    with using_settings(df.sparkSession, _PARALLEL_WRITE_SETTINGS if gather else {}):
        writer.mode("errorifexists").save(path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: Format = "parquet",
    partition_by: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Write a DataFrame with ``write_files`` and return the table read back from ``path``."""
    write_files(df, path, fmt, partition_by, gather)
    stored_df = read_table(df.sparkSession, path, fmt, df.schema)
    return stored_df.select(*df.columns) if partition_by else stored_df


def _options(fmt: Format) -> dict[str, str]:
    match fmt:
        case "parquet":
            return {}
        case "csv":
            return _CSV_DIALECT | _TIMESTAMP_OPTIONS
        case "json":
            return _TIMESTAMP_OPTIONS
    raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
