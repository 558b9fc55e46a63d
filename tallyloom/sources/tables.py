"""Loading and schema validation for the tables in a data directory.

Each table is either a Parquet file or directory named ``<table>.parquet``, or a versioned table
named ``<table>``. The latter lets any job run directly on the output of an ingestion job.
"""

from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.periods import day_of
from tallyloom.session import using_settings
from tallyloom.sources.folders import Folder
from tallyloom.sources.formats import read_table
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.versioned import VersionedTable

EVENT_DATE = "event_date"

# The DataSource V2 Parquet reader can compute counts from footer statistics alone.
_AGGREGATE_PUSHDOWN_KEY = "spark.sql.parquet.aggregatePushdown"
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    _AGGREGATE_PUSHDOWN_KEY: "true",
}


class SchemaMismatch(ValueError):
    """A declared column is missing, has the wrong type, or violates a not-null constraint."""


def load(
    spark: SparkSession, data_dir: str, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    """A table under its declared schema, with nulls for columns that it lacks. Nothing is read.

    ``days`` picks a log's rows by the day of their ``ts``. If the log is partitioned by that day,
    as ``event_date``, no other day's files are opened.
    """
    schema = SCHEMAS[name]
    if days is None and not _is_versioned(spark, data_dir, name):
        return read_table(spark, f"{data_dir}/{name}.parquet", schema=schema)
    df = _read_stored_table(spark, data_dir, name, days)
    if days is not None:
        event_date = F.col(EVENT_DATE) if EVENT_DATE in df.columns else day_of("ts")
        df = df.filter(event_date.isin(list(days)))
    return df.to(schema.toNullable())


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def load_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a table against its schema and load it. Intended for jobs that publish results.

    Raises ``SchemaMismatch`` if validation fails. Extra columns are allowed but dropped.
    """
    schema = SCHEMAS[name]
    with using_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        stored_df = _read_stored_table(spark, data_dir, name)
        errors = _find_type_mismatches(stored_df, schema) or _find_null_violations(
            stored_df, schema
        )
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
    return load(spark, data_dir, name)


def _read_stored_table(
    spark: SparkSession, data_dir: str, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    if not _is_versioned(spark, data_dir, name):
        return read_table(spark, f"{data_dir}/{name}.parquet")
    table = VersionedTable(spark, f"{data_dir}/{name}")
    return table.read(days if table.partition_by == EVENT_DATE else None)


def _is_versioned(spark: SparkSession, data_dir: str, name: str) -> bool:
    folder = Folder(spark, data_dir)
    return not folder.has(f"{name}.parquet") and folder.has(name)


def _find_type_mismatches(df: DataFrame, schema: StructType) -> list[str]:
    actual_types = dict(df.dtypes)
    return [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]


def _find_null_violations(df: DataFrame, schema: StructType) -> list[str]:
    required_columns = [field.name for field in schema if not field.nullable]
    count_exprs = ["count(*)", *(f"count(`{column}`)" for column in required_columns)]
    try:
        total, *non_null_counts = df.selectExpr(*count_exprs).first()
    except (Py4JJavaError, PySparkException):
        # Some writers omit footer statistics, so fall back to scanning the data.
        with using_settings(df.sparkSession, {_AGGREGATE_PUSHDOWN_KEY: "false"}):
            total, *non_null_counts = df.selectExpr(*count_exprs).first()
    return [
        f"{name} is null in {total - n} rows"
        for name, n in zip(required_columns, non_null_counts)
        if n < total
    ]
