"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns.

Operators work on their own narrow projections to avoid conflicts with other input columns. Any
column they add to the caller's DataFrame replaces an existing column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName
from tallyloom.operators.lookup import broadcast_if_small


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null text with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Return a document join key that works even if ids are null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def get_unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = get_unused_column_name(df)
    nested_df = df.withColumn(temp_col, struct_col)
    fields = nested_df.schema[temp_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def unpack_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the caller's columns from the ``row`` struct, along with ``added_cols``."""
    temp_col = get_unused_column_name(df.select("row.*"))
    return with_struct_fields(
        df.select("row.*", F.struct(*added_cols).alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def join_results(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Left, semi or anti join documents to a materialized table with one row per ``key``.

    The table is broadcast if its measured size is small, so no text is shuffled. Otherwise, both
    sides come directly from a shuffle, which lets adaptive query execution split skewed partitions.
    """
    temp_col = get_unused_column_name(docs, results_df)
    lookup_df = broadcast_if_small(results_df).select(F.struct("*").alias(temp_col))
    joined_df = docs.join(lookup_df, document_key() == F.col(temp_col)["key"], how)
    added_cols = [
        column for column in results_df.columns if column != "key" and how == "left"
    ]
    return joined_df.withColumns(
        {column: F.col(temp_col)[column] for column in added_cols}
    ).drop(temp_col)
