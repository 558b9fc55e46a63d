"""Top-k per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName

_REPLICATION_CHUNK_SIZE = 4096


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, ranked from 1.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``place`` index.

    Rows are exploded in chunks so that a large count does not build a large array.
    """
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), count - 1, F.lit(_REPLICATION_CHUNK_SIZE)
    )
    replica_indices = F.sequence(
        "place", F.least(F.col("place") + _REPLICATION_CHUNK_SIZE, count) - 1
    )
    return df.withColumn("place", F.explode(chunk_starts)).withColumn(
        "place", F.explode(replica_indices)
    )
