"""Join an event log to a lookup table of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyloom.operators.skew import salted_join

# Session config key for the maximum size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES_KEY = "spark.tallyloom.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = str(64 * 2**20)
_BUNDLE = 2**16


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, id_column: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table. Pass only the required columns.

    If the lookup table's measured size is small enough, it is broadcast and ``df`` isn't shuffled.
    Otherwise hot keys are salted by ``id_column``. Salting can't separate identical rows, so they
    are collapsed into counted batches and expanded after the join. Both strategies return the same
    result, including duplicates.
    """
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), join_key, how)
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    batches = row_counts.withColumn(
        "_left", F.expr(f"explode(sequence(_copies, 1L, -{_BUNDLE}L))")
    )
    batches = batches.withColumn("_bundle", F.xxhash64(id_column, "_left"))
    return (
        salted_join(batches, lookup, [join_key], "_bundle", how)
        .withColumn(
            "_copies", F.expr(f"explode(sequence(1L, least(_left, {_BUNDLE}L)))")
        )
        .drop("_copies", "_left", "_bundle")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit. Measuring it triggers a scan."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, _DEFAULT_BROADCAST_BYTES)
    )
    row = F.struct(*(df[name] for name in df.columns))
    return (df.agg(F.sum(_estimate_bytes(row, df.schema))).first()[0] or 0) <= max_bytes


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size as 8 bytes plus any nested or variable-length data."""
    word_size = F.lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            word_size,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = F.aggregate(
            value, word_size, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
        return F.coalesce(array_bytes, word_size)
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    return word_size
