"""Skew mitigation: distribute hot keys across tasks based on a small sample of the rows.

The sample affects only partitioning; every row is processed regardless. Sampling is hash-based, so
it is deterministic across plan evaluations and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import shuffle_partitions

SLICE_COLUMN = "_slice"
IS_SLICED_COLUMN = "_is_sliced"

# Session config: at most about one row in this many is sampled, so small inputs are not split.
ROWS_PER_SAMPLE_KEY = "spark.tallyloom.skew.rowsPerSample"
_DEFAULT_ROWS_PER_SAMPLE = "1024"
_SAMPLES_PER_PARTITION = 16
# The sample has fewer than 2**16 rows, which bounds the size of every broadcast in this module.
_MAX_SAMPLE_BITS = 16


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split large groups into contiguous slices ordered by ``order_by``.

    Each sampled row is a slice boundary, so a group's slice count is proportional to its size,
    however its rows are distributed. ``SLICE_COLUMN`` numbers the slices in order. Most groups have
    no sampled row; they stay in slice 0 with ``IS_SLICED_COLUMN`` false. With no keys, all rows
    form one group.
    """
    sort_key = F.struct(*order_by)
    sample = _sample_rows(df, keys, sort_key)
    boundaries = F.sort_array(F.collect_list("_detail")).alias("_cuts")
    if keys:
        sliced_df = _join_group_stats(
            df, keys, sample.groupBy("_group").agg(boundaries)
        )
    else:
        sliced_df = df.withColumn("_cuts", sample.agg(boundaries).scalar())

    sliced_df = sliced_df.withColumns({"_position": sort_key, SLICE_COLUMN: F.lit(0)})
    # Binary search over the group's boundaries, one projection per step to stay within codegen.
    for step in (2**bit for bit in reversed(range(_sample_bits(df)))):
        boundary_reached = f"get(_cuts, {SLICE_COLUMN} + {step - 1}) <= _position"
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + if({boundary_reached}, {step}, 0)")
        )
    return sliced_df.select(
        *df.columns, SLICE_COLUMN, F.col("_cuts").isNotNull().alias(IS_SLICED_COLUMN)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys with the hash of ``spread_by``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case when the lookup was just aggregated by the join keys. Salting works for
    any plan. Each lookup row gets one copy per sampled row with its key, and at least one.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join must be inner or left")
    sample = _sample_rows(df, keys, F.col(spread_by))
    salt_counts = sample.groupBy("_group").agg(F.count("*").alias("_salts"))
    salted_df = _join_group_stats(df, keys, salt_counts).select(
        *df.columns,
        F.expr(f"pmod(hash({spread_by}), coalesce(_salts, 1))").alias("_salt"),
    )
    replicated_lookup = _join_group_stats(lookup, keys, salt_counts).select(
        *lookup.columns,
        F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))").alias("_salt"),
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _sample_rows(df: DataFrame, keys: Sequence[str], detail: Column) -> DataFrame:
    """Return ``_group`` and ``_detail`` for a uniform sample, keeping the lowest hash per bucket."""
    rows_per_sample = int(
        df.sparkSession.conf.get(ROWS_PER_SAMPLE_KEY, _DEFAULT_ROWS_PER_SAMPLE)
    )
    num_buckets = 2 ** _sample_bits(df) - 1
    hashed_df = df.select(
        F.xxhash64(*keys, detail).alias("_draw"),
        _group_hash(keys).alias("_group"),
        detail.alias("_detail"),
    )
    return (
        hashed_df.filter(f"pmod(_draw, {rows_per_sample}) = 0")
        .groupBy(F.expr(f"pmod(shiftright(_draw, 24), {num_buckets})"))
        .agg(F.min(F.struct("_draw", "_group", "_detail")).alias("lowest"))
        .select("lowest._group", "lowest._detail")
    )


def _sample_bits(df: DataFrame) -> int:
    target_sample_size = _SAMPLES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    return min((target_sample_size - 1).bit_length(), _MAX_SAMPLE_BITS)


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys, including nulls. Colliding groups are simply split the same way."""
    return F.xxhash64(F.lit(0), *keys)


def _join_group_stats(
    df: DataFrame, keys: Sequence[str], group_stats: DataFrame
) -> DataFrame:
    return df.withColumn("_group", _group_hash(keys)).join(
        F.broadcast(group_stats), "_group", "left"
    )
