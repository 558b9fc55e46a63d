"""Shared helpers for embedding operators: vector validation and blockwise all-pairs comparison."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyloom.operators.lookup import join_lookup
from tallyloom.sources.scratch import store

BLOCK_ROWS = 4096


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite elements."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``compare`` to every (query block, row block) pair within each ``group``.

    Both inputs need a unique ``id``, which is hashed to form blocks of about ``block_rows`` rows.
    A task holds two blocks at a time, so neither a skewed group nor the full query set has to fit
    in memory.
    """
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        rows.withColumn("is_query", F.lit(False)), allowMissingColumns=True
    )
    is_query = F.col("is_query")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    block_counts = combined.groupBy("group").agg(
        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
    )
    block_counts = store(block_counts.where("query_blocks > 0 AND row_blocks > 0"))
    own_block = F.expr("pmod(xxhash64(id), if(is_query, query_blocks, row_blocks))")
    other_block = F.expr(
        "explode(sequence(0, if(is_query, row_blocks, query_blocks) - 1))"
    )
    tile_id = F.expr("if(is_query, own * row_blocks + other, other * row_blocks + own)")

    def compare_blocks(blocks: pa.Table) -> pa.Table:
        query_mask = blocks["is_query"].to_numpy()
        if query_mask.all() or not query_mask.any():
            return arrow_schema.empty_table()
        return compare(blocks.filter(query_mask), blocks.filter(~query_mask))

    return (
        join_lookup(combined, block_counts, "group", "id")
        .select(
            *combined.columns,
            "row_blocks",
            own_block.alias("own"),
            other_block.alias("other")
        )
        .select(*combined.columns, tile_id.alias("tile"))
        .groupBy("group", "tile")
        .applyInArrow(compare_blocks, schema)
    )
