"""Helpers for algorithms that merge vertices iteratively.

A mapping table assigns a ``group`` to every ``vertex`` that still has an edge to another. Each
iteration's groups become the next iteration's vertices; a group missing from the next is final.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookup import join_lookup
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import store


def relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their groups, ordered so that ``a <= b``."""
    remapped = _remap_vertex_column(
        _remap_vertex_column(edges, "a", mapping, spread_by="b"),
        "b",
        mapping,
        spread_by="a",
    )
    return remapped.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def resolve(mappings: Sequence[DataFrame]) -> DataFrame:
    """Return each original vertex's final group, joining the smaller, later mappings first."""

    def compose(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
        return store(
            _remap_vertex_column(mapping, "group", resolved, spread_by="vertex")
        )

    return reduce(compose, reversed(mappings))


def label_groups(mapping: DataFrame) -> DataFrame:
    """Label each group with its minimum vertex id and add ``group_size``."""
    groups = mapping.groupBy("group").agg(
        F.min("vertex").alias("lowest"), F.count("*").alias("group_size")
    )
    labelled = salted_join(mapping, groups, ["group"], spread_by="vertex")
    return labelled.select("vertex", F.col("lowest").alias("group"), "group_size")


def _remap_vertex_column(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    targets = mapping.select(
        F.col("vertex").alias(column), F.col("group").alias("_target")
    )
    joined = join_lookup(df, targets, column, spread_by, "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)
