"""Connected components by iterative graph contraction.

In each iteration, every task merges the vertices connected within its partition, and the edges are
relabelled to link the merged vertices. Merged vertices take the id with the lowest hash. Using a
new hash each time shrinks the graph by a constant factor in expectation, regardless of path
length (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Alternate
iterations use the minimum id instead, which contracts a star around its minimum vertex in one step.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graph.merges import label_groups, relabel_edges, resolve
from tallyloom.session import choose_task_count
from tallyloom.sources.scratch import MaterializedTable, store

# More edges per task give more contraction, but each task must hold its edges in memory.
MAX_EDGES_PER_TASK = 2_000_000
MIN_EDGES_PER_TASK = 20_000


def connected_components(
    edges: DataFrame, min_edges_per_task: int = MIN_EDGES_PER_TASK
) -> DataFrame:
    """Return the component (``group``) and ``group_size`` of each ``vertex``.

    The edges ``(a, b)`` are undirected. Each component is labelled with its minimum vertex id.
    """
    remaining = MaterializedTable(edges.select("a", "b"))
    mappings = []
    while (edge_count := remaining.rows.count()) or not mappings:
        num_tasks = choose_task_count(
            edges.sparkSession, edge_count, min_edges_per_task
        )
        num_tasks = max(num_tasks, math.ceil(edge_count / MAX_EDGES_PER_TASK))
        mappings.append(
            store(_find_local_components(remaining.rows, num_tasks, salt=len(mappings)))
        )
        contracted = MaterializedTable(
            relabel_edges(remaining.rows, mappings[-1]).filter("a != b").distinct()
        )
        remaining.release()
        remaining = contracted
    return label_groups(resolve(mappings))


def _find_local_components(edges: DataFrame, num_tasks: int, salt: int) -> DataFrame:
    """Map each vertex to the lowest-hash vertex connected to it within any single partition."""

    def label_partition(batches):
        if not (batches := list(batches)):
            return
        a, b, hash_a, hash_b = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        vertices, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hashes = np.r_[hash_a, hash_b][first_indices]
        hash_order = np.argsort(hashes)
        vertices = vertices[hash_order]
        hashes = hashes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)

        root = np.arange(len(vertices))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"vertex": vertices, "group": vertices[root], "hash": hashes[root]}
        )

    # Partition by both endpoints so that high-degree vertices don't cause skew.
    hash_columns = {
        f"hash_{v}": F.xxhash64(F.lit(salt), v) if salt % 2 else F.col(v) for v in "ab"
    }
    partitioned = edges.repartition(num_tasks, "a", "b").withColumns(hash_columns)
    local_labels = partitioned.mapInArrow(
        label_partition, "vertex long, group long, hash long"
    )
    return local_labels.groupBy("vertex").agg(F.min_by("group", "hash").alias("group"))
