"""Exact set similarity join using metric-space partitioning on Jaccard distance.

A region is a partition of the candidate pairs: either a self-join of some sets, or a join between a
left and a right side. A large region is split by sampling pivots and assigning each set to a
pivot's Voronoi cell. Each cell becomes a new region. So does each pair of cells, replicating only
the sets that the triangle inequality cannot prune. Every similar pair therefore falls in exactly
one new region (Jacox and Samet, 2008; Silva and Reed, 2012).

Spark splits recursively until a region fits in a task, and the task continues until the region is
small enough for pairwise comparison. Two rules ensure progress on dense near-duplicate clusters:

- Sets within half the maximum distance of a pivot form a clique and are never compared.
- A set may be assigned to any pivot almost as close as its nearest. This slack doubles at each
  level, so even sets that no pivot can separate are eventually distributed evenly.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.operators.lookup import broadcast_if_small
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import MaterializedTable, store

# A set's join side in a region. _AMONG marks a self-join and _SETTLED a clique of similar sets.
_AMONG, _LEFT, _RIGHT, _SETTLED = range(4)
_MEMBER_SCHEMA = (
    "region long, side long, vertex long, copies long, size long, elements array<long>"
)
_LINK_SCHEMA = "vertex long, links long, partner long"
# Fixed cost per set on top of its element count, which also bounds the number of rows per task.
_ROW_WEIGHT = 64
_MATRIX_CELLS = 2**21
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MetricJoin:
    """Links sets with similarity of at least ``threshold``. Other fields only tune performance."""

    threshold: Fraction
    pivots: int = 8
    elements_per_task: int = 2**19
    pairs_per_leaf: int = 2**14

    def links(self, sets: DataFrame) -> DataFrame:
        """Self-join the sets ``(region, vertex, copies, elements)`` within each ``region``.

        The full list of pairs is never materialized. A linked ``vertex`` gets one row from each
        task that found matches for it. The ``links`` in these rows sum to the ``copies`` of its
        matches, and the ``vertex`` to ``partner`` edges preserve the connected components.
        """
        member_columns = {
            "side": F.lit(_AMONG).cast("long"),
            "size": F.size("elements").cast("long"),
        }
        level = MaterializedTable(sets.withColumns(member_columns))
        link_dfs = []
        for depth in count():
            with level as members:
                settled = members.filter(F.col("side") == _SETTLED).drop("elements")
                unsettled = members.filter(F.col("side") != _SETTLED)
                large_regions = store(self._large_regions(unsettled))
                with_tasks = unsettled.join(
                    broadcast_if_small(large_regions), "region", "left"
                )
                links = self._join_small(with_tasks.filter("tasks IS NULL"), depth)
                link_dfs.append(
                    store(links.union(_link_cliques(settled)) if depth else links)
                )
                if large_regions.isEmpty():
                    return reduce(DataFrame.union, link_dfs)
                level = MaterializedTable(
                    self._split_large(with_tasks.filter("tasks > 0"), depth)
                )

    def _large_regions(self, members: DataFrame) -> DataFrame:
        """Return the number of ``tasks`` each large region needs, or 0 if a join side is empty."""
        weight = F.sum(F.col("size") + _ROW_WEIGHT)
        has_pairs = (F.max("side") == _AMONG) | (F.min("side") < F.max("side"))
        is_large = (weight > self.elements_per_task) & (F.count("*") > 2 * self.pivots)
        num_tasks = F.when(
            has_pairs, F.ceil(weight / self.elements_per_task)
        ).otherwise(0)
        return (
            members.groupBy("region")
            .agg(F.when(is_large, num_tasks).alias("tasks"))
            .dropna()
        )

    def _split_large(self, members: DataFrame, depth: int) -> DataFrame:
        """Split large regions, hashing their sets across tasks and replicating pivots to each."""
        row_hash = F.xxhash64("region", "vertex")
        pivots = top_per_group(members, ["region"], [row_hash], self.pivots, "pivot")
        pivots = pivots.withColumn("task", F.expr("explode(sequence(0, tasks - 1))"))
        assigned = members.withColumns(
            {"pivot": F.lit(0), "task": F.pmod(row_hash, "tasks")}
        )

        def split_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("pivot")
            is_pivot = shard["pivot"].to_numpy() > 0
            member_rows = np.flatnonzero(~is_pivot)
            pivot_rows = np.flatnonzero(is_pivot)
            distances = _Sets(*arrays.flatten_lists(shard["elements"])).distances(
                member_rows, pivot_rows
            )
            sides, vertices = (
                shard[name].to_numpy()[member_rows] for name in ("side", "vertex")
            )
            rows, regions, sides = self._deal(distances, sides, vertices, depth)
            parent_hashes = arrays.splitmix64(
                shard["region"].to_numpy()[rows].view(np.uint64)
            )
            region_ids = arrays.splitmix64(
                parent_hashes + regions.view(np.uint64)
            ).view(np.int64)
            columns = {
                name: shard[name].take(rows)
                for name in ("vertex", "copies", "size", "elements")
            }
            return pa.table({"region": region_ids, "side": sides, **columns})

        return (
            assigned.unionByName(pivots)
            .groupBy("region", "task")
            .applyInArrow(split_shard, _MEMBER_SCHEMA)
        )

    def _join_small(self, members: DataFrame, depth: int) -> DataFrame:
        def join_region(region: pa.Table) -> pa.Table:
            return self._join_in_task(region.sort_by("vertex"), depth)

        return members.groupBy("region").applyInArrow(join_region, _LINK_SCHEMA)

    def _join_in_task(self, region: pa.Table, depth: int) -> pa.Table:
        all_sets = _Sets(*arrays.flatten_lists(region["elements"]))
        vertices = region["vertex"].to_numpy()
        copies = region["copies"].to_numpy()
        link_counts = np.zeros_like(copies)
        roots = np.arange(len(region))
        pending = [(np.arange(len(region)), region["side"].to_numpy(), depth)]
        while pending:
            rows, sides, depth = pending.pop()
            left = np.flatnonzero(sides != _RIGHT)
            right = np.flatnonzero(sides != _LEFT)
            if sides[0] == _SETTLED:
                link_counts[rows] += copies[rows].sum() - copies[rows]
                arrays.union_edges(roots, rows[1:], rows[:-1])
            elif len(left) * len(right) > self.pairs_per_leaf:
                pivots = np.argsort(_hash_with_depth(vertices[rows], depth))[
                    : self.pivots
                ]
                distances = all_sets.take(rows).distances(np.arange(len(rows)), pivots)
                assigned_rows, regions, sides = self._deal(
                    distances, sides, vertices[rows], depth
                )
                order = np.argsort(regions)
                partitions = np.split(
                    order, arrays.find_run_offsets(regions[order])[1:-1]
                )
                pending += [
                    (rows[assigned_rows[part]], sides[part], depth + 1)
                    for part in partitions
                ]
            elif len(left) and len(right):
                intersection, union = all_sets.take(rows).overlaps(left, right)
                is_similar = (
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                )
                src, dst = np.nonzero(
                    np.triu(is_similar, 1) if sides[0] == _AMONG else is_similar
                )
                src, dst = rows[left[src]], rows[right[dst]]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                arrays.union_edges(roots, src, dst)
        columns = {"vertex": vertices, "links": link_counts, "partner": vertices[roots]}
        return pa.table(
            {name: values[link_counts > 0] for name, values in columns.items()}
        )

    def _deal(
        self, distances: np.ndarray, sides: np.ndarray, vertices: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition sets by pivot distance, returning each replica's row, new region and side.

        With ``k`` pivots, cell ``i`` is the core clique around pivot ``i``, and cell ``k + i``
        holds that pivot's remaining sets.
        """
        max_distance = float(1 - self.threshold)
        k = distances.shape[1]
        assignment_radius = (
            distances.min(axis=1, keepdims=True) + max(max_distance, 1 / 16) * 2**depth
        )
        priorities = (
            _hash_with_depth(
                _hash_with_depth(vertices, depth)[:, None]
                + np.arange(k, dtype=np.uint64),
                depth,
            )
            | 1
        )
        home_cell = k + np.where(distances <= assignment_radius, priorities, 0).argmax(
            axis=1
        )
        in_core = (distances <= max_distance / 2 - _ROUNDING_TOLERANCE) & (
            sides == _AMONG
        )[:, None]
        home_cell = np.where(in_core.any(axis=1), in_core.argmax(axis=1), home_cell)

        may_match_core = distances <= 1.5 * max_distance + _ROUNDING_TOLERANCE
        may_match_cell = (
            distances <= assignment_radius + 2 * max_distance + _ROUNDING_TOLERANCE
        )
        may_match_core &= (sides == _AMONG)[:, None]
        rows, other_cell = np.nonzero(np.hstack([may_match_core, may_match_cell]))
        home_cell = home_cell[rows]
        sides = np.select(
            [
                sides[rows] != _AMONG,
                home_cell < other_cell,
                home_cell > other_cell,
                home_cell < k,
            ],
            [sides[rows], _LEFT, _RIGHT, _SETTLED],
            _AMONG,
        )
        return (
            rows,
            np.where(
                sides == _RIGHT,
                other_cell * 2 * k + home_cell,
                home_cell * 2 * k + other_cell,
            ),
            sides,
        )


@dataclass(frozen=True)
class _Sets:
    flat: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "_Sets":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return _Sets(
            self.flat[arrays.concat_ranges(self.bounds[rows], sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection, union = self.overlaps(left, right)
        return 1 - intersection / union

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying incidence matrices."""
        order = np.argsort(self.flat)
        sizes = np.diff(self.bounds)
        run_offsets = arrays.find_run_offsets(self.flat[order])
        shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
        counts = np.diff(run_offsets)[shared_runs]
        postings = arrays.offsets_to_row_indices(self.bounds)[
            order[arrays.concat_ranges(run_offsets[shared_runs], counts)]
        ]
        posting_offsets = arrays.lengths_to_offsets(counts)
        chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(shared_runs), chunk_size):
            offsets = posting_offsets[start : start + chunk_size + 1]
            incidence = np.zeros((len(sizes), len(offsets) - 1), np.float32)
            incidence[
                postings[offsets[0] : offsets[-1]],
                arrays.offsets_to_row_indices(offsets),
            ] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        intersection = np.where(left[:, None] == right, sizes[right], intersection)
        return intersection, sizes[left, None] + sizes[right] - intersection


def _link_cliques(settled: DataFrame) -> DataFrame:
    totals = settled.groupBy("region").agg(
        F.sum("copies").alias("total"), F.min("vertex").alias("partner")
    )
    linked = salted_join(settled, totals, ["region"], spread_by="vertex").filter(
        "total > copies"
    )
    return linked.selectExpr("vertex", "total - copies AS links", "partner")


def _hash_with_depth(values: np.ndarray, depth: int) -> np.ndarray:
    return arrays.splitmix64(
        values.view(np.uint64) * arrays.HASH_MULTIPLIER + np.uint64(depth + 1)
    )
