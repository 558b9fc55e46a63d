"""Cosine nearest-neighbour graph, refined by NN-descent (Dong, Charikar and Li, 2011).

Points are rows ``(id, group, vector)`` and are only compared within a group. The graph has one row
per ``id`` with its list of ``neighbours (cosine, id, is_new)``, nearest first. A link is a
neighbour whose similarity is at least the threshold. A list containing only links may be truncated,
so its length is doubled, up to ``max_neighbours``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import MaterializedTable

_CANDIDATE_SCHEMA = "id long, neighbour long, cosine double"
_TREE_DEPTH = 63


@dataclass(frozen=True)
class NNDescent:
    threshold: float
    neighbours: int = 8
    max_neighbours: int = 32
    trees: int = 6
    leaf_size: int = 256
    max_iterations: int = 8
    tolerance: float = 0.001

    def refine(
        self, points: DataFrame, graph: MaterializedTable | None, seed: int
    ) -> MaterializedTable:
        """Merge in candidates from new random projection trees, releasing the input graph.

        Then run local joins until the fraction of new links is at most ``tolerance``.
        """
        graph = self._merged(graph, self._from_trees(points, seed))
        for _ in range(self.max_iterations):
            graph = self._merged(graph, self._from_neighbours(points, graph.rows))
            num_new, num_links = (
                self.links(graph.rows).agg(F.count_if("is_new"), F.count("*")).first()
            )
            if num_new <= self.tolerance * num_links:
                break
        return graph

    def links(self, graph: DataFrame) -> DataFrame:
        return _explode_edges(graph).filter(F.col("cosine") >= self.threshold)

    def is_saturated(self) -> Column:
        """Return whether a neighbour list is at its maximum length and contains only links."""
        last = F.get("neighbours", self.max_neighbours - 1)
        return (last["cosine"] >= self.threshold).eqNullSafe(True)

    def _from_trees(self, points: DataFrame, seed: int) -> DataFrame:
        """Generate candidate pairs within each leaf of a random projection forest.

        Points are sorted by which side of each hyperplane they lie on, so any contiguous run can
        serve as a leaf. This keeps leaf sizes balanced however densely the points cluster.
        """

        @F.arrow_udf("array<long>")
        def encode_tree_paths(vectors: pa.Array) -> pa.Array:
            unit_vectors = normalise_vectors(vectors)
            shape = (unit_vectors.shape[1], self.trees * _TREE_DEPTH)
            sign_bits = (
                unit_vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
            )
            codes = (
                np.packbits(sign_bits.reshape(-1, _TREE_DEPTH), axis=1)
                .view(np.int64)
                .ravel()
            )
            return arrays.to_list_array(
                codes, self.trees * np.arange(len(unit_vectors) + 1)
            )

        def join_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group = batch["group"].dictionary_encode().indices.to_numpy()
                leaf = np.arange(len(batch)) // self.leaf_size
                yield self._offers(
                    batch,
                    arrays.find_run_offsets(batch["tree"].to_numpy(), group, leaf),
                )

        sort_keys = ["tree", "group", "path", "id"]
        return (
            points.select(
                "id", "group", "vector", F.posexplode(encode_tree_paths("vector"))
            )
            .withColumnsRenamed({"pos": "tree", "col": "path"})
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns({"is_new": F.lit(True), "to_beat": F.lit(-2.0)})
            .mapInArrow(join_leaves, _CANDIDATE_SCHEMA)
        )

    def _from_neighbours(self, points: DataFrame, graph: DataFrame) -> DataFrame:
        """Run the local join over each point's neighbours and nearest reverse neighbours."""
        edges = _explode_edges(graph)
        incoming_edges = top_per_group(
            edges, ["neighbour"], [F.desc("cosine"), "id"], self.neighbours
        )
        neighbourhoods = (
            edges.selectExpr("id AS host", "neighbour AS id", "is_new")
            .union(incoming_edges.select("neighbour", "id", "is_new"))
            .groupBy("host", "id")
            .agg(F.max("is_new").alias("is_new"))
        )
        farthest = F.get(
            "neighbours", F.greatest(F.size("neighbours"), F.lit(self.neighbours)) - 1
        )
        point_details = points.join(graph, "id").select(
            "id", "vector", F.nvl(farthest["cosine"], F.lit(-2.0)).alias("to_beat")
        )

        def join_neighbourhoods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            carryover = []
            for batch in batches:
                batch = pa.concat_batches([*carryover, batch])
                offsets = arrays.find_run_offsets(batch["host"].to_numpy())
                yield self._offers(batch, offsets[:-1])
                carryover = [batch.slice(offsets[-2])]
            for batch in carryover:
                yield self._offers(batch, arrays.lengths_to_offsets([len(batch)]))

        members = salted_join(neighbourhoods, point_details, ["id"], "host")
        by_host = members.repartition("host").sortWithinPartitions("host", "id")
        return by_host.mapInArrow(join_neighbourhoods, _CANDIDATE_SCHEMA)

    def _offers(self, members: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        """Return pairs in each run that include a new member and could enter a neighbour list."""
        unit_vectors = normalise_vectors(members["vector"])
        is_new = np.asarray(members["is_new"])
        ids = members["id"].to_numpy()
        cutoffs = members["to_beat"].to_numpy()
        candidates = [(ids[:0], ids[:0], cutoffs[:0])]
        for run in map(slice, offsets.tolist(), offsets[1:].tolist()):
            if not is_new[run].any():
                continue
            cosines = unit_vectors[run] @ unit_vectors[run].T
            np.fill_diagonal(cosines, -np.inf)
            is_candidate = (cosines > cutoffs[run, None]) | (cosines >= self.threshold)
            if len(cosines) > self.max_neighbours:
                ranked = np.sort(cosines)
                min_cosine = np.minimum(ranked[:, -self.neighbours], self.threshold)
                is_candidate &= (
                    cosines
                    >= np.maximum(min_cosine, ranked[:, -self.max_neighbours])[:, None]
                )
            i, j = np.nonzero(is_candidate & (is_new[run] | is_new[run, None]))
            candidates.append((ids[run][i], ids[run][j], cosines[i, j]))
        columns = [np.concatenate(parts) for parts in zip(*candidates)]
        return pa.record_batch(columns, ["id", "neighbour", "cosine"])

    def _merged(
        self, graph: MaterializedTable | None, candidates: DataFrame
    ) -> MaterializedTable:
        edges = candidates.withColumn("is_new", F.lit(True))
        if graph:
            edges = edges.unionByName(
                _explode_edges(graph.rows).withColumn("is_new", F.lit(False))
            )
        distinct_edges = edges.groupBy("id", "neighbour").agg(
            F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
        )
        nearest = top_per_group(
            distinct_edges, ["id"], [F.desc("cosine"), "neighbour"], self.max_neighbours
        )
        entry = F.struct("cosine", F.col("neighbour").alias("id"), "is_new")
        num_links = F.count_if(F.col("cosine") >= self.threshold)
        doublings = F.greatest(
            F.ceil(F.log2((num_links + 1) / self.neighbours)), F.lit(0)
        )
        length = (self.neighbours * F.pow(F.lit(2), doublings)).cast("int")
        neighbour_list = F.slice(
            F.sort_array(F.collect_list(entry), asc=False), 1, length
        )
        merged = MaterializedTable(
            nearest.groupBy("id").agg(neighbour_list.alias("neighbours"))
        )
        if graph:
            graph.release()
        return merged


def normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise non-zero vectors in double precision, scaling first to avoid overflow."""
    matrix = arrays.as_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _explode_edges(graph: DataFrame) -> DataFrame:
    exploded = graph.select("id", F.explode("neighbours").alias("entry"))
    return exploded.selectExpr(
        "id", "entry.id AS neighbour", "entry.cosine", "entry.is_new"
    )
