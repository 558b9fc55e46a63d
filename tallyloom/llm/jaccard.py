"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate documents with identical shingle sets into one vertex.
2. Partition the corpus into regions that no link crosses. Pivot-based partitioning can't do this,
   since unrelated texts are all at a distance of nearly 1 from every pivot. Prefix filtering can:
   similar sets must share one of their rarest shingles, and for most documents those are unique.
3. Find the links within each region with ``MetricJoin``. The connected components are the clusters.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm import shingles
from tallyloom.llm.documents import document_key, join_results
from tallyloom.llm.metric_join import MetricJoin
from tallyloom.operators.graph.components import connected_components
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import MaterializedTable, store


def find_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **limits: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

    Two rows are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``. A component's id is its lowest non-null ``doc_id``. Texts that are null or
    contain no words have no links, and duplicate rows are linked like any other copies. ``limits``
    are passed to ``MetricJoin``.
    """
    return _assign_components(docs, width, threshold, limits).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_similar_documents(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **limits: int
) -> DataFrame:
    """Deduplicate to one full row per component, choosing the lowest id, then lowest text hash."""
    linked = _assign_components(docs, width, threshold, limits).filter("n_links > 0")
    duplicate_keys = store(
        linked.groupBy("key", (F.col("key") == F.col("leader")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    repeated_representatives = join_results(
        docs, duplicate_keys.filter("leads").select("key"), "semi"
    )
    unique_docs = join_results(docs, duplicate_keys.select("key"), "anti")
    return unique_docs.union(
        repeated_representatives.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame, width: int, threshold: float, limits: dict
) -> DataFrame:
    """Return each row's ``key``, ``size``, ``n_links`` and representative's key (``leader``)."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    metric_join = MetricJoin(Fraction(threshold).limit_denominator(10**6), **limits)
    summary = docs.select(
        document_key().alias("key"), shingles.set_summary(width).alias("set")
    )
    rows = store(summary.select("key", "set.*"))
    vertices = store(_build_vertices(docs, rows, width, metric_join))
    vertex_keys = vertices.select(F.col("first").alias("key"), "vertex", "copies")
    texts = join_results(docs.select("doc_id", "text"), vertex_keys, "left")
    texts = texts.filter("vertex IS NOT NULL").dropDuplicates(["vertex"])
    elements = shingles.shingle_set(width).alias("elements")
    with MaterializedTable(texts.select("vertex", "copies", elements)) as sets:
        links = metric_join.links(
            sets.join(_partition_into_regions(sets, metric_join.threshold), "vertex")
        )
    components = store(_with_representatives(vertices, links))
    hashed_rows = rows.withColumn("row", F.xxhash64("key"))
    return salted_join(hashed_rows, components, ["fingerprint"], "row", "left").select(
        "key",
        "size",
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _build_vertices(
    docs: DataFrame, rows: DataFrame, width: int, metric_join: MetricJoin
) -> DataFrame:
    """Return a vertex per distinct set that may have links, with ``copies`` and ``first`` key."""
    total_shingles = rows.agg(F.sum("size")).first()[0] or 0
    shingles_per_task = 4 * metric_join.elements_per_task
    isolated = shingles.find_isolated_sets(
        docs, width, metric_join.threshold, total_shingles, shingles_per_task
    )
    return (
        rows.filter("size > 0")
        .groupBy("fingerprint")
        .agg(_min_document_key("key").alias("first"), F.count("*").alias("copies"))
        .join(isolated, "fingerprint", "anti")
        .withColumn("vertex", F.monotonically_increasing_id())
    )


def _partition_into_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``vertex`` so that similar sets always share a region.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007). At most a ``1 - threshold`` fraction of a
    set's shingles can be missing from a similar set. With shingles sorted rarest first, a prefix of
    that many plus one from either set must therefore contain the rarest shingle they share.
    """
    postings = sets.select(
        "vertex", F.size("elements").alias("size"), "elements"
    ).select("vertex", "size", F.explode("elements").alias("shingle"))
    with_counts = salted_join(
        postings, postings.groupBy("shingle").count(), ["shingle"], "vertex"
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("vertex").orderBy("count", "shingle"))
        - 1
    )
    in_prefix = (
        f"(size - rarer) * {threshold.denominator}L >= size * {threshold.numerator}L"
    )
    prefixes = with_counts.withColumn("rarer", rarity_rank).filter(
        f"{in_prefix} AND count > 1"
    )
    with MaterializedTable(prefixes.select("vertex", "shingle")) as prefix_index:
        # Connect each vertex only to the shingle's lowest vertex to avoid generating all pairs.
        min_vertices = prefix_index.groupBy("shingle").agg(F.min("vertex").alias("b"))
        edges = salted_join(prefix_index, min_vertices, ["shingle"], "vertex").filter(
            "vertex != b"
        )
        components = connected_components(
            edges.selectExpr("vertex AS a", "b").distinct()
        )
    return components.selectExpr("vertex", "group AS region")


def _with_representatives(vertices: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.filter("vertex != partner").selectExpr("vertex AS a", "partner AS b")
    link_counts = links.groupBy("vertex").agg(F.sum("links").alias("links"))
    members = store(
        vertices.join(connected_components(edges), "vertex", "left")
        .join(link_counts, "vertex", "left")
        .selectExpr(
            "fingerprint",
            "first",
            "vertex",
            "coalesce(group, vertex) AS group",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = members.groupBy("group").agg(
        _min_document_key("first").alias("leader")
    )
    labelled = salted_join(members, representatives, ["group"], "vertex")
    return labelled.select("fingerprint", "leader", "n_links")


def _min_document_key(key_col: str) -> Column:
    return F.min_by(key_col, F.struct(F.col(key_col)["doc_id"].isNull(), key_col))
