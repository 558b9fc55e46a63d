"""On-disk format for a tokenized corpus, with Re-Pair compression and random access.

The corpus is a single stream of token ids in ascending ``doc_id`` order, sharded at document
boundaries. It is stored as two Parquet tables committed by Spark, so task retries leave no partial
output:

- ``shards`` has one row per shard: its grammar (``rules``, their expansion ``lengths`` and the
  remaining ``symbols``, all as little-endian integers), its documents, and its ``offset`` within
  its ``part``.
- ``parts`` has each write partition's offset in the stream, ``part_start``. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    iter_text_slices,
)
from tallyloom.llm.documents import sanitize_text
from tallyloom.llm.grammar import Grammar, compress
from tallyloom.llm.tokens import Encoder
from tallyloom.sources.folders import Folder

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "vocabulary_size long, symbol_bytes long, rules binary, lengths binary, symbols binary"
)
# Keep row groups to a few shards, so lookups read little data and statistics prune the rest.
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    shard_tokens: int = 2**21,
    max_rules: int = 15_000,
    passes: int = 6,
) -> None:
    """Tokenize all documents and write their token ids to a new folder.

    A shard is closed once it reaches ``shard_tokens``; long texts are never split. Symbols use two
    bytes if the vocabulary size and ``max_rules`` allow it. A null or empty text is encoded as just
    the end-of-text id. Null document ids sort first, and rows with duplicate ids are all written,
    ordered by text hash.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    folder.require_absent("shards", "parts")
    encoder_bc = spark.sparkContext.broadcast(encoder)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, doc_tokens, ids in _encode_shards(
            batches, encoder_bc.value, shard_tokens
        ):
            grammar = compress(ids, encoder_bc.value.vocabulary_size, max_rules, passes)
            yield _build_shard_row(offset, doc_ids, doc_tokens, grammar)
            offset += len(ids)

    # The source partition breaks ties between identical rows, so skewed ids can span partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    (
        docs.select(
            F.col("doc_id").cast("long"),
            sanitize_text().alias("text"),
            F.xxhash64("text").alias("text_hash"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .withColumns(
            {"first_id": F.array_min("doc_ids"), "last_id": F.array_max("doc_ids")}
        )
        .write.options(**_PARQUET_OPTIONS)
        .parquet(folder / "shards")
    )
    totals = (
        spark.read.parquet(folder / "shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    totals.select("part", part_start.alias("part_start")).write.parquet(
        folder / "parts"
    )


def read_documents(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stream offset (``start``), ``n_tokens`` and token ``ids`` for each ``doc_id``.

    Token ids are 32-bit little-endian integers. If ``id_range`` is given, only documents in that
    inclusive range are read and decompressed.
    """
    shards = _read_shards(spark, path).withColumns(
        {"first": F.lit(0), "stop": F.size("doc_ids")}
    )
    if id_range:
        low, high = id_range
        shards = shards.filter(
            (F.col("last_id") >= low) & (F.col("first_id") <= high)
        ).withColumns(
            {
                "first": F.size(
                    F.filter("doc_ids", lambda id_: id_.isNull() | (id_ < low))
                ),
                "stop": F.size(
                    F.filter("doc_ids", lambda id_: id_.isNull() | (id_ <= high))
                ),
            }
        )
    matching_shards = shards.filter("first < stop")
    return matching_shards.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read tokens in ``[start, stop)``, as a ``start`` and ``ids`` row per overlapping shard."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            slice_start = max(start, shard["start"])
            ids = grammar.expand(slice_start - shard["start"], stop - shard["start"])
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    return (
        _read_shards(spark, path)
        .filter(overlaps)
        .mapInArrow(decode_range, "start long, ids binary")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    # Small enough to broadcast: one row per task that wrote the corpus.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    shards = spark.read.parquet(f"{path}/shards").join(parts, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, per-document token counts and token ids of each shard."""
    doc_ids, counts, ids = [], [], []
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max(shard_tokens // 4, 1)):
            token_ids, offsets = encoder.encode(batch["text"][rows])
            doc_ids.extend(batch["doc_id"][rows].to_pylist())
            counts.append(np.diff(offsets))
            ids.append(token_ids)
            if sum(map(len, ids)) >= shard_tokens:
                yield pa.array(doc_ids, pa.int64()), np.concatenate(
                    counts
                ), np.concatenate(ids)
                doc_ids, counts, ids = [], [], []
    if ids:
        yield pa.array(doc_ids, pa.int64()), np.concatenate(counts), np.concatenate(ids)


def _build_shard_row(
    offset: int, doc_ids: pa.Array, doc_tokens: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    list_offsets = lengths_to_offsets([len(doc_ids)])
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "offset": [offset],
            "n_tokens": [doc_tokens.sum()],
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_tokens": to_list_array(doc_tokens, list_offsets),
            "vocabulary_size": [grammar.vocabulary_size],
            "symbol_bytes": [grammar.symbols.itemsize],
            "rules": [grammar.rules.tobytes()],
            "lengths": [grammar.lengths.tobytes()],
            "symbols": [grammar.symbols.tobytes()],
        }
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            symbol_dtype = f"<u{shard['symbol_bytes']}"
            rules = np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2)
            lengths = np.frombuffer(shard["lengths"], "<u4")
            symbols = np.frombuffer(shard["symbols"], symbol_dtype)
            yield shard, Grammar(shard["vocabulary_size"], rules, lengths, symbols)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        offsets = lengths_to_offsets(shard["doc_tokens"])[
            shard["first"] : shard["stop"] + 1
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    shard["doc_ids"][shard["first"] : shard["stop"]], pa.int64()
                ),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    grammar.expand(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
