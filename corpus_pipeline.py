"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return documents, so they can be skipped, reordered or run independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import jaccard, mixing, packing, pii, quality
from tallyloom.llm.documents import get_unused_column_name
from tallyloom.llm.tables import load
from tallyloom.llm.tokens import Encoder, token_count
from tallyloom.sources.formats import write_table
from tallyloom.sources.scratch import job_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents, and those with null text or no words."""
    return quality.keep_selected(
        docs, quality.fit_to_labels(docs, load(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return jaccard.drop_similar_documents(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` where the text changed."""
    original_hash_col = get_unused_column_name(docs)
    masked_df = pii.redact(docs.withColumn(original_hash_col, F.xxhash64("text")))
    new_length = F.when(
        F.xxhash64("text") != F.col(original_hash_col), F.length("text")
    )
    return masked_df.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        original_hash_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    num_tokens = token_count(spark, Encoder(), F.col("document.text"))
    return mixing.mix(nested_df, num_tokens).rows.select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of token ``ids`` and pack them into training sequences."""
    pieces_df = packing.split_into_pieces(docs, Encoder())
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to a new folder under ``out_dir``."""
    folder = job_folder(spark, out_dir, "corpus_pipeline")
    folder.require_absent(*(name for name, _ in STAGES))
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder / name)
    return docs
