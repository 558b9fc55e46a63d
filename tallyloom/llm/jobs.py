"""Corpus jobs that each apply one operator to a stored table and return row-level results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import (
    embedding_dedup,
    jaccard,
    language,
    mixing,
    packing,
    pii,
    quality,
    search,
    token_files,
    urls,
)
from tallyloom.llm.tables import load
from tallyloom.llm.tokens import Encoder, token_count
from tallyloom.sources.scratch import job_folder


def quality_sample(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Score documents by similarity to those labelled good and non-toxic, and flag the sample."""
    docs = load(spark, data_dir, "documents")
    return quality.resample(
        docs, quality.fit_to_labels(docs, load(spark, data_dir, "labels")), k
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Allow or block pages by ``host/path`` rules, falling back to a model of ``url_labels``."""
    rules = dict.fromkeys(allow, urls.ALLOW) | dict.fromkeys(block, urls.BLOCK)
    model = urls.fit(load(spark, data_dir, "url_labels"))
    return urls.classify_urls(
        load(spark, data_dir, "pages").drop("html"), model, rules
    ).drop("url")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours for each ``vec_id`` divisible by ``query_every``."""
    vectors = search.quantise(load(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii.with_pii_spans(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Split documents into pieces and pack them into as few training sequences as possible."""
    docs = load(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(docs, Encoder(tokenizer_file), capacity)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def token_file_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and checksum each document."""
    path = job_folder(spark, out_dir, "token_files").path
    token_files.write_tokens(
        load(spark, data_dir, "documents"), path, Encoder(tokenizer_file)
    )
    stored = token_files.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles."""
    return jaccard.find_similar_documents(
        load(spark, data_dir, "documents"), width, threshold
    )


def duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate vectors within each label and report the audited link recall."""
    result = embedding_dedup.near_duplicates(
        load(spark, data_dir, "embeddings"), threshold
    )
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sample and order documents into a training mixture in which no source dominates."""
    n_tokens = token_count(spark, Encoder(tokenizer_file)).alias("n_tokens")
    docs = load(spark, data_dir, "documents").select("doc_id", "source", n_tokens)
    mixture = mixing.mix(docs, F.col("n_tokens"), budget, target_entropy, max_epochs)
    return mixture.rows.withColumn("exponent", F.lit(mixture.exponent))


def document_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict each document's language and spans, holding one fold of ids out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    docs = load(spark, data_dir, "documents").withColumn("held_out", fold == 0)
    predictions = language.detect_languages(
        docs, language.fit(docs.filter("NOT held_out"))
    )
    spans = F.to_json("spans").alias("spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", spans)
