"""Canonical brand and category labels for each product, derived from its order lines.

Spellings map to the same label if they differ only in surrounding spaces, case or Unicode
composition. The value on the most lines is chosen, with ties going to the one that sorts first.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookup import join_lookup
from tallyloom.sources.scratch import store

LABELS = ("brand", "category")


def catalogue(items: DataFrame) -> DataFrame:
    """Return each product's most frequent labels in canonical form, and count lines that differ."""
    product_lines = items.filter("product_id IS NOT NULL")
    variants = store(
        product_lines.groupBy("product_id", *LABELS).agg(F.count("*").alias("lines"))
    )
    spelling_counts = variants.unpivot(
        ["product_id", "lines"], list(LABELS), "field", "spelling"
    ).selectExpr("product_id", "lines", "struct(field, spelling) AS spelled")
    spelling_lookup = store(
        _canonical_spellings(spelling_counts.filter("trim(spelled.spelling) != ''"))
    )
    label_counts = (
        join_lookup(spelling_counts, spelling_lookup, "spelled", "product_id")
        .groupBy("product_id", "spelled.field", "standard")
        .agg(F.sum("lines").alias("lines"))
    )
    top_labels = label_counts.groupBy("product_id").agg(
        *(
            _most_frequent_spelling("standard", F.col("field") == name).alias(
                f"chosen_{name}"
            )
            for name in LABELS
        )
    )
    labels_match = " AND ".join(f"{name} <=> chosen_{name}" for name in LABELS)
    return (
        variants.join(top_labels, "product_id", "left")
        .groupBy(
            "product_id", *(F.col(f"chosen_{name}").alias(name) for name in LABELS)
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr(f"sum(if({labels_match}, 0, lines)) AS corrected_lines"),
        )
    )


def corrected_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Apply the catalogue labels to each order line. Lines without a product id are unchanged."""
    labels = products.select("product_id", F.struct(*LABELS).alias("product"))
    labelled = join_lookup(items, labels, "product_id", "order_id", "left")
    updates = {
        name: F.expr(f"if(product_id IS NULL, {name}, product.{name})")
        for name in LABELS
    }
    return labelled.withColumns(updates).select(*items.columns)


def _canonical_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Map each raw field and spelling (``spelled``) to its canonical spelling (``standard``)."""

    # Spark has no built-in Unicode normalization. The UDF runs only on distinct spellings.
    @F.arrow_udf("string")
    def normalize_labels(spellings: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", s).lower() for s in spellings.to_pylist()]
        )

    label = F.struct(
        "spelled.field", normalize_labels(F.trim("spelled.spelling")).alias("name")
    )
    spelling_totals = spelling_counts.groupBy("spelled").agg(
        F.sum("lines").alias("lines")
    )
    spellings = spelling_totals.withColumn("label", label)
    canonical = spellings.groupBy("label").agg(
        _most_frequent_spelling("spelled.spelling").alias("standard")
    )
    return spellings.join(canonical, "label").select("spelled", "standard")


def _most_frequent_spelling(
    spelling_col: str, condition: Column | bool = True
) -> Column:
    return F.min_by(
        spelling_col, F.when(F.lit(condition), F.struct(-F.col("lines"), spelling_col))
    )
