"""Detect and redact PII using only built-in Spark functions.

Strict regexes match e-mail addresses, IP addresses, card numbers and phone numbers. These matches,
and the values of fields such as ``passport no:``, seed pattern bootstrapping (Riloff and Jones,
1999; Agichtein and Gravano, 2000). Every identifier-like string is an instance, and the surrounding
words are its context patterns. A pattern is scored by the mean confidence of its distinct
instances. A trusted pattern propagates its score to its other instances, which become evidence in
the next iteration. PII not matched by a strict regex has the kind ``id``.

Offsets are zero-based and count code points. Span ends are exclusive.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import (
    document_key,
    get_unused_column_name,
    join_results,
    sanitize_text,
)
from tallyloom.operators.skew import salted_join
from tallyloom.sources.scratch import store

# Possessive quantifiers and restricted start positions keep matching linear-time on any input.
BASE_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "id"
PII_KINDS = [*BASE_PATTERNS, DISCOVERED_KIND]
# Form and config field names whose values are personal identifiers or credentials.
SEED_FIELDS = (
    "password|passwd|secret|token|(?:api|access|secret)[ _-]?key",
    "ssn|iban|passport",
    "(?:account|customer|patient|passport|social security|tax)[ _-]?(?:no|number|id)",
)

# Six or more characters including at least one digit. This also matches IP addresses.
_CODE = r"(?<![\w./-])(?=[A-Za-z_./-]*+[0-9])[\w./-]{5,}[A-Za-z0-9]"
_INSTANCE = "|".join(
    [*(BASE_PATTERNS[kind] for kind in ("email", "phone", "card")), _CODE]
)
_IP_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_CONTEXT_CHARS = 48


def with_pii_spans(
    docs: DataFrame, column: str = "spans", **discovery_options
) -> DataFrame:
    """Add a column of PII spans ``(kind, start, end)``, in ``PII_KINDS`` order, then by start.

    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text
    yields an empty array. Rows with null ids and duplicate rows get spans like any other, and
    duplicates add no evidence. ``discovery_options`` are passed to ``discover_pii_values``.
    """
    mentions = store(extract_mentions(docs))
    instances = mentions.filter(F.col("kind") == DISCOVERED_KIND)
    discovered = salted_join(
        instances, discover_pii_values(instances, **discovery_options), ["value"], "key"
    )
    rank = F.array_position(F.lit(PII_KINDS), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(F.collect_set(F.struct(rank, "kind", "start", "end")))
    spans = (
        mentions.filter(F.col("kind") != DISCOVERED_KIND)
        .unionByName(discovered.drop("confidence"))
        .groupBy("key")
        .agg(
            F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
                column
            )
        )
    )
    return join_results(docs, store(spans), "left").withColumn(
        column, F.nvl(column, F.array())
    )


def redact(docs: DataFrame, **discovery_options) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Text without PII is unchanged."""
    spans_col = get_unused_column_name(docs)
    masked = F.when(
        F.size(spans_col) > 0, _mask_spans(sanitize_text(), F.col(spans_col))
    ).otherwise(F.col("text"))
    return (
        with_pii_spans(docs, spans_col, **discovery_options)
        .withColumn("text", masked)
        .drop(spans_col)
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid base pattern matches and all instances, with their offsets and context."""
    text = F.col("text")
    matches_by_kind = [
        F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
                F.split(text, pattern).alias("before"),
            ),
        )
        for kind, pattern in {**BASE_PATTERNS, DISCOVERED_KIND: _INSTANCE}.items()
    ]
    segment_lengths = F.zip_with(
        "before", "value", lambda gap, value: F.length(gap) + F.length(value)
    )
    return (
        docs.filter(text.rlike("[0-9@]"))
        .select(document_key().alias("key"), sanitize_text().alias("text"))
        .select("key", F.inline(F.array_compact(F.array(*matches_by_kind))))
        .withColumns(
            {
                "end": _prefix_sums(segment_lengths),
                "after": F.slice("before", 2, F.size("value")),
            }
        )
        .select(
            "key", "kind", F.inline(F.arrays_zip("value", "end", "before", "after"))
        )
        .filter("value IS NOT NULL")
        .filter(
            (F.col("kind") == DISCOVERED_KIND)
            | _is_valid(F.col("kind"), F.col("value"))
        )
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "before": F.right("before", F.lit(_CONTEXT_CHARS)),
                "after": F.left("after", F.lit(_CONTEXT_CHARS)),
            }
        )
    )


def discover_pii_values(
    instances: DataFrame,
    seeds: DataFrame | None = None,
    seed_fields: Sequence[str] = SEED_FIELDS,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> DataFrame:
    """Return each PII ``value`` that the base patterns do not detect, with its ``confidence``.

    ``seeds`` may supply additional known PII values. A value is also a seed if the fraction of its
    distinct contexts labelled with one of ``seed_fields`` is at least ``min_confidence``, so a
    common number isn't masked everywhere because it appeared once as a password. A pattern is
    trusted once it reaches ``min_confidence`` and has ``min_support`` known instances. A value that
    matches a base pattern but fails validation counts against its patterns and is never accepted.
    """
    value = F.col("value")
    base_kind = F.coalesce(
        *(F.when(value.rlike(f"^{p}$"), kind) for kind, p in BASE_PATTERNS.items())
    )
    graph = instances.select(
        value, F.explode(_context_patterns()).alias("pattern")
    ).distinct()
    graph = store(graph.withColumn("is_valid", _is_valid(base_kind, value)))
    is_seed = F.coalesce(
        _is_valid(base_kind, value), F.col("named_share") >= min_confidence
    )
    seed_values = (
        _compute_field_context_shares(instances, seed_fields)
        .filter(is_seed)
        .select(value)
    )
    seed_values = (
        seed_values.union(seeds.select(value)).distinct()
        if seeds is not None
        else seed_values
    )
    known_values = store(seed_values.withColumn("confidence", F.lit(1.0)))

    for _ in range(iterations):
        # Smooth with one extra unknown instance so that rare patterns aren't overconfident.
        precision = F.sum("confidence") / (F.count("*") + 1)
        trusted_patterns = (
            salted_join(graph, known_values, ["value"], "pattern", "left")
            .groupBy("pattern")
            .agg(precision.alias("precision"), F.count("confidence").alias("support"))
            .filter(
                (F.col("precision") >= min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        inferred_values = salted_join(
            graph.filter("is_valid IS NULL"), trusted_patterns, ["pattern"], "value"
        )
        evidence = known_values.union(inferred_values.select(value, "precision"))
        previous_count = known_values.count()
        known_values = store(
            evidence.groupBy(value).agg(F.max("confidence").alias("confidence"))
        )
        if known_values.count() == previous_count:
            break
    return known_values.filter(~_is_valid(base_kind, value).eqNullSafe(True))


def _compute_field_context_shares(
    instances: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return each value's share of distinct contexts that end in ``field:``, ``"field" = "`` etc."""
    field_pattern = "|".join(fields) or "(?!)"
    follows_field = F.col("before").rlike(
        rf"""(?i)(?<![a-z])(?:{field_pattern})[."']? *[:=#] *["']?\z"""
    )
    contexts = instances.select(
        "value", F.xxhash64("before"), follows_field.cast("int").alias("named")
    )
    return contexts.distinct().groupBy("value").agg(F.avg("named").alias("named_share"))


def _context_patterns() -> Column:
    """Build a mention's context patterns: one or two words on one side, or one word on each."""
    before, after = (
        F.regexp_replace(F.lower(side), r"\s+", " ") for side in ("before", "after")
    )

    def extract_words(context: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(context, pattern, 0), F.lit(""))

    left_contexts = [
        extract_words(before, r"\S+ ?$"),
        extract_words(before, r"\S+ \S+ ?$"),
    ]
    right_contexts = [
        extract_words(after, r"^ ?\S+"),
        extract_words(after, r"^ ?\S+ \S+"),
    ]
    placeholder = F.lit("\t")
    return F.array_compact(
        F.array(
            *(F.concat(left, placeholder) for left in left_contexts),
            *(F.concat(placeholder, right) for right in right_contexts),
            F.concat(left_contexts[0], placeholder, right_contexts[0]),
        )
    )


def _is_valid(kind: Column, value: Column) -> Column:
    """Return whether a match passes validation for its base kind, or null for any other kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(16, 19) & _passes_luhn(value))
        .when(kind == "phone", F.length(digits).between(8, 15))
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, as appending would copy the array per element."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int")), numbers, scan_step
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its tag. Overlapping spans produce consecutive tags."""
    starts = F.transform(
        spans, lambda s: F.struct(s.start.alias("at"), s.kind.alias("kind"))
    )
    sentinel = F.struct(
        F.length(text).alias("at"), F.lit(None).cast("string").alias("kind")
    )
    mask_inputs = F.struct(
        # UTF-32 is fixed-width, so slicing doesn't have to scan from the start of the text.
        F.encode(text, "UTF-32").alias("wide"),
        F.array_append(F.sort_array(starts), sentinel).alias("starts"),
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("ends"),
    )

    def build_masked_text(inputs: Column) -> Column:
        def build_segment(start: Column, index: Column) -> Column:
            gap_start = inputs["ends"][index]
            gap_bytes = F.substring(
                inputs["wide"], 4 * gap_start + 1, 4 * (start["at"] - gap_start)
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            gap_text = F.decode(
                F.concat(F.lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32"
            )
            return F.concat_ws(
                "", gap_text, F.concat(F.lit("["), F.upper(start["kind"]), F.lit("]"))
            )

        return F.array_join(F.transform(inputs["starts"], build_segment), "")

    # Wrap the inputs in a single-element array so they are evaluated once rather than per span.
    return F.transform(F.array(mask_inputs), build_masked_text)[0]
