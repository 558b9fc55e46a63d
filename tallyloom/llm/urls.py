"""Classify URLs with allow/block rules, falling back to a model trained on labelled URLs.

The model is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to unseen sites. Everything runs in the JVM, and pages are never shuffled.
"""

import string
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import unpack_row_struct
from tallyloom.session import choose_task_count

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_LABELS_PER_TASK = 50_000
_RULES_SCHEMA = "array<struct<rule:string, verdict:string, host:string, path:string>>"


def fit(
    labels: DataFrame,
    num_buckets: int = 2**16,
    reg_param: float = 1e-4,
    max_labels: int = 1_000_000,
) -> LogisticRegressionModel | None:
    """Train on distinct ``url`` and ``blocked`` rows, sampling at most ``max_labels`` by hash.

    Rows with a null in either column are dropped. Return None if no rows remain.
    """
    examples = labels.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    examples = examples.distinct().orderBy(F.xxhash64("url", "label")).limit(max_labels)
    if not (count := examples.count()):
        return None
    examples = examples.repartition(
        choose_task_count(labels.sparkSession, count, _LABELS_PER_TASK)
    )
    # Standardization would let an n-gram seen in a single URL weigh as much as a common one.
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=60, tol=1e-4
    )
    return estimator.setFamily("binomial").fit(_with_features(examples, num_buckets))


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of each ``url``.

    ``rules`` maps ``host/path`` to a verdict. A rule matches its host and subdomains by path
    prefix. The longest matching rule takes precedence, with ties broken by the longer host.
    A URL that is null or lacks ``://`` has an empty host and path. Without a model, URLs are
    allowed unless a rule blocks them. Rows are classified independently, so duplicates are kept.
    """
    df = pages.select(F.struct("*").alias("row"), "url")
    if model is None:
        scored = df.withColumns(
            {**_parse_url_parts(), "block_probability": F.lit(None).cast("double")}
        )
    else:
        scored = model.transform(_with_features(df, model.numFeatures))
        scored = scored.withColumn(
            "block_probability", vector_to_array("probability")[1]
        )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    classified = scored.withColumn(
        "fitting", _first_matching_rule(rules or {})
    ).withColumns(
        {
            "rule": F.col("fitting.rule"),
            "verdict": F.coalesce("fitting.verdict", model_verdict),
        }
    )
    return unpack_row_struct(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _parse_url_parts() -> dict[str, Column]:
    url = F.nvl("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _with_features(df: DataFrame, num_buckets: int) -> DataFrame:
    def ngrams(part: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        matches = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*matches), lambda ngram: F.concat(F.lit(f"{part}:"), ngram)
        )

    terms = df.withColumns(_parse_url_parts()).withColumn(
        "terms", F.concat(ngrams("host"), ngrams("path"))
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(terms)


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    entries = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"))):
        host, slash, path = rule.partition("/")
        if not (host and slash) or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"{rule!r} must be like host/path, and either {ALLOW} or {BLOCK}"
            )
        values = (rule, rules[rule], f".{host.lower()}", slash + path)
        entries.append(F.struct(*map(F.lit, values)))
    rule_array = F.array(*entries).cast(_RULES_SCHEMA)
    dotted_host, path = F.concat(F.lit("."), F.col("host")), F.col("path")
    return F.get(
        F.filter(
            rule_array, lambda r: dotted_host.endswith(r.host) & path.startswith(r.path)
        ),
        0,
    )
