"""Small synthetic corpora and simple reference implementations for the tests."""

import os
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.tokens import DEFAULT_TOKENIZER, END_ID
from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key row value kind start end size count group vertex region id number block epoch weight tokens
    offset length ids spans score label features probability rank _ __ _salt _group _origin
""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta re mi on du la es in or ke"
) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllable_choices = syllables.split()
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 12))
        words = [
            "".join(rng.choices(syllable_choices, k=rng.randint(1, 3)))
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def edge_case_documents() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, empty and long texts, and duplicate rows/ids."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, generate_text(rng, 30)),
        (None, None),
        (4, generate_text(rng, 150_000)),
        (5, "x" * 20_000),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(rng, 30)),
        (7, generate_text(rng, 30)),
        (-(2**63), "\ufeffÉ\u0301 \U0001f642\x00 中文\u00a0<|endoftext|>  it's,\n\n"),
        (2**63 - 1, duplicate_text),
    ]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    return frame(spark, schema, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@cache
def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]


def brute_force_classes(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's connected component (minimum id) and degree by comparing all pairs."""
    neighbors = defaultdict(set)
    for a, b in combinations(range(len(ids)), 2):
        if are_linked(a, b):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for vertex in range(len(ids)):
        visited = {vertex}
        while vertex not in component_ids and (
            frontier := set().union(*(neighbors[v] for v in visited)) - visited
        ):
            visited |= frontier
        min_id = min({ids[v] for v in visited} - {None}, default=None)
        component_ids = dict.fromkeys(visited, min_id) | component_ids
    return [
        (component_ids[vertex], len(neighbors[vertex])) for vertex in range(len(ids))
    ]


def corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()
