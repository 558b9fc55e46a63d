from collections import Counter
from random import Random

import corpus_pipeline
import pytest

from tallyloom.llm.tables import SCHEMAS
from tests.llm.corpus import documents, edge_case_documents, generate_text, token_ids
from tests.support import frame


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a source-skewed corpus with bad text, exact and near duplicates, and a fake email."""
    rng = Random(16)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {n: generate_text(rng, rng.randint(80, 900)) for n in range(100, 300)}
    texts[300] = "!! ".join(generate_text(rng, 200).upper().split())
    texts |= {301: texts[100], 302: texts[101] + " One more.", 303: None}
    texts[102] += " Write to someone@example.org."
    rows = [
        (n, text, "aa", "web" if n % 10 else "books", len(text or ""))
        for n, text in texts.items()
    ]
    frame(spark, SCHEMAS["documents"], rows + rows[:3]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(n, 1, 0) for n in range(150, 250)]
    frame(spark, SCHEMAS["labels"], labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, planted, tmp_path):
    packed = corpus_pipeline.run(spark, planted, str(tmp_path)).collect()
    filtered, deduplicated, redacted, mixed = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert {row.doc_id for row in filtered} == {*range(100, 300), 301, 302}
    assert sorted(row.doc_id for row in deduplicated) == list(range(100, 300))

    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text.endswith("Write to [EMAIL].") and changed.n_chars == len(
        changed.text
    )
    assert len(redacted) == len(deduplicated) and set(mixed) < set(redacted)
    assert sum(row.source == "books" for row in mixed) > 0.3 * len(mixed)

    token_count_diffs = Counter()
    for row in mixed:
        token_count_diffs[row.doc_id] += len(token_ids(row.text))
    for chunk in packed:
        token_count_diffs[chunk.doc_id] -= len(chunk.ids) // 4
    assert set(token_count_diffs.values()) == {0}
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, planted, str(tmp_path))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, planted, name, stage
):
    docs = documents(spark, edge_case_documents(), SCHEMAS["documents"])
    n_chunks = sum(
        -(-len(token_ids(text)) // 1024) for _, text in edge_case_documents()
    )
    row_counts = dict(
        quality=9, near_duplicates=11, personal_data=13, mixing=13, packing=n_chunks
    )
    result = stage(spark, docs, planted)
    assert len(result.collect()) == row_counts[name]
    assert name == "packing" or result.dtypes == docs.dtypes
    assert not stage(spark, docs.limit(0), planted).collect()
