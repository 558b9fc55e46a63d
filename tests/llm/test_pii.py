"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import re
from random import Random

from tallyloom.llm import jobs, pii
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    corpus_sql,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, frame, sample_data


def passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def base_spans(text: str | None) -> list[tuple]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, n: 16 <= len(n) <= 19 and passes_luhn(n),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def discovered_ids(spark, texts: list[str], **options) -> set[str]:
    rows = pii.with_pii_spans(documents(spark, enumerate(texts)), **options).collect()
    return {
        row.text[s.start : s.end] for row in rows for s in row.spans if s.kind == "id"
    }


def test_base_spans_match_reference_regexes(spark):
    rng = Random(8)
    parts = [
        *"@.+- (é\U0001f642\n0a",
        "255",
        "256",
        "007",
        "0.0.0.0",
        "1.2.3",
        "a@b.c",
        "+1 2345",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+12345678",
        "00-00",
        "100.200.",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = pii.with_pii_spans(
        documents(spark, enumerate(texts)), iterations=0
    ).collect()
    assert [list(map(tuple, row.spans)) for row in rows] == [
        base_spans(row.text) for row in rows
    ]
    assert {span.kind for row in rows for span in row.spans} == set(pii.BASE_PATTERNS)


def test_redact_scales_to_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    redacted = pii.redact(documents(spark, enumerate([*texts, "é a@b.c " * 20_000])))
    expected = [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert_rows(redacted.select("doc_id", "text"), enumerate(expected))


def test_trusted_contexts_discover_identifiers_iteratively(spark):
    rng = Random(9)
    handles = [f"handle_{n}x" for n in range(12)]
    phrases = [f"contact user{n}@example.org" for n in range(150)]
    phrases += [
        f"{context} {handle}" for handle in handles for context in ("contact", "ping")
    ]
    phrases += ["ping late_77z", "contact 999.1.1.1", "contact nobody", "part 10.0.0.1"]
    phrases += [f"part AB-{n:05}" for n in range(40)]
    texts = [f"{generate_text(rng, 1)} {phrase}" for phrase in phrases]
    assert discovered_ids(spark, texts, iterations=1) == set(handles)
    assert discovered_ids(spark, texts) == {*handles, "late_77z"}


def test_contexts_are_learned_from_extra_seeds_but_not_repeated_values(spark):
    texts = (
        [f"badge ZX-{n:04}" for n in range(8)] + ["see a@b.c"] * 50 + ["see QQ-12345"]
    )
    seeds = frame(spark, "value string", [(f"ZX-{n:04}",) for n in range(7)])
    assert discovered_ids(spark, texts, seeds=seeds) == {f"ZX-{n:04}" for n in range(8)}


def test_seed_fields_bootstrap_discovery_of_unlabelled_values(spark):
    passport_ids = [f"PX{n:06}" for n in range(9)]
    texts = [f"Passport no.: {value} (expired)" for value in passport_ids]
    texts += [
        "He showed QY777123 (expired)",
        '{"api_key": "k3y-for-tests"}',
        "Model: TZ-4000",
    ]
    assert discovered_ids(spark, texts, iterations=0) == {
        *passport_ids,
        "k3y-for-tests",
    }
    assert discovered_ids(spark, texts) == {*passport_ids, "k3y-for-tests", "QY777123"}
    assert discovered_ids(spark, texts, seed_fields=[]) == set()


def test_common_numbers_and_false_field_matches_are_not_seeds(spark):
    texts = ["password: 100000"] * 20 + [
        "A town of 100000 people.",
        "It cost 100000 in all.",
    ]
    texts += [
        "It may betoken: AB-12345",
        "The token 2024-01-01 is a date.",
        "ssn:\n2024-02-02",
    ]
    assert discovered_ids(spark, texts) == set()


def test_redact_changes_only_pii_spans_and_preserves_edge_case_rows(spark, as_if_large):
    redactions = {
        "\ufeff\U0001f642 a@b.cd,\ufeff 10.0.0.1 é": "\ufeff\U0001f642 [EMAIL],\ufeff [IP] é",
        "x@1.2.3.4.org; +1 (555) 010-0000.": "[EMAIL][IP]; [PHONE].",
        "4111-1111-1111-1111": "[CARD]",
    }
    ids = [None, 6, 6]
    docs = documents(
        spark, edge_case_documents() + [(n, text) for text in redactions for n in ids]
    )
    redacted = pii.redact(docs, iterations=1)
    assert redacted.columns == docs.columns
    expected = edge_case_documents() + [
        (n, text) for text in redactions.values() for n in ids
    ]
    assert_rows(redacted, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected])


def test_empty_input_returns_no_spans(spark):
    assert_rows(pii.with_pii_spans(documents(spark, [])), [])


def test_pii_report_matches_reference_on_sample_corpus(spark):
    data_dir = sample_data("sf0.01")
    report = {row.doc_id: row for row in jobs.personal_data(spark, data_dir).collect()}
    for doc_id, text in corpus_sql(data_dir, "SELECT doc_id, text FROM documents"):
        spans, row = base_spans(text), report.pop(doc_id)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(s[0] == kind for s in spans) for kind in pii.BASE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized) and (
            re.search("[0-9@]", text) or not row.spans
        )
    assert not report
