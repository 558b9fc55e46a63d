"""Tests for URL classification. All URLs are synthetic."""

from random import Random

import pytest

from tallyloom.llm import jobs, urls
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents
from tests.support import assert_rows, frame

LABELS = "url string, blocked boolean"
RULES = {
    "test/": "block",
    "shop.test/en/": "allow",
    "a.shop.test/e": "block",
    "b.example/X": "block",
}


def make_labelled_urls(rng: Random, count: int) -> list[tuple[str, bool]]:
    rows = []
    for _ in range(count):
        keyword = rng.choice(["casino", "pills", "library", "garden", "recipes"])
        noise = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(2)]
        template = rng.choice(
            ["http://{1}{0}.example/{2}", "https://{1}.example/{0}-{2}"]
        )
        rows.append((template.format(keyword, *noise), keyword in ("casino", "pills")))
    return rows


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://Shop.TEST/en/A?q=/1#f",
            "shop.test",
            "/en/A",
            "shop.test/en/",
            "allow",
        ),
        (
            "x://m.shop.test/en/://b",
            "m.shop.test",
            "/en/://b",
            "shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
        ("http://a.shop.test/en/", "a.shop.test", "/en/", "a.shop.test/e", "block"),
        ("http://shop.test/EN/\n", "shop.test", "/EN/\n", "test/", "block"),
        ("http://shop.test?/en/", "shop.test", "", None, "allow"),
        ("http://ÉA.test:80/", "Éa.test:80", "/", None, "allow"),
        ("a#b://b.example/X1", "b.example", "/X1", "b.example/X", "block"),
        *[
            (url, "", "", None, "allow")
            for url in ("shop.test/en/", "://", "", None, None)
        ],
    ]
    pages = documents(spark, [case[:1] for case in cases], "url string")
    result = urls.classify_urls(
        pages, urls.fit(frame(spark, LABELS, [(None, True), ("a", None)])), RULES
    )
    assert_rows(result.select("url", "host", "path", "rule", "verdict"), cases)


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark, tmp_path):
    unseen = make_labelled_urls(Random(11), 300) + [
        ("http://casino.test/", False),
        ("http://a.test/x", True),
    ]
    frame(spark, LABELS, make_labelled_urls(Random(10), 300)).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    pages = frame(
        spark, "page_id long, url string", enumerate(url for url, _ in unseen)
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")

    result = jobs.url_verdicts(
        spark, str(tmp_path), allow=["casino.test/"], block=["a.test/"]
    )
    expected = ["block" if blocked else "allow" for _, blocked in unseen]
    assert_rows(result.select("page_id", "verdict"), enumerate(expected))


def test_handles_single_class_long_urls_extra_columns_and_empty_input(spark):
    model = urls.fit(frame(spark, LABELS, [("http://a.test/", False)] * 2))
    pages = documents(
        spark, [("http://a.test/" + "é" * 200_000,), (None,)], "url string"
    )
    assert_rows(
        urls.classify_urls(pages, model).select("verdict", *CONFLICTING_COLUMN_NAMES),
        [("allow", *CONFLICTING_COLUMN_NAMES)] * 2,
    )
    assert_rows(urls.classify_urls(pages.limit(0), model, RULES), [])


@pytest.mark.parametrize(
    "rules", [{"test": "block"}, {"/a": "block"}, {"test/": "maybe"}]
)
def test_rejects_malformed_rule(spark, rules):
    with pytest.raises(ValueError):
        urls.classify_urls(frame(spark, "url string", []), None, rules)
