"""Test the generic operators against brute-force reference implementations."""

from collections import Counter
from decimal import Decimal
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators import baskets, describe, series
from tallyloom.operators.conform import conform
from tallyloom.operators.dedupe import dedupe
from tallyloom.operators.distinct import count_distinct_ids
from tallyloom.operators.intervals import find_overlapping_pairs
from tallyloom.operators.lookup import BROADCAST_BYTES_KEY, join_lookup
from tallyloom.operators.ordered import fold_ordered, max_fold, lowest, total
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.skew import salted_join
from tallyloom.session import using_settings
from tallyloom.sources.schemas import INTEGER, build_schema
from tests.support import assert_rows, day, frame


@pytest.fixture
def keyed_rows():
    rng = Random(1)
    keys = ["hot"] * 4 + [None, None, *"abcdef"]
    values = [None, *range(-9, 30)]
    return [(rng.choice(keys), position, rng.choice(values)) for position in range(400)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_fold_ordered_aggregates_across_slice_boundaries(
    spark, finely_sliced, keyed_rows, keys
):
    result = fold_ordered(
        frame(spark, "key string, place int, value int", keyed_rows),
        keys,
        ["place"],
        before={"sum_before": total("value"), "max_before": max_fold("value")},
        after={"next_place": lowest("place")},
        overall={"sum": total("value")},
    )
    expected = []
    for key, position, value in keyed_rows:
        group = [(p, v) for k, p, v in keyed_rows if k == key or not keys]
        before = [v for p, v in group if p < position and v is not None]
        after = min((p for p, _ in group if p > position), default=None)
        overall = sum(v or 0 for _, v in group)
        expected.append(
            (
                key,
                position,
                value,
                sum(before),
                max(before, default=None),
                after,
                overall,
            )
        )
    assert_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, finely_sliced, keyed_rows, how):
    df = frame(spark, "key string, place int, value int", keyed_rows)
    lookup = frame(
        spark, "key string, label int", [("hot", 1), ("a", 2), ("z", 3), (None, 4)]
    )
    expected = df.join(lookup, "key", how).collect()
    assert_rows(salted_join(df, lookup, ["key"], "place", how), expected)


def test_exact_quantiles_match_numpy(spark, finely_sliced, keyed_rows):
    quantiles = [0, 0.001, 0.25, 0.5, 0.975, 1]
    df = frame(
        spark, "key string, place int, value int", [*keyed_rows, ("void", 0, None)]
    )
    expected = [("void", float(q), None) for q in quantiles]
    for key in {key for key, _, _ in keyed_rows}:
        values = [v for k, _, v in keyed_rows if k == key and v is not None]
        expected += [(key, float(q), float(np.quantile(values, q))) for q in quantiles]
    result = exact_quantiles(df, "value", quantiles, ["key"])
    assert_rows(result.withColumn("value", F.col("value").cast("double")), expected)


def test_count_distinct_ids_handles_bitmap_word_boundaries(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1]
    df = frame(
        spark, "key int, id long", [(1, n) for n in ids * 2] + [(1, None), (None, None)]
    )
    counts = count_distinct_ids(
        df, ["key"], every="id", negative=F.expr("if(id < 0, id, NULL)")
    )
    assert_rows(counts, [(1, 11, 4), (None, 0, 0)])


def test_dedupe_breaks_ties_by_remaining_columns(spark):
    records = [("b", 1, 1), ("a", 1, 1), ("c", 1, 2), ("d", None, 1)]
    df = frame(spark, "text string, key int, place int", records)
    assert_rows(
        dedupe(df, ["key"], ["place"], count_as="n"),
        [("a", 1, 1, 3), ("d", None, 1, 1)],
    )
    assert_rows(
        dedupe(df, ["key"], ["place"], last=True), [("c", 1, 2), ("d", None, 1)]
    )


def test_conform_applies_defaults_only_to_null_input(spark):
    df = frame(spark, "raw string", [("7",), ("x",), (None,)])
    conformed = conform(
        df, {"number": "raw"}, build_schema(number=INTEGER), {"number": 0}, ["raw"]
    )
    assert_rows(conformed, [("7", 7, True), ("x", None, False), (None, 0, True)])


def test_profile_is_exact_across_multiple_tasks(spark, monkeypatch, keyed_rows):
    monkeypatch.setattr(describe, "_CELLS_PER_TASK", 100)
    records = keyed_rows * 2 + [("", None, 0), ("HOT", None, 0), (None, None, None)]
    df = frame(spark, "key string, place int, value int", records).coalesce(1)
    expected = [
        (name, len(values), values.count(None), len(set(values) - {None}))
        for name, values in zip(df.columns, zip(*records))
    ]
    assert_rows(describe.profile(df), expected)
    assert_rows(describe.profile(df, ["key"]), expected[:1])


def test_histogram_bins_include_lower_bound(spark):
    values = [-1e300, -0.3, 0.0, 0.1, 0.29, 0.3, 1e300, None]
    df = frame(spark, "x double", [(x,) for x in values])
    counts = describe.histogram(df, "x", Decimal("-0.3"), Decimal("0.3"), 3)
    assert_rows(counts.select("bin_number", "count"), enumerate([1, 1, 1, 2, 2]))


def test_iqr_bounds_require_complete_lookback_window(spark):
    days = [
        (day(f"2024-01-0{n}"), x)
        for n, x in [(1, 1), (2, 3), (3, 9), (5, 1), (6, 1), (7, 1)]
    ]
    result = series.with_iqr_bounds(
        frame(spark, "day date, x int", days), "x", "day", days=2, k=1
    )
    assert_rows(
        result.dropna().drop("day"), [(9, 0.5, 3.5, True), (1, 1.0, 1.0, False)]
    )


def test_overlapping_pairs_do_not_fully_expand_huge_interval(spark):
    intervals = [
        (1, 1, 0, 2**62),
        (1, 2, 5, 6),
        (1, 3, 6, 7),
        (1, 4, 6, 6),
        (2, 5, 5, 9),
    ]
    pairs = find_overlapping_pairs(
        frame(spark, "key int, id int, start long, end long", intervals), "key", "id"
    )
    assert_rows(pairs.select("earlier.id", "later.id"), [(1, 2), (1, 3)])


@pytest.fixture
def shopping():
    rng = Random(2)
    sizes = [1, 2, 2, 3, 3, 4] * 8 + [9, 12, 12, 15, 20, 24]
    return [sorted(rng.sample(range(24), size)) for size in sizes]


def make_basket_lines(spark, transactions):
    lines = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    return frame(
        spark, "basket long, item long", lines + lines[:20] + [(0, None), (999, None)]
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pair_counts_are_exact_for_large_baskets(spark, shopping, min_baskets):
    counts = Counter(pair for items in shopping for pair in combinations(items, 2))
    expected = [
        (*pair, n, n / len(shopping)) for pair, n in counts.items() if n >= min_baskets
    ]
    result = baskets.find_frequent_pairs(
        make_basket_lines(spark, shopping), min_baskets, wide=4
    )
    assert_rows(result.select("a", "b", "together", "support"), expected)


def test_finds_frequent_itemsets_of_all_sizes(spark, shopping):
    shopping = [[0, 1, 2, 3]] * 6 + shopping[6:]
    counts = Counter(
        s for items in shopping for n in range(1, 6) for s in combinations(items, n)
    )
    expected = [(list(items), n) for items, n in counts.items() if n >= 6]
    assert max(len(items) for items, _ in expected) == 4
    result = baskets.find_frequent_itemsets(
        make_basket_lines(spark, shopping), min_baskets=2, min_support=0.1
    )
    assert_rows(result.drop("support"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_lookup_join_keeps_duplicates_with_and_without_broadcast(
    spark, finely_sliced, how, limit
):
    log = spark.range(70_010).selectExpr(
        "least(id, 9) AS id", "nullif(least(id, 9) % 4, 3) AS key"
    )
    lookup = frame(
        spark, "key long, name string", [(0, "a"), (1, "b"), (1, None), (None, "c")]
    )
    with using_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        result = join_lookup(log, lookup, "key", "id", how)
    baseline = log.join(lookup, "key", how)
    expected = baseline.groupBy(baseline.columns).count().collect()
    assert_rows(result.groupBy(result.columns).count(), expected)
