import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyloom.functions import hashing, numbers, parsing, periods, tails
from tallyloom.sources.schemas import (
    DATE,
    BOOLEAN,
    ID,
    INTEGER,
    TIMESTAMP,
    MONEY,
    TEXT,
    build_schema,
)
from tests.support import at, day, frame


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def moment(text):
    return F.lit(text).cast(TIMESTAMP)


def test_ratio_is_null_when_undefined(spark):
    ratios = [
        numbers.ratio(F.lit(a), F.lit(b))
        for a, b in [(1, 4), (1, 0), (0, 0), (None, 1)]
    ]
    assert evaluate(spark, *ratios) == [0.25, None, None, None]


@pytest.mark.parametrize("z", [0.0, -0.5, 1.96, 8.0, 30.0])
def test_p_values_match_closed_forms(spark, z):
    actual = evaluate(
        spark,
        tails.normal_p_value(F.lit(z)),
        tails.student_t_p_value(F.lit(z), F.lit(1)),
        tails.student_t_p_value(F.lit(z), F.lit(2)),
        tails.student_t_p_value(F.lit(z), F.lit(1e12)),
        tails.chi_square_p_value(F.lit(z * z), F.lit(1)),
        tails.chi_square_p_value(F.lit(z * z), F.lit(2)),
    )
    normal = math.erfc(abs(z) / math.sqrt(2))
    cauchy = 1 - 2 * math.atan(abs(z)) / math.pi
    t_two_dof = 1 - abs(z) / math.sqrt(2 + z * z)
    expected = [normal, cauchy, t_two_dof, normal, normal, math.exp(-z * z / 2)]
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("t", [0.001, 0.3, 2.0])
def test_student_t_p_value_converges_to_normal_for_large_samples(spark, t):
    actual = evaluate(
        spark, *(tails.student_t_p_value(F.lit(t), F.lit(n)) for n in (1e6, 9e7))
    )
    assert actual == pytest.approx([math.erfc(t / math.sqrt(2))] * 2, abs=1e-6)


@pytest.mark.parametrize("degrees", [5, 26, 1000])
def test_student_t_p_value_at_critical_value_equals_alpha(spark, degrees):
    critical_value = tails.student_t_critical_value(0.05, F.lit(degrees))
    (p_value,) = evaluate(
        spark, tails.student_t_p_value(critical_value, F.lit(degrees))
    )
    assert p_value == pytest.approx(0.05, abs=1e-4)


def test_p_values_propagate_nulls(spark):
    null = F.lit(None).cast("double")
    actual = evaluate(
        spark, tails.normal_p_value(null), tails.student_t_p_value(F.lit(1.0), null)
    )
    assert actual == [None, None]


def test_timestamps_in_daylight_saving_gap_are_not_shifted(spark):
    gap_ts = moment("2024-03-10 02:44:59.999999")
    assert evaluate(
        spark,
        periods.floor_minutes(gap_ts, 15),
        periods.micros_between(moment("2024-03-10 00:00:00"), gap_ts),
        periods.period_start(gap_ts, "week"),
    ) == [at("2024-03-10 02:30"), 9_899_999_999, day("2024-03-04")]


@pytest.mark.parametrize("grain", ["hour", "day", "week", "month"])
def test_period_numbers_are_consecutive_across_the_epoch(spark, grain):
    start = periods.period_start(moment("1969-12-31 23:30:00"), grain)
    starts = [periods.add_periods(start, F.lit(n), grain) for n in range(-2, 3)]
    actual = evaluate(spark, *(periods.period_number(start, grain) for start in starts))
    assert actual == list(range(actual[0], actual[0] + 5))


def test_weighted_choice_follows_the_weights(spark):
    id_hash = hashing.salted_hash(F.lit("salt"), "id")
    choice = hashing.weighted_choice(id_hash, {"a": 1, "b": 3, "c": 6})
    counts = dict(spark.range(20_000).groupBy(choice).count().collect())
    assert counts == pytest.approx({"a": 2000, "b": 6000, "c": 12_000}, abs=250)


def test_strict_cast_accepts_only_well_formed_literals(spark):
    cases = [
        ("-007", ID, -7),
        ("9223372036854775808", ID, None),
        ("2.0", INTEGER, None),
        ("7\n", INTEGER, None),
        ("1.5", MONEY, Decimal("1.50")),
        ("1.505", MONEY, None),
        ("1e3", DoubleType(), 1000.0),
        ("NaN", DoubleType(), None),
        ("yes", BOOLEAN, None),
        ("2024", DATE, None),
        ("0000-01-01", DATE, None),
        ("2024-02-29", DATE, day("2024-02-29")),
        ("2024-01-01T00:00:60", TIMESTAMP, None),
    ]
    actual = evaluate(
        spark, *(parsing.strict_cast(F.lit(text), dtype) for text, dtype, _ in cases)
    )
    assert actual == [expected for _, _, expected in cases]


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # Synthetic lines, deliberately malformed for this test.
    invalid = [
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\\q"}',
        '{"a":1,"b":[1}',
        '{"a":"x\ty"}',
    ]
    invalid += [
        '{"a":1},{"_seal":1}',
        '{"a":1}],"items":[{"a":2}',
        '{"a":1,"b":"\\q"}',
        '"text"',
    ]
    valid = {
        ' {"a" : 1}\t\r\n': "1",
        '{"b":{"a":2}}': None,
        '{"a":"\\u00e9","_seal":"x"}': "é",
    }
    lines = frame(spark, "line string", [(line,) for line in [*invalid, *valid]])
    parsed = dict(
        lines.select(
            "line", parsing.parse_json_object("line", build_schema(a=TEXT))
        ).collect()
    )
    assert {line: row.a for line, row in parsed.items() if row is not None} == valid
