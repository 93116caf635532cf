import csv
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from faremart.errors import BadParameter
from faremart.functions.csv import parse_all_fields, parse_header_names
from faremart.functions.digests import content_digest, fingerprint
from faremart.functions.numbers import mean_amount, cast_or_fail, premium_pct
from faremart.functions.text import trim_to_null
from faremart.functions.times import parse_timestamp
from faremart.settings import Settings
from tests.builders import csv_line


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


def total(hundredths):
    return lit(Decimal(hundredths).scaleb(-2)).cast("decimal(38,2)")


def test_mean_amount_avoids_double_rounding(spark):
    row_count = 10**12
    sums = [
        sign * hundredths
        for sign in (1, -1)
        for hundredths in (row_count // 2 - 1, row_count // 2)
    ]
    means = [mean_amount(total(hundredths), lit(row_count)) for hundredths in sums]
    assert evaluate(spark, *means) == [0, Decimal("0.01"), 0, Decimal("-0.01")]


@settings(max_examples=25, deadline=None, database=None)
@given(*[st.integers(10**14, 10**18), st.integers(10**9, 10**12)] * 2)
def test_premium_pct_is_exact_for_large_row_counts(
    spark, fare_sum, row_count, baseline_sum, baseline_count
):
    expected = 100 * (
        Fraction(fare_sum, row_count) / Fraction(baseline_sum, baseline_count) - 1
    )
    premium = premium_pct(
        total(fare_sum), lit(row_count), total(baseline_sum), lit(baseline_count)
    )
    assert evaluate(spark, premium) == [round_half_away_from_zero(expected, 3)]


@pytest.mark.parametrize("ansi", [True, False])
def test_cast_or_fail_raises_with_column_name_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="premium does not fit"):
        evaluate(spark, cast_or_fail(col("id") + 100_000, "decimal(8,3)", "premium"))


def test_parse_timestamp_preserves_times_in_dst_gap(spark):
    default = parse_timestamp(lit("2026-03-08 02:30:00"))
    texts = ("08/03/2026 02.30", "30/02/2026 02.30")
    custom = [
        parse_timestamp(lit(text), "[0-9/]+ [0-9.]+", "dd/MM/yyyy HH.mm")
        for text in texts
    ]
    assert evaluate(spark, default, *custom) == [
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 2, 30),
        None,
    ]


def test_trim_to_null_strips_only_leading_and_trailing_whitespace(spark):
    texts = ["\t\N{NO-BREAK SPACE}a \n b\r\n\N{IDEOGRAPHIC SPACE}", " \n", "a"]
    assert evaluate(spark, *[trim_to_null(lit(text)) for text in texts]) == [
        "a \n b",
        None,
        "a",
    ]


def test_embedded_separators_cause_fingerprint_collision_but_not_digest_collision(
    spark,
):
    df = spark.createDataFrame(
        [("a\x1fb", None), ("a", "b\x1f\x1e")], "x string, y string"
    )
    assert df.select(fingerprint(["x", "y"])).distinct().count() == 1
    assert df.select(content_digest(["x", "y"])).distinct().count() == 2


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.text(alphabet='a ,"\\\né', max_size=5), min_size=1, max_size=30),
    st.sampled_from([0, 1]),
)
def test_header_parsing_matches_csv_module(spark, names, quoting):
    line = csv_line(names, quoting=quoting)
    assert next(csv.reader([line])) == names
    assert evaluate(
        spark, parse_header_names(lit(line)), parse_all_fields(lit(line))
    ) == [names, names]


@pytest.mark.parametrize(
    "setting",
    [
        {"reject_rate_threshold": 1.01},
        {"reject_rate_threshold": -0.01},
        {"reject_rate_threshold": "half"},
        {"fare_tolerance": -0.01},
        {"fare_tolerance": float("inf")},
        {"max_duration_hrs": 0},
    ],
)
def test_settings_reject_invalid_values(setting):
    with pytest.raises(BadParameter, match=next(iter(setting))):
        Settings(**setting)
