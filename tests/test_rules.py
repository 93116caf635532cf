"""Each rule at its boundaries. The damaged values are made up for the tests."""

import json

import pytest
from pyspark.sql.functions import col, lit

from faremart.operators import duplicates
from faremart.operators.quarantine import build_violation_records, reject_records
from faremart.operators.rules import Rule
from faremart.settings import Settings
from tests.builders import raw_row

DEPARTURE = raw_row()["departure_datetime"]
ARRIVAL = raw_row()["arrival_datetime"]

CASES = [
    ({}, {}),
    (
        {"airline": "   ", "aircraft_type": None},
        {"MISSING_REQUIRED": "airline,aircraft_type"},
    ),
    ({"airline": "\t"}, {}),
    (
        {"total_fare_bdt": ""},
        {"MISSING_REQUIRED": "total_fare_bdt", "NON_NUMERIC_FARE": "total_fare_bdt"},
    ),
    *[
        ({"base_fare_bdt": text}, {"NON_NUMERIC_FARE": "base_fare_bdt"})
        for text in ("1e5", "1,000", ".5", "5.", "5\n")
    ],
    *[
        ({"base_fare_bdt": text}, {})
        for text in ("+5", "0", "-0.0", "-0.00000000004", "999999")
    ],
    (
        {"base_fare_bdt": "-1", "tax_surcharge_bdt": "N/A"},
        {"NON_NUMERIC_FARE": "tax_surcharge_bdt"},
    ),
    *[
        ({"base_fare_bdt": text}, {"NEGATIVE_FARE": f"base={text} tax=150 total=1150"})
        for text in ("-0.00000000005", "-" + "9" * 50)
    ],
    *[
        (
            {"departure_datetime": text},
            {"UNPARSEABLE_DATE": f"departure={text or '<null>'} arrival={ARRIVAL}"},
        )
        for text in (
            "2026-02-30 01:00:00",
            "2026-01-01T01:00:00",
            "2026-01-01 24:00:00",
            f" {DEPARTURE}",
        )
    ],
    (
        {"arrival_datetime": DEPARTURE},
        {"ARRIVAL_BEFORE_DEPARTURE": f"{DEPARTURE} -> {DEPARTURE}"},
    ),
    ({"destination_code": " aaa"}, {"SELF_ROUTE": "AAA ->  aaa"}),
    (
        {"source_code": "XYZ", "destination_code": "ZYX"},
        {"UNKNOWN_AIRPORT": "source=XYZ,destination=ZYX"},
    ),
    (
        {"source_code": "XYZ", "destination_code": ""},
        {"MISSING_REQUIRED": "destination_code"},
    ),
    ({"travel_class": " saver ", "source_code": " ccc "}, {}),
    (
        {"travel_class": "Sáver", "seasonality": "Nonstop"},
        {"UNKNOWN_CATEGORY": "class=Sáver,seasonality=Nonstop"},
    ),
    (
        {"travel_class": ""},
        {"MISSING_REQUIRED": "travel_class", "UNKNOWN_CATEGORY": "class="},
    ),
    (
        {"travel_class": None},
        {"MISSING_REQUIRED": "travel_class", "UNKNOWN_CATEGORY": ""},
    ),
    (
        {"days_before_departure": "-12"},
        {"NEGATIVE_LEAD_TIME": "days_before_departure=-12"},
    ),
    (
        {"days_before_departure": "-x"},
        {"NON_NUMERIC_MEASURE": "days_before_departure=-x"},
    ),
    ({"duration_hrs": "48"}, {}),
    *[
        (
            {"duration_hrs": text},
            {"IMPLAUSIBLE_DURATION": f"duration_hrs={text} (expected > 0 and <= 48.0)"},
        )
        for text in ("0", "48.0001", "9" * 50)
    ],
]


@pytest.fixture(scope="module")
def records(table, lookups):
    raw_df = table(
        "raw_fares",
        [raw_row(number, **overrides) for number, (overrides, _) in enumerate(CASES)],
    )
    return reject_records(raw_df, lookups).collect()


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[repr(overrides) for overrides, _ in CASES]
)
def test_reject_records_have_expected_reason_codes_and_details(records, number):
    actual = {
        record.reason_code: record.reason_detail
        for record in records
        if record.raw_row_num == number
    }
    assert actual == CASES[number][1]


def test_payloads_preserve_padding_and_nulls(table, lookups):
    raw_df = table("raw_fares", [raw_row(base_fare_bdt=" 5", tax_surcharge_bdt=None)])
    [record] = (
        reject_records(raw_df, lookups)
        .filter("reason_code = 'NON_NUMERIC_FARE'")
        .collect()
    )
    assert json.loads(record.payload) == {"base": " 5", "tax": None, "total": "1150"}


def test_max_duration_is_configurable(table, lookups):
    [record] = reject_records(
        table("raw_fares", [raw_row()]), lookups, Settings(max_duration_hrs=1.5)
    ).collect()
    assert record.reason_detail == "duration_hrs=2.0 (expected > 0 and <= 1.5)"


def test_custom_rule_produces_violation_records(table):
    rule = Rule(
        "RETIRED_AIRCRAFT",
        col("aircraft_type") == "Kite 100",
        lit("retired"),
        {"type": "aircraft_type"},
    )
    raw_df = table("raw_fares", [raw_row(1), raw_row(2, aircraft_type=None)])
    assert build_violation_records(raw_df, [rule]).collect() == [
        ("b1", 1, "RETIRED_AIRCRAFT", "retired", '{"type":"Kite 100"}')
    ]


def test_duplicate_occurrences_are_numbered_across_blocks(table):
    rows = [
        raw_row(row_num, airline=[None, "", "A"][row_num % 3])
        for row_num in range(60, 0, -1)
    ]
    rows.append(raw_row(99, airline="A", batch_id="b2"))
    actual = duplicates.number_occurrences(table("raw_fares", rows)).collect()
    assert {row.raw_row_num: (row.occurrence, row.first_row_num) for row in actual} == {
        99: (1, 99),
        **{
            row_num: ((row_num + 2) // 3, (row_num - 1) % 3 + 1)
            for row_num in range(1, 61)
        },
    }
