"""Proposed repairs. The damaged values are made up for the tests."""

import pytest
from pyspark.sql.functions import coalesce, col, collect_list, map_from_entries, struct

from faremart.operators.lookups import Lookups
from faremart.operators.quarantine import with_reject_reasons
from faremart.operators.repairs import propose_repairs
from faremart.operators.rules import row_rules
from faremart.plans.rejects import repairable_rejects
from faremart.schemas import FIELDS, ROW_KEY
from faremart.sources.lookups import read_raw_with_lookups
from tests.builders import AIRPORTS, ALLOWED_VALUES, raw_row

# Each case is (field overrides, expected repairs).
CASES = [
    ({}, {}),
    ({"travel_class": " saver", "source_code": "aaa "}, {}),
    *[
        ({"base_fare_bdt": text}, {"base_fare_bdt": number})
        for text, number in [
            (" 5\n", "5"),
            (".5", "0.5"),
            ("+.5", "+0.5"),
            ("5.", "5"),
            ("1,234,567.50", "1234567.50"),
        ]
    ],
    *[
        ({"base_fare_bdt": text}, {})
        for text in ("1,234", "12,5", "1,23.4", "-.5", "N/A", " ", None)
    ],
    *[
        ({"arrival_datetime": text}, {"arrival_datetime": "2026-02-01 10:00:00"})
        for text in ("2026-02-01T10:00:00", "2026-02-01 10:00:00.000 ")
    ],
    *[
        ({"arrival_datetime": text}, {})
        for text in ("2026-02-01 10:00:00.5", "2026-02-01T07:00:00", "01/02/2026")
    ],
    (
        {"stopovers": "Non-stop", "seasonality": "YEAR\tEND."},
        {"stopovers": "Nonstop", "seasonality": "Year End"},
    ),
    ({"source_code": "\tccc", "travel_class": "saver"}, {"source_code": "ccc"}),
    ({"source_code": "\tBBB"}, {}),
    ({"stopovers": "Non-stop", "travel_class": "Savr"}, {}),
]


@pytest.fixture(scope="module")
def proposals(table, lookups):
    raw_df = table(
        "raw_fares",
        [raw_row(number, **overrides) for number, (overrides, _) in enumerate(CASES)],
    )
    return propose_repairs(raw_df, lookups).collect()


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[repr(overrides) for overrides, _ in CASES]
)
def test_proposes_only_unambiguous_repairs_that_make_row_valid(proposals, number):
    overrides, expected_repairs = CASES[number]
    actual = {
        row.column_name: (row.raw_value, row.repaired_value)
        for row in proposals
        if row.raw_row_num == number
    }
    assert actual == {
        field: (overrides[field], value) for field, value in expected_repairs.items()
    }


def test_ambiguous_label_is_not_repaired(table):
    allowed_values_df = table(
        "ref_allowed_values", [*ALLOWED_VALUES, ("stopovers", "Non Stop", "1")]
    )
    lookups = Lookups.from_text(table("ref_airports", AIRPORTS), allowed_values_df)
    assert propose_repairs(
        table("raw_fares", [raw_row(stopovers="Non-stop")]), lookups
    ).isEmpty()


def test_rejected_rows_pass_validation_after_repair(spark, training_dir):
    raw_df, lookups = read_raw_with_lookups(spark, training_dir)
    changes = map_from_entries(
        collect_list(struct("column_name", "repaired_value"))
    ).alias("changes")
    rejected_df = raw_df.join(
        repairable_rejects(spark, training_dir).groupBy(*ROW_KEY).agg(changes),
        list(ROW_KEY),
    )
    repaired_df = rejected_df.withColumns(
        {field: coalesce(col("changes")[field], field) for field in FIELDS}
    )
    before, after = (
        [row.reasons for row in with_reject_reasons(df, lookups, row_rules()).collect()]
        for df in (rejected_df, repaired_df)
    )
    assert before
    assert all(before)
    assert not any(after)
