from datetime import datetime
from decimal import Decimal

import pytest

from faremart.operators.staging import staged_rows
from faremart.schemas import RAW_AMOUNT_COLUMNS, TYPED_SCHEMA
from faremart.settings import DEFAULT_SETTINGS, Settings
from tests.builders import raw_row

# Each case pairs raw (base, tax, total) with expected (computed total, variance, discrepancy flag, variance percent).
AMOUNT_CASES = [
    (("1000", "150", "1380"), ("1150.00", "230.00", True, "20.000")),
    (("1000", "150", "1150.01"), ("1150.00", "0.01", False, "0.001")),
    (("1000", "150", "1150.0100000001"), ("1150.00", "0.01", True, "0.001")),
    (("10.005", "10.005", "20.01"), ("20.02", "-0.01", False, "0.000")),
    (("1.00499999999999", "0", "1"), ("1.01", "-0.01", False, "-0.498")),
    (("1000", "0", "999.995"), ("1000.00", "0.00", False, "-0.001")),
    (("0", "0", "5"), ("0.00", "5.00", True, "0.000")),
    (("1", "0", "101"), ("1.00", "100.00", True, None)),
    (("10000000000", "0", "1"), (None, None, None, None)),
]


@pytest.fixture(scope="module")
def stage(table, lookups):
    return lambda rows, settings=DEFAULT_SETTINGS: staged_rows(
        table("raw_fares", rows), lookups, settings
    )


def test_computes_derived_amount_columns(stage):
    rows = [
        raw_row(row_num, **dict(zip(RAW_AMOUNT_COLUMNS, amounts)))
        for row_num, (amounts, _) in enumerate(AMOUNT_CASES)
    ]
    derived_columns = [
        "total_fare_computed_bdt",
        "fare_variance_bdt",
        "has_fare_discrepancy",
        "fare_variance_pct",
    ]
    result_rows = stage(rows).orderBy("raw_row_num").select(*derived_columns).collect()
    actual = [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in result_rows
    ]
    assert actual == [expected for _, expected in AMOUNT_CASES]


def test_casts_valid_row_to_typed_schema(stage):
    staged_df = stage(
        [
            raw_row(
                airline=" alder Air ",
                source_code=" aaa",
                stopovers="ONE STOP",
                seasonality="regular",
            )
        ]
    )
    assert dict(staged_df.dtypes) == TYPED_SCHEMA
    assert staged_df.columns == list(TYPED_SCHEMA)
    row = staged_df.first()
    assert (row.airline, row.source_code, row.stopovers, row.stopover_count) == (
        "alder Air",
        "AAA",
        "ONE STOP",
        1,
    )
    assert (row.departure_at, row.is_peak_season) == (datetime(2026, 2, 1, 8), False)


def test_deduplication_keeps_first_occurrence_and_near_duplicates(stage):
    staged_df = stage(
        [
            raw_row(9),
            raw_row(4),
            raw_row(7, airline="Alder Air "),
            raw_row(2, airline=""),
        ]
    )
    assert sorted(row.raw_row_num for row in staged_df.collect()) == [4, 7]


def test_tolerance_and_regular_season_are_configurable(stage):
    row = stage(
        [raw_row(total_fare_bdt="1175")],
        Settings(fare_tolerance=25, regular_season="Year End"),
    ).first()
    assert (row.has_fare_discrepancy, row.is_peak_season) == (False, True)
