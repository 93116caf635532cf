"""End-to-end tests for the refresh job, from CSV files to marts."""

import operator
from datetime import datetime
from decimal import Decimal

import pytest

from faremart import schemas
from faremart.operators.gates import Assertion
from faremart.operators.marts import MART_NAMES
from faremart.plans.backlog import (
    refresh_batches,
    requested_refreshes,
    stage_passing_batches,
)
from faremart.plans.rejects import publish_rejects
from faremart.settings import DEFAULT_SETTINGS, RELAXED_SETTINGS
from tests.builders import (
    HEADERS,
    csv_line,
    csv_record,
    distinct_raw_rows,
    raw_row,
    write_csv,
    write_tables,
)

# Thirteen synthetic rows that together violate all twelve validation rules.
INVALID_ROWS = [
    raw_row(airline=" "),
    raw_row(total_fare_bdt=""),
    raw_row(tax_surcharge_bdt="N/A"),
    raw_row(base_fare_bdt="-45"),
    raw_row(departure_datetime="soon"),
    raw_row(arrival_datetime="2026-01-01 00:00:00"),
    raw_row(destination_code="AAA"),
    raw_row(travel_class="Cargo"),
    raw_row(days_before_departure="-12"),
    raw_row(source_code="XYZ"),
    raw_row(days_before_departure="1"),
    raw_row(duration_hrs="long"),
    raw_row(duration_hrs="99.5"),
]
VALID_ROWS = [
    *distinct_raw_rows(12),
    raw_row(airline="Birch Jet", total_fare_bdt="1380", seasonality="Year End"),
]
PUBLISHED_TABLES = ("fact", *MART_NAMES)


@pytest.fixture
def half_bad(tmp_path):
    return write_csv(tmp_path / "fares.csv", VALID_ROWS + INVALID_ROWS)


def get_table_locations(warehouse, *table_names):
    return [warehouse.location(table_name) for table_name in table_names]


def get_batch_ids(warehouse, table_name):
    return {
        row.batch_id for row in warehouse.read(table_name).select("batch_id").collect()
    }


def test_backlog_refresh_publishes_latest_valid_batch_and_keeps_all_rejects(
    table, warehouse, lookups
):
    rows = [
        raw_row(batch_id="1"),
        raw_row(batch_id="2"),
        raw_row(batch_id="3", airline=""),
    ]
    refresh_batches(warehouse, table("raw_fares", rows), lookups)
    assert (get_batch_ids(warehouse, "fact"), get_batch_ids(warehouse, "rejects")) == (
        {"2"},
        {"3"},
    )
    assert {
        warehouse.tables()[name].origin["batch_id"] for name in PUBLISHED_TABLES
    } == {"2"}


def test_staging_with_gate_override_is_idempotent(table, warehouse, lookups):
    raw_df = table(
        "raw_fares",
        [
            raw_row(batch_id="1"),
            raw_row(batch_id="2"),
            raw_row(2, batch_id="2", airline=""),
        ],
    )
    publish_rejects(warehouse, raw_df, lookups)
    for settings, resume in [
        (DEFAULT_SETTINGS, False),
        (RELAXED_SETTINGS, True),
        (RELAXED_SETTINGS, True),
    ]:
        stage_passing_batches(warehouse, raw_df, lookups, settings, resume)
    assert sorted(warehouse.read("staging").select(*schemas.ROW_KEY).collect()) == [
        ("1", 1),
        ("2", 1),
    ]


def test_requested_refreshes_keep_tables_from_last_ingested_and_last_published_runs(
    spark, warehouse, tmp_path
):
    day = datetime(2026, 1, 1)
    data_dir = write_tables(
        tmp_path,
        extract_files=[
            (n, path, day, csv_line(HEADERS))
            for n, path in enumerate(["good", "bad", "cut"], 1)
        ],
        extract_lines=[
            (1, 1, csv_record(raw_row(total_fare_bdt="1151"))),
            (2, 1, "Alder Air"),
            (3, 1, '"open'),
        ],
        refresh_runs=[
            ("1 superseded", day, "good", None, None),
            ("2 live", day, "good", Decimal(5), None),
            ("3 blocked", day, "bad", None, None),
            ("4 no file", day, "lost", None, None),
            ("5 malformed", day, "cut", None, None),
        ],
    )
    statuses = [
        row.status
        for row in requested_refreshes(spark, data_dir, warehouse)
        .orderBy("run_id")
        .collect()
    ]
    assert statuses == [
        "published",
        "published",
        "blocked",
        "no_file",
        "malformed_file",
    ]
    assert (
        get_batch_ids(warehouse, "raw")
        == get_batch_ids(warehouse, "rejects")
        == {"3 blocked"}
    )
    assert warehouse.read("fact").select(
        "batch_id", "has_fare_discrepancy"
    ).collect() == [("2 live", False)]
    assert warehouse.read("kpi_fare_by_airline").select(
        "bookings", "discrepancy_row_count"
    ).collect() == [(1, 0)]
