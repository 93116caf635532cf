"""Tests for the persisted output and idempotency of the maintenance jobs."""

from datetime import datetime
from decimal import Decimal

import pytest
from faremart.operators import lookup_changes
from faremart.operators.staging import staged_rows
from faremart.plans.corrections import (
    departure_month,
    merge_corrections,
    reload_batch,
    restate_airline_mart,
    upsert_offers,
)
from faremart.plans.corrections import fare_versions as publish_versions
from faremart.plans.corrections_sql import FARE_VERSIONS
from faremart.plans.lookup_changes import (
    airports_as_of_ingest,
    merge_changes,
    replay,
    replay_rejects,
)
from faremart.plans.lookup_changes_sql import AIRPORTS_AS_OF_INGEST
from faremart.schemas import FARE_COLUMN
from faremart.sources.lookups import read_published_lookups
from faremart.sources.tables import read_table
from tests.builders import AIRPORTS, ALLOWED_VALUES, fare
from tests.comparing import assert_matches_sql, to_sorted_tuples

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 2)


def test_merge_quarantines_invalid_corrections_and_is_idempotent(table, warehouse):
    corrections_df = table(
        "fare_corrections",
        [
            (1, "b1", 1, LATE, "update", None, None, Decimal(7)),
            (2, "b1", 1, EARLY, "update", Decimal(5), None, Decimal(6)),
            (3, "b1", 2, EARLY, "delete", None, None, None),
            (4, "b1", 2, LATE, "update", None, None, Decimal(9)),
            *[(5, "b1", 1, LATE, "Update", None, None, Decimal(1))] * 2,
            (6, "b1", 99, LATE, "update", None, None, Decimal(1)),
        ],
    )
    merged_df = merge_corrections(
        warehouse, table("fare_history", [fare(1), fare(2)]), corrections_df
    )
    assert merged_df.select(
        "raw_row_num", "airline", "base_fare_bdt", FARE_COLUMN
    ).collect() == [(1, "Alder Air", 5, 7)]
    quarantined_df = warehouse.read("corrections_set_aside").select(
        "correction_id", "reason"
    )
    assert to_sorted_tuples(quarantined_df.collect()) == [
        (5, "unknown_type"),
        (6, "no_such_row"),
    ]
    assert (
        merge_corrections(warehouse, merged_df, corrections_df).collect()
        == merged_df.collect()
    )
    assert warehouse.read("corrections_set_aside").count() == 2


def test_fare_versions_match_sql_when_hot_key_spans_range_partitions(
    spark, awkward_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(publish_versions(spark, awkward_dir), awkward_dir, FARE_VERSIONS)


def test_restated_mart_drops_airline_without_rows(spark, awkward_dir, warehouse):
    report_df = restate_airline_mart(spark, awkward_dir, warehouse)
    assert report_df.filter("airline = 'Only Once'").select(
        "bookings_before", "bookings_after"
    ).collect() == [(1, 0)]
    assert warehouse.read("airline_totals").filter("airline = 'Only Once'").isEmpty()


def test_reload_overwrites_only_affected_partitions_and_drops_empty_ones(
    table, warehouse
):
    def make_fare(month, batch_id, total="1"):
        return fare(
            month, total, batch_id=batch_id, departure_at=datetime(2025, month, 9)
        )

    existing_rows = [
        make_fare(1, "old"),
        make_fare(2, "old"),
        make_fare(2, "new"),
        make_fare(3, "new"),
    ]
    with warehouse.release() as release:
        release.replace("fact", table("fare_history", existing_rows), departure_month())
    january_files = warehouse.read("fact", ["2025-01-01"]).inputFiles()

    for _ in range(2):
        reload_batch(
            warehouse, "new", table("fare_history", [make_fare(2, "new", "5")])
        )
    assert warehouse.read("fact", ["2025-01-01"]).inputFiles() == january_files
    assert sorted(warehouse.tables()["fact"].parts) == ["2025-01-01", "2025-02-01"]
    assert to_sorted_tuples(
        warehouse.read("fact").select("batch_id", FARE_COLUMN).collect()
    ) == [("new", 5), ("old", 1), ("old", 1)]


@pytest.mark.parametrize("order", ["on", "no", "non"])
def test_upsert_keeps_latest_quote_regardless_of_load_order(table, warehouse, order):
    loads = {
        "o": fare(9, "100", batch_id="z", loaded_at=EARLY),
        "n": fare(1, "200", loaded_at=LATE),
    }
    for name in order:
        upsert_offers(warehouse, table("fare_history", [loads[name]]))
    assert warehouse.read("offers").select(
        FARE_COLUMN, "lowest_fare_bdt"
    ).collect() == [(200, 100)]


def test_merge_updates_both_lookups_and_quarantines_invalid_changes(table, warehouse):
    changes = [
        (1, EARLY, "upsert", "airport", " eee", "New Field"),
        (2, EARLY, "delete", "Stopovers", "nonstop", None),
        (3, EARLY, "drop", "airport", "AAA", None),
        (4, EARLY, "delete", "airport", " ", None),
    ]
    input_dfs = (
        table("ref_airports", AIRPORTS),
        table("ref_allowed_values", ALLOWED_VALUES),
        table("lookup_changes", changes),
    )
    merge_changes(warehouse, *input_dfs)
    assert warehouse.read("airports").filter("airport_code = 'EEE'").collect() == [
        ("EEE", "New Field", True, True)
    ]
    assert warehouse.read("allowed_values").count() == len(ALLOWED_VALUES) - 1
    quarantined_df = warehouse.read("lookup_changes_set_aside").select(
        "change_id", "reason"
    )
    assert to_sorted_tuples(quarantined_df.collect()) == [
        (3, "unknown_type"),
        (4, "no_key"),
    ]


def test_replay_matches_staging_rebuilt_with_new_lookups(spark, awkward_dir, warehouse):
    outcomes_df = replay_rejects(spark, awkward_dir, warehouse)
    assert {row.outcome for row in outcomes_df.collect()} == {
        "released",
        "withdrawn",
        "still_rejected",
    }
    raw_df = read_table(spark, awkward_dir, "raw_fares")
    expected = to_sorted_tuples(
        staged_rows(raw_df, read_published_lookups(warehouse)).collect()
    )
    assert (
        to_sorted_tuples(warehouse.read("staging").drop("loaded_at").collect())
        == expected
    )

    snapshot = [
        to_sorted_tuples(warehouse.read(name).collect())
        for name in ("staging", "rejects")
    ]
    assert replay(warehouse, raw_df).isEmpty()
    assert [
        to_sorted_tuples(warehouse.read(name).collect())
        for name in ("staging", "rejects")
    ] == snapshot


def test_sort_based_as_of_join_handles_airport_with_many_versions(
    spark, awkward_dir, monkeypatch, configure
):
    monkeypatch.setattr(lookup_changes, "FEW_VERSIONS", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_sql(
        airports_as_of_ingest(spark, awkward_dir), awkward_dir, AIRPORTS_AS_OF_INGEST
    )
