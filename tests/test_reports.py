"""Test reports on small inputs against hand-calculated results, covering ties and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D
from itertools import count

import pytest
from pytest import approx

from faremart.jobs import discover_jobs
from tests.builders import fare, raw_row, write_tables
from tests.comparing import to_sorted_tuples

JOBS = discover_jobs()
DAY = datetime(2025, 2, 1)
ROUTE = ("AAA", "BBB")


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables. Fare and raw rows are numbered from 1 in input order."""

    def run_report(job_name, fares=(), raw=(), **tables):
        for name, rows in (("fare_history", fares), ("raw_fares", raw)):
            tables[name] = [
                {**row, "raw_row_num": row_num} for row, row_num in zip(rows, count(1))
            ]
        return to_sorted_tuples(
            JOBS[job_name](spark, write_tables(tmp_path, **tables)).collect()
        )

    return run_report


def sale(total="100", day=0, **changes):
    return fare(total=total, **{"departure_at": DAY + timedelta(day), **changes})


def test_markup_patterns_ignore_differences_within_tolerance(report):
    fares = [
        sale(total, base_fare_bdt=D(100))
        for total in ("100.01", "100.02", "120", "120.04", "99.95")
    ]
    assert report("markup_patterns", fares) == [
        ("web shop", D("-0.1"), 1, 1, D("-0.05"), 0.25),
        ("web shop", 0, 1, 1, D("0.02"), 0.25),
        ("web shop", 20, 2, 1, D("40.04"), 0.5),
    ]


def test_fare_cube_includes_all_grouping_sets_and_rounds_half_up(report):
    rows = report(
        "fare_cube",
        [sale("1.00", airline="A"), sale("1.01", airline="B", source_code="CCC")],
    )
    assert sorted(row[0] for row in rows) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7]
    assert {
        (3, "A", None, None, 1, 1, 1, 0),
        (7, None, None, None, 2, D("1.01"), 2, 0),
    } <= set(rows)


def test_percentile_positions_round_up(report):
    fares = [sale(str(n)) for n in range(1, 11)] + [
        sale(str(n), travel_class="X") for n in range(1, 12)
    ]
    assert report("route_fare_percentiles", fares) == [
        (*ROUTE, "saver", 10, 1, 5, 9),
        (*ROUTE, "x", 11, 2, 6, 10),
    ]


def test_fare_outlier_thresholds_are_exclusive(report):
    assert report(
        "fare_outliers", map(sale, ("24.99", "25", "100", "101", "400", "400.01"))
    ) == [
        ("b1", 1, D("24.99"), 100, 6, "low"),
        ("b1", 6, D("400.01"), 100, 6, "high"),
    ]


def test_season_premium_requires_baseline_in_same_travel_class(report):
    fares = [
        sale("300"),
        sale("400", seasonality="Peak"),
        sale("9", seasonality="PEAK", travel_class="X"),
    ]
    assert report("route_season_premium", fares) == [
        (*ROUTE, "saver", "peak", 1, 1, 400, D("33.333")),
        (*ROUTE, "x", "peak", 1, 0, 9, 0),
    ]


def test_season_calendar_breaks_ties_by_name_and_splits_on_date_gaps(report):
    fares = [
        sale(day=day, seasonality=season)
        for day, season in [(0, "A"), (1, "b"), (1, "a"), (3, "a")]
    ]
    assert report("season_calendar", fares) == [
        (date(2025, 2, 1), date(2025, 2, 2), "a", 3, 1),
        (date(2025, 2, 4), date(2025, 2, 4), "a", 1, 0),
    ]


def test_lead_time_curve_excludes_zero_fares(report):
    fares = [
        sale(total, days_before_departure=lead_days)
        for total, lead_days in [("300", 1), ("100", 9), ("0", 5)]
    ]
    assert report("lead_time_curve", fares) == [
        ("saver", 1, 1, 1.5, 1),
        ("saver", 9, 1, 0.5, 0.5),
    ]


def test_route_competition_compares_airlines_by_rounded_mean_fare(report):
    fares = [
        sale(total, airline=name)
        for name, total in [("B", "1.00"), ("B", "1.01"), ("A", "1.01"), ("A", "1.01")]
    ]
    assert report("route_competition", fares) == [
        (*ROUTE, 2, 0.5, "A", 0.5, "A", D("1.01"))
    ]


def test_monthly_fare_index_uses_base_month_weights(report):
    fares = [
        sale("100"),
        sale("100"),
        sale("150", 28),
        *[sale("200", day, travel_class="X") for day in (0, 28)],
    ]
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    assert report("monthly_fare_index", fares) == to_sorted_tuples(
        [
            (february, 1, 0, None),
            (february, 12, 0, None),
            (march, 1, 2, 1.25),
            (march, 12, 0, None),
        ]
    )


def test_rolling_window_includes_day_27_and_excludes_day_28(report):
    assert report(
        "rolling_route_fares",
        [sale("100", airline="A"), sale("200", 27), sale("400", 28)],
    ) == [
        (*ROUTE, date(2025, 2, 1), 1, 1, 100, 1),
        (*ROUTE, date(2025, 2, 28), 1, 2, 150, 2),
        (*ROUTE, date(2025, 3, 1), 1, 2, 300, 1),
    ]


def test_column_profile_distinguishes_nulls_blanks_and_padding(report):
    raw = [
        raw_row(airline=value)
        for value in (None, "", "  ", " 1", "\t1", "-1.5", "-1.5", "😀" * 5)
    ]
    assert ("b1", "airline", 8, 1, 2, 1, 2, 6, 5) in report(
        "raw_column_profile", raw=raw
    )


def test_domain_coverage_reports_unknown_and_unused_labels(report):
    raw = [
        raw_row(travel_class=label) for label in ("Saver", " SAVER", "Cargo", " ", None)
    ]
    assert [
        row[1:]
        for row in report("category_domain_coverage", raw=raw)
        if row[0] == "travel_class"
    ] == [
        ("cargo", False, 1, 1, "b1"),
        ("premier", True, 0, 0, None),
        ("saver", True, 2, 2, "b1"),
    ]


def test_airport_code_suggestion_requires_edit_distance_of_one(report):
    raw = [
        raw_row(source_code="\taab", destination_code=""),
        raw_row(source_code="AXY", destination_code="AAB"),
    ]
    assert report("unknown_airport_codes", raw=raw) == [
        ("AAB", 1, 1, "AAA"),
        ("AXY", 1, 0, None),
    ]


def test_near_duplicates_differ_in_exactly_one_field(report):
    raw = [raw_row(airline=name) for name in ("", "", None)] + [
        raw_row(aircraft_type="X"),
        raw_row(batch_id="b2"),
    ]
    assert report("near_duplicate_rows", raw=raw) == [("b1", "airline", 1, 3, 2)]


def test_resent_rows_include_only_duplicates_in_later_batches(report):
    raw = [raw_row(batch_id=batch) for batch in ("b2", "b1", "b1", "b2")] + [
        raw_row(batch_id="b2", airline="X")
    ]
    assert report("resent_rows", raw=raw) == [("b2", 1, "b1", 2), ("b2", 4, "b1", 2)]


def test_airport_audit_checks_names_and_roles_against_reference_table(report):
    airports = [(" aaa", "AAA Field", "0", "1"), ("BBB", "BBB Field", "0", "1")]
    assert report(
        "airport_consistency_audit",
        [sale(), sale(source_name="AAA FIELD")],
        ref_airports=airports,
    ) == [
        ("destination", "BBB", 2, 0, 1, "BBB Field", True),
        ("source", "AAA", 2, 1, 2, "AAA FIELD", False),
    ]


def test_duration_mismatches_allow_one_minute_tolerance(report):
    fares = [
        sale(arrival_at=DAY + timedelta(hours=2, seconds=offset))
        for offset in (60, -61, 3660, 3661)
    ]
    assert [row[4:] for row in report("duration_mismatches", fares)] == [
        (-61, False),
        (3660, True),
        (3661, False),
    ]


def test_airline_spellings_are_grouped_transitively(report):
    assert report(
        "airline_spelling_groups",
        [sale(airline=name) for name in ("a bc", "ABD", "axd", "zzz")],
    ) == [
        ("ABD", 1, "ABD", 3, 3),
        ("a bc", 1, "ABD", 3, 3),
        ("axd", 1, "ABD", 3, 3),
        ("zzz", 1, "zzz", 1, 1),
    ]


def test_batch_drift_covers_categorical_and_numeric_columns(report):
    fares = [
        sale("1", airline="A"),
        sale("3"),
        *[sale(total, batch_id="b2") for total in "2345"],
    ]
    distances = {row[1]: row[3] for row in report("batch_drift", fares) if row[3]}
    assert distances == {"airline": approx(0.5), "total_fare_reported_bdt": approx(0.5)}


def test_batch_changes_use_minimum_fare_per_offer(report):
    previous_batch = [sale("100", day) for day in range(4)]
    current_batch = [
        sale(*quote, batch_id="b2")
        for quote in [("101", 1), ("99", 2), ("500", 3), ("100", 3), ("1", 4)]
    ]
    assert report("batch_changes", previous_batch + current_batch) == [
        ("b2", "Alder Air", 1, 1, 1, 1, 1)
    ]


def test_layover_bounds_of_one_and_six_hours_are_inclusive(report):
    def make_leg(total, seconds, dst="CCC"):
        return sale(
            total,
            source_code="BBB",
            destination_code=dst,
            departure_at=DAY + timedelta(seconds=seconds),
        )

    fares = [
        make_leg("1", 3599),
        make_leg("8", 3600),
        make_leg("7", 21600),
        make_leg("1", 21601),
        make_leg("1", 7200, "AAA"),
    ]
    assert report("onward_connections", [sale(arrival_at=DAY), *fares])[:2] == [
        ("b1", 1, 2, 7, DAY + timedelta(hours=1)),
        ("b1", 2, 0, None, None),
    ]


ROWS_WITH_VIOLATIONS = [
    raw_row(),
    raw_row(),
    raw_row(airline=" ", travel_class="Cargo"),
    raw_row(travel_class="Cargo"),
]


def test_reject_breakdown_breaks_ties_by_reason_code(report):
    assert report("reject_breakdown", raw=ROWS_WITH_VIOLATIONS) == [
        ("b1", "DUPLICATE_ROW", 1, 1, 2),
        ("b1", "MISSING_REQUIRED", 1, 0, 3),
        ("b1", "UNKNOWN_CATEGORY", 2, 1, 1),
    ]


def test_quality_scorecard_counts_row_with_multiple_violations_once(report):
    assert report("quality_scorecard", raw=ROWS_WITH_VIOLATIONS) == [
        ("airline", "", 1, 1, 1, "MISSING_REQUIRED"),
        ("airline", "alder air", 3, 2, approx(2 / 3), "DUPLICATE_ROW"),
        ("booking_source", "web shop", 4, 3, 0.75, "UNKNOWN_CATEGORY"),
    ]


def test_reject_follow_up_matches_offers_in_same_or_later_batch(report):
    def make_offer(batch_id, airline, duration="2"):
        return raw_row(batch_id=batch_id, airline=airline, duration_hrs=duration)

    rejected = [make_offer("2", airline, "long") for airline in ("A", " B", "C", " ")]
    valid = [
        make_offer("3", "A"),
        make_offer("2", "A"),
        make_offer("4", "B"),
        make_offer("3", "B"),
        make_offer("1", "C"),
    ]
    assert [row[2:] for row in report("reject_follow_up", raw=rejected + valid)] == [
        ("covered", "2", 6),
        ("redelivered", "3", 8),
        ("outstanding", None, None),
        ("unidentified", None, None),
    ]


def test_leaderboards_break_ties_by_name(report):
    assert report(
        "kpi_leaderboard",
        [sale("100", airline="A"), sale("150", airline="B", seasonality="Peak")],
    ) == [
        ("airline_bookings", "A", 1, 1, 1),
        ("airline_bookings", "B", 2, 1, 1),
        ("airline_fare", "A", 2, 100, 1),
        ("airline_fare", "B", 1, 150, 1),
        ("season_premium", "Peak", 1, 50, 1),
        ("season_premium", "Regular", 2, 0, 1),
    ]


def test_top_routes_are_limited_to_eight_despite_ties(report):
    fares = [sale(source_code=code) for code in "IIHGFEDCBA"]
    assert [row[:2] for row in report("top_routes", fares)] == list(
        enumerate("IABCDEFG", 1)
    )


def test_fare_versions_keep_zero_duration_versions_and_stop_at_delete(report):
    deleted_at = DAY + timedelta(1)
    corrections = [
        (2, "b1", 1, DAY, "update", None, None, D(7)),
        (1, "b1", 1, DAY, "update", D(5), None, None),
        (3, "b1", 1, deleted_at, "delete", None, None, None),
        (4, "b1", 1, deleted_at, "update", None, None, D(9)),
    ]
    assert report("fare_versions", [sale()], fare_corrections=corrections) == [
        ("b1", 1, 0, None, None, DAY, 100, 0, 100),
        ("b1", 1, 1, 1, DAY, DAY, 5, 0, 100),
        ("b1", 1, 2, 2, DAY, deleted_at, 5, 0, 7),
    ]


def test_as_of_lookup_includes_changes_at_ingest_timestamp(report):
    changes = [
        (1, DAY, "delete", "airport", "AAA", None),
        (2, DAY + timedelta(1), "upsert", "airport", "AAA", "New"),
    ]
    raw = [
        raw_row(ingested_at=DAY + timedelta(seconds=seconds))
        for seconds in (-1, 0, 86_400)
    ]
    rows = report("airports_as_of_ingest", raw=raw, lookup_changes=changes)
    assert [row[2:4] for row in rows] == [
        (True, "AAA Field"),
        (False, None),
        (True, "New"),
    ]


def test_hourly_reject_rate_at_threshold_does_not_alert(report):
    next_hour = DAY + timedelta(hours=1)
    raw = [raw_row(ingested_at=DAY)] * 19
    raw += [
        raw_row(ingested_at=timestamp, airline="")
        for timestamp in (next_hour - timedelta(0, 1), next_hour)
    ]
    assert report("stream_reject_rate", raw=raw) == [
        ("b1", DAY, 20, 1, 0.05, False),
        ("b1", next_hour, 1, 1, 1, True),
    ]
