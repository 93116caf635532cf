import logging
import operator

import pytest

from faremart.errors import (
    EmptyBatchError,
    ReconciliationError,
    SchemaDriftError,
    RejectRateExceededError,
)
from faremart.operators import gates
from faremart.operators.marts import build_all_marts, fact_to_cells
from faremart.operators.staging import staged_rows, with_flags
from faremart.plans.rejects import reject_rate_gate
from faremart.schemas import require_columns
from tests.builders import fare, raw_row, write_tables


@pytest.mark.parametrize(
    ("ingested", "rejected", "rate"), [(57_000, 0, 0), (1000, 40, 0.04), (100, 5, 0.05)]
)
def test_reject_rate_at_or_below_threshold_passes(ingested, rejected, rate):
    assert gates.enforce_reject_threshold(ingested, rejected, {}) == rate


@pytest.mark.parametrize(
    ("ingested", "rejected", "error"),
    [
        (100, 6, RejectRateExceededError),
        (20 * 10**17, 10**17 + 1, RejectRateExceededError),
        (0, 0, EmptyBatchError),
        (27, 31, ReconciliationError),
        (100, -1, ReconciliationError),
    ],
)
def test_gate_raises_on_exceeded_threshold_or_invalid_counts(ingested, rejected, error):
    with pytest.raises(error):
        gates.enforce_reject_threshold(ingested, rejected, {})


def test_reject_rate_error_reports_rate_and_reasons_by_frequency():
    with pytest.raises(
        RejectRateExceededError, match=r"0\.500000 .* \(SELF_ROUTE=4, DUPLICATE_ROW=2\)"
    ):
        gates.enforce_reject_threshold(10, 5, {"DUPLICATE_ROW": 2, "SELF_ROUTE": 4})


def test_gate_logs_reject_reasons_for_blocked_batch(spark, tmp_path, caplog):
    with caplog.at_level(logging.ERROR):
        reject_rate_gate(spark, write_tables(tmp_path, raw_fares=[raw_row(airline="")]))
    assert '"MISSING_REQUIRED":1' in caplog.text


def test_gate_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(EmptyBatchError, match="no rows landed"):
        reject_rate_gate(spark, write_tables(tmp_path))


def test_find_failed_batches_reports_all_failures(table, lookups):
    rows = [
        raw_row(1, batch_id="sound", airline="é" * 128),
        raw_row(1, batch_id="range", total_fare_bdt="0", stopovers="Three Stops"),
        raw_row(1, batch_id="storage", airline="é" * 129),
        raw_row(1, batch_id="storage", days_before_departure="10.5"),
    ]
    failed_df = gates.find_failed_batches(
        staged_rows(table("raw_fares", rows), lookups)
    )
    assert {
        row.batch_id: (row.unstorable, row.failures) for row in failed_df.collect()
    } == {
        "range": (
            False,
            ["stopover_count: max is 3.0000", "total_fare_reported_bdt: min is 0.0000"],
        ),
        "storage": (
            True,
            [
                "airline: too_long in 1 rows",
                "days_before_departure: no_value in 1 rows",
                "raw_row_num: repeated_key in 1 rows",
            ],
        ),
    }


def test_check_columns_accepts_custom_assertions(table):
    assertion = gates.Assertion("days_before_departure", "max", operator.lt, 10)
    results = gates.check_columns(
        table("fare_history", [fare()]), [assertion]
    ).collect()
    assert results == [("b1", "days_before_departure", "max", 10, False)]


@pytest.mark.parametrize(
    ("live", "message"),
    [("ac", r"missing \['b'\]"), ("abcd", r"extra \['d'\]"), ("bac", "another order")],
)
def test_schema_drift_error_reports_cause(live, message):
    require_columns("fact", list("abc"), list("abc"))
    with pytest.raises(SchemaDriftError, match=message):
        require_columns("fact", list(live), list("abc"))


@pytest.mark.parametrize(
    ("rows_in_marts", "expected_rows", "verdict"),
    [(3, 3, "ok"), (0, 3, "empty_table"), (3, 4, "fact_count"), (2, 3, "booking_sum")],
)
def test_reconciliation_verdicts(table, rows_in_marts, expected_rows, verdict):
    rows = [fare(row_num) for row_num in range(3)]
    marts = build_all_marts(
        fact_to_cells(with_flags(table("fare_history", rows[:rows_in_marts])))
    )
    assert (
        gates.reconcile_row_counts(table("fare_history", rows), marts, expected_rows)
        .first()
        .verdict
        == verdict
    )
