"""Check approximate aggregations and samples against exact counts."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from faremart.operators import sketches
from faremart.operators.sampling import stratified_sample
from faremart.plans.audits import (
    approx_column_cardinality,
    approx_frequent_values,
    approx_offers_to_date,
)
from faremart.plans.rejects import reject_audit_sample
from faremart.plans.rejects_sql import QUARANTINE_ROWS
from faremart.schemas import FARE_COLUMN, FIELDS
from tests.builders import fare, raw_row, write_tables
from tests.comparing import to_sorted_tuples, run_sql

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def varied(tmp_path_factory):
    """Build a dataset with all-null, constant and unique columns, plus frequencies above and below the reporting thresholds."""
    rng = random.Random(3)
    frequent = ["hot"] * 20_000 + [""] * 601 + [None] * 5000 + ["rare"] * 299
    airlines = frequent + [f"airline {n}" for n in range(ROW_COUNT - len(frequent))]
    rng.shuffle(airlines)
    rows = [
        raw_row(n, airline=name, aircraft_type=None, base_fare_bdt=str(n))
        for n, name in enumerate(airlines)
    ]
    counts = {
        field: Counter(row[field] for row in rows if row[field] is not None)
        for field in FIELDS
    }
    return counts, write_tables(tmp_path_factory.mktemp("varied"), raw_fares=rows)


def test_cardinalities_are_within_five_percent(spark, varied):
    counts, data_dir = varied
    actual = {
        name: metrics
        for name, *metrics in approx_column_cardinality(spark, data_dir).collect()
    }
    assert actual == {
        name: [values.total(), pytest.approx(len(values), rel=0.05)]
        for name, values in counts.items()
    }


def test_reports_values_above_one_percent_and_none_below_half_percent(spark, varied):
    counts, data_dir = varied
    actual = {
        (name, value): row_count
        for name, value, row_count in approx_frequent_values(spark, data_dir).collect()
    }
    expected = {
        (name, value): n
        for name, values in counts.items()
        for value, n in values.items()
        if n > ROW_COUNT / 100
    }
    assert ("airline", "") in expected
    assert actual == pytest.approx(expected, abs=ROW_COUNT * 0.005)


def test_quantiles_are_observed_fares_within_rank_error(table):
    rng = random.Random(4)
    rows = [
        fare(n, Decimal(rng.randrange(-100, 10**12)).scaleb(-2))
        for n in range(ROW_COUNT)
    ]
    rows += [fare(n, "5", airline="Flat") for n in range(9)] + [fare(1, airline="Once")]
    actual = sketches.estimate_fare_quantiles(
        table("fare_history", rows).repartition(5)
    ).collect()
    assert len(actual) == 9
    for airline, percentile, bookings, quantile in actual:
        fares = [row[FARE_COLUMN] for row in rows if row["airline"] == airline]
        assert (bookings, quantile in fares) == (len(fares), True)
        assert (
            sum(amount < quantile for amount in fares)
            <= (percentile / 100 + 0.001) * bookings + 1
        )
        assert (
            sum(amount <= quantile for amount in fares)
            >= (percentile / 100 - 0.001) * bookings - 1
        )


def test_cumulative_distinct_count_includes_repeated_offers_once(spark, tmp_path):
    def make_quotes(batch_id, minutes):
        return [
            fare(
                n,
                batch_id=batch_id,
                departure_at=datetime(2025, 1, 1) + timedelta(minutes=n),
            )
            for n in minutes
        ]

    rows = (
        make_quotes("1", range(20_000))
        + make_quotes("2", range(10_000, 30_000))
        + make_quotes("3", [5, 5])
    )
    actual = (
        approx_offers_to_date(spark, write_tables(tmp_path, fare_history=rows))
        .orderBy("batch_id")
        .collect()
    )
    expected = [(20_000, 20_000, 20_000), (20_000, 20_000, 30_000), (2, 1, 30_000)]
    assert [row[2:] for row in actual] == [
        pytest.approx(metrics, rel=0.05) for metrics in expected
    ]


def test_audit_sample_draws_twenty_rejects_per_batch_and_reason(spark, awkward_dir):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for batch_id, row_num, reason in run_sql(awkward_dir, QUARANTINE_ROWS)[1]:
        strata[batch_id, reason].add(row_num)
    for batch_id, reason, row_num, stratum_size in reject_audit_sample(
        spark, awkward_dir
    ).collect():
        assert stratum_size == len(strata[batch_id, reason])
        sampled[batch_id, reason].append(row_num)
    for stratum, members in strata.items():
        assert (
            len(sampled[stratum])
            == len(members.intersection(sampled[stratum]))
            == min(20, len(members))
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr("id % 40 AS stratum", "id DIV 40 AS number")
    sample = stratified_sample(df, ["stratum"], "number", 20).collect()
    assert to_sorted_tuples(
        stratified_sample(df.repartition(7), ["stratum"], "number", 20).collect()
    ) == to_sorted_tuples(sample)
    assert sum(row.number < 500 for row in sample) / len(sample) == pytest.approx(
        0.5, abs=0.06
    )
