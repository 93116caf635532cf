from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from faremart.operators import marts
from faremart.operators.staging import with_flags
from faremart.plans.marts import merge_into_route_mart, kpi_fare_by_airline
from tests.builders import fare


@pytest.fixture(scope="module")
def cells(table):
    return lambda *rows: marts.fact_to_cells(with_flags(table("fare_history", rows)))


def test_mean_fare_rounds_half_away_from_zero(cells):
    mart_df = marts.fare_by_airline(
        cells(fare(1, "10.02"), fare(2, "10.03", base_fare_bdt=Decimal("10.00")))
    )
    assert mart_df.collect() == [
        ("Alder Air", 2, *map(Decimal, ("10.03", "10.02", "10.03", "10.01", "0")), 1)
    ]


def test_season_baseline_requires_exact_label_match(cells):
    non_baseline_rows = [
        fare(3, "50", seasonality="regular"),
        fare(4, "200", seasonality="Fair"),
    ]
    mart_df = marts.seasonal_variation(
        cells(fare(1, "100"), fare(2, "200"), *non_baseline_rows)
    )
    actual = {
        row.seasonality: (row.is_peak_season, row.vs_regular_pct)
        for row in mart_df.collect()
    }
    assert actual == {
        "Regular": (False, 0),
        "regular": (False, Decimal("-66.667")),
        "Fair": (True, Decimal("33.333")),
    }


@pytest.mark.parametrize("regular", [[], [fare(1, "0")]])
def test_premium_is_zero_when_baseline_is_missing_or_zero(cells, regular):
    mart_df = marts.seasonal_variation(cells(*regular, fare(2, seasonality="Fair")))
    assert {row.vs_regular_pct for row in mart_df.collect()} == {0}


def test_seasonal_variation_raises_on_premium_overflow(cells):
    with pytest.raises(PySparkException, match="vs_regular_pct"):
        marts.seasonal_variation(
            cells(fare(1, "0.01"), fare(2, "5000", seasonality="Fair"))
        ).collect()


def test_popular_routes_are_directed_and_break_ties_by_airport_code(cells):
    round_trip_rows = [fare(1, source_code="BBB", destination_code="AAA"), fare(2)]
    top_route_rows = [
        fare(n, destination_code="CCC", airline=name)
        for n, name in enumerate(["A", "a", "A"], 3)
    ]
    mart_df = marts.popular_routes(cells(*round_trip_rows, *top_route_rows)).orderBy(
        "rank_position"
    )
    assert mart_df.select(
        "rank_position", "source_code", "destination_code", "airlines_serving"
    ).collect() == [
        (1, "AAA", "CCC", 2),
        (2, "AAA", "BBB", 1),
        (3, "BBB", "AAA", 1),
    ]


def test_published_mart_includes_build_timestamp(spark, sample_dir, warehouse):
    kpi_fare_by_airline(spark, sample_dir, warehouse)
    assert (
        warehouse.read("kpi_fare_by_airline")
        .select("built_at")
        .dropna()
        .distinct()
        .count()
        == 1
    )


def test_route_mart_merge_skips_already_merged_batches(table, warehouse):
    first = fare(1, "100")
    second = fare(1, "200", batch_id="b2", airline="Birch Jet")
    for incoming_rows in ([first], [first, second], [second]):
        merge_into_route_mart(warehouse, table("fare_history", incoming_rows))
    [route] = (
        warehouse.read("kpi_popular_routes")
        .join(warehouse.read("previous_route_ranks"), "source_code")
        .collect()
    )
    assert (
        route.bookings,
        route.avg_total_fare_bdt,
        route.airlines_serving,
        route.previous_rank,
    ) == (2, 150, 2, 1)
