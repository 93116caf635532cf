"""Build the four fare marts. A booking is one fact row, and its fare is the reported total.

Marts are built from cells: rows of mergeable partial aggregates. ``fact_to_cells`` projects each fact row to a
cell without a shuffle. ``aggregate_cells`` rolls cells up to a coarser grain, so one scan of the fact table can
feed every mart, and stored cells can be updated incrementally with a new batch. Window functions run only over
aggregated mart rows: one per season, airline or route, regardless of the number of bookings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from faremart.functions.numbers import (
    count_ratio,
    mean_amount,
    cast_or_fail,
    premium_pct,
)
from faremart.operators.staging import with_flags
from faremart.schemas import FARE_COLUMN, MONEY_TOTAL_TYPE, ROUTE_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings

ROUTE_GRAIN = (*ROUTE_KEY, "source_name", "destination_name", "airline")
MART_GRAIN = (*ROUTE_GRAIN, "seasonality", "is_peak_season")
MART_NAMES = (
    "kpi_fare_by_airline",
    "kpi_seasonal_variation",
    "kpi_bookings_by_airline",
    "kpi_popular_routes",
)

# Measure name -> (SQL expression for a single booking, aggregate function used to roll it up).
_MEASURES = {
    "bookings": ("1L", "sum"),
    "fare_sum": (FARE_COLUMN, "sum"),
    "base_sum": ("base_fare_bdt", "sum"),
    "tax_sum": ("tax_surcharge_bdt", "sum"),
    "lowest_fare": (FARE_COLUMN, "min"),
    "highest_fare": (FARE_COLUMN, "max"),
    "discrepancies": ("bigint(has_fare_discrepancy)", "sum"),
}


def fact_to_cells(fact: DataFrame) -> DataFrame:
    """Add the measure columns that make each fact row a single-booking cell."""
    return fact.selectExpr(
        "*", *[f"{expr} AS {name}" for name, (expr, _) in _MEASURES.items()]
    )


def stored_fares_to_cells(fares: DataFrame) -> DataFrame:
    """Recompute the derived columns for fare rows stored without them, then apply ``fact_to_cells``."""
    return fact_to_cells(with_flags(fares))


def aggregate_cells(
    cells: DataFrame, grain: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Roll cells up to the given ``grain``. Spark prunes measures that are not used downstream."""
    measure_aggs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (_, agg_func) in _MEASURES.items()
    ]
    return cells.groupBy(*grain).agg(*measure_aggs, *extra_aggs)


def mean_per_booking(sum_col: str = "fare_sum") -> Column:
    """Return a cell's mean amount per booking."""
    return mean_amount(col(sum_col), col("bookings"))


def fare_by_airline(cells: DataFrame) -> DataFrame:
    """Return each airline's mean, minimum and maximum fares, and its number of fare discrepancies."""
    return aggregate_cells(cells, ["airline"]).select(
        "airline",
        "bookings",
        mean_per_booking().alias("avg_total_fare_bdt"),
        col("lowest_fare").alias("min_total_fare_bdt"),
        col("highest_fare").alias("max_total_fare_bdt"),
        mean_per_booking("base_sum").alias("avg_base_fare_bdt"),
        mean_per_booking("tax_sum").alias("avg_tax_bdt"),
        col("discrepancies").alias("discrepancy_row_count"),
    )


def with_regular_season_baseline(
    seasons: DataFrame, regular_season: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the regular season's ``regular_sum`` and ``regular_bookings`` to cells aggregated by season."""
    is_regular = col("seasonality") == regular_season
    window = Window.partitionBy(*within)
    return seasons.withColumns(
        {
            "regular_sum": F.max(when(is_regular, col("fare_sum"))).over(window),
            "regular_bookings": F.max(
                when(is_regular, col("bookings")).otherwise(0)
            ).over(window),
        }
    )


def premium_over_regular() -> Column:
    """Return a cell's percentage premium over the regular season. Apply ``with_regular_season_baseline`` first."""
    return premium_pct(
        col("fare_sum"), col("bookings"), col("regular_sum"), col("regular_bookings")
    )


def seasonal_variation(
    cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's mean fare and its premium over the regular season, whose label must match exactly."""
    seasons = aggregate_cells(
        cells, ["seasonality"], bool_or("is_peak_season").alias("is_peak_season")
    )
    return with_regular_season_baseline(seasons, settings.regular_season).select(
        "seasonality",
        "is_peak_season",
        "bookings",
        mean_per_booking().alias("avg_total_fare_bdt"),
        cast_or_fail(premium_over_regular(), "decimal(8,3)", "vs_regular_pct"),
    )


def with_total_bookings(cells: DataFrame) -> DataFrame:
    """Add the grand total of bookings, ``all_bookings``, to cells that are already aggregated."""
    return cells.withColumn(
        "all_bookings", F.sum("bookings").over(Window.partitionBy())
    )


def bookings_by_airline(cells: DataFrame) -> DataFrame:
    """Return each airline's bookings, market share, directed routes and fare sum. Fares are quotes, not revenue."""
    per_route = aggregate_cells(cells, ["airline", *ROUTE_KEY])
    airlines = aggregate_cells(
        per_route, ["airline"], count("*").cast("int").alias("routes_served")
    )
    share = count_ratio(col("bookings") * 100, col("all_bookings"), 3)
    return with_total_bookings(airlines).select(
        "airline",
        "bookings",
        share.cast("decimal(8,3)").alias("share_pct"),
        "routes_served",
        cast_or_fail(col("fare_sum"), MONEY_TOTAL_TYPE, "total_fare_bdt"),
    )


def popular_routes(cells: DataFrame) -> DataFrame:
    """Rank all directed routes by bookings, breaking ties by airport code."""
    # Group by the airport names first: min() on a string column would force a sort aggregate over the fact rows.
    routes = aggregate_cells(
        aggregate_cells(cells, ROUTE_GRAIN).repartition(*ROUTE_KEY),
        ROUTE_KEY,
        F.min("source_name").alias("source_name"),
        F.min("destination_name").alias("destination_name"),
        count_distinct("airline").cast("int").alias("airlines_serving"),
    )
    return routes.select(
        row_number()
        .over(Window.orderBy(desc("bookings"), *ROUTE_KEY))
        .alias("rank_position"),
        "source_code",
        "source_name",
        "destination_code",
        "destination_name",
        "bookings",
        mean_per_booking().alias("avg_total_fare_bdt"),
        "airlines_serving",
    )


def build_all_marts(
    cells: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Build all four marts, keyed by published table name."""
    marts = (
        fare_by_airline(cells),
        seasonal_variation(cells, settings),
        bookings_by_airline(cells),
        popular_routes(cells),
    )
    return dict(zip(MART_NAMES, marts))


def build_leaderboard(airline_mart: DataFrame, season_mart: DataFrame) -> DataFrame:
    """Rank airlines by mean fare and by bookings, and seasons by premium, using the marts' rounded metrics."""

    def build_board(
        name: str, mart: DataFrame, member_col: str, metric_col: str
    ) -> DataFrame:
        return mart.select(
            lit(name).alias("board"),
            col(member_col).alias("member"),
            col(metric_col).cast("decimal(18,3)").alias("metric"),
            "bookings",
        )

    boards = (
        build_board("airline_fare", airline_mart, "airline", "avg_total_fare_bdt")
        .union(build_board("airline_bookings", airline_mart, "airline", "bookings"))
        .union(
            build_board("season_premium", season_mart, "seasonality", "vs_regular_pct")
        )
    )
    rank = row_number().over(
        Window.partitionBy("board").orderBy(desc("metric"), "member")
    )
    return boards.select(
        "board", "member", rank.alias("rank_position"), "metric", "bookings"
    )
