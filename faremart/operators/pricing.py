"""Fare analysis reports that supplement the marts.

Each report first aggregates the fare rows to its grain, with a partial aggregation before the shuffle. Window
functions then run over one row per day, month, season or airline, regardless of a route's booking volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    lower,
    min_by,
    month,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from faremart.functions.numbers import mean_amount, rounded_ratio
from faremart.functions.times import truncate_to_month
from faremart.operators.joins import join_summary
from faremart.operators.marts import (
    aggregate_cells,
    mean_per_booking,
    premium_over_regular,
    stored_fares_to_cells,
    with_regular_season_baseline,
)
from faremart.operators.percentiles import exact_percentiles
from faremart.operators.staging import has_discrepancy
from faremart.schemas import FARE_COLUMN, MONEY_TOTAL_TYPE, ROUTE_KEY, ROW_KEY
from faremart.settings import DEFAULT_SETTINGS, Settings

# Fares are comparable within one route and class.
MARKET_KEY = (*ROUTE_KEY, "travel_class")


def _lowercase_columns(fares: DataFrame, *columns: str) -> DataFrame:
    return fares.withColumns({name: lower(name) for name in columns})


def _aggregate_fares(fares: DataFrame, *grain: str) -> DataFrame:
    return aggregate_cells(stored_fares_to_cells(fares), grain)


def _filter_positive_fares(fares: DataFrame) -> DataFrame:
    return _lowercase_columns(fares.filter(col(FARE_COLUMN) > 0), "travel_class")


def markup_pct() -> Column:
    """Return the total's percentage markup over base plus tax, to one decimal, or 0 if that sum is not positive."""
    expected_total = col("base_fare_bdt") + col("tax_surcharge_bdt")
    percent = rounded_ratio(
        (col(FARE_COLUMN) - expected_total) * 100, expected_total, 1
    )
    return when(expected_total > 0, percent).otherwise(0).cast("decimal(18,1)")


def summarize_markups(fares: DataFrame) -> DataFrame:
    """Summarize fare discrepancies by booking source and markup percentage. A cluster suggests a surcharge."""
    variance = col(FARE_COLUMN) - col("base_fare_bdt") - col("tax_surcharge_bdt")
    share = col("flagged_rows") / F.sum("flagged_rows").over(
        Window.partitionBy("booking_source")
    )
    return (
        _lowercase_columns(fares.filter(has_discrepancy()), "booking_source")
        .groupBy("booking_source", markup_pct().alias("variance_pct"))
        .agg(
            count("*").alias("flagged_rows"),
            count_distinct("airline").alias("airlines"),
            F.sum(variance).cast(MONEY_TOTAL_TYPE).alias("variance_bdt"),
        )
        .withColumn("share_of_flagged", share)
    )


def cube(
    fares: DataFrame,
    dimensions: Sequence[str] = ("airline", "travel_class", "seasonality"),
) -> DataFrame:
    """Aggregate bookings, mean fare, routes and discrepancies for every subset of the dimensions."""
    return (
        _aggregate_fares(fares, *dimensions, *ROUTE_KEY)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            F.sum("bookings").alias("bookings"),
            mean_amount(F.sum("fare_sum"), F.sum("bookings")).alias(
                "avg_total_fare_bdt"
            ),
            count_distinct(*ROUTE_KEY).alias("routes"),
            F.sum("discrepancies").alias("discrepancy_rows"),
        )
        .select(
            "grouping_level",
            *dimensions,
            "bookings",
            "avg_total_fare_bdt",
            "routes",
            "discrepancy_rows",
        )
    )


def market_percentiles(
    fares: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact fare percentiles per route and class."""
    percentiles = exact_percentiles(
        _lowercase_columns(fares, "travel_class"), MARKET_KEY, FARE_COLUMN, percents
    )
    return percentiles.toDF(
        *MARKET_KEY, "bookings", *[f"p{percent}_bdt" for percent in percents]
    )


def find_outliers(
    fares: DataFrame, factor: int = 4, min_peer_rows: int = 3
) -> DataFrame:
    """Return fares more than ``factor`` times above or below the median for their route and class."""
    normalized = _lowercase_columns(fares, "travel_class")
    medians = exact_percentiles(normalized, MARKET_KEY, FARE_COLUMN, [50]).toDF(
        *MARKET_KEY, "peer_rows", "median_fare_bdt"
    )
    fare = col(FARE_COLUMN)
    median = col("median_fare_bdt")
    direction = when(fare > median * factor, "high").when(fare * factor < median, "low")
    return (
        join_summary(
            normalized,
            medians.filter((col("peer_rows") >= min_peer_rows) & (median > 0)),
            MARKET_KEY,
        )
        .select(*ROW_KEY, fare, median, "peer_rows", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def season_premiums(
    fares: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each peak season's premium per route and class, which controls for changes in the booking mix."""
    regular_season = settings.regular_season.lower()
    season_totals = _aggregate_fares(
        _lowercase_columns(fares, "travel_class", "seasonality"),
        *MARKET_KEY,
        "seasonality",
    )
    return (
        with_regular_season_baseline(season_totals, regular_season, within=MARKET_KEY)
        .filter(col("seasonality") != regular_season)
        .select(
            *MARKET_KEY,
            "seasonality",
            "bookings",
            "regular_bookings",
            mean_per_booking().alias("avg_total_fare_bdt"),
            premium_over_regular().cast("decimal(20,3)").alias("vs_regular_pct"),
        )
    )


def season_periods(fares: DataFrame) -> DataFrame:
    """Group consecutive departure dates with the same most frequent season label into periods."""
    fares_with_day = _lowercase_columns(fares, "seasonality").withColumn(
        "day", col("departure_at").cast("date")
    )
    label_counts = fares_with_day.groupBy("day", "seasonality").count()
    daily_seasons = label_counts.groupBy("day").agg(
        min_by("seasonality", struct(-col("count"), "seasonality")).alias(
            "seasonality"
        ),
        F.sum("count").alias("bookings"),
        F.max("count").alias("agreeing"),
    )
    # Gaps and islands: within a season, the date minus its row number is constant across consecutive dates.
    island_id = unix_date("day") - row_number().over(
        Window.partitionBy("seasonality").orderBy("day")
    )
    return (
        daily_seasons.withColumn("run", island_id)
        .groupBy("seasonality", "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("bookings").alias("bookings"),
            F.sum(col("bookings") - col("agreeing")).alias("other_label_rows"),
        )
        .select(
            "first_date", "last_date", "seasonality", "bookings", "other_label_rows"
        )
    )


def lead_time_profile(fares: DataFrame) -> DataFrame:
    """Compute fares relative to their market's mean and the cumulative booking share, per class and lead time."""
    lead_time_column = "days_before_departure"
    market_window = Window.partitionBy(*MARKET_KEY)
    market_mean = F.sum("fare_sum").over(market_window).cast("double") / F.sum(
        "bookings"
    ).over(market_window)
    lead_time_stats = (
        _aggregate_fares(_filter_positive_fares(fares), *MARKET_KEY, lead_time_column)
        .withColumn("relative_sum", col("fare_sum").cast("double") / market_mean)
        .groupBy("travel_class", lead_time_column)
        .agg(
            F.sum("bookings").alias("bookings"),
            (F.sum("relative_sum") / F.sum("bookings")).alias("relative_fare"),
        )
    )
    class_window = Window.partitionBy("travel_class")
    cumulative_bookings = F.sum("bookings").over(
        class_window.orderBy(desc(lead_time_column))
    )
    return lead_time_stats.withColumn(
        "booked_share", cumulative_bookings / F.sum("bookings").over(class_window)
    )


def competition_by_route(fares: DataFrame) -> DataFrame:
    """Return each route's market concentration (Herfindahl index), most booked airline and cheapest airline."""
    bookings = col("bookings").cast("double")
    cheapest = F.min(struct(mean_per_booking().alias("mean"), "airline"))
    airline_totals = _aggregate_fares(fares, *ROUTE_KEY, "airline")
    return airline_totals.groupBy(*ROUTE_KEY).agg(
        count("*").cast("int").alias("airlines_serving"),
        (F.sum(bookings * bookings) / (F.sum(bookings) * F.sum(bookings))).alias(
            "concentration"
        ),
        min_by("airline", struct(-col("bookings"), "airline")).alias("leading_airline"),
        (F.max(bookings) / F.sum(bookings)).alias("leading_share"),
        cheapest["airline"].alias("cheapest_airline"),
        cheapest["mean"].alias("cheapest_avg_bdt"),
    )


def fare_index(fares: DataFrame, months_back: Sequence[int] = (1, 12)) -> DataFrame:
    """Compute a Laspeyres price index per departure month, weighted by the bookings of an earlier base month."""
    fares_with_month = _filter_positive_fares(fares).withColumn(
        "departure_month", truncate_to_month(col("departure_at"))
    )
    monthly_prices = _aggregate_fares(
        fares_with_month, *MARKET_KEY, "departure_month"
    ).withColumns(
        {
            "month_no": year("departure_month") * 12 + month("departure_month"),
            "price": col("fare_sum").cast("double") / col("bookings"),
        }
    )
    month_window = Window.partitionBy(*MARKET_KEY).orderBy("month_no")
    base_periods = [
        struct(
            lit(lag).alias("months_back"),
            F.max("bookings")
            .over(month_window.rangeBetween(-lag, -lag))
            .alias("weight"),
            F.max("price")
            .over(month_window.rangeBetween(-lag, -lag))
            .alias("base_price"),
        )
        for lag in months_back
    ]
    weight = col("weight")
    return (
        monthly_prices.withColumn("bases", array(*base_periods))
        .select("departure_month", "price", inline("bases"))
        .groupBy("departure_month", "months_back")
        .agg(
            count(weight).alias("matched_cells"),
            (F.sum(weight * col("price")) / F.sum(weight * col("base_price"))).alias(
                "fare_index"
            ),
        )
    )


def rolling_route_metrics(fares: DataFrame, days: int = 28) -> DataFrame:
    """Compute bookings per route and departure date, with rolling volume, mean fare and distinct airline count.

    Each date an airline flies emits a +1, followed by a -1 when it next flies or that date leaves the window.
    The running sum of these deltas is the exact distinct airline count, so no sets need to be collected.
    """
    fares_with_day = fares.withColumn(
        "day", unix_date(col("departure_at").cast("date"))
    )
    airline_days = _aggregate_fares(fares_with_day, *ROUTE_KEY, "airline", "day")
    next_flight_day = lead("day").over(
        Window.partitionBy(*ROUTE_KEY, "airline").orderBy("day")
    )
    deltas = airline_days.withColumn(
        "until", least(next_flight_day, col("day") + days)
    ).selectExpr(
        *ROUTE_KEY,
        "stack(2, day, 1, bookings, fare_sum, until, -1, NULL, NULL) AS (day, airlines, bookings, fare_sum)",
    )
    daily_totals = deltas.groupBy(*ROUTE_KEY, "day").agg(
        *[F.sum(name).alias(name) for name in ("airlines", "bookings", "fare_sum")]
    )
    cumulative_window = Window.partitionBy(*ROUTE_KEY).orderBy("day")
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    rolling_bookings = F.sum("bookings").over(rolling_window)
    return daily_totals.select(
        *ROUTE_KEY,
        date_from_unix_date("day").alias("departure_date"),
        "bookings",
        rolling_bookings.alias(f"bookings_{days}d"),
        mean_amount(F.sum("fare_sum").over(rolling_window), rolling_bookings).alias(
            f"avg_fare_{days}d_bdt"
        ),
        F.sum("airlines").over(cumulative_window).alias(f"airlines_{days}d"),
    ).filter(col("bookings").isNotNull())
