"""Test models on holdout accuracy, against closed-form solutions, and with insufficient training data."""

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from faremart.models import effects
from faremart.models.discrepancies import discrepancy_model, score_discrepancy_risk
from faremart.models.fares import fare_model, train_fare_model, with_expected_fare
from faremart.models.markups import mine_markup_rules
from faremart.models.routes import (
    forecast_bookings,
    route_bookings_forecast,
    route_segments,
    segment_routes,
)
from faremart.models.travel_class import travel_class_imputation
from faremart.schemas import FARE_COLUMN, ROUTE_KEY
from tests import awkward
from tests.builders import fare, raw_row, write_tables


@pytest.fixture(scope="module")
def history(training_dir):
    return pd.read_parquet(f"{training_dir}/fare_history.parquet")


def exclude_latest_batches(history, num_batches):
    return history[history.batch_id < sorted(set(history.batch_id))[-num_batches]]


def test_fare_model_beats_geometric_mean_baseline_and_reloads(
    spark, table, training_dir, history, warehouse
):
    predictions = fare_model(spark, training_dir, warehouse).collect()
    train_pdf = exclude_latest_batches(history, 4)
    mean_log_fare = np.mean(
        [math.log(amount) for amount in train_pdf[FARE_COLUMN] if amount > 0]
    )
    log_fares = [
        (math.log(row[FARE_COLUMN]), math.log(row.predicted_fare_bdt))
        for row in predictions
        if row[FARE_COLUMN] > 0
    ]
    log_mae = np.mean([abs(actual - predicted) for actual, predicted in log_fares])
    assert len(predictions) == len(history) - len(train_pdf)
    assert log_mae <= 0.4 * np.mean(
        [abs(actual - mean_log_fare) for actual, _ in log_fares]
    )
    assert warehouse.read("fare_model_error").first().log_error == pytest.approx(
        log_mae
    )

    unseen_row = fare(
        airline="New",
        source_code="NEW",
        duration_hrs=Decimal(-1),
        days_before_departure=-30_000,
    )
    model = PipelineModel.load(warehouse.location("fare_model"))
    assert (
        0
        < with_expected_fare(model, table("fare_history", [unseen_row]))
        .first()
        .predicted_fare_bdt
        < math.inf
    )


def test_holdout_fares_do_not_leak_into_training(spark, tmp_path):
    rows = [fare(1, "500", batch_id="0"), fare(2, "0", batch_id="0")] + [
        fare(1, "9000", batch_id=b) for b in "1234"
    ]
    predictions = fare_model(spark, write_tables(tmp_path, fare_history=rows)).collect()
    assert [row.predicted_fare_bdt for row in predictions] == pytest.approx([500] * 4)


def test_prediction_is_null_without_positive_training_fares(table):
    fares_df = table("fare_history", [fare(1, "0")])
    assert (
        with_expected_fare(train_fare_model(fares_df), fares_df)
        .first()
        .predicted_fare_bdt
        is None
    )


def ridge_by_least_squares(rows):
    def get_factor_levels(row):
        labels = [
            (name, row[name].lower())
            for name in ("airline", "seasonality", "travel_class", "stopovers")
        ]
        return {
            ("intercept", ""),
            *labels,
            ("route", f"{row['source_code']}>{row['destination_code']}"),
        }

    train_rows = [row for row in rows if row[FARE_COLUMN] > 0]
    levels = sorted(set().union(*map(get_factor_levels, train_rows)))
    design = np.array(
        [[level in get_factor_levels(row) for level in levels] for row in train_rows],
        float,
    )
    penalty = np.diag([float(factor != "intercept") for factor, _ in levels])
    coefs = np.linalg.solve(
        design.T @ design + penalty,
        design.T @ [math.log(row[FARE_COLUMN]) for row in train_rows],
    )
    return dict(zip(levels, zip(design.sum(axis=0), np.exp(coefs))))


@pytest.mark.parametrize("rows", [400, 5])
def test_factor_effects_match_ridge_solution(table, rows):
    fares = awkward.tables()["fare_history"][:rows]
    actual = {
        row[:2]: row[2:]
        for row in effects.estimate_factor_effects(
            table("fare_history", fares)
        ).collect()
    }
    expected = ridge_by_least_squares(fares)
    assert actual == {
        level: pytest.approx(values, rel=1e-9) for level, values in expected.items()
    }


def test_discrepancy_risk_ranks_flagged_rows_first_and_is_calibrated(
    spark, training_dir, history
):
    scored = discrepancy_model(spark, training_dir).collect()
    positives, negatives = (
        [row.risk for row in scored if row.has_fare_discrepancy == flag]
        for flag in (True, False)
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.72
    train_pdf = exclude_latest_batches(history, 4)
    discrepancies = (
        train_pdf[FARE_COLUMN] - train_pdf.base_fare_bdt - train_pdf.tax_surcharge_bdt
    ).abs()
    assert np.mean(positives + negatives) == pytest.approx(
        (discrepancies > Decimal("0.01")).mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("training", "risk"),
    [([], None), ([fare()], 0), ([fare(base_fare_bdt=Decimal(1))], 1)],
)
def test_discrepancy_risk_handles_empty_or_single_class_training_data(
    table, training, risk
):
    assert (
        score_discrepancy_risk(
            table("fare_history", training), table("fare_history", [fare()])
        )
        .first()
        .risk
        == risk
    )


def test_class_imputation_beats_majority_class_baseline(spark, training_dir, history):
    class_counts = Counter(history.travel_class.str.lower())
    predictions = travel_class_imputation(spark, training_dir).collect()
    assert {row.predicted_class for row in predictions} <= set(class_counts)
    labeled_rows = [row for row in predictions if row.stated_class in class_counts]
    error_count = sum(row.predicted_class != row.stated_class for row in labeled_rows)
    assert error_count <= 0.8 * sum(
        row.stated_class != max(class_counts, key=class_counts.get)
        for row in labeled_rows
    )


def test_class_imputation_ignores_stated_class_and_excludes_unrepairable_rows(
    spark, tmp_path
):
    fares = [fare(n, "1150") for n in range(9)] + [
        fare(n, "9000", travel_class="Premier") for n in range(9, 14)
    ]
    raw = [
        raw_row(1, travel_class=" PREMIER "),
        raw_row(2, travel_class=" ", airline=None, total_fare_bdt="9000"),
        raw_row(
            3, travel_class="Cargo", total_fare_bdt="0", days_before_departure="1.5"
        ),
        raw_row(4, travel_class=" PREMIER "),
        raw_row(5, source_code="XYZ"),
    ]
    predictions_df = travel_class_imputation(
        spark, write_tables(tmp_path, fare_history=fares, raw_fares=raw)
    )
    assert sorted(row[1:] for row in predictions_df.collect()) == [
        (1, "premier", "saver"),
        (2, None, "premier"),
        (3, "cargo", "saver"),
    ]


def test_route_segments_form_five_compact_clusters(spark, training_dir):
    routes = route_segments(spark, training_dir).collect()
    features = np.log([(row.bookings, row.mean_fare_bdt) for row in routes])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment - 1 for row in routes])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    ("totals", "segments"),
    [([], []), (["5", "5"], [1, 1]), (["5", "9", "5", "0"], [2, 1, 2])],
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    table, totals, segments
):
    fares_df = table(
        "fare_history",
        [fare(n, total, source_code=str(n)) for n, total in enumerate(totals)],
    )
    assert [
        row.segment for row in segment_routes(fares_df).orderBy("source_code").collect()
    ] == segments


def test_forecast_beats_route_mean_baseline(spark, training_dir, history):
    train_pdf = exclude_latest_batches(history, 3)
    route_means = (
        train_pdf.groupby(list(ROUTE_KEY)).size() / train_pdf.batch_id.nunique()
    )
    actual = history.groupby([*ROUTE_KEY, "batch_id"]).size().to_dict()
    forecast = route_bookings_forecast(spark, training_dir).collect()
    assert len(forecast) == 3 * len(route_means)
    assert all(row.bookings == actual.get(row[:3], 0) for row in forecast)
    squared_error = sum((row.forecast_bookings - row.bookings) ** 2 for row in forecast)
    assert squared_error < sum(
        (route_means[row[:2]] - row.bookings) ** 2 for row in forecast
    )


@pytest.mark.parametrize(
    ("sizes", "forecast"),
    [
        ([5, 5, 5], []),
        ([2, 9, 9, 9], [2, 2, 2]),
        ([2, 4, 6, 1, 10, 1, 1, 1], [12, 14, 16]),
        ([9, 5, 7, 7, 7], [1, 0, 0]),
        ([*range(1, 71), *[70] * 29], [97, 98, 99]),
    ],
)
def test_forecast_extrapolates_trend_from_training_batches_only(table, sizes, forecast):
    rows = [
        fare(n, batch_id=f"{batch:02}")
        for batch, size in enumerate(sizes)
        for n in range(size)
    ]
    predictions = (
        forecast_bookings(table("fare_history", rows)).orderBy("batch_id").collect()
    )
    assert [row.forecast_bookings for row in predictions] == pytest.approx(forecast)


def test_markup_mining_recovers_synthetic_rules_with_valid_sql_conditions(table):
    rng = random.Random(5)
    rows = []
    for row_num in range(3000):
        source = rng.choice(["Web", "Agent's Desk", "Reseller", "App"])
        airline = rng.choice("ABCD")
        lead_days = rng.randrange(20)
        is_late_agent_booking = (source, airline) == (
            "Agent's Desk",
            "B",
        ) and lead_days < 8
        total = (
            "118"
            if source == "Reseller"
            else "107.5" if is_late_agent_booking else "100"
        )
        overrides = {
            "booking_source": source,
            "airline": airline,
            "days_before_departure": lead_days,
        }
        rows.append(fare(row_num, total, base_fare_bdt=Decimal(100), **overrides))
    fares_df = table("fare_history", rows)

    rules = mine_markup_rules(fares_df).orderBy("rule_no").collect()
    assert [(rule.markup_pct, rule.confidence, rule.coverage) for rule in rules] == [
        (18, 1, 1),
        (Decimal("7.5"), 1, 1),
    ]
    assert rules[0].condition == "lower(booking_source) IN ('reseller')"
    assert [fares_df.where(rule.condition).count() for rule in rules] == [
        rule.matching_rows for rule in rules
    ]
    assert mine_markup_rules(fares_df.where(f"{FARE_COLUMN} = 100")).isEmpty()


def test_markup_mining_covers_rare_markups_and_reports_remainder_when_capped(table):
    sales = [
        (
            f"channel {n % 60}",
            101 + n % 60 if n % 60 < 25 else 150 if n % 60 < 45 else 100,
        )
        for n in range(1200)
    ]
    rows = [
        fare(0, str(total), base_fare_bdt=Decimal(100), booking_source=source)
        for source, total in sales
    ]
    rules = mine_markup_rules(table("fare_history", rows)).orderBy("rule_no").collect()
    assert [rule.markup_pct for rule in rules] == [50, *range(1, 26)]
    assert {(rule.confidence, rule.coverage) for rule in rules} == {(1, 1)}
    capped_rules = (
        mine_markup_rules(table("fare_history", rows), most_rules=2)
        .orderBy("rule_no")
        .collect()
    )
    assert [(rule.markup_pct, rule.marked_up_rows) for rule in capped_rules] == [
        (50, 400),
        (1, 20),
        (None, 480),
    ]
