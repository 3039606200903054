"""Tests for dashboard tiles and reports against hand-calculated results, covering thresholds, ties and nulls."""

from datetime import date, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from blocktime.functions.numbers import rounded_mean
from blocktime.operators import (
    alternative_reports,
    prediction_reports,
    prediction_totals,
)
from blocktime.operators.alternatives import recommend
from blocktime.operators.history_reports import delay_factors
from blocktime.operators.prediction_totals import Totals
from blocktime.operators.predictions import predictions
from blocktime.operators.run_comparison import compare_logged_runs
from blocktime.schemas import FLIGHT_SCORE, RUN_LOG_ENTRY, TRAINING_RUN
from blocktime.session import create_local_dataframe
from tests.builders import NAN, NOON, make_df, score
from tests.comparison import assert_same_rows

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
INSTANT = timedelta(microseconds=1)

# Aurora and Birch tie at a mean of 60.00, the null airline has only null probabilities, and Cedar is one flight below the ranking minimum.
SCORES = [
    score(1, 0.7, dep_delay=0.0, arrival_delay=15.0),
    score(2, 0.5, dep_delay=15.0, arrival_delay=14.9, prediction_timestamp=NOON - HOUR),
    score(3, None, dep_delay=15.5, prediction_timestamp=NOON - HOUR - INSTANT),
    score(
        4,
        0.69998,
        airline_name="Birch",
        dep_delay=60.0,
        prediction_timestamp=NOON - DAY,
    ),
    score(
        5,
        0.9,
        airline_name="Birch",
        dep_delay=None,
        prediction_timestamp=NOON - DAY - INSTANT,
    ),
    score(6, 0.2, airline_name="Birch", dep_delay=-0.25),
    *[
        score(
            7,
            None,
            airline_name=None,
            origin_airport_code=None,
            flight_date=date(2024, 7, 16),
        )
    ]
    * 3,
    score(
        8,
        0.1,
        airline_name="Cedar",
        origin_airport_code="C",
        prob_gbt_in=0.25,
        flight_date=date(2024, 7, 15),
    ),
    score(9, 0.1, airline_name="Cedar", origin_airport_code="D", prob_gbt_in=0.2501),
]


@pytest.fixture(scope="module")
def published(spark):
    return predictions(make_df(spark, FLIGHT_SCORE, SCORES))


@pytest.fixture(
    scope="module", params=[Totals.of, Totals.shared], ids=["alone", "shared"]
)
def totals(request, published):
    return request.param(published)


def test_airline_ranking_breaks_ties_by_name_and_sorts_null_probabilities_last(totals):
    tied_metrics = (3, 60, 60, 1, Decimal("33.3"))
    expected = [
        ("Aurora Air", *tied_metrics, 1),
        ("Birch", *tied_metrics, 2),
        (None, 3, None, None, 0, 0, 3),
    ]
    assert prediction_totals.airline_ranking(totals).collect() == expected


def test_risk_level_uses_unrounded_probability_and_treats_null_as_low(totals):
    expected = [
        ("High", 2, Decimal("18.2"), 1),
        ("Medium", 2, Decimal("18.2"), 2),
        ("Low", 7, Decimal("63.6"), 3),
    ]
    assert_same_rows(prediction_totals.risk_distribution(totals).collect(), expected)
    assert_same_rows(
        prediction_totals.prediction_accuracy(totals).collect(),
        [("High", "Yes", 1), ("Medium", "No", 1)],
    )


def test_departure_buckets_include_upper_bound_and_put_nulls_in_last_bucket(totals):
    buckets_df = prediction_totals.departure_impact(totals).orderBy("sort_order")
    assert buckets_df.select("departure_status", "flight_count").collect() == [
        ("60+ mins late", 1),
        ("On Time / Early", 7),
        ("1-15 mins late", 1),
        ("16-30 mins late", 1),
        ("31-60 mins late", 1),
    ]


def test_top_routes_require_two_flights_and_daily_trend_looks_back_thirty_days(totals):
    routes_df = prediction_totals.top_routes(totals).select(
        "route", "flight_count", "avg_departure_delay_mins"
    )
    trend_df = prediction_totals.daily_trend(totals, NOON).select(
        "flight_date", "total_flights", "high_risk_flights"
    )

    assert routes_df.collect() == [("AAA → BBB", 6, 18.1), (None, 3, 0.0)]
    assert_same_rows(
        trend_df.collect(), [(date(2024, 7, 16), 3, 0), (date(2024, 8, 15), 7, 2)]
    )


def test_phase_comparison_returns_both_phases_for_empty_input(published):
    expected = [("Pre-Departure", None, 0, 0, 0), ("In-Flight", None, 0, 0, 0)]
    assert (
        prediction_totals.phase_comparison(Totals.shared(published.limit(0))).collect()
        == expected
    )


def test_time_window_start_is_inclusive(published):
    last_hour_flights = [
        row.flight_number
        for row in prediction_reports.last_hour_predictions(published, NOON).collect()
    ]
    last_day_df = prediction_reports.last_day_by_risk(published, NOON).select(
        "risk_level", "recent_predictions"
    )

    assert last_hour_flights == ["AU1", "AU6", "AU7", "AU7", "AU7", "AU8", "AU9", "AU2"]
    assert dict(last_day_df.collect()) == {"High": 1, "Medium": 2, "Low": 7}
    assert prediction_reports.overview(published, NOON).collect() == [(9, 1, 35, 1, 3)]


def test_model_disagreement_requires_more_than_fifteen_points(published):
    disagreement_df = prediction_reports.model_disagreement(published).select(
        "flight_number", "model_disagreement"
    )
    assert disagreement_df.collect() == [("AU9", Decimal("15.01"))]


def test_single_flight_batch_has_no_alternative(published):
    recommendations_df = recommend(published)
    details_df = alternative_reports.alternative_details(
        recommendations_df, NOON
    ).select("your_flight", "alternative", "you_save_pct")

    assert details_df.collect() == [("AU1", "Birch Flight 6", 50)]
    assert alternative_reports.flights_without_alternative(
        published, recommendations_df
    ).select("score_id").collect() == [(5,)]


def test_all_airlines_are_ranked_within_each_batch(published):
    ranked_rows = (
        prediction_reports.batch_airlines(published)
        .orderBy("prediction_timestamp", "sort_order")
        .collect()
    )
    assert [row.sort_order for row in ranked_rows] == [1, 1, 1, 1, 1, 2, 3, 4]
    assert [row[1:5] for row in ranked_rows[-2:]] == [
        ("Cedar", 10, Decimal("17.505"), 2),
        (None, None, None, 3),
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    cases = {
        (0.0499999,): 0.0,
        (0.05,): 0.1,
        (0.1, 0.7, -0.05): 0.3,
        (-0.15, None): -0.2,
        (1e30,): 1e30,
        (None,): None,
    }
    df = create_local_dataframe(
        spark,
        [(n, x) for n, values in enumerate(cases) for x in values],
        "case int, x double",
    )
    assert dict(df.groupBy("case").agg(rounded_mean("x", 1)).collect()) == dict(
        enumerate(cases.values())
    )


def test_delay_factors_computes_correlation_unless_factor_or_delay_is_constant(spark):
    flights = [
        ("A", 30.0),
        ("A", 15.0),
        (None, 0.0),
        (None, -5.0),
        ("A", NAN),
        ("B", None),
        ("B", float("inf")),
    ]
    df = create_local_dataframe(
        spark,
        [(*row, True) for row in flights],
        "code string, arrival_delay double, flag boolean",
    )
    correlation = 12.5 / sqrt((20**2 + 5**2 + 10**2 + 15**2) / 4)

    expected_by_code = [
        ("code", "A", 2, 2, 1.0, 22.5, correlation),
        ("code", None, 2, 0, 0.0, -2.5, -correlation),
    ]
    assert_same_rows(
        delay_factors(df, ["code", "flag"]).collect(),
        [*expected_by_code, ("flag", "true", 4, 2, 0.5, 10, None)],
    )
    constant_delay_df = delay_factors(
        df.selectExpr("code", "0.1D AS arrival_delay"), ["code"]
    )
    assert {row.delay_correlation for row in constant_delay_df.collect()} == {None}


def test_best_registered_run_is_selected_for_serving(spark):
    model_versions = {1: 1, 2: 2, 3: None, 4: 3, 5: 4}
    runs = [
        {"run_id": run_id, "model": "rf_in", "model_version": version}
        for run_id, version in model_versions.items()
    ]
    entries = [
        (1, NOON, "metric", "auc_roc", None, 0.8),
        (1, NOON - HOUR, "metric", "auc_roc", None, 0.99),
        (2, NOON, "metric", "auc_roc", None, 0.8),
        (3, NOON, "metric", "auc_roc", None, 0.9),
        (4, NOON, "metric", "auc_roc", None, 0.95),
        (4, NOON, "metric", "auc_roc", None, NAN),
        *(
            (1, NOON, "setting", name, value, None)
            for name, value in {"a b": "2", "a": "", "auc_roc": None}.items()
        ),
    ]
    log_df = create_local_dataframe(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)] * 2,
        RUN_LOG_ENTRY,
    )

    comparison_df = compare_logged_runs(
        make_df(spark, TRAINING_RUN, runs), log_df
    ).orderBy("run_id")
    assert comparison_df.select(
        "settings", "auc_roc", "auc_rank", "should_serve"
    ).collect() == [
        (["a=", "a b=2"], 0.8, 3, False),
        ([], 0.8, 2, True),
        ([], 0.9, 1, False),
        ([], None, None, False),
        ([], None, None, False),
    ]
