"""Queries for the full dashboard refresh and for each individual tile, computed from the raw model scores."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import (
    alternative_reports,
    phase_reports,
    prediction_reports,
    prediction_totals,
)
from blocktime.operators.alternatives import recommend
from blocktime.operators.prediction_totals import Totals
from blocktime.operators.predictions import phase_predictions, predictions
from blocktime.plans.dashboard import Filters, refresh_dashboard
from blocktime.plans.serving import append_predictions, publish_recommendations
from blocktime.session import run_concurrently
from blocktime.sources.formats import read_table
from blocktime.sources.lake import Batch, Lake

# Default tile parameters. A fixed current time keeps the results reproducible.
DEFAULT_NOW = datetime(2024, 8, 15, 18)
DEFAULT_FLIGHT = ("QV", 1234)
DEFAULT_FILTERS = Filters(
    first_date=date(2024, 7, 1), last_date=date(2024, 8, 16), airline_code="QV"
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = DEFAULT_FILTERS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Write predictions and recommendations, refresh all 26 tiles with the filters, and return their row counts."""
    return refresh_dashboard(
        _build_published_lake(spark, data_dir), now, DEFAULT_FLIGHT, filters
    ).drop("count_total")


def dashboard_refresh_latest(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = Filters(),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Refresh all 26 tiles using only the latest prediction per flight, and return their row counts and totals."""
    return refresh_dashboard(
        _build_published_lake(spark, data_dir),
        now,
        DEFAULT_FLIGHT,
        replace(filters, latest_only=True),
    )


def dash_overview(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return today's KPIs: predictions, high-risk flights, mean delay probability, airlines and routes."""
    return prediction_reports.overview(_load_predictions(spark, data_dir), now)


def daily_overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs with approximate distinct counts of flights, routes and airlines."""
    return prediction_reports.daily_overview(_load_predictions(spark, data_dir))


def dash_high_risk_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 predictions with the highest in-flight risk."""
    return prediction_reports.high_risk_in_flight(_load_predictions(spark, data_dir))


def dash_high_risk_pre_departure(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 20 predictions with the highest pre-departure risk, for flights today or later."""
    return prediction_reports.high_risk_pre_departure(
        _load_predictions(spark, data_dir), now
    )


def dash_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean delay probability, with their share of high-risk flights."""
    return prediction_totals.airline_ranking(_load_totals(spark, data_dir))


def dash_airline_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by airline and risk level."""
    return prediction_totals.airline_risk_counts(_load_totals(spark, data_dir))


def dash_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest mean in-flight delay probability."""
    return prediction_totals.top_routes(_load_totals(spark, data_dir))


def dash_route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay probability for each origin-destination pair."""
    return prediction_totals.route_heatmap(_load_totals(spark, data_dir))


def dash_daily_trend(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return delay risk by flight date, starting 30 days before `now`."""
    return prediction_totals.daily_trend(_load_totals(spark, data_dir), now)


def dash_hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction count and mean delay probability by hour of day."""
    return prediction_totals.hourly_pattern(_load_totals(spark, data_dir))


def dash_phase_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pre-departure and in-flight ensembles on mean delay probability and risk counts."""
    return prediction_totals.phase_comparison(_load_totals(spark, data_dir))


def dash_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk levels with actual outcomes."""
    return prediction_totals.prediction_accuracy(_load_totals(spark, data_dir))


def dash_departure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise predicted arrival risk by departure delay."""
    return prediction_totals.departure_impact(_load_totals(spark, data_dir))


def dash_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of predictions at each risk level."""
    return prediction_totals.risk_distribution(_load_totals(spark, data_dir))


def dash_airline_risk_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk counts for a stacked chart of airlines that meet the minimum prediction count."""
    return prediction_totals.airline_risk_stack(_load_totals(spark, data_dir))


def dash_flight_lookup(
    spark: SparkSession, data_dir: str, flight: tuple[str, int] = DEFAULT_FLIGHT
) -> DataFrame:
    """Return the ten latest predictions for an airline code and flight number."""
    return prediction_reports.flight_lookup(_load_predictions(spark, data_dir), *flight)


def dash_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the 50 latest predictions from the last hour."""
    return prediction_reports.last_hour_predictions(
        _load_predictions(spark, data_dir), now
    )


def dash_last_day_by_risk(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Summarise predictions from the last 24 hours by risk level."""
    return prediction_reports.last_day_by_risk(_load_predictions(spark, data_dir), now)


def dash_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the in-flight random forest and GBT models by risk level."""
    return prediction_totals.model_agreement(_load_totals(spark, data_dir))


def dash_model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 predictions on which the two in-flight models differ most."""
    return prediction_reports.model_disagreement(_load_predictions(spark, data_dir))


def dash_model_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of the pre-departure random forest, GBT and ensemble scores."""
    return prediction_reports.model_spread(_load_predictions(spark, data_dir))


def dash_top_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest improvements among each flight's top three alternatives."""
    return alternative_reports.top_alternatives(_load_recommendations(spark, data_dir))


def dash_alternatives_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flights that needed alternatives and the risk reduction offered, by route."""
    return alternative_reports.alternatives_by_route(
        _load_recommendations(spark, data_dir)
    )


def dash_best_alternative_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by the improvement they offer as the top recommendation."""
    return alternative_reports.best_alternative_airlines(
        _load_recommendations(spark, data_dir)
    )


def dash_flights_without_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk predictions for flights with no recommended alternative."""
    predictions_df = _load_predictions(spark, data_dir)
    return alternative_reports.flights_without_alternative(
        predictions_df, recommend(predictions_df)
    )


def dash_alternative_details(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return alternatives from the last 24 hours, formatted and rated for customer service."""
    return alternative_reports.alternative_details(
        _load_recommendations(spark, data_dir), now
    )


def dash_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored flight with its risk and the availability, count and quality of its alternatives."""
    predictions_df = _load_predictions(spark, data_dir)
    return alternative_reports.flight_status(predictions_df, recommend(predictions_df))


def phase_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest per-phase predictions, formatted for display."""
    return phase_reports.latest_predictions(_load_phase_predictions(spark, data_dir))


def phase_airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-phase predictions by airline: predicted delay count, rate and mean probability."""
    return phase_reports.airline_summary(_load_phase_predictions(spark, data_dir))


def phase_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 routes with the highest mean delay probability across both phases."""
    return phase_reports.route_summary(_load_phase_predictions(spark, data_dir))


def phase_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-phase predictions by risk category and phase."""
    return phase_reports.risk_summary(_load_phase_predictions(spark, data_dir))


def phase_biggest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 flight numbers whose delay probability changes most between phases."""
    return phase_reports.largest_phase_changes(_load_phase_predictions(spark, data_dir))


def _build_published_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    batch = Batch.new()
    predictions_df = _load_predictions(spark, data_dir)
    run_concurrently(
        spark,
        lambda: append_predictions(lake, predictions_df, batch),
        lambda: publish_recommendations(lake, recommend(predictions_df), batch),
    )
    return lake


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(read_table(spark, data_dir, "flight_scores"))


def _load_totals(spark: SparkSession, data_dir: str) -> Totals:
    return Totals.of(_load_predictions(spark, data_dir))


def _load_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(_load_predictions(spark, data_dir))


def _load_phase_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return phase_predictions(read_table(spark, data_dir, "flight_scores"))
