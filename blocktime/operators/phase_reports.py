"""Reports on per-phase predictions, which have one pre-departure and one in-flight row per score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    when,
)

from blocktime.functions.numbers import to_percent, percent_type, share_pct
from blocktime.functions.risk import IN_FLIGHT, PRE_DEPARTURE, RISK_CATEGORIES
from blocktime.functions.text import route_label
from blocktime.operators.predictions import DELAYED
from blocktime.operators.ranking import rank_airlines, top_rows
from blocktime.schemas import ROUTE_KEY


def latest_predictions(
    predictions: DataFrame, id_cols: Sequence[str] = ("score_id",), limit: int = 100
) -> DataFrame:
    """Return the latest predictions formatted for display. Ties are broken by `id_cols`, then by phase."""
    return top_rows(
        predictions, [desc("prediction_timestamp"), *id_cols, "flight_phase"], limit
    ).select(
        "sort_order",
        "prediction_timestamp",
        "fl_number",
        "airline_name",
        route_label(*ROUTE_KEY).alias("route"),
        "flight_date",
        F.round("dep_delay", 1).alias("departure_delay_min"),
        to_percent(col("delay_probability"), 1).alias("delay_probability_pct"),
        "predicted_delay",
        "risk_category",
        "flight_phase",
        "model_version",
    )


def airline_summary(predictions: DataFrame) -> DataFrame:
    """Rank airlines by mean delay probability across both phases, with their predicted delay counts and rates."""
    airline_stats = predictions.groupBy("airline_name").agg(
        count("*").alias("total_predictions"),
        _predicted_delay_count().alias("predicted_delays"),
        _avg_delay_probability(),
        share_pct(_predicted_delay_count(), count("*")).alias("delay_rate_pct"),
    )
    return rank_airlines(
        airline_stats, [desc("avg_delay_prob_pct"), asc_nulls_last("airline_name")]
    )


def route_summary(
    predictions: DataFrame, min_predictions: int = 2, limit: int = 20
) -> DataFrame:
    """Return the routes with the highest mean delay probability across both phases."""
    route_stats = (
        predictions.groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("total_predictions"),
            _avg_delay_probability(),
            _predicted_delay_count().alias("predicted_delays"),
        )
        .filter(col("total_predictions") >= min_predictions)
    )
    return top_rows(
        route_stats,
        [desc("avg_delay_prob_pct"), *map(asc_nulls_last, ROUTE_KEY)],
        limit,
    ).select(
        "sort_order",
        route_label(*ROUTE_KEY).alias("route"),
        "total_predictions",
        "avg_delay_prob_pct",
        "predicted_delays",
    )


def risk_summary(predictions: DataFrame) -> DataFrame:
    """Return the prediction count and mean delay probability by risk category and phase."""
    return (
        predictions.groupBy("risk_category", "flight_phase")
        .agg(count("*").alias("prediction_count"), _avg_delay_probability())
        .withColumn("risk_order", RISK_CATEGORIES.position("risk_category"))
    )


def largest_phase_changes(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the flight numbers whose maximum delay probability differs most between the two phases."""

    def get_max_prob(phase: str) -> Column:
        return to_percent(
            F.max(when(col("flight_phase") == phase, col("delay_probability"))), 1
        )

    probability_change = (col("in_flight_prob") - col("pre_departure_prob")).cast(
        percent_type(1)
    )
    flights = (
        predictions.groupBy("fl_number", "airline_name")
        .agg(
            get_max_prob(PRE_DEPARTURE).alias("pre_departure_prob"),
            get_max_prob(IN_FLIGHT).alias("in_flight_prob"),
        )
        .withColumn("probability_change", probability_change)
        .filter(isnotnull("probability_change"))
    )
    order_by = [
        desc(F.abs("probability_change")),
        "fl_number",
        asc_nulls_last("airline_name"),
    ]
    return top_rows(flights, order_by, limit).select("sort_order", *flights.columns)


def _predicted_delay_count() -> Column:
    return count_if(col("predicted_delay") == DELAYED)


def _avg_delay_probability() -> Column:
    return to_percent(avg("delay_probability"), 1).alias("avg_delay_prob_pct")
