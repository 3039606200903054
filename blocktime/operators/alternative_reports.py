"""Dashboard reports on recommended alternative flights across all scoring batches."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    when,
)

from blocktime.functions.dates import timestamp_literal
from blocktime.functions.numbers import mean_pct
from blocktime.functions.risk import HIGH, ThresholdScale
from blocktime.functions.text import flight_label, route_label
from blocktime.operators.joins import find_skewed_keys, join_lookup
from blocktime.operators.predictions import IN_PCT, IN_RISK, identity_columns
from blocktime.operators.ranking import rank_airlines, top_rows
from blocktime.schemas import FLIGHT_KEY

RECOMMENDATION_LEVELS = ThresholdScale(
    {"Highly Recommended": 30, "Recommended": 20}, "Consider"
)

_ORIGINAL_KEY = ("original_airline", "original_flight", "flight_date")


def top_alternatives(
    recommendations: DataFrame, max_rank: int = 3, limit: int = 20
) -> DataFrame:
    """Return the largest improvements among each flight's top-ranked alternatives."""
    sort_cols = [
        desc("improvement_percentage"),
        "recommendation_timestamp",
        *_ORIGINAL_KEY,
        "recommendation_rank",
    ]
    return top_rows(
        recommendations.filter(col("recommendation_rank") <= max_rank), sort_cols, limit
    ).select(
        "sort_order",
        _original_flight().alias("delayed_flight"),
        _route(),
        "original_delay_prob",
        flight_label("alternative_airline", "alternative_flight", " ").alias(
            "recommended_flight"
        ),
        "alternative_delay_prob",
        "alternative_risk_level",
        "improvement_percentage",
        "recommendation_rank",
    )


def alternatives_by_route(recommendations: DataFrame) -> DataFrame:
    """Summarise each route's distinct flight numbers with alternatives and their average improvement."""
    route_stats_df = recommendations.groupBy("origin", "destination").agg(
        count_distinct(_original_flight()).alias("delayed_flights"),
        count("*").alias("total_alternatives"),
        mean_pct("improvement_percentage", 1).alias("avg_improvement_pct"),
        mean_pct("original_delay_prob", 1).alias("avg_original_delay"),
        mean_pct("alternative_delay_prob", 1).alias("avg_alternative_delay"),
    )
    return route_stats_df.select(_route(), "*").drop("origin", "destination")


def best_alternative_airlines(
    recommendations: DataFrame, min_recommendations: int = 2
) -> DataFrame:
    """Rank airlines by their average improvement when they are the top recommendation."""
    airline_stats_df = (
        recommendations.filter(col("recommendation_rank") == 1)
        .groupBy("alternative_airline")
        .agg(
            count("*").alias("times_recommended"),
            mean_pct("improvement_percentage", 1).alias("avg_improvement"),
            mean_pct("alternative_delay_prob", 1).alias("avg_delay_prob"),
        )
        .filter(col("times_recommended") >= min_recommendations)
    )
    return rank_airlines(
        airline_stats_df,
        [desc("avg_improvement"), asc_nulls_last("alternative_airline")],
    )


def flights_without_alternative(
    predictions: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return high-risk predictions for flights with no alternative in any batch."""
    high_risk_df = predictions.filter(col(IN_RISK) == HIGH).selectExpr(
        *identity_columns(predictions),
        "airline_code AS original_airline",
        "fl_number AS original_flight",
        "route",
        f"{IN_PCT} AS original_delay_prob",
        "flight_date",
    )
    covered_keys_df = recommendations.select(*_ORIGINAL_KEY).distinct()
    return join_lookup(
        high_risk_df, covered_keys_df, _ORIGINAL_KEY, "left_anti"
    ).select(high_risk_df.columns)


def alternative_details(recommendations: DataFrame, now: datetime) -> DataFrame:
    """Return alternatives from the last 24 hours, with labels and recommendation levels for customer service."""
    improvement = col("improvement_percentage")
    is_recent = col("recommendation_timestamp") >= timestamp_literal(
        now - timedelta(hours=24)
    )
    return recommendations.filter(is_recent).select(
        _original_flight().alias("your_flight"),
        "flight_date",
        _route(),
        col("original_delay_prob").alias("your_delay_risk_pct"),
        col("recommendation_rank").alias("option_number"),
        flight_label("alternative_airline", "alternative_flight", " Flight ").alias(
            "alternative"
        ),
        col("alternative_delay_prob").alias("alternative_delay_risk_pct"),
        "alternative_risk_level",
        improvement.alias("you_save_pct"),
        RECOMMENDATION_LEVELS.grade(improvement).alias("recommendation_level"),
    )


def flight_status(predictions: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return each distinct flight prediction with its alternatives' availability, count and lowest delay probability.

    `num_alternatives` counts (prediction, recommendation) pairs. Both sides are aggregated before the join,
    so the pairs are never materialised.
    """
    status_df = predictions.groupBy(
        *FLIGHT_KEY, "airline_name", "route", IN_PCT, IN_RISK
    ).count()
    match_stats_df = (
        recommendations.withColumnsRenamed(dict(zip(_ORIGINAL_KEY, FLIGHT_KEY)))
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("matches"),
            F.min("alternative_delay_prob").alias("best_alternative_prob"),
        )
    )
    return join_lookup(
        status_df,
        match_stats_df,
        FLIGHT_KEY,
        hot=find_skewed_keys(predictions, FLIGHT_KEY),
    ).select(
        "airline_name",
        flight_label("airline_code", "fl_number").alias("flight"),
        "route",
        "flight_date",
        col(IN_PCT).alias("delay_prob"),
        col(IN_RISK).alias("risk"),
        when(isnotnull("matches"), "Yes").otherwise("No").alias("has_alternatives"),
        coalesce(col("count") * col("matches"), lit(0)).alias("num_alternatives"),
        "best_alternative_prob",
    )


def _original_flight() -> Column:
    return flight_label("original_airline", "original_flight")


def _route() -> Column:
    return route_label("origin", "destination").alias("route")
