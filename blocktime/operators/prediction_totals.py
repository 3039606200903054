"""Dashboard tiles derived from counts and sums, so they can all share a single pass over the predictions.

The predictions table holds the full scoring history, so a flight scored several times is counted once per
prediction. Delay probabilities and risk levels are the in-flight values unless stated otherwise.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    hour,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from blocktime.functions.dates import as_utc
from blocktime.functions.numbers import (
    exact_sum,
    percent_type,
    rounded_ratio,
    share_pct,
    sum_pct,
)
from blocktime.functions.risk import HIGH, LOW, MEDIUM, RISK_LEVELS
from blocktime.functions.text import route_label
from blocktime.operators.predictions import (
    IN_PCT,
    IN_RISK,
    PRE_PCT,
    PRE_RISK,
    model_disagreement_points,
)
from blocktime.operators.ranking import rank_airlines, top_rows
from blocktime.schemas import ROUTE_KEY
from blocktime.session import checkpoint

# Dashboard labels keyed by inclusive upper bound of departure delay in minutes. Null delays fall in the 60+ bucket.
DEPARTURE_STATUSES = {
    0: "On Time / Early",
    15: "1-15 mins late",
    30: "16-30 mins late",
    60: "31-60 mins late",
}
MAX_DELAY_DEPARTURE_STATUS = "60+ mins late"

# Every tile groups by a subset of one of these grouping sets. Each has low cardinality, unlike all keys combined.
_GROUPINGS = (
    ("airline_name", "risk_level", "hour_of_day", "actual_delayed", "departure_status"),
    ROUTE_KEY,
    ("flight_date",),
)
_GROUPING_KEYS = [key for grouping_set in _GROUPINGS for key in grouping_set]


@dataclass(frozen=True)
class Totals:
    """Prediction counts and sums, aggregated by the grouping keys of the dashboard tiles."""

    _rows: DataFrame
    _is_shared: bool

    @classmethod
    def of(cls, predictions: DataFrame) -> "Totals":
        """Create lazy totals for a single tile. Only the columns that the tile uses are read."""
        return cls(predictions.withColumns(_derived_keys()), False)

    @classmethod
    def shared(cls, predictions: DataFrame) -> "Totals":
        """Pre-aggregate all grouping sets in one pass and checkpoint the result for reuse across tiles."""
        grouped = predictions.withColumns(_derived_keys()).groupingSets(
            _GROUPINGS, *_GROUPING_KEYS
        )
        return cls(
            checkpoint(
                grouped.agg(F.grouping_id().alias("left_out"), *_measures().values())
            ),
            True,
        )

    def by(self, *keys: str) -> DataFrame:
        """Return all measures grouped by `keys`."""
        if not self._is_shared:
            return self._rows.groupBy(*keys).agg(*_measures().values())
        grouping_set = next(
            candidate for candidate in _GROUPINGS if set(keys) <= set(candidate)
        )
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(_GROUPING_KEYS))
            if key not in grouping_set
        )
        return (
            self._rows.filter(col("left_out") == grouping_id)
            .groupBy(*keys)
            .agg(*_merged_measures())
        )


def airline_ranking(totals: Totals, min_flights: int = 3) -> DataFrame:
    """Rank airlines by mean delay probability and include their share of high-risk flights."""
    airlines_df = totals.by("airline_name").select(
        "airline_name",
        col("flight_count").alias("total_flights"),
        _mean("pre").alias("avg_pre_delay_prob"),
        _mean("in").alias("avg_in_delay_prob"),
        col("high_in").alias("high_risk_count"),
        share_pct(col("high_in"), col("flight_count")).alias("high_risk_pct"),
    )
    order_by = [desc("avg_in_delay_prob"), asc_nulls_last("airline_name")]
    return rank_airlines(
        airlines_df.filter(col("total_flights") >= min_flights), order_by
    )


def airline_risk_counts(totals: Totals) -> DataFrame:
    """Count predictions per airline and risk level."""
    return totals.by("airline_name", "risk_level").select(
        "airline_name", "risk_level", "flight_count"
    )


def airline_risk_stack(totals: Totals, min_flights: int = 3) -> DataFrame:
    """Return `airline_risk_counts` for airlines with at least `min_flights` predictions across all risk levels."""
    return (
        airline_risk_counts(totals)
        .withColumn(
            "airline_total",
            F.sum("flight_count").over(Window.partitionBy("airline_name")),
        )
        .filter(col("airline_total") >= min_flights)
        .select("*", _risk_order())
    )


def top_routes(totals: Totals, min_flights: int = 2, limit: int = 20) -> DataFrame:
    """Return the routes with the highest mean delay probability."""
    exact_mean_delay = rounded_ratio(
        col("exact_delay_sum"), col("delay_count"), 1
    ).cast("double")
    routes_df = totals.by(*ROUTE_KEY).select(
        *ROUTE_KEY,
        "flight_count",
        _mean("pre").alias("avg_pre_delay_prob"),
        _mean("in").alias("avg_in_delay_prob"),
        coalesce(exact_mean_delay, try_divide("delay_sum", "delay_count")).alias(
            "avg_departure_delay_mins"
        ),
    )
    order_by = [desc("avg_in_delay_prob"), *map(asc_nulls_last, ROUTE_KEY)]
    ranked_df = top_rows(
        routes_df.filter(col("flight_count") >= min_flights), order_by, limit
    )
    return ranked_df.select(
        "sort_order", route_label(*ROUTE_KEY).alias("route"), *routes_df.columns
    )


def route_heatmap(totals: Totals) -> DataFrame:
    """Return the mean delay probability for each origin and destination pair."""
    return totals.by(*ROUTE_KEY).select(
        *ROUTE_KEY, "flight_count", _mean("in", 1).alias("avg_delay_prob")
    )


def daily_trend(totals: Totals, now: datetime, lookback_days: int = 30) -> DataFrame:
    """Return delay risk per flight date, starting `lookback_days` days before `now`."""
    recent_df = totals.by("flight_date").filter(
        col("flight_date") >= as_utc(now).date() - timedelta(days=lookback_days)
    )
    return recent_df.select(
        "flight_date",
        col("flight_count").alias("total_flights"),
        _mean("in").alias("avg_delay_prob"),
        col("high_in").alias("high_risk_flights"),
    )


def hourly_pattern(totals: Totals) -> DataFrame:
    """Return the prediction count and mean delay probability by the hour of day they were scored."""
    return totals.by("hour_of_day").select(
        "hour_of_day",
        col("flight_count").alias("prediction_count"),
        _mean("in").alias("avg_delay_prob"),
    )


def phase_comparison(totals: Totals) -> DataFrame:
    """Compare the pre-departure and in-flight ensembles by mean delay probability and risk counts."""
    phase_stats = [
        struct(
            lit(model).alias("model"),
            _mean(phase).alias("avg_delay_prob"),
            *(
                expr(f"coalesce({level}_{phase}, 0) AS {level}_risk_count")
                for level in ("high", "medium", "low")
            ),
        )
        for model, phase in (("Pre-Departure", "pre"), ("In-Flight", "in"))
    ]
    return totals.by().select(inline(array(*phase_stats)))


def prediction_accuracy(totals: Totals) -> DataFrame:
    """Count predictions by risk level and actual outcome, excluding unknown outcomes."""
    outcomes_df = totals.by("risk_level", "actual_delayed").filter(
        col("actual_delayed").isin("Yes", "No")
    )
    return outcomes_df.selectExpr(
        "risk_level AS predicted_risk", "actual_delayed", "flight_count"
    )


def departure_impact(totals: Totals) -> DataFrame:
    """Return the predicted arrival risk for each departure delay bucket."""
    return totals.by("departure_status").select(
        "departure_status",
        "flight_count",
        _mean("in").alias("avg_arrival_delay_prob"),
        col("high_in").alias("high_risk_arrivals"),
        row_number().over(Window.orderBy("least_delay")).alias("sort_order"),
    )


def risk_distribution(totals: Totals) -> DataFrame:
    """Return the count and share of predictions for each risk level."""
    share = share_pct(
        col("flight_count"), F.sum("flight_count").over(Window.partitionBy())
    )
    return totals.by("risk_level").select(
        "risk_level", "flight_count", share.alias("share_pct"), _risk_order()
    )


def model_agreement(totals: Totals) -> DataFrame:
    """Summarise agreement between the random forest and GBT models for each risk level."""
    return totals.by("risk_level").select(
        "risk_level",
        "flight_count",
        _mean("rf").alias("avg_rf_prediction"),
        _mean("gbt").alias("avg_gbt_prediction"),
        _mean("in").alias("avg_ensemble"),
        _mean("disagreement").alias("avg_model_disagreement"),
        _risk_order(),
    )


# Cached because building these expressions takes hundreds of JVM calls, and every tile needs them.
@cache
def _derived_keys() -> dict[str, Column]:
    status_cases = [
        when(col("dep_delay") <= minutes, status)
        for minutes, status in DEPARTURE_STATUSES.items()
    ]
    return {
        "risk_level": col(IN_RISK),
        "hour_of_day": hour("prediction_timestamp"),
        "departure_status": coalesce(*status_cases, lit(MAX_DELAY_DEPARTURE_STATUS)),
    }


@cache
def _measures() -> dict[str, Column]:
    pct_cols = {
        "pre": PRE_PCT,
        "in": IN_PCT,
        "rf": "rf_in_pct",
        "gbt": "gbt_in_pct",
        "disagreement": model_disagreement_points(),
    }
    measures = {
        "flight_count": count("*"),
        **{f"{name}_sum": sum_pct(pct_col) for name, pct_col in pct_cols.items()},
        **{f"{name}_count": count(pct_col) for name, pct_col in pct_cols.items()},
        **{
            f"{level.lower()}_{phase}": count_if(col(risk_col) == level)
            for phase, risk_col in (("pre", PRE_RISK), ("in", IN_RISK))
            for level in (HIGH, MEDIUM, LOW)
        },
        "exact_delay_sum": exact_sum("dep_delay"),
        "delay_sum": F.sum("dep_delay"),
        "delay_count": count("dep_delay"),
        "least_delay": F.min("dep_delay"),
    }
    return {name: measure.alias(name) for name, measure in measures.items()}


@cache
def _merged_measures() -> list[Column]:
    return [
        (F.min if name == "least_delay" else F.sum)(name).alias(name)
        for name in _measures()
    ]


@cache
def _mean(percentage: str, decimals: int = 2) -> Column:
    mean = rounded_ratio(col(f"{percentage}_sum"), col(f"{percentage}_count"), decimals)
    return mean.cast(percent_type(decimals))


def _risk_order() -> Column:
    return RISK_LEVELS.position("risk_level").alias("risk_order")
