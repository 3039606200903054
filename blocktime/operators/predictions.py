"""Transform the four models' raw probabilities into the two published prediction tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from blocktime.functions.numbers import to_percent, percent_type
from blocktime.functions.risk import (
    DECISION_THRESHOLD,
    IN_FLIGHT,
    PHASES,
    PRE_DEPARTURE,
    RISK_CATEGORIES,
    RISK_LEVELS,
    delay_label,
    ensemble_probability,
)
from blocktime.functions.text import route_label
from blocktime.operators.ranking import latest_per_key
from blocktime.schemas import FLIGHT_KEY, ROUTE_KEY

MODEL_NAMES = ("rf_pre", "gbt_pre", "rf_in", "gbt_in")
MODEL_VERSION = "ensemble_v1"
DELAYED, ON_TIME = "Delayed", "On-Time"

PRE_PCT = "probability_delay_pre_pct"
PRE_RISK = "delay_risk_pre_dep"
IN_PCT = "probability_delay_in_pct"
IN_RISK = "delay_risk_in_flight"

PREDICTION_COLUMNS = (
    "prediction_timestamp",
    "airline_name",
    "airline_code",
    "fl_number",
    "route",
    *ROUTE_KEY,
    "flight_date",
    "dep_delay",
    PRE_PCT,
    PRE_RISK,
    IN_PCT,
    IN_RISK,
    *(f"{model}_pct" for model in MODEL_NAMES),
    "actual_delayed",
    "label",
)

# For stored predictions with a backfilled outcome, the ID of the score that supplied it.
OUTCOME_SOURCE = "outcome_score_id"


def predictions(scores: DataFrame, carried: Sequence[str] = ("score_id",)) -> DataFrame:
    """Return one row per score with the `carried` columns, percentages, risk levels, route and any known outcome.

    Risk levels are assigned before rounding, so 0.69998 is shown as 70.00 but is still 'Medium'. The outcome comes
    from `label`, or from `arrival_delay` if `scores` has no `label` column.
    """
    return scores.withColumns(_published_columns("label" in scores.columns)).select(
        *carried, *PREDICTION_COLUMNS
    )


def identity_columns(predictions_df: DataFrame) -> list[str]:
    """Return the columns that identify a prediction's score or lookup. They also serve as sort tie-breakers."""
    return [
        name
        for name in predictions_df.columns
        if name not in (*PREDICTION_COLUMNS, OUTCOME_SOURCE)
    ]


def model_disagreement_points() -> Column:
    """Return the absolute difference between the in-flight RF and GBT predictions, in percentage points."""
    return F.abs(col("rf_in_pct") - col("gbt_in_pct")).cast(percent_type(2))


def latest_per_flight(predictions_df: DataFrame) -> DataFrame:
    """Return the latest prediction for each flight."""
    return latest_per_key(
        predictions_df,
        FLIGHT_KEY,
        ["prediction_timestamp", *identity_columns(predictions_df)],
    )


def phase_predictions(
    scores: DataFrame,
    carried: Sequence[str] = ("score_id",),
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each score into one row per phase, with a predicted class and one of four risk categories.

    `carried` columns come first and `detail_cols` follow the flight columns. A phase without scores gets a
    probability of 0.
    """
    exploded_phases, derived_cols = _phase_columns()
    return (
        scores.select("*", exploded_phases)
        .withColumns(derived_cols)
        .select(
            *carried,
            "flight_phase",
            "airline_name",
            "airline_code",
            "fl_number",
            *ROUTE_KEY,
            "flight_date",
            "dep_delay",
            *detail_cols,
            "delay_probability",
            *derived_cols,
            "prediction_timestamp",
        )
    )


# Cached because building these expressions takes hundreds of JVM calls, and every tile and micro-batch needs them.
@cache
def _published_columns(has_label: bool) -> dict[str, Column]:
    label = col("label") if has_label else delay_label("arrival_delay")
    pre_departure_prob = ensemble_probability(PRE_DEPARTURE)
    in_flight_prob = ensemble_probability(IN_FLIGHT)
    return {
        "route": route_label(*ROUTE_KEY),
        PRE_PCT: to_percent(pre_departure_prob),
        PRE_RISK: RISK_LEVELS.grade(pre_departure_prob),
        IN_PCT: to_percent(in_flight_prob),
        IN_RISK: RISK_LEVELS.grade(in_flight_prob),
        **{f"{model}_pct": to_percent(col(f"prob_{model}")) for model in MODEL_NAMES},
        "actual_delayed": when(label == 1, "Yes")
        .when(label == 0, "No")
        .otherwise("Unknown"),
        "label": label,
    }


@cache
def _phase_columns() -> tuple[Column, dict[str, Column]]:
    phase_structs = [
        struct(
            lit(phase).alias("flight_phase"),
            coalesce(ensemble_probability(phase), lit(0.0)).alias("delay_probability"),
        )
        for phase in PHASES
    ]
    probability = col("delay_probability")
    derived_cols = {
        "predicted_delay": when(probability > DECISION_THRESHOLD, DELAYED).otherwise(
            ON_TIME
        ),
        "risk_category": RISK_CATEGORIES.grade(probability),
        "model_version": lit(MODEL_VERSION),
    }
    return inline(array(*phase_structs)), derived_cols
