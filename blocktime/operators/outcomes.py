"""Backfill outcomes for predictions made before landing, using labelled scores of the same flight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from blocktime.operators.joins import Dimension
from blocktime.operators.predictions import OUTCOME_SOURCE
from blocktime.schemas import FLIGHT_KEY

_BACKFILL_SOURCE_COLUMNS = {
    "label": "label",
    "actual_delayed": "actual_delayed",
    OUTCOME_SOURCE: "score_id",
}


def add_outcome_source_column(predictions: DataFrame) -> DataFrame:
    """Add a null column to `predictions` that will hold the ID of the score an outcome is backfilled from."""
    return predictions.withColumn(OUTCOME_SOURCE, lit(None).cast("bigint"))


def find_backfill_outcomes(predictions: DataFrame) -> Dimension:
    """Return the latest directly observed (not backfilled) `outcome` for each flight that has unlabelled rows.

    Rows with airline 'UNKNOWN' or flight number 0 identify no flight, so they are never backfill sources or targets.
    """
    is_observed = isnotnull("label") & isnull(OUTCOME_SOURCE)
    observed_outcome = when(
        is_observed,
        struct("prediction_timestamp", "score_id", "label", "actual_delayed"),
    )
    flight_outcomes = (
        predictions.filter("airline_code <> 'UNKNOWN' AND fl_number <> 0")
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.max(observed_outcome).alias("outcome"),
            bool_or(isnull("label")).alias("has_open_rows"),
        )
    )
    return Dimension.of(
        flight_outcomes.filter("has_open_rows AND outcome IS NOT NULL").drop(
            "has_open_rows"
        )
    )


def fill_outcomes(predictions: DataFrame, outcomes: Dimension) -> DataFrame:
    """Return all rows, filling unlabelled ones from `find_backfill_outcomes`. Known outcomes are never overwritten."""
    should_backfill = isnull("label") & isnotnull("outcome")
    filled_cols = {
        name: when(should_backfill, col("outcome")[source]).otherwise(col(name))
        for name, source in _BACKFILL_SOURCE_COLUMNS.items()
    }
    return (
        outcomes.joined_to(predictions, FLIGHT_KEY)
        .withColumns(filled_cols)
        .select(predictions.columns)
    )
