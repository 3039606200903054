"""Queries that score flights, publish predictions and recommend alternatives."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blocktime.ml.tuning import BASELINES, ByFamily
from blocktime.operators import alternatives, prediction_reports
from blocktime.operators.features import labelled_feature_rows
from blocktime.operators.lookups import History
from blocktime.operators.outcomes import add_outcome_source_column
from blocktime.operators.predictions import phase_predictions, predictions
from blocktime.operators.silver import clean_flights, build_silver_flights
from blocktime.plans import serving, tables
from blocktime.plans.gold import build_encoding, build_gold
from blocktime.plans.lookups import build_lookups, write_model_inputs
from blocktime.plans.outcomes import backfill_outcomes
from blocktime.plans.training import (
    COMPACT_SETTINGS,
    train_baseline_models,
    train_compact_models,
)
from blocktime.session import run_concurrently
from blocktime.sources.formats import read_table
from blocktime.sources.lake import Batch, Lake

# Feature indices exported for externally trained models. This library's models use those selected during training.
EXPORTED_FEATURE_INDICES = (
    9,
    10,
    11,
    47,
    23,
    817,
    42,
    43,
    451,
    3,
    0,
    814,
    1,
    30,
    444,
    19,
    36,
    17,
    27,
    8,
    28,
    37,
    484,
    16,
    7,
    434,
    5,
    6,
    54,
    35,
    24,
    52,
    57,
    2,
    816,
    38,
    15,
    50,
    46,
    73,
)


def lookup_model_vectors(
    spark: SparkSession, data_dir: str, slots: Sequence[int] = EXPORTED_FEATURE_INDICES
) -> DataFrame:
    """Return each lookup's pre-departure and in-flight model inputs, using the same encoding as the training data."""
    return write_model_inputs(
        _build_lake_with_lookups(spark, data_dir, build_encoding), slots
    )


def score_lookups(
    spark: SparkSession, data_dir: str, settings: ByFamily = BASELINES
) -> DataFrame:
    """Score all lookups with the four registered models and return the stored percentages and risk levels."""
    lake = _build_lake_with_lookups(
        spark, data_dir, partial(_register_models, settings=settings)
    )
    serving.score_lookups(lake, Batch.new())
    return serving.read_predictions(lake)


def score_lookups_by_phase(
    spark: SparkSession, data_dir: str, settings: ByFamily = COMPACT_SETTINGS
) -> DataFrame:
    """Return pre-departure and in-flight predictions for each lookup, using models with a reduced feature set."""
    lake = _build_lake_with_lookups(
        spark, data_dir, partial(_register_compact_models, settings=settings)
    )
    serving.score_lookups_by_phase(lake, Batch.new())
    return serving.read_phase_predictions(lake)


def lookups_to_recommendations(
    spark: SparkSession, data_dir: str, settings: ByFamily = BASELINES
) -> DataFrame:
    """Run the serving pipeline end to end and return each looked-up flight with its risk and ranked alternatives."""
    lake, batch = Lake.scratch(spark), Batch.new()
    records_df = read_table(spark, data_dir, "flight_records")
    _register_models(lake, build_silver_flights(records_df), settings)
    serving.refresh_serving(
        lake,
        History.of(clean_flights(records_df)),
        batch,
        *_read_lookup_inputs(spark, data_dir)
    )
    return serving.get_served_flights(lake, batch.id)


def predictions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return predictions from raw scores: ensemble percentages, risk levels, route and known outcome."""
    lake = Lake.scratch(spark)
    serving.publish_predictions(
        lake, predictions(_read_scores(spark, data_dir)), Batch.new()
    )
    return lake.read(tables.PREDICTIONS)


def phase_predictions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return per-phase predictions: two rows per raw score, with a predicted label and risk category."""
    lake = Lake.scratch(spark)
    serving.publish_phase_predictions(
        lake, phase_predictions(_read_scores(spark, data_dir)), Batch.new()
    )
    return lake.read(tables.PHASE_PREDICTIONS)


def recommend_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return up to five substantially lower-risk flights on each high-risk flight's route and date."""
    lake = Lake.scratch(spark)
    serving.publish_recommendations(
        lake,
        alternatives.recommend(predictions(_read_scores(spark, data_dir))),
        Batch.new(),
    )
    return lake.read(tables.RECOMMENDATIONS)


def recommend_alternatives_in_window(
    spark: SparkSession, data_dir: str, within_minutes: int = 180
) -> DataFrame:
    """Recommend up to five lower-risk flights on each high-risk flight's route and date, departing within the window."""
    predictions_df = predictions(
        _read_scores(spark, data_dir), carried=("score_id", "crs_dep_time")
    )
    return alternatives.recommend(predictions_df, within_minutes=within_minutes)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of high-risk flights with an alternative and the risk reduction, by scoring batch."""
    return alternatives.recommendation_summary(
        predictions(_read_scores(spark, data_dir))
    )


def scoring_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each scoring batch: risk counts for both phases and the top ten routes by pre-departure risk."""
    return prediction_reports.batch_summary(predictions(_read_scores(spark, data_dir)))


def scoring_batch_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the airlines in each scoring batch by mean predicted delay probability."""
    return prediction_reports.batch_airlines(predictions(_read_scores(spark, data_dir)))


def prediction_outcome_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill actual outcomes for predictions made before landing and return the predictions table."""
    lake = Lake.scratch(spark)
    serving.append_predictions(
        lake,
        add_outcome_source_column(predictions(_read_scores(spark, data_dir))),
        Batch.new(),
    )
    backfill_outcomes(lake)
    return lake.read(tables.PREDICTIONS)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_scores")


def _read_lookup_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_responses"), read_table(
        spark, data_dir, "lookup_requests"
    )


def _build_lake_with_lookups(
    spark: SparkSession, data_dir: str, learn: Callable[[Lake, DataFrame], object]
) -> Lake:
    """Build the lookup tables in a scratch lake while concurrently running `learn` on the silver history."""
    lake = Lake.scratch(spark)
    records_df = read_table(spark, data_dir, "flight_records")
    run_concurrently(
        spark,
        lambda: learn(lake, build_silver_flights(records_df)),
        lambda: build_lookups(
            lake,
            History.of(clean_flights(records_df)),
            Batch.new(),
            *_read_lookup_inputs(spark, data_dir)
        ),
    )
    return lake


def _register_models(lake: Lake, silver: DataFrame, settings: ByFamily) -> None:
    build_gold(lake, silver)
    train_baseline_models(lake, settings)


def _register_compact_models(lake: Lake, silver: DataFrame, settings: ByFamily) -> None:
    train_compact_models(lake, labelled_feature_rows(silver), settings)
