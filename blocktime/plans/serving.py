"""The serving layer: score lookups, publish predictions and recommend alternatives."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from blocktime.errors import VerificationError
from blocktime.functions.dates import timestamp_literal
from blocktime.functions.risk import PHASES
from blocktime.functions.text import flight_label
from blocktime.ml.models import score
from blocktime.ml.registry import SERVING_ALIAS, ModelRegistry
from blocktime.operators.alternatives import recommend
from blocktime.operators.lookups import LOOKUP_KEY, History
from blocktime.operators.outcomes import add_outcome_source_column
from blocktime.operators.predictions import (
    DELAYED,
    IN_PCT,
    IN_RISK,
    MODEL_NAMES,
    phase_predictions,
    predictions,
)
from blocktime.plans import tables
from blocktime.plans.lookups import build_lookups, read_lookup_gold
from blocktime.plans.reports import Report, report
from blocktime.plans.training import COMPACT_ALIAS
from blocktime.schemas import FLIGHT_KEY, FLIGHT_SCORE, ROUTE_KEY
from blocktime.session import create_local_dataframe, run_concurrently
from blocktime.sources.lake import Batch, Lake

_PHASE_DETAILS = ("crs_elapsed_time", "distance")


def append_predictions(lake: Lake, rows: DataFrame, batch: Batch) -> Report:
    """Append the output of `predictions` to the predictions table, partitioned by prediction date."""
    return lake.append(
        tables.PREDICTIONS, rows, batch.id, day_of="prediction_timestamp"
    )


def publish_predictions(lake: Lake, rows: DataFrame, batch: Batch) -> Report:
    """Append the output of `predictions` to its table and report the appended and total row counts."""
    rows_saved = append_predictions(lake, rows, batch)["rows"]
    return report(
        "predictions",
        rows_saved=rows_saved,
        table_rows=lake.read(tables.PREDICTIONS).count(),
    )


def publish_phase_predictions(lake: Lake, rows: DataFrame, batch: Batch) -> Report:
    """Append the output of `phase_predictions` to its table and report per-phase counts and delay metrics."""
    measures = {
        **{f"{phase}_rows": count_if(col("flight_phase") == phase) for phase in PHASES},
        "predicted_delays": count_if(col("predicted_delay") == DELAYED),
        "mean_probability": avg("delay_probability"),
    }
    return report(
        "phase_predictions",
        **lake.append(tables.PHASE_PREDICTIONS, rows, batch.id, measures=measures),
    )


def publish_recommendations(lake: Lake, rows: DataFrame, batch: Batch) -> Report:
    """Append the output of `recommend` to its table and report the flights covered and the mean improvement."""
    measures = {
        "flights_covered": count_if(col("recommendation_rank") == 1),
        "mean_improvement": avg(col("improvement_percentage").cast("double")),
    }
    metrics = lake.append(
        tables.RECOMMENDATIONS,
        rows,
        batch.id,
        measures=measures,
        day_of="recommendation_timestamp",
    )
    return report("recommendations", **metrics)


def publish_scores(lake: Lake, scores_df: DataFrame, batch: Batch) -> Report:
    """Publish externally computed raw scores as predictions, per-phase predictions and recommendations.

    These rows are keyed by `score_id` instead of the lookup key, so they need a separate lake. If any target
    table has an incompatible schema, nothing is written.
    """
    outputs = {
        tables.PREDICTIONS: (
            publish_predictions,
            add_outcome_source_column(predictions(scores_df)),
        ),
        tables.PHASE_PREDICTIONS: (
            publish_phase_predictions,
            phase_predictions(scores_df),
        ),
        tables.RECOMMENDATIONS: (
            publish_recommendations,
            recommend(predictions(scores_df)),
        ),
    }
    for table, (_, df) in outputs.items():
        lake.require_appendable(table, df.schema)
    reports = run_concurrently(
        lake.spark,
        *(partial(publish, lake, df, batch) for publish, df in outputs.values()),
    )
    return dict(zip(outputs, reports))


def score_lookups(
    lake: Lake,
    batch: Batch,
    lookup_batch_id: str | None = None,
    alias: str = SERVING_ALIAS,
) -> Report:
    """Score one stored batch of lookups, or all of them, with the four registered models and publish the result."""
    scores_df = _score_stored_lookups(lake, batch, lookup_batch_id, alias)
    if scores_df is None:
        return report("predictions", rows_saved=0)
    return publish_predictions(lake, predictions(scores_df, LOOKUP_KEY), batch)


def score_lookups_by_phase(
    lake: Lake,
    batch: Batch,
    lookup_batch_id: str | None = None,
    alias: str = COMPACT_ALIAS,
) -> Report:
    """Like `score_lookups`, but with the compact models and one published row per phase."""
    scores_df = _score_stored_lookups(lake, batch, lookup_batch_id, alias)
    if scores_df is None:
        return report("phase_predictions", rows=0)
    return publish_phase_predictions(
        lake, phase_predictions(scores_df, LOOKUP_KEY, _PHASE_DETAILS), batch
    )


def read_predictions(lake: Lake) -> DataFrame:
    """Read all lookup predictions, or return an empty DataFrame if the table does not exist yet."""
    if lake.exists(tables.PREDICTIONS):
        return lake.read(tables.PREDICTIONS)
    return predictions(_empty_scores(lake), LOOKUP_KEY)


def read_phase_predictions(lake: Lake) -> DataFrame:
    """Read all per-phase lookup predictions, or return an empty DataFrame if the table does not exist yet."""
    if lake.exists(tables.PHASE_PREDICTIONS):
        return lake.read(tables.PHASE_PREDICTIONS)
    return phase_predictions(_empty_scores(lake), LOOKUP_KEY, _PHASE_DETAILS)


def refresh_serving(
    lake: Lake,
    history: History,
    batch: Batch,
    responses: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> Report:
    """Run the serving pipeline from payloads and manual requests to ranked alternatives.

    Each stage reads the table written by the previous one. Stages whose table already contains the batch are
    skipped, so rerunning with the same batch id is idempotent.
    """

    def should_write(table: str, upstream: str) -> bool:
        return lake.has_batch(upstream, batch.id) and not lake.keep_batch(
            table, batch.id
        )

    stage_reports = build_lookups(lake, history, batch, responses, requests)
    if should_write(tables.PREDICTIONS, upstream=tables.LOOKUP_GOLD):
        stage_reports["predictions"] = score_lookups(lake, batch, batch.id)
    if should_write(tables.RECOMMENDATIONS, upstream=tables.PREDICTIONS):
        predictions_df = lake.read_batches(tables.PREDICTIONS, [batch.id])
        stage_reports["recommendations"] = publish_recommendations(
            lake, recommend(predictions_df, LOOKUP_KEY), batch
        )
    return report("serving", batch_id=batch.id, **stage_reports)


def get_served_flights(lake: Lake, batch_id: str) -> DataFrame:
    """Return one row per flight in a served batch, with its last lookup's prediction and its ranked alternatives."""
    if lake.has_batch(tables.PREDICTIONS, batch_id):
        predictions_df, recommendations_df = (
            lake.read_batches(table, [batch_id])
            for table in (tables.PREDICTIONS, tables.RECOMMENDATIONS)
        )
    else:
        predictions_df = predictions(_empty_scores(lake), LOOKUP_KEY)
        recommendations_df = recommend(predictions_df, LOOKUP_KEY)
    last_lookup = max_by(struct(*ROUTE_KEY, IN_PCT, IN_RISK), struct(*LOOKUP_KEY))
    flights_df = predictions_df.groupBy(*FLIGHT_KEY).agg(
        count("*").alias("lookup_count"), last_lookup.alias("last")
    )
    alternative_label = flight_label(
        "alternative_airline_code", "alternative_flight", " "
    )
    ranked_alternative = struct(
        "recommendation_rank", alternative_label.alias("flight")
    )
    alternatives_df = (
        recommendations_df.withColumnsRenamed(
            {"original_airline": "airline_code", "original_flight": "fl_number"}
        )
        .groupBy(*FLIGHT_KEY)
        .agg(sort_array(collect_list(ranked_alternative)).alias("ranked"))
    )
    return flights_df.join(alternatives_df, list(FLIGHT_KEY), "left").selectExpr(
        *FLIGHT_KEY,
        "last.origin_airport_code AS origin",
        "last.destination_airport_code AS destination",
        "lookup_count",
        f"last.{IN_PCT} AS delay_prob",
        f"last.{IN_RISK} AS risk_level",
        "coalesce(ranked.flight, array()) AS alternatives",
    )


def _score_stored_lookups(
    lake: Lake, batch: Batch, lookup_batch_id: str | None, alias: str
) -> DataFrame | None:
    """Return the stored lookups with model probabilities and the batch timestamp, or None if there are no lookups."""
    lookup_tables = (tables.LOOKUP_GOLD, tables.LOOKUP_SILVER)
    if lookup_batch_id is None and lake.exists(tables.LOOKUP_GOLD):
        gold_df, silver_df = map(lake.read, lookup_tables)
    elif lookup_batch_id is not None and lake.has_batch(
        tables.LOOKUP_GOLD, lookup_batch_id
    ):
        gold_df, silver_df = (
            lake.read_batches(table, [lookup_batch_id]) for table in lookup_tables
        )
    else:
        return None
    if gold_df.count() != silver_df.count():
        raise VerificationError(
            "Lookup gold does not match lookup silver; finish the stopped lookup batch first"
        )
    scores_df = score(gold_df, ModelRegistry(lake).load(MODEL_NAMES, alias))
    return scores_df.withColumn("prediction_timestamp", timestamp_literal(batch.time))


def _empty_scores(lake: Lake) -> DataFrame:
    """Return an empty DataFrame with the schema of scored lookups."""
    score_fields = [
        FLIGHT_SCORE["prediction_timestamp"],
        *(FLIGHT_SCORE[f"prob_{name}"] for name in MODEL_NAMES),
    ]
    return create_local_dataframe(
        lake.spark, [], StructType([*read_lookup_gold(lake).schema, *score_fields])
    )
