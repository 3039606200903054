"""Streaming jobs for flight status payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from blocktime.functions.dates import timestamp_literal
from blocktime.ml.models import score
from blocktime.ml.registry import SERVING_ALIAS, ModelRegistry
from blocktime.operators.features import feature_rows
from blocktime.operators.lookups import (
    API,
    LOOKUP_KEY,
    History,
    add_service_lookup_key,
    build_service_silver,
)
from blocktime.operators.predictions import MODEL_NAMES, predictions
from blocktime.plans import tables
from blocktime.plans.reports import report
from blocktime.plans.serving import append_predictions
from blocktime.plans.upsert import MergeOnReadTable
from blocktime.schemas import API_RESPONSE, FLIGHT_KEY
from blocktime.sources.lake import Batch, Lake
from blocktime.sources.payloads import flatten_flights, parse_responses
from blocktime.streaming.landing import Landing, TableStream

PAYLOAD_VERSION = ("fetched_at", "response_id", "item_no")


def stream_current_flights(
    lake: Lake, landing: Landing, history: History, partition_unit: str = "day"
) -> TableStream:
    """Upsert one silver row per flight, taken from the latest payload that contains it.

    The target table is the only state, so there is no watermark and late payloads are never dropped.
    """

    def to_silver(responses_df: DataFrame) -> DataFrame:
        return build_service_silver(
            flatten_flights(parse_responses(responses_df)), history
        )

    table = MergeOnReadTable(
        lake,
        tables.CURRENT_LOOKUP_SILVER,
        FLIGHT_KEY,
        PAYLOAD_VERSION,
        "flight_date",
        partition_unit,
    )
    return landing.feed(
        table, "current_flights", landing.read(lake.spark, API_RESPONSE), to_silver
    )


def stream_scores(
    lake: Lake, landing: Landing, history: History, alias: str = SERVING_ALIAS
) -> StreamingQuery:
    """Score every payload's flights once with the registered models, and append them to the predictions table."""
    models = ModelRegistry(lake).load(MODEL_NAMES, alias)
    # The stream is the table's only writer, so list the stored batches once and track new ones in memory.
    stored_batch_ids = set(lake.batches(tables.PREDICTIONS))

    def score_batch(responses_df: DataFrame, batch: Batch) -> None:
        flights_df = flatten_flights(
            _parse_unscored(lake, responses_df, sorted(stored_batch_ids - {batch.id}))
        )
        features_df = feature_rows(
            add_service_lookup_key(build_service_silver(flights_df, history)),
            *LOOKUP_KEY
        )
        scores_df = score(features_df, models).withColumn(
            "prediction_timestamp", timestamp_literal(batch.time)
        )
        write_stats = append_predictions(
            lake, predictions(scores_df, LOOKUP_KEY), batch
        )
        stored_batch_ids.add(batch.id)
        report("streamed_scores", batch_id=batch.id, **write_stats)

    return landing.start(
        lake, "scores", landing.read(lake.spark, API_RESPONSE), score_batch
    )


def _parse_unscored(
    lake: Lake, responses_df: DataFrame, other_batch_ids: list[str]
) -> DataFrame:
    """Parse the responses that no other batch has scored.

    IDs increase over time, so filtering on this batch's ID range lets Parquet skip nearly all stored predictions.
    """
    parsed_df = parse_responses(responses_df)
    if not other_batch_ids:
        return parsed_df
    min_id, max_id = responses_df.agg(
        F.min("response_id"), F.max("response_id")
    ).first()
    scored_ids_df = (
        lake.read_batches(tables.PREDICTIONS, other_batch_ids)
        .filter((col("lookup_mode") == API) & col("source_id").between(min_id, max_id))
        .select(col("source_id").alias("response_id"))
        .distinct()
    )
    return parsed_df.join(scored_ids_df, "response_id", "left_anti")
