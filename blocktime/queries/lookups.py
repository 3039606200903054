"""Queries over flight status API payloads and user lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blocktime.functions.clock import elapsed_minutes
from blocktime.operators import flight_search, lookups, quality
from blocktime.operators.features import REQUIRED_FEATURES, feature_rows
from blocktime.operators.lookups import LOOKUP_KEY, History
from blocktime.operators.silver import clean_flights, build_silver_flights
from blocktime.plans.lookups import (
    append_lookup_silver,
    build_lookups,
    read_lookup_gold,
    read_lookup_silver,
    add_validation_metadata,
)
from blocktime.schemas import SILVER_FLIGHT
from blocktime.session import create_local_dataframe
from blocktime.sources import payloads
from blocktime.sources.formats import read_table
from blocktime.sources.lake import Batch, Lake


def api_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored payloads into one typed row per flight, skipping errors and malformed bodies."""
    return payloads.flatten_flights(_load_parsed_responses(spark, data_dir))


def api_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored response by content: flights, an empty result, an error or a malformed body."""
    return payloads.audit_responses(_read_responses(spark, data_dir))


def api_schedule_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API flight's scheduled times in UTC and its duration, accounting for midnight rollover."""
    duration = elapsed_minutes(col("crs_dep_time"), col("crs_arr_time")).alias(
        "elapsed_minutes"
    )
    return lookups.add_utc_schedule(api_flatten(spark, data_dir)).select(
        "response_id",
        "item_no",
        "departure_utc",
        "arrival_utc",
        "crs_dep_time",
        "crs_arr_time",
        duration,
    )


def api_flight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest API flights for each requested airline, origin and destination filter."""
    return flight_search.search_flights(
        _read_requests(spark, data_dir), api_flatten(spark, data_dir)
    )


def api_unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API requests that need manual entry because the response lacks the requested flight and date."""
    return flight_search.unmatched_requests(
        _read_requests(spark, data_dir), _load_parsed_responses(spark, data_dir)
    )


def manual_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manual requests that lack a required field or a valid date, with the rejection reason."""
    return lookups.get_rejected_requests(_read_requests(spark, data_dir))


def api_lookup_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver rows for all API flights, imputing missing values from route and airline history."""
    lake = Lake.scratch(spark)
    append_lookup_silver(
        lake,
        _load_history(spark, data_dir),
        Batch.new(),
        responses=_read_responses(spark, data_dir),
    )
    return read_lookup_silver(lake).selectExpr(
        "source_id AS response_id", "item_no", *SILVER_FLIGHT.names
    )


def manual_lookup_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return silver rows for valid manual requests, imputing missing values from history."""
    lake = Lake.scratch(spark)
    append_lookup_silver(
        lake,
        _load_history(spark, data_dir),
        Batch.new(),
        requests=_read_requests(spark, data_dir),
    )
    return read_lookup_silver(lake).selectExpr(
        "source_id AS request_id", *SILVER_FLIGHT.names
    )


def lookup_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return validated model features for all API and manual lookups."""
    lake = Lake.scratch(spark)
    build_lookups(
        lake,
        _load_history(spark, data_dir),
        Batch.new(),
        _read_responses(spark, data_dir),
        _read_requests(spark, data_dir),
    )
    return read_lookup_gold(lake)


def layer_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw and processed lookups against the silver schema and the required features, column by column."""
    records_df = read_table(spark, data_dir, "flight_records")
    requests_df = _read_requests(spark, data_dir)
    silver_schema = build_silver_flights(records_df).schema
    # Only schemas are compared, so an empty history is sufficient.
    lookup_silver_df = lookups.build_service_silver(
        api_flatten(spark, data_dir), History.of(clean_flights(records_df.limit(0)))
    )
    lookup_features_df = feature_rows(
        lookups.add_service_lookup_key(lookup_silver_df), *LOOKUP_KEY
    )
    checks = {
        "lookup_silver": (lookup_silver_df.drop("fetched_at"), silver_schema),
        "raw_requests": (requests_df, silver_schema),
        "lookup_gold": (
            add_validation_metadata(
                lookup_features_df, "gold", REQUIRED_FEATURES, Batch.new()
            ),
            REQUIRED_FEATURES,
        ),
        "raw_scores": (read_table(spark, data_dir, "flight_scores"), REQUIRED_FEATURES),
    }
    results = [
        (
            check_name,
            column,
            status,
            not quality.find_schema_errors(df.schema, expected_schema),
        )
        for check_name, (df, expected_schema) in checks.items()
        for column, status in quality.compare_schemas(
            df.schema, expected_schema
        ).items()
    ]
    return create_local_dataframe(
        spark,
        results,
        "check_name string, column_name string, status string, passed boolean",
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _load_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_responses(_read_responses(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def _load_history(spark: SparkSession, data_dir: str) -> History:
    return History.of(clean_flights(read_table(spark, data_dir, "flight_records")))
