"""Match service requests against stored payloads: run filtered searches and find unmatched requests."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    contains,
    desc,
    exists,
    isnotnull,
    length,
    lit,
    struct,
    transform,
    upper,
)

from blocktime.functions.dates import date_prefix
from blocktime.functions.text import clean_code, trim_to_null
from blocktime.operators.joins import join_lookup
from blocktime.operators.lookups import is_service_request
from blocktime.operators.ranking import top_per_group

SEARCH_LIMIT = 100
MIN_FLIGHT_CODE_LENGTH = 3

# Maps each request filter to the payload column it is compared with.
SEARCH_FILTERS = {
    "airline_iata": "airline_iata",
    "origin_airport": "departure_iata",
    "dest_airport": "arrival_iata",
}


def search_flights(
    requests: DataFrame, flights: DataFrame, limit: int = SEARCH_LIMIT
) -> DataFrame:
    """Return the latest `limit` payload flights for each distinct search. An empty filter is a wildcard.

    A flight matches at most eight searches, since each filter is either its value or empty. Ranking flights under
    those eight join keys turns the wildcard match into an equi-join with at most `limit` rows per search.
    """
    filter_cols = list(SEARCH_FILTERS)
    newest_first = [desc("fetched_at"), desc("response_id"), "item_no"]
    detail_cols = ["response_id", "item_no", "flight_iata", "flight_date"]

    searches = requests.filter(is_service_request()).select(
        *(_normalise_code(name).alias(name) for name in filter_cols)
    )
    key_exprs = [
        _normalise_code(column).alias(name) for name, column in SEARCH_FILTERS.items()
    ]
    keyed_flights = flights.select(*key_exprs, "fetched_at", *detail_cols)
    # Prune early: a flight outside the top `limit` for its airline and route cannot appear in a broader search.
    candidates = top_per_group(
        keyed_flights, filter_cols, newest_first, limit, "result_rank"
    )
    key_combinations = product(*([name, f"'' AS {name}"] for name in filter_cols))
    key_structs = ", ".join(
        f"struct({', '.join(combination)})" for combination in key_combinations
    )
    exploded = candidates.selectExpr(
        f"inline(array_distinct(array({key_structs})))", "fetched_at", *detail_cols
    )
    ranked = top_per_group(exploded, filter_cols, newest_first, limit, "result_rank")
    return ranked.join(searches.distinct(), filter_cols, "left_semi").select(
        *filter_cols, "result_rank", *detail_cols
    )


def unmatched_requests(requests: DataFrame, parsed_responses: DataFrame) -> DataFrame:
    """Return service requests whose response does not contain the requested flight on the requested date.

    Each response stays a single row with an array of flights, so the join does not fan out.
    """
    valid_requests = (
        requests.filter(is_service_request())
        .select(
            "request_id",
            clean_code("flight_iata").alias("requested_flight"),
            trim_to_null("flight_date").alias("requested_date"),
            "response_id",
        )
        .filter(
            (length("requested_flight") >= MIN_FLIGHT_CODE_LENGTH)
            & isnotnull("requested_date")
        )
    )
    responses = parsed_responses.select(
        "response_id", transform("flights", _codes_and_dates).alias("served")
    )
    return (
        join_lookup(valid_requests, responses, ["response_id"])
        .filter(~exists("served", _is_requested).eqNullSafe(True))
        .withColumn(
            "flights_returned", coalesce(array_size("served"), lit(0)).cast("bigint")
        )
        .select(*valid_requests.columns, "flights_returned")
    )


def _normalise_code(column: str) -> Column:
    return coalesce(clean_code(column), lit(""))


def _codes_and_dates(item: Column) -> Column:
    departure = item["departure"]
    date_fields = (
        departure["scheduled"],
        departure["estimated"],
        departure["actual"],
        item["flight_date"],
    )
    return struct(
        array(upper(item["flight"]["iata"]), upper(item["flight"]["number"])).alias(
            "codes"
        ),
        array_distinct(array(*map(date_prefix, date_fields))).alias("dates"),
    )


def _is_requested(served: Column) -> Column:
    has_code = exists(served["codes"], lambda code: contains(code, "requested_flight"))
    return has_code & array_contains(served["dates"], col("requested_date"))
