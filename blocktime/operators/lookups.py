"""Convert user flight lookups, from the status service or manual entry, to silver rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    replace,
    substring,
    trim,
    upper,
    when,
)

from blocktime.functions import clock
from blocktime.functions.dates import parse_iso_date
from blocktime.functions.evaluation import break_codegen_stage
from blocktime.functions.text import (
    clean_code,
    flight_number,
    trim_to_null,
    full_match_or_null,
)
from blocktime.operators.joins import Dimension
from blocktime.operators.silver import (
    add_calendar_features,
    airline_directory,
    route_stats,
)
from blocktime.schemas import ROUTE_KEY, SILVER_FLIGHT
from blocktime.session import map_concurrently

API, MANUAL = "API", "Manual"
LOOKUP_KEY = ("lookup_mode", "source_id", "item_no")
UNKNOWN = "UNKNOWN"

# Fields that every manual request must provide.
REQUIRED_FIELDS = ("flight_date", "airline_iata", "origin_airport", "dest_airport")


@dataclass(frozen=True)
class History:
    """Route and airline dimensions derived from flight history, used to fill missing values in lookups."""

    routes: Dimension
    airlines: Dimension

    @classmethod
    def of(cls, flights: DataFrame) -> "History":
        return cls.of_summaries(route_stats(flights), airline_directory(flights))

    @classmethod
    def of_summaries(cls, routes: DataFrame, airlines: DataFrame) -> "History":
        """Build the dimensions from the output of `route_stats` and `airline_directory`."""
        summaries = [
            routes.drop("sample_size"),
            airlines.selectExpr("airline_code", "airline_name AS known_name"),
        ]
        return cls(*map_concurrently(routes.sparkSession, Dimension.of, summaries))

    def complete(
        self, lookups: DataFrame, airline_name: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Enrich partial flights into silver rows. `airline_name` may use the airline dimension's `known_name`."""
        enriched = self.airlines.joined_to(
            self.routes.joined_to(lookups, ROUTE_KEY), ["airline_code"]
        )
        duration = clock.elapsed_minutes(col("crs_dep_time"), col("crs_arr_time"))
        filled = enriched.withColumns(
            {
                "airline_name": coalesce(airline_name, "airline_code"),
                "crs_elapsed_time": coalesce(
                    duration, col("avg_elapsed_time").try_cast("bigint")
                ).cast("double"),
                "distance": col("avg_distance"),
            }
        ).fillna(
            0,
            [
                "crs_dep_time",
                "crs_arr_time",
                "crs_elapsed_time",
                "distance",
                "dep_delay",
            ],
        )
        return add_calendar_features(filled).select(
            *passthrough_cols, *SILVER_FLIGHT.names
        )


def is_service_request() -> Column:
    """Return whether a request is for the status service. Null and unknown modes are treated as manual."""
    return clean_code("lookup_mode").eqNullSafe(API)


def add_utc_schedule(flights: DataFrame) -> DataFrame:
    """Add scheduled UTC times to flattened payload flights, as timestamps and as HHMM numbers.

    The service returns local times with an incorrect +00:00 offset, so the airport's time zone is used instead.
    """
    local_cols, utc_cols = {}, {}
    for prefix in ("departure", "arrival"):
        local_cols[f"_{prefix}_time"] = clock.parse_local_time(f"{prefix}_scheduled")
        local_cols[f"_{prefix}_zone"] = clock.valid_timezone_or_null(
            f"{prefix}_timezone"
        )
        utc_cols[f"{prefix}_utc"] = clock.local_to_utc(
            col(f"_{prefix}_time"), col(f"_{prefix}_zone")
        )
    return (
        flights.withColumns(local_cols)
        .withColumns(utc_cols)
        .withColumns(
            {
                "crs_dep_time": clock.timestamp_to_hhmm("departure_utc"),
                "crs_arr_time": clock.timestamp_to_hhmm("arrival_utc"),
            }
        )
        .drop(*local_cols)
    )


def payload_flight_date() -> Column:
    """Parse a payload's `flight_date`, or its scheduled departure date if that is missing. Return null if invalid."""
    return parse_iso_date(
        coalesce(
            trim_to_null("flight_date"), substring(trim("departure_scheduled"), 1, 10)
        )
    )


def build_service_silver(flights: DataFrame, history: History) -> DataFrame:
    """Build silver rows from flattened payload flights that have a valid date, with lineage columns first."""
    iata_digits = regexp_extract("flight_iata", "[0-9]+", 0)
    code_cols = {
        "airline_code": "airline_iata",
        "origin_airport_code": "departure_iata",
        "destination_airport_code": "arrival_iata",
    }
    lookups = add_utc_schedule(flights).withColumns(
        {
            **{
                name: coalesce(upper(trim_to_null(source)), lit(UNKNOWN))
                for name, source in code_cols.items()
            },
            "flight_date": payload_flight_date(),
            "fl_number": flight_number(
                coalesce(trim_to_null("flight_number"), iata_digits)
            ),
            # Whole-stage codegen would fuse these parsers and the later joins into a method too large to JIT-compile.
            "dep_delay": break_codegen_stage(col("departure_delay")),
        }
    )
    name = coalesce(trim_to_null("airline_name"), "known_name")
    return history.complete(
        lookups.filter(isnotnull("flight_date")),
        name,
        "response_id",
        "item_no",
        "fetched_at",
    )


def build_manual_silver(requests: DataFrame, history: History) -> DataFrame:
    """Build silver rows from valid manual requests, with `request_id` first. Unparseable numbers default to 0."""
    airline_code = clean_code("airline_iata")
    valid_requests = _validate_manual_requests(requests).filter(isnull("reason"))
    lookups = valid_requests.withColumns(
        {
            "airline_code": airline_code,
            "origin_airport_code": clean_code("origin_airport"),
            "destination_airport_code": clean_code("dest_airport"),
            "flight_date": parse_iso_date(trim("flight_date")),
            "fl_number": flight_number(
                replace(clean_code("flight_iata"), airline_code)
            ),
            "crs_dep_time": clock.parse_hhmm("dep_time"),
            "crs_arr_time": clock.parse_hhmm("arr_time"),
            "dep_delay": full_match_or_null(
                trim("dep_delay"), "[+-]?0*[1-9][0-9]*"
            ).cast("double"),
            "arrival_delay": lit(None).cast("double"),
        }
    )
    return history.complete(lookups, replace("known_name", lit(" Inc.")), "request_id")


def add_service_lookup_key(silver: DataFrame) -> DataFrame:
    """Re-key `build_service_silver` rows with the `LOOKUP_KEY` shared by service and manual lookups."""
    key_exprs = (f"'{API}' AS lookup_mode", "response_id AS source_id", "item_no")
    return silver.selectExpr(*key_exprs, *SILVER_FLIGHT.names)


def add_manual_lookup_key(silver: DataFrame) -> DataFrame:
    """Re-key `build_manual_silver` rows with the `LOOKUP_KEY` shared by service and manual lookups."""
    key_exprs = (
        f"'{MANUAL}' AS lookup_mode",
        "request_id AS source_id",
        "1 AS item_no",
    )
    return silver.selectExpr(*key_exprs, *SILVER_FLIGHT.names)


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return manual requests with a missing required field or an invalid date, along with the rejection reason."""
    validated = _validate_manual_requests(requests)
    return validated.filter(isnotnull("reason")).select(
        "request_id", "reason", "missing_fields"
    )


def _validate_manual_requests(requests: DataFrame) -> DataFrame:
    missing = concat_ws(
        ",", *(when(isnull(trim_to_null(field)), field) for field in REQUIRED_FIELDS)
    )
    reason = when(col("missing_fields") != "", "missing_fields").when(
        isnull(parse_iso_date(trim("flight_date"))), "bad_date"
    )
    return (
        requests.filter(~is_service_request())
        .withColumn("missing_fields", missing)
        .withColumn("reason", reason)
    )
