"""Silver layer: clean raw flight records, add calendar features, and build route and airline lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, year

from blocktime.functions.dates import calendar_features, parse_iso_date
from blocktime.functions.evaluation import prevent_inlining
from blocktime.functions.numbers import rounded_mean
from blocktime.functions.text import clean_code
from blocktime.operators.holidays import add_holiday_flags
from blocktime.schemas import ROUTE_KEY, SILVER_FLIGHT

# Traffic was so low in the pandemic year that its delays are not representative of normal years.
EXCLUDED_YEAR = 2020


def clean_flights(
    raw_df: DataFrame, excluded_year: int | None = EXCLUDED_YEAR
) -> DataFrame:
    """Keep records with a valid date outside `excluded_year`, normalise codes and apply silver column names."""
    code_cols = {
        "airline_code": "airline_code",
        "origin_airport_code": "origin",
        "destination_airport_code": "dest",
    }
    flights = (
        raw_df.withColumn("flight_date", prevent_inlining(parse_iso_date("fl_date")))
        .withColumns(
            {name: clean_code(source_col) for name, source_col in code_cols.items()}
        )
        .withColumnsRenamed({"airline": "airline_name", "arr_delay": "arrival_delay"})
    )
    if excluded_year is None:
        return flights.filter(isnotnull("flight_date"))
    return flights.filter(year("flight_date") != excluded_year)


def add_calendar_features(flights: DataFrame) -> DataFrame:
    """Add calendar and holiday features. Shared by historical flights and lookups to avoid training/serving skew."""
    return add_holiday_flags(flights, "flight_date").withColumns(
        calendar_features("flight_date")
    )


def build_silver_flights(
    raw_df: DataFrame, excluded_year: int | None = EXCLUDED_YEAR, *passthrough_cols: str
) -> DataFrame:
    """Build silver rows from raw records, appending any `passthrough_cols`. Duplicates and cancellations are kept."""
    return add_calendar_features(clean_flights(raw_df, excluded_year)).select(
        *SILVER_FLIGHT.names, *passthrough_cols
    )


def route_stats(flights: DataFrame) -> DataFrame:
    """Compute each route's mean distance and scheduled duration from flights that have both values."""
    return (
        flights.dropna(subset=[*ROUTE_KEY, "distance", "crs_elapsed_time"])
        .groupBy(*ROUTE_KEY)
        .agg(
            rounded_mean("distance", 1).alias("avg_distance"),
            rounded_mean("crs_elapsed_time", 1).alias("avg_elapsed_time"),
            count("*").alias("sample_size"),
        )
    )


def airline_directory(flights: DataFrame) -> DataFrame:
    """Return one name per airline code, choosing the lexicographically smallest so the result is deterministic."""
    return (
        flights.dropna(subset=["airline_code", "airline_name"])
        .groupBy("airline_code", "airline_name")
        .count()
        # Stops the optimizer from removing the first aggregation and sorting all flights when only names are read.
        .filter(col("count") > 0)
        .groupBy("airline_code")
        .agg(
            F.min("airline_name").alias("airline_name"),
            count("*").alias("name_count"),
            F.sum("count").alias("flight_count"),
        )
    )
