"""Queries that build and validate the medallion layers of the flight history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blocktime.functions.dates import parse_iso_date
from blocktime.ml import encoding
from blocktime.operators import history_reports, holidays, quality, silver
from blocktime.operators.features import labelled_feature_rows
from blocktime.operators.sampling import SEED, TEST_FRACTION, split_flights
from blocktime.operators.silver import EXCLUDED_YEAR
from blocktime.plans import tables
from blocktime.plans.gold import build_gold
from blocktime.plans.silver import build_silver, merge_deliveries
from blocktime.schemas import FLIGHT_KEY, SILVER_FLIGHT
from blocktime.sources.deliveries import audit_lines
from blocktime.sources.formats import read_table
from blocktime.sources.lake import Lake


def silver_build(
    spark: SparkSession, data_dir: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Build the silver table: cleaned flights with calendar and holiday features, excluding the anomalous year."""
    lake = Lake.scratch(spark)
    build_silver(lake, _read_records(spark, data_dir), excluded_year)
    return lake.read(tables.SILVER).select(SILVER_FLIGHT.names)


def silver_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after upserting new and corrected flights; `line_id` identifies the source line."""
    lake = Lake.scratch(spark)
    build_silver(lake, _read_records(spark, data_dir))
    merge_deliveries(lake, read_table(spark, data_dir, "flight_csv_lines"))
    return lake.read(tables.SILVER).select(*SILVER_FLIGHT.names, "line_id")


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table: a standardised, one-hot encoded feature vector for each labelled flight."""
    lake = Lake.scratch(spark)
    build_silver(lake, _read_records(spark, data_dir))
    build_gold(lake)
    return lake.read(tables.GOLD).select(
        *FLIGHT_KEY, "label", "scaled_values", "category_slots", "vector_size"
    )


def gold_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay label and the 21 unencoded features for each flight eligible for training."""
    return labelled_feature_rows(_load_silver(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical feature's values by frequency, reserving an index for null and unseen values."""
    return encoding.build_category_index(gold_feature_rows(spark, data_dir))


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation used to standardise each slot of the feature vector."""
    slot_stats_df = encoding.compute_slot_statistics(gold_feature_rows(spark, data_dir))
    return slot_stats_df.select("slot", "feature", "category_value", "mean", "std_dev")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled flight to a train or test split that is stable across reruns and added rows."""
    return split_flights(gold_feature_rows(spark, data_dir), test_share, seed)


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's typical distance and scheduled duration, used to impute missing values in lookups."""
    return silver.route_stats(silver.clean_flights(_read_records(spark, data_dir)))


def airline_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per airline code, used to enrich lookups that only provide the code."""
    return silver.airline_directory(
        silver.clean_flights(_read_records(spark, data_dir))
    )


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar for the years in the history, flagging US federal holidays and nearby days."""
    dates_df = _read_records(spark, data_dir).select("fl_date").distinct()
    return holidays.holiday_calendar(
        dates_df.withColumn("flight_date", parse_iso_date("fl_date")), "flight_date"
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with the history schema and report missing and extra columns."""
    return quality.check_headers(
        read_table(spark, data_dir, "flight_csv_lines"),
        _read_records(spark, data_dir).columns,
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and skipped lines per delivered file to identify files that need redelivery."""
    return audit_lines(read_table(spark, data_dir, "flight_csv_lines"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and NaN values in each column of the bronze and silver history."""
    records_df = _read_records(spark, data_dir)
    bronze_profile_df, silver_profile_df = (
        quality.missing_value_profile(df).select(lit(layer).alias("layer"), "*")
        for layer, df in (
            ("bronze", records_df),
            ("silver", silver.build_silver_flights(records_df)),
        )
    )
    return bronze_profile_df.unionByName(silver_profile_df)


def excluded_year_impact(
    spark: SparkSession, data_dir: str, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Report the excluded year's row count and compare its arrival delays with those of other years."""
    return history_reports.excluded_year_impact(
        _read_records(spark, data_dir), excluded_year
    )


def calendar_feature_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of weekend, holiday and near-holiday flights to sanity-check the calendar features."""
    return history_reports.flag_shares(_load_silver(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of on-time and delayed flights in the training data."""
    return history_reports.label_distribution(gold_feature_rows(spark, data_dir))


def delay_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how strongly airlines, airports, seasons and calendar flags are associated with late arrivals."""
    return history_reports.delay_factors(_load_silver(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_silver_flights(_read_records(spark, data_dir))
