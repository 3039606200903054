"""Exploratory statistics and chart data computed over all raw flight records."""

from pyspark.sql import DataFrame, SparkSession

from blocktime.operators import distributions, history_reports, summaries
from blocktime.operators.correlations import pairwise_correlations
from blocktime.operators.sampling import SEED, exact_sample
from blocktime.sources.formats import read_table


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw history: size, date range and number of rows without a valid date."""
    return history_reports.profile_history(_read_records(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles for each numeric column."""
    return summaries.numeric_summary(_read_records(spark, data_dir))


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns, with pairwise deletion of missing values."""
    return pairwise_correlations(_read_records(spark, data_dir))


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of flights with a positive arrival delay."""
    return history_reports.late_arrival_share(_read_records(spark, data_dir))


def flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by flight count."""
    return history_reports.flights_per_airline(_read_records(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the airports with the most arriving flights."""
    return history_reports.most_frequent(_read_records(spark, data_dir), "dest", limit)


def delay_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of departure and arrival delays from -50 to 250 minutes, in five-minute bins."""
    return distributions.histograms(_read_records(spark, data_dir))


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed density curves for the delay histograms."""
    return distributions.density_curves(_read_records(spark, data_dir))


def monthly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay by year and month."""
    return history_reports.monthly_arrival_delay(_read_records(spark, data_dir))


def flight_sample(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of records, small enough for charts and local exploration."""
    return exact_sample(_read_records(spark, data_dir), size, seed)


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")
