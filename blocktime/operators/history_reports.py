"""Flight history reports: traffic, delays over time, and feature and label distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from blocktime.functions.dates import parse_iso_date
from blocktime.functions.numbers import nan_to_null, rounded_mean, share_pct
from blocktime.functions.risk import DELAY_THRESHOLD_MINUTES
from blocktime.operators.features import CATEGORY_FEATURES, FLAG_FEATURES
from blocktime.operators.ranking import rank_airlines, top_rows
from blocktime.operators.silver import EXCLUDED_YEAR

CHECKED_FLAGS = ("is_weekend", "is_holiday", "is_near_holiday")
DELAY_FACTORS = (*CATEGORY_FEATURES, *FLAG_FEATURES)


def profile_history(records: DataFrame) -> DataFrame:
    """Profile raw records: row and column counts, date coverage, and the number of rows without a valid date."""
    daily_counts = (
        records.groupBy("fl_date").count().withColumn("day", parse_iso_date("fl_date"))
    )
    return daily_counts.agg(
        F.sum("count").alias("row_count"),
        lit(len(records.columns)).alias("column_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("day").alias("days_with_flights"),
        F.sum(when(isnull("day"), col("count"))).alias("rows_without_date"),
    ).fillna(0)


def late_arrival_share(records: DataFrame) -> DataFrame:
    """Return the percentage of flights with a positive arrival delay. The total includes cancelled flights."""
    total = F.count("*")
    late = count_if(nan_to_null("arr_delay") > 0)
    return records.agg(
        total.alias("total_flights"),
        late.alias("delayed_flights"),
        share_pct(late, total, 2).alias("delayed_pct"),
    )


def flights_per_airline(records: DataFrame) -> DataFrame:
    """Rank airlines by flight count. Airline names are not normalised."""
    return rank_airlines(
        _flight_counts(records, "airline"), [desc("flight_count"), "airline"]
    )


def most_frequent(records: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the `limit` most frequent non-null values of `column`. Values are not normalised."""
    return top_rows(
        _flight_counts(records, column), [desc("flight_count"), column], limit
    )


def monthly_arrival_delay(records: DataFrame) -> DataFrame:
    """Return the mean arrival delay by year and month, to show seasonality and anomalous years.

    Records are pre-aggregated by date string so that each distinct date is parsed only once.
    """
    daily_totals = (
        records.dropna(subset=["arr_delay"])
        .groupBy("fl_date")
        .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
        .withColumn("day", parse_iso_date("fl_date"))
    )
    monthly_stats = daily_totals.groupBy(
        F.year("day").alias("flight_year"), month("day").alias("flight_month")
    ).agg(
        F.sum("flights").alias("flight_count"),
        (F.sum("minutes") / F.sum("flights")).alias("avg_arrival_delay"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return monthly_stats.filter(isnotnull("first_date"))


def excluded_year_impact(
    records: DataFrame, excluded_year: int = EXCLUDED_YEAR
) -> DataFrame:
    """Compute flight count and mean arrival delay for the excluded year, other years and all years in one scan."""
    delays = records.select(
        F.year(parse_iso_date("fl_date")).alias("year"),
        nan_to_null("arr_delay").alias("delay"),
    )
    year = col("year")

    def summarise_period(period: str, condition: Column) -> Column:
        return struct(
            lit(period).alias("period"),
            count_if(condition).alias("flight_count"),
            rounded_mean(when(condition, col("delay")), 2).alias("avg_arrival_delay"),
        )

    periods = {
        "excluded": year == excluded_year,
        "kept": year != excluded_year,
        "all": isnotnull(year),
    }
    return delays.select(
        inline(array(*(summarise_period(*period) for period in periods.items())))
    )


def flag_shares(silver: DataFrame, flags: Sequence[str] = CHECKED_FLAGS) -> DataFrame:
    """Return the percentage of flights with each flag set, as a sanity check on the calendar features."""
    flag_stats = [
        struct(
            lit(flag).alias("flag"),
            count_if(flag).alias("flight_count"),
            F.count("*").alias("total_flights"),
            share_pct(count_if(flag), F.count("*")).alias("share_pct"),
        )
        for flag in flags
    ]
    return silver.select(inline(array(*flag_stats)))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Return the count and percentage of on-time and delayed flights."""
    counts = labelled.groupBy("label").agg(F.count("*").alias("flight_count"))
    total = F.sum("flight_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", share_pct(col("flight_count"), total))


def delay_factors(
    silver: DataFrame, factors: Sequence[str] = DELAY_FACTORS
) -> DataFrame:
    """Return the delay rate, mean delay and correlation with arrival delay for each value of each factor.

    Flights without a finite arrival delay are excluded, and null is its own category. Each value is a binary indicator,
    so its point-biserial correlation follows from group means and variances: one scan and one aggregation by value.
    """
    delay = col("arrival_delay")
    valid = silver.filter(F.abs(delay) < float("inf")).select(
        delay, *(col(name).cast("string") for name in factors)
    )
    value_stats = (
        valid.unpivot("arrival_delay", None, "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(
            F.count("*").alias("flight_count"),
            count_if(delay >= DELAY_THRESHOLD_MINUTES).alias("delayed_flights"),
            avg(delay).alias("avg_arrival_delay"),
            var_pop(delay).alias("variance"),
            F.min(delay).alias("least"),
            F.max(delay).alias("greatest"),
        )
    )
    # Window partitions are small: the highest-cardinality factor has one row per airport.
    window = Window.partitionBy("factor")
    count = col("flight_count")
    mean = col("avg_arrival_delay")
    with_totals = value_stats.withColumn("total", F.sum(count).over(window))
    centred = with_totals.withColumn(
        "gap", mean - F.sum(count * mean).over(window) / col("total")
    )
    variance = F.sum(expr("flight_count * (variance + gap * gap) / total")).over(window)
    correlation = col("gap") * sqrt(
        try_divide(count, (col("total") - count) * variance)
    )
    return centred.select(
        "factor",
        "factor_value",
        count,
        "delayed_flights",
        (col("delayed_flights") / count).alias("delay_rate"),
        mean,
        when(
            F.min("least").over(window) < F.max("greatest").over(window), correlation
        ).alias("delay_correlation"),
    )


def _flight_counts(records: DataFrame, column: str) -> DataFrame:
    return (
        records.filter(isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("flight_count"))
    )
