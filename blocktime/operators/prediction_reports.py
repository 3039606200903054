"""Dashboard tiles and summaries over the predictions table.

The table holds the full scoring history, so a flight scored several times is counted once per prediction. Delay
probabilities and risk levels are the in-flight values unless stated otherwise. `now` is always passed in to keep
results reproducible.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
    window,
    xxhash64,
)

from blocktime.functions.dates import as_utc, timestamp_literal
from blocktime.functions.numbers import mean_pct, percent_type, share_pct
from blocktime.functions.risk import HIGH, LOW, MEDIUM, RISK_LEVELS
from blocktime.functions.text import flight_label
from blocktime.operators.predictions import (
    IN_PCT,
    IN_RISK,
    PRE_PCT,
    PRE_RISK,
    model_disagreement_points,
    identity_columns,
)
from blocktime.operators.ranking import top_per_group, top_rows
from blocktime.schemas import FLIGHT_KEY

# Theta sketches retain 2^14 hashes: counts are exact up to that cardinality, and within about 0.8% above it.
SKETCH_SIZE_LOG2 = 14


def overview(predictions: DataFrame, now: datetime) -> DataFrame:
    """Return summary metrics for the predictions made on the UTC date of `now`."""
    midnight = as_utc(now).replace(hour=0, minute=0, second=0, microsecond=0)
    is_today = _predicted_since(midnight) & ~_predicted_since(
        midnight + timedelta(days=1)
    )
    return predictions.filter(is_today).agg(
        count("*").alias("total_flights"),
        _high_risk_count().alias("high_risk_flights"),
        mean_pct(IN_PCT).alias("avg_delay_probability"),
        count_distinct("airline_code").alias("total_airlines"),
        count_distinct("route").alias("total_routes"),
    )


def daily_overview(predictions: DataFrame) -> DataFrame:
    """Return summary metrics per day. Distinct counts are approximate, so only sketches are shuffled."""
    distinct_keys = {
        "approx_flights": xxhash64(*FLIGHT_KEY),
        "approx_routes": when(isnotnull("route"), xxhash64("route")),
        "approx_airlines": xxhash64("airline_code"),
    }
    return predictions.groupBy(
        to_date("prediction_timestamp").alias("prediction_date")
    ).agg(
        count("*").alias("prediction_count"),
        _high_risk_count().alias("high_risk_count"),
        *(
            theta_sketch_estimate(theta_sketch_agg(key_hash, SKETCH_SIZE_LOG2)).alias(
                name
            )
            for name, key_hash in distinct_keys.items()
        ),
    )


def high_risk_in_flight(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top high-risk predictions by in-flight delay probability."""
    return _top_predictions(
        predictions.filter(col(IN_RISK) == HIGH), IN_PCT, limit
    ).selectExpr(
        "sort_order",
        "airline_name",
        "flight_number",
        "route",
        "flight_date",
        f"{IN_PCT} AS delay_probability",
        f"{IN_RISK} AS risk_level",
        "dep_delay AS departure_delay_mins",
        "prediction_timestamp",
    )


def high_risk_pre_departure(
    predictions: DataFrame, now: datetime, limit: int = 20
) -> DataFrame:
    """Return the top high-risk pre-departure predictions for flights on or after the UTC date of `now`."""
    upcoming_df = predictions.filter(
        (col(PRE_RISK) == HIGH) & (col("flight_date") >= as_utc(now).date())
    )
    return _top_predictions(upcoming_df, PRE_PCT, limit).selectExpr(
        "sort_order",
        "airline_name",
        "flight_number",
        "route",
        "flight_date",
        f"{PRE_PCT} AS delay_probability",
        f"{PRE_RISK} AS risk_level",
        "prediction_timestamp",
    )


def flight_lookup(
    predictions: DataFrame, airline_code: str, fl_number: int, limit: int = 10
) -> DataFrame:
    """Return the latest predictions for a flight number, across all flight dates."""
    flight_df = predictions.filter(
        (col("airline_code") == airline_code) & (col("fl_number") == fl_number)
    )
    return _top_predictions(flight_df, "prediction_timestamp", limit).selectExpr(
        "sort_order",
        "prediction_timestamp",
        "airline_name",
        "flight_number",
        "route",
        "flight_date",
        "dep_delay AS departure_delay_mins",
        f"{PRE_PCT} AS pre_delay_prob",
        f"{PRE_RISK} AS pre_risk",
        f"{IN_PCT} AS in_delay_prob",
        f"{IN_RISK} AS in_risk",
        "actual_delayed",
    )


def last_hour_predictions(
    predictions: DataFrame, now: datetime, limit: int = 50
) -> DataFrame:
    """Return the latest predictions from the last hour."""
    recent_df = predictions.filter(_predicted_since(now - timedelta(hours=1)))
    return _top_predictions(recent_df, "prediction_timestamp", limit).selectExpr(
        "sort_order",
        "prediction_timestamp",
        "airline_name",
        "flight_number",
        "route",
        f"{IN_PCT} AS delay_probability",
        f"{IN_RISK} AS risk_level",
    )


def last_day_by_risk(predictions: DataFrame, now: datetime) -> DataFrame:
    """Aggregate the last 24 hours of predictions by risk level."""
    return (
        predictions.filter(_predicted_since(now - timedelta(hours=24)))
        .groupBy(col(IN_RISK).alias("risk_level"))
        .agg(
            count("*").alias("recent_predictions"),
            mean_pct(IN_PCT).alias("avg_delay_prob"),
        )
        .withColumn("risk_order", RISK_LEVELS.position("risk_level"))
    )


def model_disagreement(
    predictions: DataFrame, threshold: int = 15, limit: int = 20
) -> DataFrame:
    """Return the predictions where the two models disagree most, by more than `threshold` percentage points."""
    return _top_predictions(
        predictions.filter(model_disagreement_points() > threshold),
        model_disagreement_points(),
        limit,
    ).select(
        "sort_order",
        "airline_name",
        "flight_number",
        "route",
        col("rf_in_pct").alias("rf_prediction"),
        col("gbt_in_pct").alias("gbt_prediction"),
        col(IN_PCT).alias("ensemble_prediction"),
        model_disagreement_points().alias("model_disagreement"),
        col(IN_RISK).alias("risk_level"),
    )


def model_spread(predictions: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of pre-departure RF, GBT and ensemble predictions in one scan."""
    model_stats = [
        struct(
            lit(model).alias("model"),
            mean_pct(pct_col).alias("avg_delay_prob"),
            F.round(stddev_samp(pct_col), 10).cast(percent_type(2)).alias("std_dev"),
        )
        for model, pct_col in (
            ("Random Forest", "rf_pre_pct"),
            ("GBT", "gbt_pre_pct"),
            ("Ensemble", PRE_PCT),
        )
    ]
    return predictions.select(inline(array(*model_stats)))


def batch_summary(predictions: DataFrame, route_limit: int = 10) -> DataFrame:
    """Summarise each scoring batch with risk counts per phase and the top routes by pre-departure probability."""
    batch_key = "prediction_timestamp"
    risk_counts = [
        count_if(col(risk_col) == level).alias(f"{level.lower()}_{phase}")
        for phase, risk_col in (("pre", PRE_RISK), ("in", IN_RISK))
        for level in (HIGH, MEDIUM, LOW)
    ]
    shares = {
        f"{name}_pct": share_pct(col(name), col("total_flights"))
        for name in ("high_pre", "high_in")
    }
    batches_df = (
        predictions.groupBy(batch_key)
        .agg(count("*").alias("total_flights"), *risk_counts)
        .withColumns(shares)
    )

    routes_df = (
        predictions.dropna(subset=["route", PRE_PCT])
        .groupBy(batch_key, "route")
        .agg(mean_pct(PRE_PCT).alias("mean"))
    )
    top_routes_df = (
        top_per_group(
            routes_df, [batch_key], [desc("mean"), "route"], route_limit, "place"
        )
        .groupBy(batch_key)
        .agg(sort_array(collect_list(struct("place", "route"))).alias("ranked"))
    )
    route_list = coalesce("ranked.route", array())
    return (
        batches_df.join(top_routes_df, batch_key, "left")
        .withColumn("top_routes", route_list)
        .drop("ranked")
    )


def batch_airlines(predictions: DataFrame) -> DataFrame:
    """Rank airlines within each scoring batch by mean in-flight delay probability."""
    airlines_df = predictions.groupBy("prediction_timestamp", "airline_name").agg(
        mean_pct(PRE_PCT, 6).alias("avg_delay_prob_pre"),
        mean_pct(IN_PCT, 6).alias("avg_delay_prob_in"),
        count("*").alias("flight_count"),
    )
    order_by = [desc("avg_delay_prob_in"), asc_nulls_last("airline_name")]
    batch_window = Window.partitionBy("prediction_timestamp").orderBy(*order_by)
    return airlines_df.withColumn("sort_order", row_number().over(batch_window))


def risk_by_period(
    predictions: DataFrame, window_duration: str = "5 minutes"
) -> DataFrame:
    """Return counts and the maximum high-risk delay probability per tumbling window of scoring time.

    Windows with no high-risk predictions are dropped. Also supports streaming DataFrames.
    """
    return (
        predictions.groupBy(window("prediction_timestamp", window_duration))
        .agg(
            count("*").alias("prediction_count"),
            _high_risk_count().alias("high_risk_count"),
            F.max(when(col(IN_RISK) == HIGH, col(IN_PCT))).alias("max_delay_prob"),
        )
        .filter(col("high_risk_count") > 0)
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def _top_predictions(
    predictions: DataFrame, sort_col: Column | str, limit: int
) -> DataFrame:
    """Return the top `limit` predictions by descending `sort_col`, with `flight_number` added."""
    top_df = top_rows(
        predictions, [desc(sort_col), *identity_columns(predictions)], limit
    )
    return top_df.withColumn("flight_number", flight_label("airline_code", "fl_number"))


def _high_risk_count() -> Column:
    return count_if(col(IN_RISK) == HIGH)


def _predicted_since(start_time: datetime) -> Column:
    return col("prediction_timestamp") >= timestamp_literal(start_time)
