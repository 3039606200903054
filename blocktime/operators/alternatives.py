"""Recommend lower-risk flights on the same route and day for each high-risk flight, without a pairwise self-join.

A candidate's score is the original flight's delay probability minus its own, plus a bonus for its risk level, so
candidates rank the same for every original flight. The bonus never increases with delay probability, so candidates
that meet the improvement threshold rank first. One top-k shortlist per batch, route and day therefore gives exact
results for all of its flights, and the cost is linear rather than quadratic in the number of flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from blocktime.errors import UsageError
from blocktime.functions.clock import hhmm_to_minutes, valid_hhmm_or_null
from blocktime.functions.numbers import mean_pct, percent_type
from blocktime.functions.risk import HIGH, LOW, MEDIUM
from blocktime.operators.joins import find_skewed_keys, join_lookup
from blocktime.operators.predictions import IN_PCT, IN_RISK
from blocktime.operators.ranking import latest_per_key, top_per_group
from blocktime.schemas import FLIGHT_KEY, ROUTE_KEY

MAX_ALTERNATIVES = 5
MIN_IMPROVEMENT = 10
RISK_BONUS = {LOW: 20, MEDIUM: 10}

BATCH = "prediction_timestamp"
MARKET = (BATCH, *ROUTE_KEY, "flight_date")


def deduplicate_predictions(
    predictions: DataFrame, version: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Keep the prediction with the highest `version` for each batch and flight."""
    columns = (
        BATCH,
        *FLIGHT_KEY,
        *ROUTE_KEY,
        "airline_name",
        "dep_delay",
        IN_PCT,
        IN_RISK,
        *extra_cols,
    )
    key_cols = (BATCH, *FLIGHT_KEY)
    # Filter null keys up front: joins would infer some of these filters on only one branch, preventing shuffle reuse.
    valid_df = predictions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    )
    return latest_per_key(valid_df.select(*version, *columns), key_cols, version)


def recommend(
    predictions: DataFrame,
    version: tuple[str, ...] = ("score_id",),
    within_minutes: int | None = None,
    limit: int = MAX_ALTERNATIVES,
    min_improvement: int = MIN_IMPROVEMENT,
) -> DataFrame:
    """Return up to `limit` ranked alternatives for each high-risk flight.

    An alternative must lower the delay probability by more than `min_improvement` percentage points. Flights are
    compared within their scoring batch after deduplicating to the highest `version`. If `within_minutes` is set,
    an alternative must also depart within that many minutes of the original; this requires `crs_dep_time` and adds
    `minutes_apart` to the result.
    """
    alternatives_df = _rank_alternatives(
        predictions, version, within_minutes, limit, min_improvement
    )
    ranked_df = alternatives_df.select(
        "*", posexplode("alternatives").alias("place", "other")
    )
    return ranked_df.selectExpr(
        "airline_code AS original_airline",
        "fl_number AS original_flight",
        "origin_airport_code AS origin",
        "destination_airport_code AS destination",
        "flight_date",
        f"{IN_PCT} AS original_delay_prob",
        "dep_delay AS original_dep_delay",
        "other.airline_name AS alternative_airline",
        "other.airline_code AS alternative_airline_code",
        "other.fl_number AS alternative_flight",
        f"other.{IN_PCT} AS alternative_delay_prob",
        f"other.{IN_RISK} AS alternative_risk_level",
        "other.dep_delay AS alternative_dep_delay",
        f"CAST({IN_PCT} - other.{IN_PCT} AS {percent_type(2)}) AS improvement_percentage",
        f"CAST({IN_PCT} - other.handicap AS {percent_type(2)}) AS recommendation_score",
        "place + 1 AS recommendation_rank",
        f"{BATCH} AS recommendation_timestamp",
        *([] if within_minutes is None else ["other.minute - minute AS minutes_apart"]),
    )


def recommendation_summary(
    predictions: DataFrame, version: tuple[str, ...] = ("score_id",)
) -> DataFrame:
    """Summarise each scoring batch: high-risk flights, flights with an alternative, and mean improvement."""
    alternatives_df = _rank_alternatives(
        predictions, version, None, MAX_ALTERNATIVES, MIN_IMPROVEMENT
    )
    exploded_df = alternatives_df.select(
        BATCH, IN_PCT, posexplode_outer("alternatives").alias("place", "other")
    )
    count_exprs = {
        "high_risk_flights": count_if(F.expr("coalesce(place, 0) = 0")),
        "flights_covered": count_if(col("place") == 0),
        "recommendation_count": count("place"),
    }
    batch_stats_df = (
        exploded_df.withColumn("gain", col(IN_PCT) - col(f"other.{IN_PCT}"))
        .groupBy(BATCH)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            mean_pct("gain", 1).alias("avg_improvement"),
        )
    )
    return (
        predictions.select(BATCH)
        .distinct()
        .join(batch_stats_df, BATCH, "left")
        .fillna(0, list(count_exprs))
    )


def _rank_alternatives(
    predictions: DataFrame,
    version: tuple[str, ...],
    within_minutes: int | None,
    limit: int,
    min_improvement: int,
) -> DataFrame:
    """Return each high-risk flight with an `alternatives` array sorted best first, or null if no market matches."""
    if min_improvement < 0:
        raise UsageError(
            "min_improvement must not be negative, or a flight would be its own alternative"
        )
    time_cols = () if within_minutes is None else ("minute",)
    if time_cols:
        predictions = predictions.withColumn(
            "minute", hhmm_to_minutes(valid_hhmm_or_null(col("crs_dep_time"), 2400))
        )
    join_keys = (*MARKET, *time_cols)
    flights_df = deduplicate_predictions(predictions, version, *time_cols)

    sort_cols = ("handicap", "airline_code", "fl_number")
    candidates_df = flights_df.dropna(subset=[*join_keys, IN_PCT]).withColumn(
        "handicap", col(IN_PCT) - _risk_bonus()
    )
    candidate_struct = struct(
        *sort_cols, "airline_name", IN_PCT, IN_RISK, "dep_delay", *time_cols
    )
    shortlists_df = (
        top_per_group(candidates_df, join_keys, sort_cols, limit, "place")
        .groupBy(*join_keys)
        .agg(sort_array(collect_list(candidate_struct)).alias("shortlist"))
    )
    if time_cols:
        # Window partitions are bounded: at most 1,441 departure minutes per market, each with up to `limit` candidates.
        time_window = (
            Window.partitionBy(*MARKET)
            .orderBy("minute")
            .rangeBetween(-within_minutes, within_minutes)
        )
        window_candidates = flatten(collect_list("shortlist").over(time_window))
        shortlists_df = shortlists_df.withColumn(
            "shortlist", F.slice(sort_array(window_candidates), 1, limit)
        )

    is_high_risk = col(IN_RISK) == HIGH
    joined_df = join_lookup(
        flights_df.filter(is_high_risk),
        shortlists_df,
        join_keys,
        hot=find_skewed_keys(predictions.filter(is_high_risk), join_keys),
    )
    alternatives = F.filter(
        "shortlist", lambda candidate: candidate[IN_PCT] < col(IN_PCT) - min_improvement
    )
    return joined_df.withColumn("alternatives", alternatives)


def _risk_bonus() -> Column:
    risk = col(IN_RISK)
    return coalesce(
        *(when(risk == level, bonus) for level, bonus in RISK_BONUS.items()), lit(0)
    )
