"""Refresh all dashboard tiles together, applying the user's filters."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from blocktime.functions.dates import as_utc
from blocktime.operators import (
    alternative_reports,
    prediction_reports,
    prediction_totals,
)
from blocktime.operators.prediction_totals import Totals
from blocktime.operators.predictions import IN_RISK, latest_per_flight
from blocktime.plans import tables
from blocktime.plans.reports import report
from blocktime.schemas import FLIGHT_KEY
from blocktime.session import (
    cached,
    checkpoint,
    create_local_dataframe,
    map_concurrently,
)
from blocktime.sources.lake import Lake

# About 2 GB.
MAX_CACHED_ROWS = 20_000_000

# Count columns used by the tiles. Each tile has at most one.
COUNT_COLUMNS = (
    "total_flights",
    "flight_count",
    "prediction_count",
    "recent_predictions",
    "total_alternatives",
    "times_recommended",
    "num_alternatives",
)


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. None disables a filter; values are compared as literals, never parsed as SQL.

    With `latest_only`, predictions are deduplicated to the latest one per flight, and only the alternatives
    recommended for that prediction are shown.
    """

    first_date: date | None = None
    last_date: date | None = None
    airline_code: str | None = None
    risk_level: str | None = None
    latest_only: bool = False

    def on_predictions(self, predictions_df: DataFrame) -> DataFrame:
        filtered_df = self._narrow(predictions_df, "airline_code")
        if self.latest_only:
            filtered_df = latest_per_flight(filtered_df)
        return (
            filtered_df
            if self.risk_level is None
            else filtered_df.filter(col(IN_RISK) == self.risk_level)
        )

    def on_recommendations(self, recommendations_df: DataFrame) -> DataFrame:
        """Filter on the original flight. Its alternatives may have any airline and risk level."""
        return self._narrow(recommendations_df, "original_airline")

    def _narrow(self, df: DataFrame, airline_column: str) -> DataFrame:
        if self.first_date is not None:
            df = df.filter(col("flight_date") >= self.first_date)
        if self.last_date is not None:
            df = df.filter(col("flight_date") <= self.last_date)
        if self.airline_code is not None:
            df = df.filter(col(airline_column) == self.airline_code)
        return df


class Sources(NamedTuple):
    """Input DataFrames for the tiles. The `recent` ones hold at least the rows created since the start of yesterday."""

    predictions: DataFrame
    recommendations: DataFrame
    recent_predictions: DataFrame
    recent_recommendations: DataFrame

    @classmethod
    def read(cls, lake: Lake, now: datetime, filters: Filters) -> "Sources":
        """Read both tables, listing their files once so all tiles see the same snapshot during concurrent scoring."""
        snapshots = map_concurrently(
            lake.spark,
            lambda table: (
                lake.require(table),
                lake.read_stored(table, lake.batches(table)),
            ),
            (tables.PREDICTIONS, tables.RECOMMENDATIONS),
        )

        def apply_filters(
            active_filters: Filters, from_day: date | None = None
        ) -> tuple[DataFrame, DataFrame]:
            predictions_df, recommendations_df = (
                layout.table_rows(df, from_day) for layout, df in snapshots
            )
            return active_filters.on_predictions(
                predictions_df
            ), active_filters.on_recommendations(recommendations_df)

        if not filters.latest_only:
            return cls(
                *apply_filters(filters),
                *apply_filters(filters, as_utc(now).date() - timedelta(days=1)),
            )
        # Deduplication requires a shuffle, so do it once for all tiles.
        latest_df, recommendations_df = apply_filters(replace(filters, risk_level=None))
        latest_df = checkpoint(latest_df)
        join_keys = [
            "original_airline",
            "original_flight",
            "flight_date",
            "recommendation_timestamp",
        ]
        keys_df = latest_df.select(*FLIGHT_KEY, "prediction_timestamp").toDF(*join_keys)
        risk_filter = Filters(risk_level=filters.risk_level)
        current_dfs = risk_filter.on_predictions(latest_df), checkpoint(
            recommendations_df.join(keys_df, join_keys, "left_semi")
        )
        return cls(*current_dfs, *current_dfs)


def get_tile_builders(
    sources: Sources, now: datetime, flight: tuple[str, int]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each tile, keyed by table name. `flight` is the airline code and number to look up.

    Twelve tiles share one scan of the predictions, which runs eagerly here, and four read only the last two days.
    """
    (
        predictions_df,
        recommendations_df,
        recent_predictions_df,
        recent_recommendations_df,
    ) = sources
    totals = Totals.shared(predictions_df)
    return {
        "dash_overview": lambda: prediction_reports.overview(
            recent_predictions_df, now
        ),
        "dash_high_risk_in_flight": lambda: prediction_reports.high_risk_in_flight(
            predictions_df
        ),
        "dash_high_risk_pre_departure": lambda: prediction_reports.high_risk_pre_departure(
            predictions_df, now
        ),
        "dash_airline_ranking": lambda: prediction_totals.airline_ranking(totals),
        "dash_airline_risk_counts": lambda: prediction_totals.airline_risk_counts(
            totals
        ),
        "dash_top_routes": lambda: prediction_totals.top_routes(totals),
        "dash_route_heatmap": lambda: prediction_totals.route_heatmap(totals),
        "dash_daily_trend": lambda: prediction_totals.daily_trend(totals, now),
        "dash_hourly_pattern": lambda: prediction_totals.hourly_pattern(totals),
        "dash_phase_comparison": lambda: prediction_totals.phase_comparison(totals),
        "dash_prediction_accuracy": lambda: prediction_totals.prediction_accuracy(
            totals
        ),
        "dash_departure_impact": lambda: prediction_totals.departure_impact(totals),
        "dash_risk_distribution": lambda: prediction_totals.risk_distribution(totals),
        "dash_airline_risk_stack": lambda: prediction_totals.airline_risk_stack(totals),
        "dash_flight_lookup": lambda: prediction_reports.flight_lookup(
            predictions_df, *flight
        ),
        "dash_last_hour": lambda: prediction_reports.last_hour_predictions(
            recent_predictions_df, now
        ),
        "dash_last_day_by_risk": lambda: prediction_reports.last_day_by_risk(
            recent_predictions_df, now
        ),
        "dash_model_agreement": lambda: prediction_totals.model_agreement(totals),
        "dash_model_disagreement": lambda: prediction_reports.model_disagreement(
            predictions_df
        ),
        "dash_model_spread": lambda: prediction_reports.model_spread(predictions_df),
        "dash_top_alternatives": lambda: alternative_reports.top_alternatives(
            recommendations_df
        ),
        "dash_alternatives_by_route": lambda: alternative_reports.alternatives_by_route(
            recommendations_df
        ),
        "dash_best_alternative_airlines": lambda: alternative_reports.best_alternative_airlines(
            recommendations_df
        ),
        "dash_flights_without_alternative": lambda: alternative_reports.flights_without_alternative(
            predictions_df, recommendations_df
        ),
        "dash_alternative_details": lambda: alternative_reports.alternative_details(
            recent_recommendations_df, now
        ),
        "dash_flight_status": lambda: alternative_reports.flight_status(
            predictions_df, recommendations_df
        ),
    }


def refresh_dashboard(
    lake: Lake, now: datetime, flight: tuple[str, int], filters: Filters = Filters()
) -> DataFrame:
    """Overwrite each tile's table and return its `row_count` and `count_total` (the sum of its count column, if any).

    A filtered input is cached if it has at most `MAX_CACHED_ROWS` rows. Larger inputs are read from storage,
    where each tile scans only a few columns.
    """
    sources = Sources.read(lake, now, filters)

    def cache_if_small(df: DataFrame) -> None:
        if df.count() <= MAX_CACHED_ROWS:
            cache_stack.enter_context(cached(df))

    def write_tile(tile: str) -> tuple[str, int, int | None]:
        tile_df = builders[tile]()
        measures = {
            "total": expr(f"coalesce(sum({name}), 0)")
            for name in COUNT_COLUMNS
            if name in tile_df.columns
        }
        metrics = lake.overwrite(tile, tile_df, measures=measures)
        return tile, metrics["rows"], metrics.get("total")

    with ExitStack() as cache_stack:
        map_concurrently(
            lake.spark, cache_if_small, [sources.predictions, sources.recommendations]
        )
        builders = get_tile_builders(sources, now, flight)
        counts = map_concurrently(lake.spark, write_tile, builders)
    report("dashboard", **{tile: row_count for tile, row_count, _ in counts})
    return create_local_dataframe(
        lake.spark, counts, "tile string, row_count bigint, count_total bigint"
    )
