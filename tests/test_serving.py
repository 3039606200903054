"""Tests for lookup scoring, prediction publishing, and the dashboard built on the stored tables."""

import re
import shutil
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import collect_list, sort_array

from blocktime.errors import SchemaMismatchError
from blocktime.operators.outcomes import add_outcome_source_column
from blocktime.operators.predictions import phase_predictions, predictions
from blocktime.plans import serving, tables
from blocktime.plans.dashboard import (
    COUNT_COLUMNS,
    Filters,
    Sources,
    refresh_dashboard,
    get_tile_builders,
)
from blocktime.plans.outcomes import backfill_outcomes
from blocktime.queries.dashboard import (
    DEFAULT_FLIGHT,
    DEFAULT_NOW,
    dashboard_refresh,
    dashboard_refresh_latest,
)
from blocktime.queries.plain_sql import SQL_DIR, load_query_sql
from blocktime.schemas import FLIGHT_SCORE, LOOKUP_REQUEST
from blocktime.sources.formats import read_table
from blocktime.sources.lake import Batch, Lake
from tests.builders import NOON, make_df, score
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    executed_plan,
)


@pytest.fixture(scope="module")
def all_lookups(spark, medium_data):
    return read_table(spark, medium_data, "api_responses"), read_table(
        spark, medium_data, "lookup_requests"
    )


def test_publish_appends_batches_and_rejects_schema_mismatch(lake):
    scores_df = make_df(lake.spark, FLIGHT_SCORE, [score(1, 0.9), score(2, 0.2)])
    serving.publish_scores(lake, scores_df, Batch.new())

    assert serving.publish_scores(lake, scores_df, Batch.new()) == {
        "predictions": {"rows_saved": 2, "table_rows": 4},
        "phase_predictions": pytest.approx(
            {
                "rows": 4,
                "pre_rows": 2,
                "in_rows": 2,
                "predicted_delays": 2,
                "mean_probability": 0.55,
            }
        ),
        "recommendations": {"rows": 1, "flights_covered": 1, "mean_improvement": 70.0},
    }
    with pytest.raises(SchemaMismatchError):
        serving.publish_predictions(lake, phase_predictions(scores_df), Batch.new())


def test_rejected_publish_writes_no_tables(lake):
    lake.append(tables.PHASE_PREDICTIONS, lake.spark.range(1), "other")

    with pytest.raises(SchemaMismatchError):
        serving.publish_scores(
            lake, make_df(lake.spark, FLIGHT_SCORE, [score(1)]), Batch.new()
        )
    assert lake.tables() == [tables.PHASE_PREDICTIONS]


def test_unfiltered_stored_tiles_match_reference_sql(lake, awkward_data, monkeypatch):
    monkeypatch.setattr("blocktime.plans.dashboard.MAX_CACHED_ROWS", 500)
    serving.publish_scores(
        lake, read_table(lake.spark, awkward_data, "flight_scores"), Batch.new()
    )
    row_counts = dict(
        refresh_dashboard(lake, DEFAULT_NOW, DEFAULT_FLIGHT)
        .drop("count_total")
        .collect()
    )

    assert len(row_counts) == 26 and all(row_counts.values())
    for tile in row_counts:
        assert_matches_sql(lake.read(tile), load_query_sql(tile), awkward_data)


def test_time_window_tiles_prune_partitions_and_additive_tiles_share_one_scan(lake):
    scores = [
        score(n, n % 2, prediction_timestamp=NOON - timedelta(days=n // 2))
        for n in range(10)
    ]
    serving.publish_scores(lake, make_df(lake.spark, FLIGHT_SCORE, scores), Batch.new())
    builders = get_tile_builders(
        Sources.read(lake, NOON, Filters(airline_code="AU")), NOON, DEFAULT_FLIGHT
    )
    # Corrupt the older partitions so that any tile reading them would fail.
    for file in Path(urlparse(lake.root.uri).path).glob(
        "*/*/stored_day=2024-08-1[123]/*.parquet"
    ):
        file.write_text("not Parquet")

    for tile in (
        "dash_overview",
        "dash_last_hour",
        "dash_last_day_by_risk",
        "dash_alternative_details",
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*stored_day\S* >=",
            executed_plan(builders[tile]()),
        )
    for tile in (
        "dash_airline_ranking",
        "dash_top_routes",
        "dash_daily_trend",
        "dash_phase_comparison",
    ):
        assert "FileScan" not in executed_plan(builders[tile]())


def test_latest_dashboard_matches_sql_over_latest_prediction_per_flight(
    spark, awkward_data
):
    latest_predictions_sql = f"""
        SELECT DISTINCT ON (airline_code, fl_number, flight_date) * FROM ({load_query_sql("predictions_publish")})
        ORDER BY prediction_timestamp DESC, score_id DESC
    """
    recommendations_sql = f"""
        SELECT * FROM ({load_query_sql("recommend_alternatives")})
        WHERE (original_airline, original_flight, flight_date, recommendation_timestamp)
           IN (SELECT airline_code, fl_number, flight_date, prediction_timestamp FROM ({latest_predictions_sql}))
    """
    cursor = connect(awkward_data).cursor()
    statements = {
        "recommend_alternatives": recommendations_sql,
        "predictions_publish": latest_predictions_sql,
    }
    for name, statement in (
        statements | {"tile_rows": (SQL_DIR / "tile_rows.sql").read_text("utf-8")}
    ).items():
        cursor.execute(f"CREATE TEMP TABLE {name} AS {statement}")

    actual = dashboard_refresh_latest(spark, awkward_data).collect()
    assert len(actual) == 26
    for tile, row_count, count_total in actual:
        expected = cursor.sql((SQL_DIR / f"{tile}.sql").read_text("utf-8")).df()
        totals = [expected[name].sum() for name in COUNT_COLUMNS if name in expected]
        assert [row_count, count_total] == [len(expected), *(totals or [None])], tile


def test_backfill_recovers_from_interruption_and_is_idempotent(lake, monkeypatch):
    landed_fields = {"fl_number": 1, "prediction_timestamp": NOON + timedelta(days=1)}
    unknown_flight_scores = [
        score(6, fl_number=0),
        score(7, fl_number=0, arrival_delay=0.0),
    ]
    batches = {
        "early": [score(1), score(1), score(2), *unknown_flight_scores],
        "late": [
            score(3, arrival_delay=14.0, **landed_fields),
            score(4, arrival_delay=15.0, **landed_fields),
        ],
    }
    for batch_id, scores in batches.items():
        predictions_df = add_outcome_source_column(
            predictions(make_df(lake.spark, FLIGHT_SCORE, scores))
        )
        serving.append_predictions(lake, predictions_df, Batch.new(batch_id))
    table_dir = Path(urlparse(lake.folder(tables.PREDICTIONS).uri).path)
    late_files = set(table_dir.glob("batch_id=late/*/*"))

    def fail_mid_commit(*_):
        shutil.rmtree(table_dir / "batch_id=early/stored_day=2024-08-15")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lake, "_apply", fail_mid_commit)
        backfill_outcomes(lake)
    for _ in range(2):
        assert backfill_outcomes(lake) == {"flights_filled": 0}
        stored_rows = (
            lake.read(tables.PREDICTIONS)
            .select("score_id", "label", "outcome_score_id")
            .collect()
        )
        labeled_rows = [
            (1, 1.0, 4),
            (1, 1.0, 4),
            (3, 0.0, None),
            (4, 1.0, None),
            (7, 0.0, None),
        ]
        assert_same_rows(stored_rows, [*labeled_rows, (2, None, None), (6, None, None)])
    assert set(table_dir.glob("batch_id=late/*/*")) == late_files
    assert (
        serving.publish_predictions(lake, predictions_df, Batch.new())["table_rows"]
        == 9
    )


def test_recommendations_are_computed_before_filtering(spark, awkward_data):
    row_counts = dict(dashboard_refresh(spark, awkward_data).collect())

    details = connect(awkward_data).sql(load_query_sql("dash_alternative_details"))
    filtered = details.filter(
        "your_flight LIKE 'QV%' AND flight_date BETWEEN '2024-07-01' AND '2024-08-16'"
    )
    assert (
        0
        < row_counts["dash_alternative_details"]
        == len(filtered.fetchall())
        < len(details.fetchall())
    )


def test_filters_are_inclusive_and_treat_quotes_as_literals(spark):
    scores = [
        score(1, 0.9, flight_date=date(2024, 8, 14)),
        score(2, 0.2),
        score(3, 0.9, airline_code="' OR ''='"),
        score(4, 0.2, fl_number=1, flight_date=date(2024, 8, 14)),
    ]
    predictions_df = predictions(make_df(spark, FLIGHT_SCORE, scores))

    def get_filtered_ids(**filters):
        return (
            Filters(**filters)
            .on_predictions(predictions_df)
            .agg(sort_array(collect_list("score_id")))
            .first()[0]
        )

    assert get_filtered_ids(
        first_date=date(2024, 8, 15), last_date=date(2024, 8, 15)
    ) == [2, 3]
    assert get_filtered_ids(airline_code="' OR ''='") == [3]
    assert get_filtered_ids(risk_level="High") == [1, 3]
    assert get_filtered_ids(risk_level="High", latest_only=True) == [3]
