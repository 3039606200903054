"""Tests for the lookup job and its schema validation."""

import pytest

from blocktime.operators.lookups import History
from blocktime.operators.quality import compare_schemas, find_schema_errors
from blocktime.operators.silver import clean_flights
from blocktime.plans import tables
from blocktime.plans.lookups import (
    build_lookups,
    read_lookup_gold,
    read_lookup_silver,
    reset_lookups,
)
from blocktime.queries import lookups as queries
from blocktime.schemas import (
    API_RESPONSE,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FLIGHT_RECORD,
    INT,
    LOOKUP_REQUEST,
    struct_of,
)
from blocktime.sources.lake import Batch, Lake
from tests.builders import (
    make_df,
    make_payload_flight,
    make_record,
    make_request,
    make_response,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def history(spark):
    records = [
        make_record(crs_elapsed_time=100.0),
        make_record(crs_elapsed_time=101.0, distance=701.0),
    ]
    return History.of(clean_flights(make_df(spark, FLIGHT_RECORD, records)))


def run(lake, history, batch_id, responses=(), requests=()):
    input_dfs = make_df(lake.spark, API_RESPONSE, responses), make_df(
        lake.spark, LOOKUP_REQUEST, requests
    )
    return build_lookups(lake, history, Batch.new(batch_id), *input_dfs)


def test_missing_values_are_imputed_from_history_for_every_row(lake, history):
    unmatched_request = make_request(4, airline_iata="zz", dest_airport="CCC")
    requests = [
        make_request(1),
        make_request(2, dep_time=""),
        make_request(3, dep_time=""),
        unmatched_request,
    ]
    run(lake, history, "one", requests=requests)

    actual = (
        read_lookup_silver(lake)
        .select("source_id", "airline_name", "crs_elapsed_time", "distance")
        .collect()
    )
    matched_rows = [
        (1, "Aurora Air", 120.0, 700.5),
        (2, "Aurora Air", 100.0, 700.5),
        (3, "Aurora Air", 100.0, 700.5),
    ]
    assert_same_rows(actual, [*matched_rows, (4, "ZZ", 120.0, 0.0)])


def test_features_match_across_lookup_modes(lake, history):
    run(
        lake,
        history,
        "one",
        [make_response(1, make_payload_flight())],
        [make_request(1, dep_delay="5")],
    )
    assert read_lookup_gold(lake).count() == 2
    assert read_lookup_gold(lake).drop("lookup_mode", "label").distinct().count() == 1


def test_build_lookups_appends_idempotently_and_reports_metrics(lake, history):
    responses = [
        make_response(
            1, make_payload_flight(), make_payload_flight(flight_date="soon")
        ),
        make_response(2, body="<html>"),
    ]
    requests = [make_request(1), make_request(2, flight_date="")]

    assert run(lake, history, "one", responses, requests) == {
        "silver": {
            "rows": 2,
            "rejected": 1,
            "unusable_payloads": 1,
            "rows_without_date": 1,
        },
        "gold": {"rows": 2, "labelled": 1, "unlabelled": 1},
    }
    assert run(lake, history, "one", responses, requests) == {}
    run(lake, history, "two", responses)
    assert read_lookup_gold(lake).count() == 3
    assert lake.read(tables.REJECTED_REQUESTS).collect() == [
        (2, "missing_fields", "flight_date")
    ]


def test_empty_batch_writes_nothing(lake, history):
    assert run(lake, history, "empty")["silver"]["rows"] == 0
    assert not lake.folder(tables.LOOKUP_SILVER).exists()
    initial_dtypes = read_lookup_silver(lake).dtypes, read_lookup_gold(lake).dtypes

    run(lake, history, "full", requests=[make_request(1)])
    run(lake, history, "useless", [make_response(1, body=None)])
    assert (
        lake.batches(tables.LOOKUP_SILVER)
        == lake.batches(tables.LOOKUP_GOLD)
        == ["full"]
    )
    assert (
        read_lookup_silver(lake).dtypes,
        read_lookup_gold(lake).dtypes,
    ) == initial_dtypes


def test_reset_drops_both_tables_but_preserves_folders_from_earlier_runs(lake, history):
    run(lake, history, "one", requests=[make_request(1)])

    assert (
        len(
            reset_lookups(Lake(lake.spark, lake.root.uri, lake.database))[
                "folders_left"
            ]
        )
        == 2
    )
    assert not lake.is_registered(tables.LOOKUP_GOLD) and lake.tables() == []
    assert (lake.folder(tables.LOOKUP_GOLD) / "batch_id=one/*.parquet").matches()

    run(lake, history, "two", requests=[make_request(2)])
    assert lake.read(tables.LOOKUP_GOLD).select("source_id").collect() == [(2,)]
    assert reset_lookups(lake) == {"folders_left": []}
    assert lake.tables() == []


def test_schemas_are_compared_by_column_name_and_type_family():
    expected = struct_of(flag=BOOLEAN, number=BIGINT, miles=DOUBLE, hour=INT)
    candidate = struct_of(note=DOUBLE, MILES=INT, Number=INT, flag=INT)

    statuses = {
        "flag": "ok",
        "number": "ok",
        "miles": "mismatch",
        "hour": "missing",
        "note": "extra",
    }
    assert compare_schemas(candidate, expected) == statuses
    assert find_schema_errors(candidate, expected) == {
        "miles": "mismatch",
        "hour": "missing",
    }


def test_schema_check_passes_for_processed_lookups_and_fails_for_raw_tables(
    spark, small_data
):
    results = queries.layer_schema_check(spark, small_data).collect()

    expected = {
        ("lookup_silver", True),
        ("lookup_gold", True),
        ("raw_requests", False),
        ("raw_scores", False),
    }
    assert {(row.check_name, row.passed) for row in results} == expected
    assert {row.column_name for row in results if row.status == "mismatch"} == {
        "flight_date",
        "dep_delay",
    }
    for check_name, query in (
        ("lookup_silver", queries.api_lookup_silver),
        ("lookup_gold", queries.lookup_gold_build),
    ):
        assert {
            row.column_name for row in results if row.check_name == check_name
        } == set(query(spark, small_data).columns)
