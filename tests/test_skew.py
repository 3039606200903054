"""Tests that skew handling preserves results on every code path and that physical plans do not regress."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from blocktime.operators import joins
from blocktime.operators.features import feature_rows
from blocktime.operators.lookups import History, build_service_silver
from blocktime.operators.ranking import running_total
from blocktime.operators.sampling import add_duplicate_index
from blocktime.operators.silver import airline_directory, clean_flights
from blocktime.queries.by_name import discover_queries
from blocktime.queries.plain_sql import load_query_sql
from blocktime.schemas import API_RESPONSE, FLIGHT_RECORD
from blocktime.session import create_local_dataframe
from blocktime.sources.payloads import flatten_flights, parse_responses
from tests.builders import make_df, make_payload_flight, make_record, make_response
from tests.comparison import assert_matches_sql, assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table: a third of the rows are duplicates with key 7, and another third have a null key."""
    return spark.range(33_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    names = {7: "hot", 10: "cold", None: "unknown", -1: "unused"}
    return create_local_dataframe(spark, names.items(), "key bigint, name string")


def collect_row_counts(df):
    return df.groupBy(*df.columns).count().collect()


def test_detects_skewed_keys(facts):
    assert len(joins.find_skewed_keys(facts, ["key"])) == 2
    assert joins.find_skewed_keys(facts.distinct(), ["key"]) == []


def test_key_too_large_for_one_task_is_skewed_regardless_of_row_fraction(spark, lookup):
    df = spark.range(1000 * joins.MIN_HOT_KEY_ROWS).selectExpr(
        "if(id % 1000 = 0, 7, id + 100) AS key"
    )
    skewed_keys = joins.find_skewed_keys(df, ["key"])

    assert len(skewed_keys) == 1
    assert df.filter(joins.has_key_in(["key"], skewed_keys)).distinct().collect() == [
        (7,)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(facts, lookup, how):
    assert_same_rows(
        collect_row_counts(joins.join_lookup(facts, lookup, ["key"], how)),
        collect_row_counts(facts.join(lookup, "key", how)),
    )


def test_dimension_above_broadcast_limit_matches_broadcast_join(
    facts, lookup, monkeypatch
):
    dimension = joins.Dimension.of(lookup)
    broadcast_counts = collect_row_counts(
        dimension.joined_to(facts, ["key"], "inner", null_safe=True)
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", dimension.size_bytes - 1)

    assert_same_rows(
        broadcast_counts,
        [(7, "hot", 11_001), (10, "cold", 1), (None, "unknown", 11_000)],
    )
    assert_same_rows(
        collect_row_counts(
            dimension.joined_to(facts, ["key"], "inner", null_safe=True)
        ),
        broadcast_counts,
    )


@pytest.mark.parametrize(
    "name",
    [
        "gold_build",
        "api_lookup_silver",
        "silver_merge_deliveries",
        "dash_flight_status",
    ],
)
def test_queries_match_reference_sql_with_large_lookups_and_skewed_keys(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    monkeypatch.setattr(joins, "MIN_HOT_KEY_ROWS", 5)
    assert_matches_sql(
        discover_queries()[name](spark, awkward_data),
        load_query_sql(name),
        awkward_data,
    )


@pytest.mark.parametrize("rows_for_one_task", [40, 1000])
def test_running_total_accumulates_across_range_partitions(spark, rows_for_one_task):
    totals_df = running_total(
        spark.range(300), [desc("id")], col("id"), "total", rows_for_one_task
    )
    descending_ids = range(299, -1, -1)
    assert_same_rows(
        totals_df.collect(), zip(descending_ids, accumulate(descending_ids))
    )


def test_duplicate_index_has_no_gaps(spark):
    counts = Counter({"once": 1, "one chunk": 4, "just over": 5, None: 23})
    indexed_df = add_duplicate_index(
        create_local_dataframe(spark, zip(counts.elements()), "name string"), chunk=4
    )
    assert_same_rows(
        indexed_df.collect(),
        [(name, index) for name, count in counts.items() for index in range(count)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommend_alternatives_in_window",
        "dash_flight_status",
        "api_flight_search",
        "scoring_batch_summary",
    ],
)
def test_plans_limit_groups_before_shuffle_and_avoid_cross_joins(
    spark, small_data, name
):
    plan = executed_plan(discover_queries()[name](spark, small_data))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_recommendations_reuse_flight_deduplication_exchange(spark, small_data):
    assert "ReusedExchange" in executed_plan(
        discover_queries()["dash_top_alternatives"](spark, small_data)
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("dash_last_hour", "GreaterThanOrEqual"),
        ("dash_flight_lookup", "EqualTo.airline_code"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data, name, pushed):
    assert re.search(
        rf"PushedFilters: \[[^\]]*{pushed}",
        executed_plan(discover_queries()[name](spark, small_data)),
    )


@pytest.mark.parametrize("name", ["api_flatten", "api_response_audit"])
def test_payloads_are_parsed_once_before_any_shuffle(spark, small_data, name):
    plan = executed_plan(discover_queries()[name](spark, small_data))
    post_shuffle_stages, _, scan_stage = plan.rpartition("Exchange")

    assert plan.count("from_json") == scan_stage.count("from_json") == 1
    assert (
        "body#" not in post_shuffle_stages + scan_stage.partition("Generate")[0]
        and "Sort" not in plan
    )


@pytest.mark.parametrize("chunk", [3, 1000])
def test_duplicate_index_shuffles_wide_rows_once(spark, chunk):
    df = spark.range(100).selectExpr(
        "id % 30 AS id", "array_repeat(double(id % 30), 40) AS wide"
    )
    indexed_df = add_duplicate_index(df, lambda count: count // 20, chunk)

    assert (
        executed_plan(indexed_df)
        .partition("Union")[0]
        .count("Exchange hashpartitioning")
        == 1
    )
    assert indexed_df.rdd.getNumPartitions() == 5


@pytest.mark.parametrize(
    "name", ["dash_airline_ranking", "flights_per_airline", "phase_airline_summary"]
)
def test_airline_rankings_scan_once_without_checkpoint(spark, small_data, name):
    plan = executed_plan(discover_queries()[name](spark, small_data))
    assert (
        plan.count("FileScan") == 1
        and "ExistingRDD" not in plan
        and "dep_delay" not in plan
    )


def test_duplicate_index_sorts_by_bigint_key_first(spark):
    plan = executed_plan(add_duplicate_index(spark.range(100)))
    assert re.search(r"Sort \[\w+#\d+L ASC", plan)


def test_airline_directory_does_not_sort_flights(spark):
    flights_df = spark.range(100).selectExpr(
        "string(id % 2) AS airline_code", "string(id % 4) AS airline_name"
    )
    airlines_df = airline_directory(flights_df).select("airline_code", "airline_name")

    assert "Sort" not in executed_plan(airlines_df).rpartition("Exchange")[2]
    assert_same_rows(airlines_df.collect(), [("0", "0"), ("1", "1")])


def test_payload_cleaning_codegen_stays_below_jit_method_size_limit(spark):
    history = History.of(clean_flights(make_df(spark, FLIGHT_RECORD, [make_record()])))
    flights_df = flatten_flights(
        parse_responses(
            make_df(spark, API_RESPONSE, [make_response(1, make_payload_flight())])
        )
    )
    features_df = feature_rows(
        build_service_silver(flights_df, history), "response_id", "item_no"
    )
    features_df.collect()
    with redirect_stdout(StringIO()) as codegen_output:
        features_df.explain("codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())))
        < 8000
    )
