"""Parity tests for every query with a SQL equivalent, run on realistic and edge case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from blocktime.queries.by_name import discover_queries
from blocktime.queries.lookups import lookup_gold_build
from blocktime.queries.plain_sql import SQL_DIR, load_query_sql
from blocktime.session import MAX_CONCURRENT_JOBS
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = sorted(
    name for name in QUERIES if (SQL_DIR / f"{name}.sql").exists()
)


@pytest.fixture(scope="module", params=["awkward_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, data_dir):
    """Run the comparisons concurrently, since each small query uses only one core."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_query_sql(name), data_dir
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(compare), name)
            for name in QUERY_NAMES_WITH_SQL
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


def test_lookup_features_match_sql_and_share_one_timestamp(spark, data_dir):
    gold_df = lookup_gold_build(spark, data_dir)

    assert_matches_sql(
        gold_df.drop("lookup_timestamp"), load_query_sql("lookup_features"), data_dir
    )
    ((lookup_timestamp,),) = gold_df.select("lookup_timestamp").distinct().collect()
    assert lookup_timestamp is not None
