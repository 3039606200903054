"""Test top-k search against brute-force pairwise scoring."""

from pathlib import Path
from random import Random

import duckdb
import pytest

from blocktime.errors import UsageError
from blocktime.llm import queries
from blocktime.llm.topk_search import (
    MAX_SHARD_ENTRIES,
    MIN_SHARD_ENTRIES,
    quantize_vectors,
    choose_shard_size,
    top_k,
)
from blocktime.session import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_sparse_vector_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "id bigint, entries array<struct<term: bigint, weight: bigint>>"
    )


def reference_top_k_pairs(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (
                -sum(
                    a * b
                    for term, a in query
                    for candidate_term, b in entries
                    if term == candidate_term
                ),
                row_id,
            )
            for row_id, entries in candidate_rows
            if row_id != query_id
        ]
        for rank, (negated_score, row_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, row_id, -negated_score


def test_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(
        (Path(queries.__file__).with_name("sql") / "nearest_embeddings.sql").read_text()
    )
    actual_df = queries.nearest_embeddings(spark, small_data)

    assert actual_df.dtypes == list(
        zip(expected.columns, ["bigint", "int", "bigint", "bigint"])
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def test_sharded_search_is_exact_with_ties_and_duplicate_vectors(spark):
    rng = Random(1)
    terms = [-(2**63), 0, 2**62, *range(1, 9)]
    rows = [
        (n, [(rng.choice(terms), rng.randint(-2, 2)) for _ in range(n % 5)])
        for n in range(-20, 60)
    ]
    rows += [(n, [(1, 2), (2, -1)]) for n in range(60, 100)]

    actual_df = top_k(
        make_sparse_vector_df(spark, rows[::2]),
        make_sparse_vector_df(spark, rows),
        7,
        entries_per_shard=90,
    )
    assert_same_rows(actual_df.collect(), reference_top_k_pairs(rows[::2], rows, 7))


@pytest.mark.parametrize("largest", [9, 2**24])
def test_scores_are_exact_for_many_queries_with_skewed_posting_lists(spark, largest):
    rng = Random(2)
    term_lists = (
        [0, 1, 1, rng.randrange(2, 40), rng.randrange(40, 900)] for _ in range(1500)
    )
    rows = [
        (n, [(term, rng.randint(-largest, largest)) for term in terms])
        for n, terms in enumerate(term_lists)
    ]

    actual_df = top_k(
        make_sparse_vector_df(spark, rows[::10]), make_sparse_vector_df(spark, rows), 3
    )
    assert_same_rows(actual_df.collect(), reference_top_k_pairs(rows[::10], rows, 3))


def test_shard_size_scales_within_bounds_and_uses_all_cores():
    assert choose_shard_size(0, 0, cores=8) == MIN_SHARD_ENTRIES
    assert choose_shard_size(10**9, 10**11, cores=4000) == MAX_SHARD_ENTRIES

    shard_size = choose_shard_size(10**7, 10**9, cores=4000)
    assert MIN_SHARD_ENTRIES < shard_size < MAX_SHARD_ENTRIES
    assert (10**7 // shard_size) * (10**9 // shard_size) > 4000


@pytest.mark.parametrize("settings", [{"k": 0}, {"k": 1, "entries_per_shard": 0}])
def test_rejects_k_or_shard_size_below_one(spark, settings):
    vectors_df = make_sparse_vector_df(spark, [(1, [(0, 1)])])
    with pytest.raises(UsageError, match="at least 1"):
        top_k(vectors_df, vectors_df, **settings)


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan")]),
        (6, [float("-inf")]),
        (None, [1.0]),
    ]
    rows = [(0, [0.5, -0.001]), (1, [-1.0]), (2, []), *invalid_rows] * 2
    vectors_df = quantize_vectors(
        with_conflicting_columns(
            create_local_dataframe(spark, rows, "vec bigint, v array<float>")
        ),
        "vec",
        "v",
    )

    actual_df = top_k(
        vectors_df.filter("id = 0"),
        with_conflicting_columns(vectors_df),
        5,
        exclude_own_id=False,
    )
    assert_same_rows(
        actual_df.collect(),
        [(0, 1, 0, 128 * 128 + 1), (0, 2, 2, 0), (0, 3, 1, -128 * 256)],
    )


def test_large_scores_are_exact_and_potential_overflow_raises(spark):
    large_weights_df = make_sparse_vector_df(
        spark,
        [(1, [(0, 2**30 + 1), (None, 5), (1, None), None]), (2, [(0, 2**30 + 3)])],
    )
    assert top_k(large_weights_df.filter("id = 1"), large_weights_df, 1).collect() == [
        (1, 1, 2, (2**30 + 1) * (2**30 + 3))
    ]
    with pytest.raises(UsageError, match="overflow"):
        top_k(
            large_weights_df, make_sparse_vector_df(spark, [(3, [(0, 2**29)] * 32)]), 1
        )


@pytest.mark.parametrize(("terms", "weight"), [(64, 5792), (32, 8192), (64, 3 * 10**8)])
def test_dense_vector_scores_are_exact_near_int32_and_int64_limits(
    spark, terms, weight
):
    rows = [
        (n, [(term, sign * weight) for term in range(terms)])
        for n, sign in enumerate([1, 1, -1])
    ]
    actual_df = top_k(
        make_sparse_vector_df(spark, rows[:1]), make_sparse_vector_df(spark, rows), 2
    )
    assert_same_rows(
        actual_df.collect(),
        [(0, 1, 1, terms * weight**2), (0, 2, 2, -terms * weight**2)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_sparse_vector_df(spark, [(1, [(0, 1)])])
    empty_df = make_sparse_vector_df(spark, [])
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )
