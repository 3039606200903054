"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each (block, shard) pair
forms a cell. A task builds an inverted index of the shard, accumulates weighted postings term by term into dense
score arrays for a small batch of queries, and then selects each query's top candidates with `np.partition`.
The per-shard results are merged at the end. Nothing is broadcast, so both sides can be arbitrarily large.

A row is shuffled once per cell it belongs to, so cell size scales with the input, up to what fits in task memory.

A sparse row has an integer `id` and `entries`, an array of (term, weight) integer pairs.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from blocktime.errors import UsageError
from blocktime.llm.arrays import list_lengths, list_values, run_starts
from blocktime.llm.tasks import MAX_TASKS, partition_count
from blocktime.operators.ranking import top_per_group
from blocktime.session import checkpoint, add_package_to_worker_path

MIN_SHARD_ENTRIES = 1 << 18
MAX_SHARD_ENTRIES = 1 << 21
CELLS_PER_CORE = 4

# Small enough for the intermediate products to fit in the CPU cache.
_QUERIES_PER_BATCH = 128
_POSTINGS_PER_BATCH = 512
# Caps the score matrix: a shard of short rows has many candidates, so it scores fewer queries per batch.
_SCORES_PER_BATCH = 1 << 22
# Gathering one query's score from a candidate's row costs about as much as updating this many contiguous scores.
_GATHER_COST = 8
_ROUNDING_MARGIN = 1.000001


def quantize_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to sparse rows: component x at index i becomes term i with weight floor(scale * x).

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    entries = transform(
        vector,
        lambda x, index: struct(index.alias("term"), floor(x * scale).alias("weight")),
    )
    return vectors.filter(is_finite).select(
        col(id_column).alias("id"), entries.alias("entries")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    entries_per_shard: int | None = None,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as query_id, rank (1-based), id and score.

    Ties are broken by ascending id. Rows with no term in common, including empty rows, score 0 and are still
    ranked. Rows with a null id or null entries are dropped, and null terms or weights are ignored. Rows are
    deduplicated by id, keeping the maximum `entries` value. Other columns are ignored. The result is empty if
    either input is empty. Raises UsageError if the weights are so large that a score could overflow 64 bits.

    `entries_per_shard` sizes shards and blocks and defaults to `choose_shard_size`. It does not affect the result.
    """
    if k < 1 or (entries_per_shard is not None and entries_per_shard < 1):
        raise UsageError("k and entries_per_shard must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    (query_entries, query_norm), (candidate_entries, candidate_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(candidates),
    )
    score_type = _choose_score_type(query_norm * candidate_norm)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shard_size = entries_per_shard or choose_shard_size(
        query_entries, candidate_entries, cores
    )
    num_blocks = partition_count(query_entries, shard_size)
    num_shards = partition_count(candidate_entries, shard_size)

    query_cells = queries.select(
        _hash_bucket(num_blocks).alias("block"),
        _explode_buckets(num_shards).alias("shard"),
        *_prefixed_columns("query_"),
    )
    candidate_cells = candidates.select(
        _explode_buckets(num_blocks).alias("block"),
        _hash_bucket(num_shards).alias("shard"),
        *_prefixed_columns(""),
    )
    # Cells are compute-heavy relative to their size in bytes, so Spark must not coalesce these partitions by size.
    num_tasks = min(num_blocks * num_shards, MAX_TASKS)
    query_cells, candidate_cells = (
        df.repartition(num_tasks, "block", "shard").groupBy("block", "shard")
        for df in (query_cells, candidate_cells)
    )
    add_package_to_worker_path(queries.sparkSession)
    shard_k = k + exclude_own_id
    shard_results = query_cells.cogroup(candidate_cells).applyInArrow(
        lambda block, shard: _search_shard(block, shard, shard_k, score_type),
        "query_id bigint, id bigint, score bigint",
    )
    if exclude_own_id:
        shard_results = shard_results.filter(col("query_id") != col("id"))
    ranked = top_per_group(
        shard_results, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "id", "score")


def choose_shard_size(query_entries: int, candidate_entries: int, cores: int) -> int:
    """Return the largest shard and block size that gives each core a few cells, clamped to the size limits."""
    size = isqrt(query_entries * candidate_entries // (CELLS_PER_CORE * cores))
    return min(max(size, MIN_SHARD_ENTRIES), MAX_SHARD_ENTRIES)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    entries = col("entries").cast("array<struct<term: bigint, weight: bigint>>")
    nonzero_entries = F.filter(
        entries, lambda entry: entry.term.isNotNull() & (entry.weight != 0)
    )
    valid_df = df.select(
        col("id").cast("bigint"), nonzero_entries.alias("entries")
    ).dropna()
    return checkpoint(valid_df.groupBy("id").agg(F.max("entries").alias("entries")))


def _compute_vector_stats(df: DataFrame) -> tuple[int, float]:
    """Return the total entry count, plus one per row, and an upper bound on the L2 norm of any row.

    By the Cauchy-Schwarz inequality, no score or partial score exceeds the product of two such norms.
    """
    sum_of_squares = expr(
        "aggregate(entries.weight, 0D, (total, weight) -> total + double(weight) * weight)"
    )
    # Weights of duplicate terms are summed, and the squared sum of n values is at most n times their sum of squares.
    max_repeats = F.size("entries") - F.size(array_distinct("entries.term")) + 1
    norm = sqrt(max_repeats * sum_of_squares)
    num_entries, max_norm = df.agg(F.sum(F.size("entries") + 1), F.max(norm)).first()
    return num_entries or 0, max_norm or 0.0


def _choose_score_type(max_score: float) -> type:
    for score_type in (np.int32, np.int64):
        if max_score * _ROUNDING_MARGIN < np.iinfo(score_type).max:
            return score_type
    raise UsageError("The weights are so large that a score could overflow 64 bits")


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _prefixed_columns(prefix: str) -> list[Column]:
    aliases = {"id": "id", "entries.term": "terms", "entries.weight": "weights"}
    return [col(source).alias(prefix + name) for source, name in aliases.items()]


class _Postings(NamedTuple):
    """Postings for `row_count` rows, sorted by term. Duplicate terms in a row are merged by summing their weights."""

    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    row_count: int

    @classmethod
    def of(
        cls,
        term_lists: pa.ChunkedArray,
        weight_lists: pa.ChunkedArray,
        score_type: type,
    ) -> "_Postings":
        terms = list_values(term_lists)
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        rows = np.repeat(np.arange(len(term_lists)), list_lengths(term_lists))[
            term_order
        ]
        is_first = np.diff(rows, prepend=-1) != 0
        is_first[run_starts(terms)] = True
        weights = np.add.reduceat(
            list_values(weight_lists)[term_order], np.flatnonzero(is_first)
        )
        return cls(
            terms[is_first], rows[is_first], weights.astype(score_type), len(term_lists)
        )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, score_type: type
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    index = _Postings.of(shard["terms"], shard["weights"], score_type)
    k = min(k, len(ids))
    top_ids, top_scores = np.empty((2, len(block), k), np.int64)
    batch_size = min(
        _QUERIES_PER_BATCH, partition_count(_SCORES_PER_BATCH, max(len(ids), 1))
    )
    for start in range(0, len(block) if k else 0, batch_size):
        batch = block[start : start + batch_size]
        queries = _Postings.of(batch["query_terms"], batch["query_weights"], score_type)
        for query_row, scores in enumerate(
            np.ascontiguousarray(_accumulate_scores(queries, index).T), start
        ):
            top_indices = _top_k_indices(scores, k)
            top_ids[query_row], top_scores[query_row] = (
                ids[top_indices],
                scores[top_indices],
            )
    query_ids = np.repeat(block["query_id"].to_numpy(), k)
    return pa.table(
        {"query_id": query_ids, "id": top_ids.ravel(), "score": top_scores.ravel()}
    )


def _accumulate_scores(queries: _Postings, index: _Postings) -> np.ndarray:
    """Compute the candidate-by-query score matrix, reading only the query terms' posting lists, once each."""
    scores = np.zeros((index.row_count, queries.row_count), index.weights.dtype)
    terms = np.unique(queries.terms)
    bounds = [
        np.searchsorted(postings.terms, terms, side).tolist()
        for postings in (queries, index)
        for side in ("left", "right")
    ]
    for query_start, query_stop, index_start, index_stop in zip(*bounds):
        rows = index.rows[index_start:index_stop]
        weights = index.weights[index_start:index_stop]
        if (query_stop - query_start) * _GATHER_COST < queries.row_count:
            for entry in range(query_start, query_stop):
                np.add.at(
                    scores[:, queries.rows[entry]],
                    rows,
                    queries.weights[entry] * weights,
                )
        else:
            query_weights = np.zeros(queries.row_count, scores.dtype)
            query_weights[queries.rows[query_start:query_stop]] = queries.weights[
                query_start:query_stop
            ]
            for start in range(0, len(rows), _POSTINGS_PER_BATCH):
                chunk = slice(start, start + _POSTINGS_PER_BATCH)
                scores[rows[chunk]] += weights[chunk, None] * query_weights
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores without sorting. Ties are broken by lowest index."""
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
