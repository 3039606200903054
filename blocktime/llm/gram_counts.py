"""Exact counts of the words and frequent n-grams in a corpus.

N-grams are counted one length at a time. An n-gram can be frequent only if its *context* (all but the last word) and
its *suffix* (all but the first) are, which prunes most candidates before counting. Tasks pre-aggregate their counts
and emit one packed row per shard, so even a hot key covering a third of the corpus causes no shuffle skew.

Words and n-grams are keyed by 64-bit hashes. Expect about three collisions among ten billion distinct values.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from blocktime.llm.arrays import list_values, pack_by_shard, run_starts, start_offsets
from blocktime.llm.hashing import GOLDEN_RATIO_64, mix64, word_hashes
from blocktime.llm.key_filter import KeyFilter
from blocktime.llm.tasks import (
    Batches,
    map_batches,
    row_bytes,
    partition_count,
    text_slices,
    to_utf8,
)
from blocktime.session import checkpoint

START, END = 1, 2
TEXT_BYTES_PER_SHARD = 8 << 20

_GRAMS_PER_BATCH = 1 << 20


def encode_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as START, its word hashes and END. Return the flattened symbols and per-text lengths.

    Texts are split on ASCII whitespace, and only A to Z are lowercased.
    """
    hashes, word_counts = word_hashes([text.lower() for text in texts])
    lengths = word_counts + 2
    start_indices = start_offsets(lengths)
    end_indices = np.cumsum(lengths) - 1
    symbols = np.empty(lengths.sum(), np.uint64)
    is_word = np.ones(lengths.sum(), bool)
    is_word[start_indices] = is_word[end_indices] = False
    symbols[start_indices], symbols[is_word], symbols[end_indices] = START, hashes, END
    return symbols, lengths


def gram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Combine context and suffix hashes into n-gram keys."""
    return mix64(contexts * GOLDEN_RATIO_64 + suffixes)


def count_grams(
    documents_df: DataFrame,
    max_length: int,
    min_count: int,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Count all unigrams, plus n-grams up to `max_length` that occur at least `min_count` times.

    The result has length, key, context, suffix and count columns. Unigrams have a null context and suffix.
    """
    shards = partition_count(
        documents_df.agg(F.sum(row_bytes())).first()[0], text_bytes_per_shard
    )
    texts_df = documents_df.select(to_utf8("text").alias("text"))
    filters: list[Broadcast] = []
    null_columns = dict.fromkeys(("context", "suffix"), lit(None).cast("bigint"))
    ngrams_df = current_df = _count_next_length(texts_df, (), 1, shards).withColumns(
        null_columns
    )
    while len(filters) + 1 < max_length:
        key_filter = KeyFilter.of(current_df.where(col("count") >= min_count))
        filters.append(documents_df.sparkSession.sparkContext.broadcast(key_filter))
        current_df = _count_next_length(texts_df, tuple(filters), min_count, shards)
        ngrams_df = ngrams_df.unionByName(current_df)
    for broadcast in filters:
        broadcast.unpersist()
    return ngrams_df


def _count_next_length(
    texts_df: DataFrame, filters: Sequence[Broadcast], min_count: int, shards: int
) -> DataFrame:
    """Count the n-grams that are one symbol longer than those in the last filter."""
    length = len(filters) + 1

    def merge_counts(partials: pa.Table) -> pa.Table:
        contexts, suffixes = (
            list_values(partials[name]).view(np.uint64)
            for name in ("contexts", "suffixes")
        )
        *hashes, counts = _sum_counts(
            contexts, suffixes, list_values(partials["counts"])
        )
        columns = [
            column[counts >= min_count].view(np.int64) for column in (*hashes, counts)
        ]
        return pa.table(columns, names=["key", "context", "suffix", "count"])

    partials_df = map_batches(
        texts_df,
        partial(_partial_counts_by_shard, filters=filters, shards=shards),
        "shard int, contexts array<bigint>, suffixes array<bigint>, counts array<int>",
    )
    counts_df = partials_df.groupBy("shard").applyInArrow(
        merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
    )
    return checkpoint(counts_df, free_shuffles=True).withColumn("length", lit(length))


def _partial_counts_by_shard(
    batches: Batches, filters: Sequence[Broadcast], shards: int
) -> Batches:
    for keys, contexts, suffixes in _generate_candidates(
        batches, [broadcast.value for broadcast in filters]
    ):
        mixed_keys = keys * GOLDEN_RATIO_64
        indices, counts = _count_key_runs(mixed_keys)
        hashes = {
            "contexts": contexts[indices].view(np.int64),
            "suffixes": suffixes[indices].view(np.int64),
        }
        # Keys are range-partitioned on their high bits, so the runs are already sorted by shard.
        shard_ids = (mixed_keys.take(indices) >> 32) * np.uint64(shards) >> 32
        yield pack_by_shard(shard_ids, hashes | {"counts": counts.astype(np.int32)})


def _count_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys by their high bits and return a representative index and the length of each run of equal keys.

    Packing each index into the low bits allows a plain sort, which is far faster than a hash table. Distinct keys
    with identical high bits may be split across several runs.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    order = (packed_keys & index_mask).view(np.int64)
    starts = run_starts(keys.take(order))
    return order.take(starts), np.diff(starts, append=len(keys))


def _generate_candidates(
    batches: Batches, filters: Sequence[KeyFilter]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the key, context and suffix of each potentially frequent n-gram occurrence. Unigrams have context 0."""
    buffer, buffered_count = [], 0
    for batch in batches:
        for rows in text_slices(batch["text"]):
            keys, lengths = encode_symbols(batch["text"][rows].to_pylist())
            contexts = np.zeros_like(keys)
            suffixes = keys
            adjacent = np.ones(len(keys), bool)
            adjacent[start_offsets(lengths)] = False
            for key_filter in filters:
                is_frequent = key_filter.may_hold(keys)
                pairs = np.flatnonzero(
                    is_frequent[:-1] & is_frequent[1:] & adjacent[1:]
                )
                contexts = keys.take(pairs)
                suffixes = keys[1:].take(pairs)
                adjacent = np.diff(pairs, prepend=-2) == 1
                keys = gram_keys(contexts, suffixes)
            buffer.append((keys, contexts, suffixes))
            buffered_count += len(keys)
            if buffered_count >= _GRAMS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, buffered_count = [], 0
    if buffered_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _compute_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute keys for n-grams of the same length. Unigrams (all contexts are 0) use the symbol itself as the key."""
    return gram_keys(contexts, suffixes) if contexts.any() else suffixes


def _sum_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, context, suffix and total count of each distinct n-gram."""
    codes, keys = pd.factorize(_compute_keys(contexts, suffixes))
    indices = np.empty(len(keys), np.int64)
    indices[codes] = np.arange(len(codes))
    return (
        keys,
        contexts[indices],
        suffixes[indices],
        np.bincount(codes, counts).astype(np.int64),
    )
