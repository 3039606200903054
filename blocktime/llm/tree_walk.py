"""Match every token of every document against a suffix tree that is too large for a single task.

The task that reads a document looks up the most frequent n-grams in a small broadcast index. For the rest it emits
lookup requests: one row per tree shard it needs, containing all its keys for that shard. Each shard's task loads its
n-grams and resolves the requests as a stream, and the partial sums are aggregated per document. Text is never shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, isnotnull, log2

from blocktime.llm.arrays import (
    list_array,
    list_lengths,
    list_values,
    pack_by_shard,
    run_starts,
    concat_ranges,
)
from blocktime.llm.gram_counts import gram_keys, encode_symbols
from blocktime.llm.key_filter import KeyFilter
from blocktime.llm.tasks import (
    Batches,
    map_batches,
    partition_count,
    text_slices,
    to_utf8,
)

# About 3 MB, small enough to fit in the CPU cache.
BROADCAST_GRAMS = 1 << 17
GRAMS_PER_SHARD = 1 << 20

# Rows with the same key have the same score, so duplicates are summed together and divided by their count.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_SUM_COLUMNS = ("rows", "n_tokens", "n_known", "log_counts", "steps")
_SUMS_SCHEMA = f"doc_id bigint, text_hash int, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"
_GRAM_COLUMNS = ("key", "word_count", "step")
_GRAM_SHARD_SCHEMA = (
    "shard int, key array<bigint>, word_count array<bigint>, step array<double>"
)


def walk_texts(
    documents: DataFrame, grams: DataFrame, max_length: int, broadcast_grams: int
) -> DataFrame:
    """Return each row's doc_id, n_tokens and n_known, with `log_counts` and `steps` summed over matched n-grams."""
    sc = documents.sparkSession.sparkContext
    frequent_grams, rare_grams = _split_by_count(grams, broadcast_grams)
    shards = max(
        partition_count(rare_grams.count(), GRAMS_PER_SHARD), sc.defaultParallelism
    )
    frequent_lookup = _Grams.of(
        *(column.to_numpy() for column in frequent_grams.toArrow().columns)
    )
    broadcast_index = sc.broadcast(
        _BroadcastGramIndex(frequent_lookup, KeyFilter.of(rare_grams), max_length)
    )

    text = to_utf8("text")
    texts = documents.select(
        col("doc_id").cast("bigint"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
    )
    emit_requests = partial(
        _emit_lookup_requests, walker=broadcast_index, shards=shards
    )
    requests = map_batches(
        texts, emit_requests, f"{_SUMS_SCHEMA}, shard int, key array<bigint>"
    )
    packed_grams = map_batches(
        rare_grams, partial(_pack_grams_by_shard, shards=shards), _GRAM_SHARD_SCHEMA
    )
    # Spark converts consecutive null arrays to Arrow in quadratic time, so use empty arrays for request rows.
    requests = requests.withColumns(dict.fromkeys(("word_count", "step"), array()))
    sharded_df = packed_grams.unionByName(
        requests, allowMissingColumns=True
    ).repartitionById(shards, "shard")
    partial_sums = map_batches(
        sharded_df.sortWithinPartitions(isnotnull("rows")),
        _resolve_lookup_requests,
        _SUMS_SCHEMA,
    )

    totals = partial_sums.groupBy(*_DOCUMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals.selectExpr("*", "explode(array_repeat(0, int(rows)))").selectExpr(
        "doc_id",
        "bigint(n_tokens / rows) AS n_tokens",
        "bigint(n_known / rows) AS n_known",
        "log_counts / rows AS log_counts",
        "steps / rows AS steps",
    )


def _split_by_count(grams: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split n-grams into the most frequent (up to `most`) and the rest. Collects a histogram of at most 256 rows."""
    bucket = floor(4 * log2("count"))
    min_bucket, cumulative_count = math.inf, 0
    for bucket_id, bucket_size in sorted(
        grams.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count <= most:
            min_bucket = bucket_id
    return grams.where(bucket >= min_bucket).select(*_GRAM_COLUMNS), grams.where(
        bucket < min_bucket
    ).select(*_GRAM_COLUMNS)


@dataclass(frozen=True)
class _Grams:
    """An in-memory lookup table for a subset of the tree's n-grams."""

    keys: pd.Index
    log_counts: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, word_counts: np.ndarray, steps: np.ndarray
    ) -> "_Grams":
        return cls(pd.Index(keys), np.log10(word_counts + 1), steps)

    def add_to(
        self,
        sums: dict[str, np.ndarray],
        row_indices: np.ndarray,
        keys: np.ndarray,
        may_be_words: bool = True,
    ) -> np.ndarray:
        """Add each matched key's values to its row in `sums` and return a mask of the keys that were found."""
        slots = self.keys.get_indexer(keys.view(np.int64))
        is_found = slots >= 0
        found_indices = np.flatnonzero(is_found)
        slots = slots.take(found_indices)
        row_indices = row_indices.take(found_indices)
        increments = {"steps": self.steps.take(slots)}
        if may_be_words:
            log_counts = self.log_counts.take(slots)
            increments |= {"n_known": log_counts > 0, "log_counts": log_counts}
        group_starts = run_starts(row_indices)
        for name, values in increments.items():
            group_sums = np.add.reduceat(values, group_starts, dtype=float)
            sums[name] = sums[name] + np.bincount(
                row_indices[group_starts], group_sums, len(sums[name])
            )
        return is_found


@dataclass(frozen=True)
class _BroadcastGramIndex:
    """The broadcast part of the tree: a lookup table of frequent n-grams and a membership filter for rare ones."""

    busy: _Grams
    rare: KeyFilter
    max_length: int

    def walk(
        self, texts: list[bytes]
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Traverse from the root to each token's longest matching suffix, adding one preceding word at a time.

        Returns per-text sums over the frequent n-grams, and the row index and key of every candidate rare n-gram.
        """
        keys, lengths = encode_symbols(texts)
        row_indices = np.repeat(np.arange(len(texts)), lengths)
        token_offsets = concat_ranges(0, lengths)
        positions = np.arange(len(keys))
        sums = dict.fromkeys(_SUM_COLUMNS, np.zeros(len(texts))) | {
            "rows": np.ones(len(texts)),
            "n_tokens": lengths - 1.0,
        }
        rare_positions, rare_keys = [], []
        for length in range(1, self.max_length + 1):
            if length > 1:
                keys = gram_keys(np.roll(keys, 1), keys)
            active_keys = keys.take(positions)
            is_match = self.busy.add_to(
                sums, row_indices.take(positions), active_keys, may_be_words=length == 1
            )
            misses = np.flatnonzero(~is_match)
            misses = misses.compress(self.rare.may_hold(active_keys.take(misses)))
            rare_positions.append(positions.take(misses))
            rare_keys.append(active_keys.take(misses))
            is_match[misses] = True
            positions = positions.compress(
                is_match & (token_offsets.take(positions) >= length)
            )
        return (
            sums,
            row_indices[np.concatenate(rare_positions)],
            np.concatenate(rare_keys).view(np.int64),
        )


def _emit_lookup_requests(batches: Batches, walker: Broadcast, shards: int) -> Batches:
    """Emit per-shard lookup requests. Every document gets at least one, and the first carries its partial sums."""
    for texts in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        sums, row_indices, keys = walker.value.walk(texts["text"].to_pylist())
        routing_keys = row_indices * shards + keys % shards
        order = np.argsort(
            routing_keys.astype(np.min_scalar_type(len(texts) * shards)), kind="stable"
        )
        routing_keys = routing_keys[order]
        default_routing_keys = (
            np.arange(len(texts)) * shards + texts["text_hash"].to_numpy() % shards
        )
        unique_routing_keys = np.union1d(
            routing_keys[run_starts(routing_keys)], default_routing_keys
        )
        source_rows, target_shards = np.divmod(unique_routing_keys, shards)
        is_first = np.diff(source_rows, prepend=-1) > 0
        yield pa.record_batch(
            {
                **{name: texts[name].take(source_rows) for name in _DOCUMENT_KEY},
                **{
                    name: np.where(is_first, sums[name][source_rows], 0)
                    for name in _SUM_COLUMNS
                },
                "shard": target_shards.astype(np.int32),
                "key": list_array(
                    keys[order],
                    np.diff(
                        np.searchsorted(routing_keys, unique_routing_keys),
                        append=len(keys),
                    ),
                ),
            }
        )


def _pack_grams_by_shard(batches: Batches, shards: int) -> Batches:
    """Pack each batch's n-grams into one row per shard, which shuffles much faster than one row per n-gram."""
    for batch in batches:
        grams = {name: batch[name].to_numpy() for name in _GRAM_COLUMNS}
        yield pack_by_shard(grams["key"] % shards, grams)


def _resolve_lookup_requests(batches: Batches) -> Batches:
    """Resolve the lookup requests for one shard. The shard's n-gram rows must precede its request rows."""
    gram_chunks, grams = [], None
    for batch in batches:
        num_gram_rows = batch["rows"].null_count
        if grams is None:
            gram_chunks.append(
                [list_values(batch[name][:num_gram_rows]) for name in _GRAM_COLUMNS]
            )
        if requests := batch[num_gram_rows:]:
            grams = grams or _Grams.of(*map(np.concatenate, zip(*gram_chunks)))
            gram_chunks.clear()
            sums = {name: requests[name].to_numpy() for name in _SUM_COLUMNS}
            row_indices = np.repeat(
                np.arange(len(requests)), list_lengths(requests["key"])
            )
            grams.add_to(sums, row_indices, list_values(requests["key"]))
            yield pa.record_batch(
                {name: requests[name] for name in _DOCUMENT_KEY} | sums
            )
