"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-window pieces and a remainder. Pieces are
hash-partitioned into groups to avoid skew from sources or duplicate texts. Spark sorts each group by descending
length, and one task streams through it, assigning each piece to the open sequence with the tightest fit.
With thousands of pieces per group, the padding overhead is close to that of packing the whole corpus at once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from blocktime.errors import UsageError
from blocktime.llm.arrays import binary_array, concat_bytes, concat_ranges
from blocktime.llm.tasks import (
    MAX_TASKS,
    Batches,
    map_batches,
    row_bytes,
    partition_count,
    text_slices,
    to_utf8,
)
from blocktime.llm.tokenizing import TOKEN_ID, TOKENIZER_SLICE_BYTES, Vocabulary

TEXT_BYTES_PER_GROUP = 64 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int,
    text_bytes_per_group: int = TEXT_BYTES_PER_GROUP,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most `window` tokens.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens, ids (a `TOKEN_ID`
    binary), sequence_id and offset. Pieces are contiguous from offset 0; sequence ids are unique but not consecutive.

    A null or empty text produces only the end token. Every row is packed, including duplicates and rows with a
    null doc_id. Ties in length are broken by doc_id, so the result does not depend on input order or
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise UsageError("window must be at least 1")
    num_groups = min(
        partition_count(
            documents.agg(F.sum(row_bytes())).first()[0], text_bytes_per_group
        ),
        MAX_TASKS,
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), to_utf8("text").alias("text")
    )
    pieces = map_batches(
        texts,
        partial(_tokenize_and_split, vocabulary=vocabulary, window=window),
        _PIECE_SCHEMA,
    )
    sorted_pieces = (
        pieces.withColumn(
            "group",
            pmod(xxhash64("doc_id", "start", "ids"), lit(num_groups)).cast("int"),
        )
        .repartitionById(num_groups, "group")
        .sortWithinPartitions(desc("length"), "doc_id", "start", "doc_tokens", "ids")
    )
    pack_partition = partial(
        _assign_to_sequences,
        window=window,
        groups=num_groups,
        id_type=vocabulary.id_type,
    )
    return map_batches(
        sorted_pieces,
        pack_partition,
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
    )


def build_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per sequence.

    Returns sequence_id, doc_ids, lengths, n_tokens (excluding padding) and ids. Sequences are padded to `window`
    unless their length is a power of two, since those already batch efficiently.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        (padded_length * TOKEN_ID.itemsize).cast("int"),
        lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        padded.alias("ids"),
    )


class BestFitPacker:
    """Best-fit bin packer. A segment tree over remaining capacities finds the best bin in O(log window)."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        # Each node stores the largest remaining capacity of any open bin in its range, or 0 if there is none.
        self._largest = [0] * (2 * self._leaves)
        self._by_capacity: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin, opening a new one if needed. Return the bin index and offset."""
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            bin_index = self._by_capacity[capacity].pop()
            self._update(capacity)
        else:
            capacity, bin_index = self._window, self._opened
            self._opened += 1
        if capacity > length:
            self._by_capacity[capacity - length].append(bin_index)
            self._update(capacity - length)
        return bin_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _update(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._by_capacity[capacity] else 0
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._largest[node ^ 1])


def _tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, window: int
) -> Batches:
    for batch in _slice_batches(batches, "text"):
        ids, token_counts = vocabulary.encode(batch["text"].to_pylist())
        piece_counts = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        start = concat_ranges(0, piece_counts) * window
        length = np.minimum(token_counts[doc_indices] - start, window)
        columns = [
            batch["doc_id"].take(doc_indices),
            start,
            length,
            token_counts[doc_indices],
            binary_array(ids, length),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )


def _assign_to_sequences(
    batches: Batches, window: int, groups: int, id_type: str
) -> Batches:
    packer = BestFitPacker(window)
    for batch in _slice_batches(batches, "ids"):
        length = batch["length"].to_numpy()
        bin_index, offset = np.array(
            [packer.place(piece_length) for piece_length in length.tolist()], np.int64
        ).T
        # Token ids were shuffled in the vocabulary's narrower dtype, so cast them to TOKEN_ID.
        ids = concat_bytes(batch["ids"].to_pylist())[0].view(id_type).astype(TOKEN_ID)
        cols = {
            name: batch[name] for name in ("doc_id", "start", "length", "doc_tokens")
        }
        sequence_id = bin_index * groups + batch["group"].to_numpy()
        yield pa.record_batch(
            {
                **cols,
                "ids": binary_array(ids, length),
                "sequence_id": sequence_id,
                "offset": offset,
            }
        )


def _slice_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch[column], TOKENIZER_SLICE_BYTES)
    )
