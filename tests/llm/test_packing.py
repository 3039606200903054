"""Test sequence packing against a naive best-fit reference and check that token IDs round-trip."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from blocktime.llm import queries
from blocktime.llm.packing import BestFitPacker, pack_documents, build_sequences
from blocktime.llm.tokenizing import TOKEN_ID, Vocabulary
from blocktime.session import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    library_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE, 0)


def sequence_lengths(pieces):
    """Yield the length of each sequence, asserting that its pieces are contiguous."""
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_window(window):
    rng = Random(window)
    packer = BestFitPacker(window)
    free_space = {}
    for length in (rng.randint(1, window) for _ in range(600)):
        best_fit_space = min(
            (free for free in free_space.values() if free >= length), default=window
        )
        window_id, offset = packer.place(length)
        assert free_space.get(window_id, window) == best_fit_space == window - offset
        free_space[window_id] = best_fit_space - length


def test_packs_each_token_once_regardless_of_partitioning(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n)) for n in range(20, 150)),
        (None, "no id"),
        *[(3, "one")] * 70,
    ]
    rows += [(200, " a" * 255), (201, " a" * 256)]
    documents_df = with_conflicting_columns(make_corpus(spark, rows))
    pieces = pack_documents(
        documents_df, vocabulary, 256, text_bytes_per_group=200_000
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], TOKEN_ID)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256].tobytes())
            for start in range(0, len(ids), 256)
        )
    assert (
        Counter(
            (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
        )
        == expected
    )
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert max(sequence_lengths(pieces)) == 256
    assert_same_rows(
        pack_documents(
            documents_df.repartition(2), vocabulary, 256, text_bytes_per_group=200_000
        ).collect(),
        pieces,
    )


def test_query_padding_is_under_one_percent(spark, medium_data):
    lengths = list(
        sequence_lengths(queries.packed_pieces(spark, medium_data).collect())
    )
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024


def test_pads_sequences_unless_length_is_power_of_two(spark):
    placements = [(1, 2, 11, [3]), (1, 0, 10, [1, 2]), (2, 0, None, [4, 5, 6, 7])]
    rows = [
        (*fields, len(ids), np.array(ids, TOKEN_ID).tobytes())
        for *fields, ids in placements
    ]
    pieces_df = create_local_dataframe(
        spark,
        rows,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )

    actual = [
        (*row[:-1], np.frombuffer(row.ids, TOKEN_ID).tolist())
        for row in build_sequences(pieces_df, 6, 300).collect()
    ]
    assert_same_rows(
        actual,
        [
            (1, [10, 11], [2, 1], 3, [1, 2, 3, 300, 300, 300]),
            (2, [None], [4], 4, [4, 5, 6, 7]),
        ],
    )


def test_empty_corpus_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_corpus(spark, []), vocabulary, 8).collect() == []
