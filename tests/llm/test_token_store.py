"""Test that token store data round-trips exactly through bulk reads and key lookups."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from blocktime.errors import MissingSourceError, UsageError, VerificationError
from blocktime.llm import queries
from blocktime.llm.perfect_hash import PerfectHash
from blocktime.llm.token_store import TokenStore
from blocktime.llm.tokenizing import TOKEN_ID, Vocabulary
from blocktime.session import create_local_dataframe
from blocktime.sources.formats import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    library_ids,
    generate_text,
    with_conflicting_columns,
)

TEXTS = {
    -(2**63): "least",
    2**63 - 2: "last but one",
    2**63 - 1: "last",
    **dict(enumerate(EDGE_CASE_TEXTS)),
}
TEXTS |= {1000 * n + 500: generate_text(n, 400) for n in range(-60, 60)}


def write(spark, folder, partitions):
    rows = [
        *TEXTS.items(),
        (3, "one"),
        (3, "one more text under that id"),
        (None, "no key"),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, rows).repartition(partitions)
    )
    vocabulary = Vocabulary.load(queries.TOKENIZER_FILE, 2)
    return TokenStore.write(
        documents_df,
        str(folder),
        vocabulary,
        text_bytes_per_shard=150_000,
        keys_per_index_part=50,
    )


def expected_rows(texts):
    ids_by_doc = {
        doc_id: np.array([*library_ids(texts[doc_id]), 2], TOKEN_ID)
        for doc_id in sorted(texts)
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


def read_store_files(folder):
    return {
        file.name: file.read_bytes()
        for file in [*folder.glob("tokens/*"), *folder.glob("index/*")]
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store's 100% #1"
    write(spark, path, partitions=3)
    return path


def test_query_token_ids_match_tokenizer_library(spark, small_data):
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = [(*fields, zlib.crc32(ids)) for *fields, ids in expected_rows(texts)]
    assert_same_rows(queries.stored_token_ids(spark, small_data).collect(), expected)


def test_shards_contain_only_token_ids_ordered_by_doc_id(folder):
    shards = sorted(folder.glob("tokens/*"))
    stored_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])

    assert len(shards) > 2
    assert stored_ids.astype(TOKEN_ID).tobytes() == b"".join(
        row[-1] for row in expected_rows(TEXTS)
    )


def test_fetch_returns_each_key_once_and_skips_missing_keys(spark, folder):
    store = TokenStore.open(str(folder))
    extra_keys_df = create_local_dataframe(
        spark, zip([None, 3, *range(20, 400)]), "doc_id bigint"
    )
    assert_same_rows(
        store.fetch(store.keys(spark).union(extra_keys_df)).collect(),
        expected_rows(TEXTS),
    )


def test_get_reads_single_documents_without_spark(folder):
    store = TokenStore.open(str(folder))
    assert all(
        store.get(doc_id).tobytes() == ids for doc_id, *_, ids in expected_rows(TEXTS)
    )
    assert all(store.get(missing_id) is None for missing_id in range(20, 400))


def test_files_are_deterministic_and_corruption_is_detected(spark, folder, tmp_path):
    rebuilt_store = write(spark, tmp_path / "again", partitions=2)
    assert read_store_files(tmp_path / "again") == read_store_files(folder)

    (tmp_path / "again/tokens/000000.bin").write_bytes(b"\0")
    with pytest.raises(VerificationError):
        rebuilt_store.get(min(TEXTS))


def test_empty_store_has_no_keys_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    vocabulary = Vocabulary.load(queries.TOKENIZER_FILE, 2)
    store = TokenStore.write(
        make_corpus(spark, []), str(tmp_path / "empty"), vocabulary
    )

    assert store.fetch(store.keys(spark)).collect() == [] and store.get(1) is None
    with pytest.raises(UsageError, match="exists already"):
        TokenStore.write(make_corpus(spark, []), str(tmp_path), vocabulary)
    with pytest.raises(MissingSourceError):
        TokenStore.open(str(tmp_path))


@pytest.mark.parametrize("count", [0, 1, 2, 33, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    serialized = PerfectHash.of(keys).to_bytes()

    assert np.array_equal(
        np.sort(PerfectHash.from_bytes(serialized).slots(keys)), np.arange(count)
    )
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(UsageError):
        PerfectHash.of(np.array([5, 5], np.uint64))
