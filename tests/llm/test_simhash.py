"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from blocktime.llm import queries
from blocktime.llm.components import connected_components
from blocktime.llm.hamming_index import find_hamming_edges
from blocktime.llm.simhash import SimHash
from blocktime.session import create_local_dataframe
from blocktime.sources.formats import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def test_query_matches_brute_force(spark, small_data, tmp_path):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    rows += [
        (doc_id - 1000 * trim, text[: -12 * trim])
        for doc_id, text in rows
        for trim in (1, 2)
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_groups(fingerprints)

    assert len(set(groups.values())) < len(set(fingerprints.values())) < len(rows)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in groups.items()
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(tmp_path)).collect(), expected
    )


@pytest.mark.parametrize(
    ("distance", "segments", "page_size"),
    [(3, 2, 512), (3, 2, 4), (4, 2, 9), (5, 4, 16)],
)
def test_index_preserves_connectivity_in_skewed_buckets(
    spark, distance, segments, page_size
):
    rng = Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        bits = rng.choice([range(64), range(32), range(32, 64)])
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 7)))
        )
    fingerprints = {to_signed_int64(value): to_signed_int64(value) for value in values}

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, distance, segments, page_size).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_dense_group_yields_far_fewer_edges_than_near_pairs(spark):
    edges_df = find_hamming_edges(spark.range(4096).toDF("fingerprint"), 3)
    num_near_pairs = 4096 * (12 + 66 + 220) // 2

    assert edges_df.count() < num_near_pairs / 10
    assert connected_components(edges_df).groupBy("root").count().collect() == [
        (0, 4095)
    ]


def test_components_merge_across_tasks(spark):
    nodes = Random(1).sample(range(-500, 500), 180)
    chain = list(zip(nodes[:99], nodes[1:100]))
    star = [(nodes[100], leaf) for leaf in nodes[101:]]
    edges_df = create_local_dataframe(
        spark, [*chain, *star, *star, (7, 7), (None, 3)], "a bigint, b bigint"
    )

    expected = [
        pair
        for pair in find_connected_components(nodes, chain + star).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(edges_df, links_per_task=70).collect(), expected
    )


def test_edge_case_rows_match_reference_groups(spark):
    fingerprints = {
        doc_id: to_signed_int64(reference_fingerprint(text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    expected = [
        (doc_id, fingerprints[doc_id], group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    expected += [
        expected[3],
        (None, *expected[3][1:]),
        (None, to_signed_int64(reference_fingerprint("alone")), None),
    ]

    documents_df = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "ONE"), (None, "alone")]
    )
    assert_same_rows(
        SimHash().groups(with_conflicting_columns(documents_df)).collect(), expected
    )


def test_deduplicate_keeps_one_document_per_group(spark):
    text = generate_text(1, 3000)
    unique_rows = [
        (1, text),
        (2, generate_text(2)),
        (3, None),
        (None, generate_text(4)),
        (5, generate_text(5)),
    ]
    duplicate_rows = [
        (2, generate_text(2)),
        (8, ""),
        (9, text.upper() + " more"),
        *((n, text) for n in range(10, 40)),
    ]

    actual_df = SimHash().deduplicate(
        with_conflicting_columns(make_corpus(spark, duplicate_rows + unique_rows))
    )
    expected_df = with_conflicting_columns(make_corpus(spark, unique_rows))
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())
