"""Test source mixing against a reference water-filling allocation that uses exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from blocktime.llm import queries
from blocktime.llm.mixing import Mix
from blocktime.session import create_local_dataframe
from blocktime.sources.formats import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    split_words,
)

SOURCE_SIZES = {
    "huge": 3000,
    "mid": 300,
    "small": 60,
    None: 20,
    "unweighted": 30,
    "negative": 5,
}
ROWS = [
    (10_000 * source_index + n, "word " * (n % 23), None, source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items(), start=1)
    for n in range(count)
]
ROWS += [(n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (99, None, None, "wordless"),
    ROWS[5],
    *((None, "no id " * n, None, "huge") for n in range(9)),
]
WEIGHTS = {
    "huge": 6,
    "mid": 2,
    "small": 9,
    None: 0.05,
    "odd": 7,
    "wordless": 4,
    "negative": -1,
    "absent": 50,
}


def reference_targets(sizes, weights, budget_share=1):
    targets, budget = dict.fromkeys(sizes, 0), budget_share * sum(sizes.values())
    uncapped = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    while uncapped:
        targets |= {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if targets[source] > 3 * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets


def assert_mix_matches_weights(report, rows, weights, budget_share=1):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    assert_same_rows(
        [(row.doc_id, row.size) for row in report],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in report:
        by_source[row.source].append(row)
    for source, target in reference_targets(sizes, weights, budget_share).items():
        source_rows, epochs = by_source[source], target / max(sizes[source], 1)
        assert [(sizes[source], pytest.approx(float(target)))] == list(
            {(row.source_size, row.target) for row in source_rows}
        )
        assert all(
            abs(row.copies - epochs) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(row.size for row in source_rows) + 1) / 2
        )


def plan_mix(spark, rows, **options):
    weights_df = create_local_dataframe(
        spark, [*WEIGHTS.items(), ("mid", None)], "source string, weight double"
    )
    return Mix.plan(
        with_conflicting_columns(make_corpus(spark, rows)), weights_df, **options
    )


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(spark, ROWS)


def test_query_assigns_source_weights_round_robin(spark, small_data):
    rows = (
        read_table(spark, small_data, "documents")
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
    weights = dict(zip(sorted({row.source for row in rows}), cycle([5, 2, 1])))
    assert_mix_matches_weights(
        queries.source_mix(spark, small_data).collect(), rows, weights
    )


def test_redistributes_excess_until_no_source_exceeds_cap(mix):
    report = mix.report().collect()
    assert_mix_matches_weights(report, ROWS, WEIGHTS)
    assert {row.source for row in report if row.target == 3 * row.source_size > 0} == {
        "small",
        "mid",
    }


def test_mixed_corpus_matches_reported_copy_counts(spark, mix):
    expected = Counter()
    for row in mix.report().collect():
        expected[row.doc_id, row.size] += row.copies
    mixed_df = mix.documents()

    assert mixed_df.columns == with_conflicting_columns(make_corpus(spark, [])).columns
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected
    )


def test_sampling_depends_on_seed_but_not_row_order(spark, mix):
    assert_same_rows(
        plan_mix(spark, ROWS[::-1]).report().collect(), mix.report().collect()
    )
    assert set(plan_mix(spark, ROWS, seed=1).report().collect()) != set(
        mix.report().collect()
    )


def test_oversized_budget_is_limited_by_source_caps(spark):
    assert_mix_matches_weights(
        plan_mix(spark, ROWS, budget_share=9).report().collect(),
        ROWS,
        WEIGHTS,
        budget_share=9,
    )
