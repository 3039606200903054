"""Test the distributed suffix tree against a dict-based reference that looks up the longest suffix state."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log, log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from blocktime.llm import gram_counts, key_filter, queries
from blocktime.llm.hashing import word_hashes
from blocktime.llm.suffix_tree import DISCOUNT, SuffixTree
from blocktime.sources.formats import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    split_words,
)

START, END, UNKNOWN = "start", "end", "unknown"


def extract_context_word_pairs(text, depth):
    symbols = [START, *split_words(text), END]
    return [
        (tuple(symbols[max(0, i - depth) : i]), symbols[i])
        for i in range(1, len(symbols))
    ]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth=3, min_count=5, min_gain=3.0):
        self.depth = max_depth
        self.followers = defaultdict(Counter)
        for history, word in (
            pair
            for text in texts
            for pair in extract_context_word_pairs(text, max_depth)
        ):
            for start in range(len(history) + 1):
                self.followers[history[start:]][word] += 1
        self.words = self.followers.pop((), Counter())
        self.root_total = self.words.total() + len(self.words) + 1
        self.stored = {
            context: {
                word: (count - DISCOUNT) / counts.total()
                for word, count in counts.items()
                if count >= min_count
            }
            for context, counts in self.followers.items()
        }
        self.backoff = cache(self.backoff)
        selected = [
            context
            for context, words in self.stored.items()
            if words and self.gain(context) >= min_gain * len(words)
        ]
        self.states = {
            context[start:] for context in selected for start in range(len(context))
        }

    def gain(self, context):
        counts = self.followers[context].items()
        return sum(
            count * log(self.chance(context, word) / self.chance(context[1:], word))
            for word, count in counts
        )

    def backoff(self, context):
        stored_probs = self.stored[context]
        return (1 - sum(stored_probs.values())) / (
            1 - sum(self.chance(context[1:], word) for word in stored_probs)
        )

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 1) / self.root_total
        return self.stored[context].get(word) or self.backoff(context) * self.chance(
            context[1:], word
        )

    def longest_state(self, history):
        return next(
            (
                history[start:]
                for start in range(len(history))
                if history[start:] in self.states
            ),
            (),
        )

    def score(self, text):
        pairs = extract_context_word_pairs(text, self.depth)
        base_score = sum(log10(self.chance((), word)) for _, word in pairs)
        score = sum(
            log10(self.chance(self.longest_state(history), word))
            for history, word in pairs
        )
        return (
            len(pairs),
            sum(word in self.words for _, word in pairs),
            base_score,
            score,
        )


def assert_scores_match(actual, rows, reference_tree):
    actual, rows = (
        sorted(records, key=lambda row: str(row[0])) for records in (actual, rows)
    )
    assert [row[0] for row in actual] == [row[0] for row in rows]
    for scored_row, (_, text) in zip(actual, rows):
        assert scored_row[1:] == pytest.approx(reference_tree.score(text), rel=1e-9)


def echoing(seed):
    """Generate random text with `first second x first` patterns, which a one-word context cannot predict."""
    rng, words = Random(seed), []
    for _ in range(40):
        first, second = rng.choices("abc", k=2)
        words += (
            [first, second, "x", first]
            if rng.random() < 0.5
            else [first, f"rare{rng.randrange(400)}"]
        )
    return " ".join(words)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, small_data
):
    rows = read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    held_out_ids = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference_tree = ReferenceSuffixTree(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    actual = queries.language_model_scores(spark, small_data).collect()

    assert_scores_match(
        [(row.doc_id, *row[2:4], row.base_score, row.score) for row in actual],
        rows,
        reference_tree,
    )
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual} == {reference_tree.words.total()}
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_edge_case_scores_are_independent_of_broadcast_and_filter_size(
    spark, monkeypatch
):
    train_rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        *((n, echoing(n)) for n in range(20, 80)),
        *[(None, "Two words")] * 6,
    ]
    test_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, echoing(1)),
        (99, echoing(2)),
        (99, echoing(2)),
    ]
    reference_tree = ReferenceSuffixTree(text for _, text in train_rows)
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    tree = SuffixTree.fit(with_conflicting_columns(make_corpus(spark, train_rows)))

    assert Counter(row.depth for row in tree.states.collect()) == Counter(
        map(len, reference_tree.states)
    )
    assert (b"a", b"b", b"x") in reference_tree.states and (
        b"a",
        b"x",
        b"a",
    ) not in reference_tree.states
    for broadcast_grams in (0, 40, 10_000):
        actual_df = tree.score(
            with_conflicting_columns(make_corpus(spark, test_rows)),
            broadcast_grams=broadcast_grams,
        )
        assert_scores_match(actual_df.collect(), test_rows, reference_tree)


def test_probabilities_sum_to_one_for_every_state():
    reference_tree = ReferenceSuffixTree(map(echoing, range(60)))
    for state in [(), *reference_tree.states]:
        assert sum(
            reference_tree.chance(state, word)
            for word in [*reference_tree.words, UNKNOWN]
        ) == pytest.approx(1)


def test_ngram_counts_are_exact_across_shards(spark):
    texts = [echoing(n) for n in range(50)]
    bigrams = Counter(
        (*history[-1:], word)
        for text in texts
        for history, word in extract_context_word_pairs(text, 1)
    )
    counts_df = gram_counts.count_grams(
        make_corpus(spark, list(enumerate(texts))), 2, 3, text_bytes_per_shard=2000
    )
    expected = [(count,) for count in bigrams.values() if count >= 3]
    assert_same_rows(counts_df.filter("length = 2").select("count").collect(), expected)


def test_tree_fit_on_empty_corpus_scores_zero(spark):
    tree = SuffixTree.fit(make_corpus(spark, []), max_depth=1)
    assert tree.score(make_corpus(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(make_corpus(spark, [])).collect() == []


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(5000).select(xxhash64("id").alias("key"))
    membership_filter = key_filter.KeyFilter.of(keys_df)

    assert membership_filter.may_hold(
        keys_df.toArrow()["key"].to_numpy().view(np.uint64)
    ).all()
    assert (
        membership_filter.may_hold(
            np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
        ).mean()
        < 0.02
    )


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = Random(1)
    texts = [
        bytes(rng.choices(b"aaaaaaaaab\0 \n", k=rng.randrange(60))) for _ in range(3000)
    ]
    words = [word for text in texts for word in text.split()]
    hashes, counts = word_hashes(texts)

    assert counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_keys_differing_only_in_low_bits_are_counted_separately():
    keys = np.random.default_rng(1).choice(
        np.array([1, 2, 3, 2**63, 2**63 + 1, 2**40], np.uint64), 1000
    )
    key_indices, counts = gram_counts._count_key_runs(keys)

    assert sorted(np.repeat(keys[key_indices], counts)) == sorted(keys)
    assert (keys[key_indices] == 2**40).sum() == 1
