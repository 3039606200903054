"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) for scoring texts.

Each state is a context of preceding words, and its parent is that context without its oldest word. The root is
the empty context, with add-one smoothing over the training vocabulary plus one unknown word. Every other state
assigns a discounted frequency to each word that followed it at least `min_count` times, and backs off to its
parent to distribute the remaining probability mass. A context is retained if its distribution diverges enough from
its parent's, or if it is a suffix of one that does. Each token is scored using its longest retained context.

The tree is a distributed table that grows with the corpus and never has to fit in memory. Each parent-to-child
step is stored as a log probability ratio, so the steps from the root sum to the log probability in the longest
suffix state, regardless of which task looks up each step.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from blocktime.errors import UsageError
from blocktime.llm.gram_counts import START, count_grams
from blocktime.llm.tree_walk import BROADCAST_GRAMS, walk_texts
from blocktime.operators.joins import join_lookup
from blocktime.session import checkpoint

DISCOUNT = 0.5


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `states` holds the key, parent, depth, count and divergence of each retained context. `grams` maps each n-gram
    key to its score contribution per occurrence: its `word_count` (unigrams only) and its `step`.
    """

    states: DataFrame
    grams: DataFrame
    max_depth: int
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        max_depth: int = 3,
        min_count: int = 5,
        min_gain: float = 3.0
    ) -> "SuffixTree":
        """Fit contexts of up to `max_depth` words on the full text of every row, including duplicates.

        A context passes the divergence test if its log-likelihood gain (its count times its Kullback-Leibler
        divergence from its parent) is at least `min_gain` nats per stored word.
        """
        if max_depth < 0 or min_count < 1:
            raise UsageError(
                "max_depth cannot be negative, and min_count must be at least 1"
            )
        counts = count_grams(documents, max_depth + 1, min_count)
        unigrams = counts.filter("length = 1")
        words = unigrams.filter(col("key") != START)
        num_tokens, vocab_size = words.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()

        is_frequent = col("count") >= min_count
        suffixes = counts.filter(is_frequent).selectExpr(
            "key AS suffix", "count AS suffix_count"
        )
        higher_order = checkpoint(
            join_lookup(counts.filter("length > 1"), suffixes, ["suffix"]),
            free_shuffles=True,
        )
        first_order = unigrams.filter(is_frequent).withColumn(
            "suffix_count", lit(num_tokens + vocab_size + 1)
        )
        # P(word | state) is the word's mass in that state divided by the state's count.
        entries = higher_order.withColumns(
            {
                "mass": col("count") - DISCOUNT,
                "parent_mass": col("suffix_count")
                + when(col("length") == 2, 1.0).otherwise(-DISCOUNT),
            }
        )
        states = _prune_states(
            _build_candidate_states(entries, first_order.unionByName(higher_order)),
            max_depth,
            min_gain,
        )

        # Entering a state adds its backoff weight; words stored in that state then add a correction.
        backoff_ratios = states.selectExpr("key AS context", "rest_ratio")
        contributions = (
            words.selectExpr("key", "count", "count AS word_count", "0D AS step")
            .union(
                states.selectExpr(
                    "key", "count", "0L", "log10(rest_ratio * parent_count / count)"
                )
            )
            .union(
                join_lookup(entries, backoff_ratios, ["context"], "inner").selectExpr(
                    "key", "count", "0L", "log10(mass / parent_mass / rest_ratio)"
                )
            )
        )
        ngrams = contributions.groupBy("key").agg(
            F.max("count").alias("count"),
            F.max("word_count").alias("word_count"),
            F.sum("step").alias("step"),
        )
        state_summary = states.select("key", "parent", "depth", "count", "divergence")
        return cls(
            state_summary,
            checkpoint(ngrams, free_shuffles=True),
            max_depth,
            num_tokens,
            vocab_size,
        )

    def score(
        self, documents: DataFrame, broadcast_grams: int = BROADCAST_GRAMS
    ) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for each row.

        Tokens are all the words in the text plus an end token, so a null or empty text has one token. `score` is
        their log10 probability under the full tree, and `base_score` under the root only. Duplicate rows and null
        ids are scored as usual, and other columns are ignored. A tree with no training tokens scores every text
        as 0. `broadcast_grams` affects only the query plan, not the result.
        """
        totals = walk_texts(documents, self.grams, self.max_depth + 1, broadcast_grams)
        base = col("log_counts") - col("n_tokens") * math.log10(
            self.train_tokens + self.vocabulary_size + 1
        )
        return totals.withColumns(
            {"base_score": base, "score": base + col("steps")}
        ).drop("log_counts", "steps")


def _build_candidate_states(entries: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each context that stores at least one word, with its KL divergence from its parent in nats per token."""
    context_stats = entries.groupBy(col("context").alias("key")).agg(
        count("*").alias("stored_words"),
        F.sum("count").alias("stored_count"),
        F.sum("mass").alias("mass"),
        F.sum("parent_mass").alias("parent_mass"),
        expr("sum(count * ln(mass / parent_mass))").alias("stored_gain"),
    )
    nodes = contexts.selectExpr(
        "key",
        "suffix AS parent",
        "length AS depth",
        "count",
        "suffix_count AS parent_count",
    )
    divergence = "(stored_gain + (count - stored_count) * ln(rest_ratio)) / count + ln(parent_count / count)"
    return (
        context_stats.join(nodes, "key")
        .withColumn("rest_ratio", expr("(count - mass) / (parent_count - parent_mass)"))
        .select(
            *nodes.columns,
            "stored_words",
            "rest_ratio",
            expr(divergence).alias("divergence")
        )
    )


def _prune_states(candidates: DataFrame, max_depth: int, min_gain: float) -> DataFrame:
    """Keep the candidates that pass the divergence test, along with their ancestors."""
    candidates = checkpoint(candidates, free_shuffles=True)
    meets_min_gain = col("count") * col("divergence") >= min_gain * col("stored_words")
    states = level_states = candidates.filter(
        meets_min_gain & (col("depth") == max_depth)
    )
    for depth in range(max_depth - 1, 0, -1):
        parent_keys = level_states.selectExpr(
            "parent AS key", "true AS is_parent"
        ).distinct()
        level_candidates = candidates.filter(col("depth") == depth).join(
            parent_keys, "key", "left"
        )
        level_states = level_candidates.filter(meets_min_gain | col("is_parent")).drop(
            "is_parent"
        )
        states = states.unionByName(level_states)
    return checkpoint(states, free_shuffles=True)
