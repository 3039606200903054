"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. Any source that would be repeated more than
`max_epochs` times is capped, and the excess is redistributed to the others until no source exceeds its cap.

A source with a target of 2.4 times its size contributes every document twice. For the fractional epoch, documents
are sampled in seeded hash order until the target is met, with an error of at most half a document. The mix is thus
described by one row per source, and applying it never shuffles texts. Sources are never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from blocktime.errors import UsageError
from blocktime.llm.tasks import spare_name
from blocktime.operators.joins import Dimension
from blocktime.session import checkpoint

# Search for each source's cutoff using progressively longer hash prefixes, so no task has to sort a large source.
_PREFIX_SHIFTS = (54, 44, 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan of copies per document. The same rows and seed give the same mix under any partitioning."""

    _documents: DataFrame
    _sizes: DataFrame
    _quotas: Dimension
    _seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        *,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 42
    ) -> "Mix":
        """Allocate `budget_share` times the corpus word count by `weights`, a table of `source` and `weight`.

        Null is treated as a regular source. Sources with no words or no positive weight are excluded, and multiple
        weights for a source are summed. If the budget exceeds the combined caps, every weighted source is capped.
        Rows with a duplicate doc_id all count, and are sampled or dropped together; rows with a null doc_id are
        hashed by their text. Empty input gives an empty mix.
        """
        if budget_share < 0 or max_epochs < 1:
            raise UsageError(
                "budget_share cannot be negative, and max_epochs must be at least 1"
            )
        sizes = checkpoint(
            documents.select(
                "doc_id",
                "source",
                word_count().alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        valid = weights.select("source", col("weight").cast("double")).filter(
            "weight > 0 AND weight < double('inf')"
        )
        sources = checkpoint(
            sizes.select("source", "size")
            .unionByName(valid, allowMissingColumns=True)
            .groupBy("source")
            .agg(
                F.sum("size").alias("source_size"),
                coalesce(F.sum("weight"), lit(0.0)).alias("weight"),
            )
            .dropna(subset="source_size")
        )
        target_words = F.round("target").cast("bigint")
        source_size = greatest("source_size", lit(1))
        targets = sources.withColumn(
            "target", _water_filling_target(sources, budget_share, max_epochs)
        ).withColumns(
            {
                "epochs": call_function("div", target_words, source_size),
                "missing": target_words % source_size,
            }
        )
        quotas = _find_sampling_cutoffs(sizes, targets).joined_to(
            targets.drop("missing"), ["source"], null_safe=True
        )
        quota = struct(
            "source_size",
            "target",
            "epochs",
            "prefix",
            expr("2 * missing >= words").alias("inclusive"),
        )
        return cls(
            documents,
            sizes,
            Dimension.of(quotas.select("source", quota.alias("quota"))),
            seed,
        )

    def report(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target (per source), copies and taken (words) per input row."""
        copies = _copy_count(col("quota"), col("draw"))
        return self._quotas.joined_to(self._sizes, ["source"], null_safe=True).select(
            "doc_id",
            "source",
            "size",
            "quota.source_size",
            "quota.target",
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each row repeated by its copy count and all columns unchanged."""
        source_col, quota_col, copy_col = map(spare_name, ("source", "quota", "copy"))
        quotas = Dimension(
            self._quotas.rows.toDF(source_col, quota_col), self._quotas.size_bytes
        )
        joined = quotas.joined_to(
            self._documents.withColumn(source_col, col("source")),
            [source_col],
            null_safe=True,
        )
        repeats = array_repeat(
            lit(0), _copy_count(col(quota_col), _sampling_hash(self._seed))
        )
        return joined.withColumn(copy_col, explode(repeats)).drop(
            source_col, quota_col, copy_col
        )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))


def _copy_count(quota: Column, doc_hash: Column) -> Column:
    within_cutoff = (doc_hash < quota["prefix"]) | (
        (doc_hash == quota["prefix"]) & quota["inclusive"]
    )
    return (quota["epochs"] + when(within_cutoff, 1).otherwise(0)).cast("int")


def _water_filling_target(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Compute each source's target by raising the level (words per unit weight) until no more sources are capped."""
    weight = col("weight")
    cap = col("source_size").cast("double") * max_epochs
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return when(weight > 0, cap).otherwise(0.0)
        if num_capped == prev_num_capped:
            return least(weight * level, cap)
        level = max(
            level, (budget_share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> Dimension:
    """Find the hash cutoff (`prefix`) at which each source's fractional epoch ends.

    `words` is the word count at the cutoff hash, and `missing` is how many of those are needed to meet the target.
    """
    cutoffs = Dimension.of(targets.select("source", "missing"))
    is_candidate = col("size") > 0
    for shift in _PREFIX_SHIFTS:
        prefix = shiftright("draw", shift)
        buckets = (
            cutoffs.joined_to(sizes, ["source"], "inner", null_safe=True)
            .filter(is_candidate)
            .groupBy("source", "missing", prefix.alias("prefix"))
            .agg(F.sum("size").alias("words"))
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("prefix")
        ) - col("words")
        remaining = buckets.withColumn("missing", col("missing") - preceding_words)
        cutoffs = Dimension.of(remaining.filter("missing >= 0 AND missing < words"))
        is_candidate = prefix == col("prefix")
    return cutoffs
