"""Document quality classification with a byte-level convolutional network trained on labelled documents.

The network is fitted on a bounded sample collected by Spark. Scoring processes each full text in the scan tasks,
without a shuffle, and uses the text as its only feature.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from blocktime.errors import UsageError
from blocktime.llm.arrays import (
    binary_array,
    concat_bytes,
    concat_ranges,
    start_offsets,
)
from blocktime.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from blocktime.llm.tasks import apply_text_kernel


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts from 0 to 1. If there was no training data, `network` is None and every text scores 0.5."""

    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        sample_documents: int = 8192,
        chunks_per_document: int = 8,
        steps: int = 800,
        batch_size: int = 32,
        learning_rate: float = 0.02,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on the documents that `labels` (doc_id, quality) marks as high (1) or low (0) quality.

        Samples up to `sample_documents` documents by hash and takes up to `chunks_per_document` evenly spaced
        chunks from each (8 MB by default). Null ids and other label values are ignored. A doc_id duplicated in
        either table is used once, with the mean of its labels.
        """
        if min(sample_documents, chunks_per_document, steps, batch_size) < 1:
            raise UsageError(
                "The sample, its chunks, the steps and the batches must each number at least 1"
            )
        mean_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        matched_labels = mean_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(
            xxhash64(lit(seed), "doc_id"), "doc_id"
        ).limit(sample_documents)
        sampled_chunks = apply_text_kernel(
            "text", partial(_sample_chunks_evenly, most=chunks_per_document), "binary"
        )
        sample = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", sampled_chunks.alias("chunks"))
            .groupBy("doc_id", "label")
            .agg(F.min("chunks").alias("chunks"))
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(sample):
            return cls(None)
        content, sizes = concat_bytes(sample["chunks"].to_pylist())
        examples = (
            content.reshape(-1, CHUNK_BYTES),
            sizes // CHUNK_BYTES,
            sample["label"].to_numpy(),
        )
        return cls(
            train(
                *examples,
                steps=steps,
                batch_size=batch_size,
                rate=learning_rate,
                seed=seed,
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality.

        A null or empty text is scored as one chunk of padding.
        """
        network = self.network
        if network is None:
            return lit(0.5)
        return apply_text_kernel(
            text,
            lambda texts: pa.array(network.probabilities(*chunk_texts(texts))),
            "double",
        )

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving duplicates and all columns."""
        return documents.filter(self.score() >= min_score)


def _sample_chunks_evenly(texts: list[bytes], most: int) -> pa.Array:
    chunks, counts = chunk_texts(texts)
    n_samples = np.minimum(counts, most)
    indices = (
        (2 * concat_ranges(0, n_samples) + 1)
        * np.repeat(counts, n_samples)
        // np.repeat(2 * n_samples, n_samples)
    )
    return binary_array(
        chunks[np.repeat(start_offsets(counts), n_samples) + indices].ravel(),
        n_samples * CHUNK_BYTES,
    )
