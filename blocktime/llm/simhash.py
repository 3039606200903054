"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance.

Clustering shuffles only the fingerprints. They are deduplicated before the search, so even exact duplicates that
make up a third of the corpus add no more search cost than a single document.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from blocktime.errors import UsageError
from blocktime.llm.components import connected_components
from blocktime.llm.hamming_index import find_hamming_edges
from blocktime.llm.tasks import spare_name, apply_text_kernel
from blocktime.operators.joins import Dimension, join_lookup
from blocktime.operators.ranking import top_per_group
from blocktime.session import checkpoint

_HASHES_AT_ONCE = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null or blank text has fingerprint 0 and is clustered like any other.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise UsageError("shingle_words must be at least 1")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a bigint in which each bit is set if it is set in over half of the text's XXH64 shingle hashes."""

        def kernel(texts: list[bytes]) -> pa.Array:
            return pa.array(
                np.packbits(
                    [self._majority(text) for text in texts], bitorder="little"
                ).view("<i8")
            )

        return apply_text_kernel(text, kernel, "bigint")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, fingerprint and component_id (the smallest doc_id in the component) for each row.

        Duplicate rows are preserved. Rows with a null doc_id are clustered as usual, but component_id is null
        only if every doc_id in the component is. Other columns are ignored, and empty input produces empty output.
        """
        doc_fingerprints = checkpoint(
            documents.select("doc_id", self.fingerprint().alias("fingerprint"))
        )
        unique_fingerprints = checkpoint(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id"), count("*").alias("copies")
            )
        )
        components = connected_components(
            find_hamming_edges(unique_fingerprints, self.max_distance, self.segments)
        )
        roots = components.union(components.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
        # Most components are singletons, so only documents with duplicates need a lookup.
        duplicates = checkpoint(
            unique_fingerprints.join(roots, "fingerprint", "left")
            .filter("root IS NOT NULL OR copies > 1")
            .select(
                "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
            )
        )
        component_ids = duplicates.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        lookup = Dimension.of(
            join_lookup(duplicates, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            )
        )
        return lookup.joined_to(doc_fingerprints, ["fingerprint"]).select(
            "doc_id",
            "fingerprint",
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the canonical document (smallest doc_id) of each component, with all its columns.

        A doc_id is kept if any of its rows is canonical. If several rows share that doc_id, the one whose text
        sorts first is kept. Rows with a null doc_id cannot be matched by key and are always kept.
        """
        key = spare_name("id")
        rank_col = spare_name("place")
        keep = F.max(col("doc_id") == col("component_id"))
        by_id = (
            self.groups(documents)
            .dropna(subset="doc_id")
            .groupBy(col("doc_id").alias(key))
        )
        duplicates = Dimension.of(
            by_id.agg(keep.alias("leads"), count("*").alias("n")).filter(
                "NOT leads OR n > 1"
            )
        )
        repeated_ids = Dimension.of(duplicates.rows.filter("leads"))

        keyed_docs = documents.withColumn(key, col("doc_id"))
        deduplicated = duplicates.joined_to(keyed_docs, [key], "left_anti")
        if repeated_ids.size_bytes:
            top = top_per_group(
                repeated_ids.joined_to(keyed_docs, [key], "left_semi"),
                [key],
                ["text"],
                1,
                rank_col,
            )
            deduplicated = deduplicated.union(top.drop(rank_col))
        return deduplicated.drop(key)

    def _majority(self, text: bytes) -> np.ndarray:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_AT_ONCE].view(np.uint8),
                bitorder="little",
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return 2 * bit_counts > len(hashes)
