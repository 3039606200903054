"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019): locality-sensitive hashing for edit distance.

Standard MinHash treats a text as a set, so it cannot distinguish it from a reordered or repeated copy. Order MinHash
tags each k-mer with its occurrence index to capture repetition. Each hash function then selects the tagged k-mers
with the smallest hashes, and these are hashed together *in text order* to capture ordering.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence, size, substring, transform, when

from blocktime.errors import UsageError
from blocktime.llm.arrays import binary_array, run_starts, concat_ranges
from blocktime.llm.hashing import mix64, odd_multipliers, tuple_hashes, window_hashes
from blocktime.llm.tasks import apply_text_kernel

_COMPONENT = np.dtype("<u4")
_PAD_BYTE = b"\xff"
_RANKS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `components` hashes, each covering `tuple_size` k-mers of `kmer_bytes` UTF-8 bytes.

    `fingerprint` and `likeness` return column expressions, so they need no shuffle and preserve all rows and columns.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    components: int = 64
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.kmer_bytes, self.tuple_size, self.components) < 1:
            raise UsageError("kmer_bytes, tuple_size and components must be at least 1")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return a deterministic binary fingerprint of the full text, with four bytes per component.

        Null is treated as empty. A text too short for one tuple is padded, so it only matches exact duplicates.
        Memory usage scales with text length, not with length times components.
        """

        def kernel(texts: list[bytes]) -> pa.Array:
            signatures = np.concatenate([self.signature(text) for text in texts])
            return binary_array(signatures, np.full(len(texts), self.components))

        return apply_text_kernel(text, kernel, "binary")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching components in two fingerprints (0 to 1), or null if either is null."""
        width = _COMPONENT.itemsize
        positions = sequence(lit(1), lit(self.components * width), lit(width))

        def count_matches(pair: Column) -> Column:
            matches = F.filter(
                positions,
                lambda i: substring(pair[0], i, width) == substring(pair[1], i, width),
            )
            return when(pair[0].isNotNull() & pair[1].isNotNull(), size(matches))

        # Bind the pair to a lambda variable so each side is evaluated once, even if it is a `fingerprint` call.
        return transform(array(array(left, right)), count_matches)[0] / self.components

    def signature(self, text: bytes) -> np.ndarray:
        """Compute the fingerprint components for a single text."""
        padded = text.ljust(self.kmer_bytes + self.tuple_size - 1, _PAD_BYTE)
        kmers = window_hashes(
            np.frombuffer(padded, np.uint8).astype(np.uint64), self.kmer_bytes
        )
        positions = self._smallest(_hash_with_occurrence_index(kmers))
        positions.sort(axis=1)
        return tuple_hashes(kmers[positions]).astype(_COMPONENT)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return odd_multipliers(self.components, self.seed).astype(np.uint32)

    def _smallest(self, kmer_hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` lowest-ranked k-mers for each hash function."""
        positions = np.empty((self.components, self.tuple_size), np.intp)
        batch_size = max(1, _RANKS_PER_BATCH // len(kmer_hashes))
        for start in range(0, self.components, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * kmer_hashes
            row_indices = np.arange(len(ranks))
            for tuple_index in range(self.tuple_size):
                positions[start : start + batch_size, tuple_index] = min_positions = (
                    ranks.argmin(axis=1)
                )
                ranks[row_indices, min_positions] = 2**32 - 1
        return positions


def _hash_with_occurrence_index(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its zero-based occurrence index."""
    # Store the position in the low bits of each hash so a single sort groups equal k-mers in text order.
    position_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    sorted_keys = np.sort(
        kmers & ~position_mask | np.arange(len(kmers), dtype=np.uint64)
    )
    run_lengths = np.diff(run_starts(sorted_keys & ~position_mask), append=len(kmers))
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[(sorted_keys & position_mask).view(np.int64)] = concat_ranges(
        0, run_lengths
    )
    return mix64(kmers + occurrence_indices).astype(np.uint32)
