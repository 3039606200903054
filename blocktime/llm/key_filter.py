"""A size-bounded Bloom filter over a table's hashed keys, used to drop non-matching rows before a shuffle."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
# Three 6-bit fields of the key select bits within a 64-bit word, and the higher bits select the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of at most 16 MB. It has no false negatives; huge tables only raise the false positive rate."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        """Build a filter from the `key` column, which must contain well-mixed 64-bit hashes."""
        num_words = min(1 << (df.count() // _KEYS_PER_WORD).bit_length(), MAX_WORDS)
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        word_idx = shiftright("key", _WORD_SHIFT).bitwiseAND(num_words - 1).cast("int")
        nonzero_words = (
            df.groupBy(word_idx.alias("word"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.uint64)
        words[nonzero_words["word"].to_numpy()] = (
            nonzero_words["bits"].to_numpy().view(np.uint64)
        )
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each unsigned key for membership. False means the key is definitely not in the table."""
        words = self.words.take(
            (keys >> _WORD_SHIFT & len(self.words) - 1).view(np.int64)
        )
        all_bits_set = np.ones_like(keys)
        bit = np.empty_like(keys)
        for shift in _BIT_SHIFTS:
            np.right_shift(keys, shift, out=bit)
            bit &= 63
            all_bits_set &= np.right_shift(words, bit, out=bit)
        return all_bits_set.astype(bool)
