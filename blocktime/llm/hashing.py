"""Vectorized hash functions over uint64 arrays. Results are deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np

from blocktime.llm.arrays import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Words never contain spaces, so after an XOR with this value a zero byte can only be padding.
_SPACES = np.uint64(int.from_bytes(b" " * 8, "little"))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer. It is bijective, so distinct values never collide."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Return `count` seeded odd multipliers. Each permutes the hash space and so acts as one hash function."""
    return (
        mix64(
            np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + np.uint64(seed % 2**64)
        )
        | 1
    )


def tuple_hashes(tuples: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each row in a matrix of unsigned integers."""
    hashes = np.ones(len(tuples), np.uint64)
    for column in tuples.T:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return mix64(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values. Return an empty array if the input is shorter than `width`."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    return tuple_hashes(np.lib.stride_tricks.sliding_window_view(values, width))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the hash of every word, of any length, and the word count per text."""
    joined = b" ".join([*texts, b" " * 8])
    content = np.frombuffer(joined, np.uint8)
    in_word = (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    # Read each word in 8-byte blocks, hash each block salted with its position, and sum the results.
    block_view = np.ndarray(len(content) - 7, "<u8", joined, strides=1)
    lengths = ends - starts

    def hash_blocks(
        offsets: np.ndarray, remaining: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        blocks = block_view[offsets]
        blocks ^= _SPACES
        blocks &= _LOW_BYTE_MASKS.take(np.minimum(remaining, 8))
        blocks += salts
        return mix64(blocks)

    hashes = hash_blocks(starts, lengths, GOLDEN_RATIO_64)
    # Most words fit in a single block.
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths.take(long_words) - 1) >> 3
    word_idx = np.repeat(long_words, extra_blocks)
    block_idx = concat_ranges(1, extra_blocks)
    offsets = starts[word_idx] + 8 * block_idx
    remaining = lengths.take(word_idx) - 8 * block_idx
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            offsets, remaining, (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
        ),
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )
