"""BBHash: minimal perfect hashing with multi-level bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the remaining keys into an array of two bits per key and sets the bits hit by exactly one key.
Colliding keys move to the next level. A key's slot is the rank of its bit (the number of set bits before it), so
n keys map to slots 0 to n - 1, at a cost of about 3.3 bits and 1.6 probes per key.
"""

import numpy as np

from blocktime.errors import UsageError
from blocktime.llm.arrays import start_offsets
from blocktime.llm.hashing import mix64, odd_multipliers

_WORD = np.dtype("<u8")
_KEYS_PER_WORD = 32


class PerfectHash:
    """Maps each key in a fixed uint64 set to a unique slot. Unknown keys map to an arbitrary slot or -1."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray) -> None:
        self._level_words = level_words.astype(np.int64)
        self._bits = bits
        self._ranks = start_offsets(np.bitwise_count(bits).astype(np.int64))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        if not np.diff(np.sort(keys)).all():
            raise UsageError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            num_words = -(-len(keys) // _KEYS_PER_WORD)
            positions = _bit_positions(keys, len(levels), num_words)
            hit_counts = np.bincount(positions, minlength=64 * num_words)
            levels.append(np.packbits(hit_counts == 1, bitorder="little").view(_WORD))
            keys = keys[hit_counts[positions] > 1]
        return cls(
            np.array([len(level) for level in levels]),
            np.concatenate([np.empty(0, _WORD), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        words = np.frombuffer(data, _WORD)
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, each level's word count, then the bit arrays."""
        return (
            np.append(len(self._level_words), self._level_words).astype(_WORD).tobytes()
            + self._bits.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (word_offset, num_words) in enumerate(
            zip(start_offsets(self._level_words), self._level_words)
        ):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, int(num_words))
            word = word_offset + (positions >> 6)
            mask = np.uint64(1) << (positions & 63).view(np.uint64)
            is_set = self._bits[word] & mask != 0
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(self._bits[word] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (mix64(keys ^ odd_multipliers(1, level)) % np.uint64(64 * num_words)).view(
        np.int64
    )
