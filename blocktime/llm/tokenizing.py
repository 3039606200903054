"""Encode text as token ids using a vocabulary file from the `tokenizers` library.

A byte-level BPE tokenizer spends most of its time on words it has already seen. Its split pattern never lets a
token cross certain boundaries, such as the end of a word. Texts are therefore split at those boundaries, only pieces
missing from the worker's cache are passed to the library, and the ids are reassembled. The result is identical to
encoding the full text. Other tokenizer types always encode the full text.
"""

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blocktime.errors import ConfigurationError, UsageError
from blocktime.llm.arrays import (
    binary_array,
    concat_bytes,
    concat_ranges,
    start_offsets,
)

# The dtype of token ids in operator output. Decode the binary with `numpy.frombuffer(ids, TOKEN_ID)`.
TOKEN_ID = np.dtype("<u4")
TOKENIZER_SLICE_BYTES = 1 << 20

_CACHED_PIECES = 300_000
_CACHED_PIECE_BYTES = 48
_PIECES_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and end-of-document token id. Serialized to workers, so they don't need the file."""

    definition: str = field(repr=False)
    end_id: int
    id_type: str

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                "Give the folder of the tokenizer file, or set TOKENIZER_DIR"
            )
        if not 0 <= end_id < 2**32:
            raise UsageError("end_id must be an unsigned 32-bit number")
        definition = Path(folder, name).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated ids and per-text token counts. Appends `end_id` to each text, but no other token."""
        ids, lengths = _get_encoder(self.definition).encode(texts)
        return (
            np.insert(ids.astype(self.id_type), np.cumsum(lengths), self.end_id),
            lengths + 1,
        )


class _Encoder:
    def __init__(self, definition: str) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_standard_byte_bpe(json.loads(definition))
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        is_splittable = [
            self._can_cut and not any(token in text for token in self._added)
            for text in texts
        ]
        encoded = iter(
            self._by_pieces(
                [text for text, split in zip(texts, is_splittable) if split]
            )
        )
        ids, sizes = concat_bytes(
            [
                next(encoded) if split else self._whole(text)
                for text, split in zip(texts, is_splittable)
            ]
        )
        return ids.view(TOKEN_ID), sizes // TOKEN_ID.itemsize

    def _whole(self, text: bytes) -> bytes:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            TOKEN_ID,
        ).tobytes()

    def _by_pieces(self, texts: list[bytes]) -> list[bytes]:
        content, sizes = concat_bytes(texts)
        split_points = _find_safe_split_points(content, start_offsets(sizes)[sizes > 0])
        # Arrow's default allocator would retain the hash table's memory.
        pool = pa.system_memory_pool()
        pieces = pc.dictionary_encode(
            binary_array(content, np.diff(split_points, append=len(content))),
            memory_pool=pool,
        )
        dict_ids, dict_sizes = concat_bytes(
            self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        dict_token_counts = dict_sizes // TOKEN_ID.itemsize
        dict_indices = pieces.indices.to_numpy()
        token_counts = dict_token_counts[dict_indices]
        ids = dict_ids.view(TOKEN_ID)[
            concat_ranges(start_offsets(dict_token_counts)[dict_indices], token_counts)
        ]
        ends = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(split_points, np.cumsum(sizes))
        ]
        return binary_array(ids, np.diff(ends, prepend=0)).to_pylist()

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > _CACHED_PIECES:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - _CACHED_PIECES * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_each([pieces[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = ids
            if len(pieces[i]) <= _CACHED_PIECE_BYTES:
                self._known[pieces[i]] = ids
        return encoded

    def _encode_each(self, pieces: list[bytes]) -> np.ndarray:
        words = [piece.decode() for piece in pieces]
        batches = (
            [words[start : start + _PIECES_PER_CALL]]
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        encoded_batches = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), TOKEN_ID)
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.cumsum(list(map(len, pieces))),
            "right",
        )
        return binary_array(ids, np.diff(ends, prepend=0)).to_numpy(
            zero_copy_only=False
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker's shared encoder, so its cache is reused across tasks."""
    return _Encoder(definition)


def _is_standard_byte_bpe(settings: dict) -> bool:
    """Check for plain byte-level BPE with the standard split pattern, where each token character is one byte."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        not settings.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _find_safe_split_points(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return byte offsets where the split pattern always starts a new match, regardless of the wider context."""

    def in_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
        return (values >= ord(low)) & (values <= ord(high))

    left, right = content[:-1], content[1:]
    is_split_point = np.zeros(len(content), bool)
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_non_whitespace = (
        in_range(right, "!", "~")
        | in_range(right, "\xc3", "\xe0")
        | in_range(right, "\xe4", "\xf4")
    )
    is_split_point[:-1] = (left == ord(" ")) & is_non_whitespace
    is_split_point[1:] |= in_range(left, "!", "~") & (right == ord("\n"))
    is_split_point[1:] |= in_range(left | 0x20, "a", "z") & in_range(right, "!", "@")
    is_split_point[text_starts] = True
    return np.flatnonzero(is_split_point)
