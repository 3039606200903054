"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates of similar length share a band index. Its windows overlap by half, so a notice fits entirely in one
window even with 25% more words. A window that meets the containment threshold has a known minimum Jaccard
similarity with the template, and each index uses enough bands to keep the false negative rate within a small,
configured bound. Templates that share a band with a window are then verified by exact shingle containment.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blocktime.errors import UsageError
from blocktime.llm.arrays import start_offsets
from blocktime.llm.hashing import (
    odd_multipliers,
    tuple_hashes,
    window_hashes,
    word_hashes,
)
from blocktime.llm.license_templates import STANDARD_TEMPLATES, Template
from blocktime.llm.tasks import apply_text_kernel

ROWS_PER_BAND = 2

_MATCHES_TYPE = "array<struct<license: string, category: string, containment: double, start: bigint, end: bigint>>"
_INSERTION_MARGIN = 1.25
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Latin-1 symbols (e.g. the copyright sign and no-break space) and general punctuation (e.g. dashes and curly quotes).
_WIDE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")


class _CompiledTemplate(NamedTuple):
    template: Template
    shingles: np.ndarray
    needed: int


class _TemplateMatch(NamedTuple):
    """A verified match. `first` and `last` are the positions bounding the shortest span with all shared shingles."""

    pattern: _CompiledTemplate
    shared: int
    first: int
    last: int

    @property
    def precedence(self) -> tuple:
        missing = len(self.pattern.shingles) - self.shared
        return (
            missing - self.shared,
            self.last - self.first,
            self.pattern.template,
            self.first,
        )


def min_band_count(similarity: float, miss_probability: float) -> int:
    """Return the fewest bands that keep the false negative rate within `miss_probability` at a Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class _BandIndex:
    """An LSH index of the templates that fit in `stride` shingles. Windows are two strides long."""

    def __init__(
        self,
        stride: int,
        patterns: list[_CompiledTemplate],
        miss_probability: float,
        seed: int,
    ) -> None:
        self._stride, self._patterns = stride, patterns
        self._least_needed = min(pattern.needed for pattern in patterns)
        min_similarity = min(
            p.needed / (2 * stride + len(p.shingles) - p.needed) for p in patterns
        )
        self._multipliers = odd_multipliers(
            ROWS_PER_BAND * min_band_count(min_similarity, miss_probability), seed
        )
        self._table: dict[int, list[int]] = {}
        for pattern_idx, pattern in enumerate(patterns):
            for band in self._bands(pattern.shingles):
                self._table.setdefault(band, []).append(pattern_idx)

    def hits(
        self, shingles: np.ndarray, known_positions: np.ndarray
    ) -> Iterator[_TemplateMatch]:
        """Yield the verified matches in one text. `known_positions` indexes its shingles that occur in any template."""
        counts = np.bincount(known_positions // self._stride)
        # Skip hashing windows with too few known shingles, since they would fail verification.
        for window_idx in np.flatnonzero(
            counts + np.append(counts[1:], 0) >= self._least_needed
        ).tolist():
            start = window_idx * self._stride
            window = shingles[start : start + 2 * self._stride]
            for candidate in {
                idx
                for band in self._table.keys() & self._bands(window)
                for idx in self._table[band]
            }:
                if match := _verify_match(self._patterns[candidate], window, start):
                    yield match

    def _bands(self, shingles: np.ndarray) -> list[int]:
        signature = (shingles[:, None] * self._multipliers).min(axis=0)
        return tuple_hashes(signature.reshape(-1, ROWS_PER_BAND)).tolist()


class LicenseScanner:
    """Finds spans that contain at least `min_containment` of a template's shingles, each `shingle_words` words long.

    Matching ignores ASCII case, punctuation, comment markers and line breaks. The false negative rate is at most
    `miss_probability`. When similar templates match the same span, the best match is kept, with ties broken by
    license name. Templates are serialized with the tasks, so no shuffle is needed.
    """

    def __init__(
        self,
        templates: Sequence[Template] = STANDARD_TEMPLATES,
        *,
        shingle_words: int = 3,
        min_containment: float = 0.8,
        miss_probability: float = 1e-6,
        seed: int = 42,
    ) -> None:
        if (
            shingle_words < 1
            or not 0 < min_containment <= 1
            or not 0 < miss_probability < 1
            or not templates
        ):
            raise UsageError(
                "Give templates, shingle_words from 1, and a containment and probability between 0 and 1"
            )
        self._shingle_words = shingle_words
        by_stride = defaultdict(list)
        for template in templates:
            shingles = window_hashes(
                word_hashes([_normalize_text(template.text.encode())])[0], shingle_words
            )
            if not len(shingles):
                raise UsageError(
                    f"A template of {template.license} has fewer than {shingle_words} words"
                )
            distinct = np.unique(shingles)
            stride = 1 << math.ceil(math.log2(_INSERTION_MARGIN * len(shingles)))
            by_stride[stride].append(
                _CompiledTemplate(
                    template,
                    distinct,
                    math.ceil(round(min_containment * len(distinct), 9)),
                )
            )
        self._scales = [
            _BandIndex(stride, patterns, miss_probability, seed)
            for stride, patterns in by_stride.items()
        ]
        all_shingles = np.concatenate(
            [
                pattern.shingles
                for patterns in by_stride.values()
                for pattern in patterns
            ]
        )
        self._familiar = pd.Index(np.unique(all_shingles))

    def matches(self, text: Column | str = "text") -> Column:
        """Return an array of all notices in text order, each with license, category, containment, start and end.

        `text[start:end]` is the matched span, with offsets in code points. Null or empty text gives an empty array.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))
        return apply_text_kernel(
            text, lambda texts: pa.array(self.find(texts), arrow_type), _MATCHES_TYPE
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace the columns `license_matches` and `licenses` (the sorted, distinct license names).

        All rows are preserved, including duplicates, regardless of their other columns.
        """
        matched = documents.withColumn("license_matches", self.matches())
        return matched.withColumn(
            "licenses", array_sort(array_distinct("license_matches.license"))
        )

    def find(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return the notices for a batch of UTF-8 texts, with the same fields as `matches`."""
        words, word_counts = word_hashes([_normalize_text(text) for text in texts])
        shingles = window_hashes(words, self._shingle_words)
        known_idx = np.flatnonzero(self._familiar.get_indexer(shingles) >= 0)
        starts = start_offsets(word_counts)
        stops = starts + np.maximum(word_counts - self._shingle_words + 1, 0)
        lower = np.searchsorted(known_idx, starts)
        upper = np.searchsorted(known_idx, stops)

        results = [[] for _ in texts]
        for i in np.flatnonzero(upper > lower):
            text_shingles, positions = (
                shingles[starts[i] : stops[i]],
                known_idx[lower[i] : upper[i]] - starts[i],
            )
            if matches := [
                match
                for index in self._scales
                for match in index.hits(text_shingles, positions)
            ]:
                results[i] = list(
                    self._described(
                        texts[i],
                        _suppress_overlapping_matches(matches, len(text_shingles)),
                    )
                )
        return results

    def _described(self, text: bytes, matches: list[_TemplateMatch]) -> Iterator[tuple]:
        in_word = np.frombuffer(_normalize_text(text), np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) >> 6 == 0b10
        )
        word_starts, word_ends = (
            (boundaries - np.searchsorted(continuation_offsets, boundaries))
            .reshape(-1, 2)
            .T
        )
        for (template, shingles, _), shared_count, first, last in matches:
            span = int(word_starts[first]), int(
                word_ends[last + self._shingle_words - 1]
            )
            yield template.license, template.category, shared_count / len(
                shingles
            ), *span


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-word bytes with spaces, preserving byte offsets."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _WIDE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), text)
    return text.translate(_WORD_BYTES)


def _verify_match(
    pattern: _CompiledTemplate, window: np.ndarray, start: int
) -> _TemplateMatch | None:
    shared = set(window.tolist()).intersection(pattern.shingles.tolist())
    if len(shared) < pattern.needed:
        return None
    last_seen, spans = {}, []
    for position, shingle in enumerate(window.tolist(), start):
        if shingle in shared:
            last_seen[shingle] = position
            if len(last_seen) == len(shared):
                spans.append((min(last_seen.values()), position))
    return _TemplateMatch(
        pattern, len(shared), *min(spans, key=lambda span: span[1] - span[0])
    )


def _suppress_overlapping_matches(
    matches: list[_TemplateMatch], shingle_count: int
) -> list[_TemplateMatch]:
    """Drop matches that are at least half covered by better ones, and return the rest in text order."""
    covered = np.zeros(shingle_count, bool)
    selected = []
    for match in sorted(matches, key=lambda match: match.precedence):
        span = covered[match.first : match.last + 1]
        if 2 * np.count_nonzero(span) < len(span):
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
