"""Language identification with a string kernel (based on Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the n-grams of every length up to `MAX_GRAM_BYTES` that two texts
share, normalized by the geometric mean of their n-gram counts. One-vs-rest kernel ridge regression is solved in
the span of a few landmark texts (the Nystroem method), which keeps the linear system small.

Raw scores are computed as presence @ landmarks.T @ coefficients. The last two factors are multiplied once after
training; tasks then multiply batches of presence rows by the resulting weight matrix, without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    greatest,
    lit,
    row_number,
    substring,
    xxhash64,
)

from blocktime.errors import UsageError
from blocktime.llm.arrays import concat_bytes, list_array, list_values, run_starts
from blocktime.llm.tasks import apply_text_kernel, to_utf8
from blocktime.operators.joins import Dimension
from blocktime.operators.ranking import top_per_group
from blocktime.session import checkpoint

UNDETERMINED = "und"
MAX_GRAM_BYTES = 4

_GRAM_BITS = 8 * MAX_GRAM_BYTES
_LETTER = r"\p{L}"
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PRESENCE_CELLS = 1 << 19
# Multiples of this step sum without rounding error, so a text's scores do not depend on its batch.
_WEIGHT_STEP = 2.0**-30


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier: its `languages`, the landmark n-gram vocabulary, and a weight per n-gram and language."""

    languages: tuple[str, ...]
    grams: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        sample_per_language: int = 1000,
        sample_documents: int = 16_384,
        landmarks: int = 256,
        landmark_chars: int = 2048,
        ridge: float = 0.01,
        seed: int = 42,
    ) -> "LanguageIdentifier":
        """Fit a model that predicts `lang` from `text`.

        Rows with a null lang or no letters are ignored, and duplicates count once.

        Whole texts are sampled by hash, round-robin across languages, up to `sample_per_language` per language and
        `sample_documents` in total. The landmarks are the middle `landmark_chars` characters of the first
        `landmarks` sampled texts. These parameters alone bound the data collected to the driver and the model size.
        """
        if (
            min(sample_per_language, sample_documents, landmarks, landmark_chars) < 1
            or ridge <= 0
        ):
            raise UsageError(
                "The sizes of the sample and the landmarks, and the ridge, must be positive"
            )
        sample = _sample_per_language(
            documents, sample_per_language, sample_documents, seed
        )
        offset = greatest(floor((F.length("text") - landmark_chars) / 2), lit(0)).cast(
            "int"
        )
        landmark_df = sample.where(col("place") <= landmarks).select(
            "place", to_utf8(substring("text", offset + 1, landmark_chars))
        )
        texts = [bytes(text) for _, text in sorted(landmark_df.collect())]
        if not texts:
            return cls((), pd.Index([], np.uint64), np.zeros((0, 0)))

        basis = _Landmarks(texts)
        kernel_row = apply_text_kernel(
            "text", partial(_kernel_lists, basis), "array<double>"
        )
        table = (
            sample.select("place", "lang", kernel_row.alias("row"))
            .toArrow()
            .sort_by("place")
        )
        languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
        kernel_matrix = list_values(table["row"]).reshape(len(table), len(texts))
        coefficients = _fit_nystroem_ridge(
            kernel_matrix, basis.kernel(texts), labels, ridge
        )
        return cls(tuple(languages), basis.grams, basis.fold(coefficients))

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted `lang` for the whole text and its `score`, clipped to [0, 1].

        Null texts and texts with no letters get `und` with score 0, as does every text if the model is empty.
        A text half in one language scores about 0.5, and one in an unknown script about 0. Ties go to the first
        language in code point order.
        """
        return apply_text_kernel(
            text, self._predict, "struct<lang: string, score: double>"
        )

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.15,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` with at least `min_score`, keeping duplicates and all columns.

        The defaults accept every trained language and keep very short or bilingual texts. If the model is empty
        and `languages` is not given, no language can be ruled out, so only texts with no letters are dropped.
        """
        if languages is None and not self.languages:
            return documents.where(col("text").rlike(_LETTER))
        allowed = self.languages if languages is None else languages

        def kernel(texts: list[bytes]) -> pa.Array:
            lang, score = self._predict(texts).flatten()
            return pc.and_(
                pc.is_in(lang, pa.array(allowed, pa.string())),
                pc.greater_equal(score, min_score),
            )

        return documents.where(apply_text_kernel("text", kernel, "boolean"))

    def outputs(self, texts: list[bytes]) -> np.ndarray:
        """Return raw regression scores per UTF-8 text and language: near 1 for the text's language, else near 0."""
        rows, columns, scales = _build_presence_matrix(texts, self.grams)
        raw_scores = np.empty((len(texts), len(self.languages)))
        chunk_size = max(1, _PRESENCE_CELLS // max(1, len(self.grams)))
        for start in range(0, len(texts), chunk_size):
            cells = slice(*np.searchsorted(rows, [start, start + chunk_size]))
            presence = np.zeros((min(chunk_size, len(texts) - start), len(self.grams)))
            presence[rows[cells] - start, columns[cells]] = 1
            raw_scores[start : start + chunk_size] = presence @ self.weights
        return raw_scores * scales[:, None]

    def _predict(self, texts: list[bytes]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(
                pa.array(texts, pa.string()), _LETTER
            ).to_numpy(zero_copy_only=False)
            raw_scores = self.outputs(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                raw_scores.argmax(axis=1)
            ]
            scores[has_letter] = raw_scores.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


class _Landmarks:
    """The landmark texts that form the Nystroem basis, stored as a bit-packed n-gram presence matrix."""

    def __init__(self, texts: list[bytes]) -> None:
        self.grams = pd.Index(np.unique(_extract_ngrams(texts)[1]))
        rows, columns, self._scales = _build_presence_matrix(texts, self.grams)
        self._bits = np.zeros((len(self.grams), -(-len(texts) // 8)), np.uint8)
        np.bitwise_or.at(
            self._bits, (columns, rows // 8), (0x80 >> rows % 8).astype(np.uint8)
        )

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        rows, columns, scales = _build_presence_matrix(texts, self.grams)
        columns_per_text = np.split(
            columns, np.searchsorted(rows, np.arange(1, len(texts)))
        )
        shared_counts = [
            self._holders(text_columns).sum(axis=0, dtype=np.int32)
            for text_columns in columns_per_text
        ]
        return shared_counts * np.outer(scales, self._scales)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights."""
        scaled = coefficients * self._scales[:, None]
        blocks = np.array_split(
            np.arange(len(self.grams)), 1 + 8 * self._bits.size // _PRESENCE_CELLS
        )
        weights = np.concatenate([self._holders(block) @ scaled for block in blocks])
        return np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP

    def _holders(self, columns: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[columns], axis=1, count=len(self._scales))


def _sample_per_language(
    documents: DataFrame, per_language: int, most: int, seed: int
) -> DataFrame:
    """Return a stratified sample with columns lang, text and place (a 1-based rank).

    Sampling operates on hashes, so only the selected texts are shuffled.
    """
    valid_df = documents.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    hashed = valid_df.select("lang", "text", xxhash64(lit(seed), "text").alias("draw"))
    keys = checkpoint(hashed.select("lang", "draw").distinct())
    # Rank only the lowest hashes of each language. The probability of keeping too few is below 1e-20.
    expected_count = per_language + 10 * per_language**0.5 + 50
    rates = Dimension.of(
        keys.groupBy("lang").agg((expected_count / F.count("*")).alias("share"))
    )
    candidates = (
        rates.joined_to(keys, ["lang"])
        .where(col("draw") / 2.0**64 + 0.5 <= col("share"))
        .drop("share")
    )
    ranked = top_per_group(candidates, ["lang"], ["draw"], per_language, "turn")
    order = ["turn", "lang"]
    sample = (
        ranked.orderBy(*order)
        .limit(most)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )
    texts = (
        hashed.join(broadcast(sample), ["lang", "draw"])
        .groupBy("place", "lang")
        .agg(F.min("text").alias("text"))
    )
    return checkpoint(texts)


def _kernel_lists(basis: _Landmarks, texts: list[bytes]) -> pa.Array:
    kernel_matrix = basis.kernel(texts)
    return list_array(
        kernel_matrix.ravel(), np.full(len(kernel_matrix), kernel_matrix.shape[1])
    )


def _fit_nystroem_ridge(
    kernel: np.ndarray, basis_kernel: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge regression on the whitened kernel rows and return the landmark coefficients for each class."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis_kernel)
    is_significant = eigenvalues > 1e-8 * max(eigenvalues[-1], 1)
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    class_sums = np.zeros((labels.max() + 1, features.shape[1]))
    np.add.at(class_sums, labels, features)
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), class_sums.T
    )


def _build_presence_matrix(
    texts: list[bytes], vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and column indices of the sparse (text, n-gram) presence matrix, and a scale per text.

    The scale L2-normalizes the text's full presence vector, including out-of-vocabulary n-grams.
    """
    rows, ngrams = _extract_ngrams(texts)
    columns = vocabulary.get_indexer(ngrams)
    ngram_counts = np.diff(np.searchsorted(rows, np.arange(len(texts) + 1)))
    in_vocabulary = columns >= 0
    return (
        rows[in_vocabulary],
        columns[in_vocabulary],
        np.maximum(ngram_counts, 1) ** -0.5,
    )


def _extract_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs, sorted by text. Each n-gram's bytes are packed into an integer.

    Texts are lowercased and padded with a space at both ends, and runs of ASCII non-letters collapse to one space.
    """
    lowercased = (
        pc.utf8_lower(pa.array(texts, pa.string())).cast(pa.binary()).to_pylist()
    )
    padding = bytes(MAX_GRAM_BYTES - 1)
    content, lengths = concat_bytes(
        [b" %b %b" % (text.translate(_LETTER_BYTES), padding) for text in lowercased]
    )
    is_space = content == ord(" ")
    keep_mask = np.append(True, ~(is_space[1:] & is_space[:-1]))
    content = content[keep_mask]
    count = len(content) - len(padding)
    keys = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)[keep_mask][:count]
    for offset in range(MAX_GRAM_BYTES):
        keys <<= 8
        keys |= content[offset : offset + count]
    keys = np.sort(keys[content[:count] != 0])

    # Dropping the last byte keeps the keys sorted, so one sort covers every n-gram length.
    pairs = []
    for length in range(MAX_GRAM_BYTES, 0, -1):
        keys = keys[run_starts(keys)]
        rows = keys >> 8 * length
        ngrams = keys & (1 << 8 * length) - 1
        pairs.append(
            (rows << _GRAM_BITS | ngrams)[(ngrams & 0xFF != 0) & (ngrams != ord(" "))]
        )
        keys >>= 8
    merged = np.sort(np.concatenate(pairs), kind="stable")
    return (merged >> _GRAM_BITS).view(np.int64), merged & (1 << _GRAM_BITS) - 1
