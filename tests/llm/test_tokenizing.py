"""Test cached piecewise encoding against the tokenizer library's encoding of full texts."""

from random import Random

import numpy as np
import pytest

from blocktime.errors import ConfigurationError
from blocktime.llm import tokenizing
from blocktime.llm.queries import TOKENIZER_FILE
from blocktime.llm.tokenizing import Vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, library_ids

# Synthetic fragments covering every character class that the split pattern treats differently.
TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,!'@09aZs_`{éß語́ \u0085   　\x1c\x00\U0001f6eb",
    "'s",
    "'ll",
    "the",
]


def assert_encoding_matches_library(texts, tokenizer_file=TOKENIZER_FILE):
    ids, lengths = Vocabulary.load(tokenizer_file, 2).encode(
        [(text or "").encode() for text in texts]
    )
    actual = [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert actual == [[*library_ids(text, tokenizer_file), 2] for text in texts]


def test_random_and_edge_case_texts_match_library_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_PIECES", 100)
    rng = Random(1)
    for _ in range(2):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(5000)
        ]
        assert_encoding_matches_library([*texts, *EDGE_CASE_TEXTS])


@pytest.mark.parametrize("texts", [[""], ["<|endoftext|>"], ["a"]])
def test_encodes_batch_with_no_split_points(texts):
    assert_encoding_matches_library(texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_encoding_matches_library(EDGE_CASE_TEXTS[:-1], "word_bpe_49k.json")


def test_token_ids_use_smallest_sufficient_dtype():
    assert [
        Vocabulary.load(TOKENIZER_FILE, eos_id).id_type for eos_id in (65_535, 65_536)
    ] == ["<u2", "<u4"]


def test_load_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        Vocabulary.load(TOKENIZER_FILE, 2)
