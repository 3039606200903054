"""Tests for license scanning against brute-force matching of every template in every window."""

import re
from random import Random

import pytest

from blocktime.errors import UsageError
from blocktime.llm import queries
from blocktime.llm.license_scan import ROWS_PER_BAND, LicenseScanner, min_band_count
from blocktime.llm.license_templates import STANDARD_TEMPLATES, Template
from blocktime.sources.formats import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

SCANNER = LicenseScanner()


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def containment(template, passage):
    return len(get_shingles(template) & get_shingles(passage)) / len(
        get_shingles(template)
    )


def test_query_finds_all_notices_without_false_positives(spark, medium_data):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General",
        "MIT": "MIT License",
    }
    rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, [name for name, phrase in phrases.items() if phrase in text])
        for doc_id, text in rows
    ]

    assert {name for _, names in expected for name in names} == set(phrases)
    assert_same_rows(
        queries.document_licenses(spark, medium_data)
        .select("doc_id", "licenses")
        .collect(),
        expected,
    )


def test_distinguishes_similar_templates_at_any_offset():
    for template in STANDARD_TEMPLATES:
        texts = [
            f"{generate_text(offset, offset, 'el')}\n{template.text} {generate_text(1)}"
            for offset in (0, 1, 2, 7, 15, 63, 127)
        ]
        for text, matches in zip(
            texts, SCANNER.find([text.encode() for text in texts])
        ):
            ((name, category, score, start, end),) = matches
            assert (name, category, score, text[start:end]) == (
                *template[:2],
                1,
                template.text.rstrip("."),
            )


def test_modified_notices_match_iff_containment_meets_threshold():
    # Synthetic notices with deliberate word-level edits.
    random, should_match = Random(1), []
    templates = [
        Template(f"own-{size}", "own", " ".join(f"w{size}x{n}" for n in range(size)))
        for size in (12, 30, 90)
    ]
    scanner = LicenseScanner(templates)
    for template in templates * 150:
        words = template.text.split()
        for _ in range(random.randint(0, len(words) // 8)):
            index = random.randrange(len(words))
            words[index : index + random.randint(0, 1)] = ["changed"] * random.randint(
                0, 1
            )
        text = " ".join(
            [generate_text(1, random.randint(0, 200)), *words, generate_text(2, 300)]
        )
        score = containment(template.text, text)
        should_match.append(score >= 0.8)
        assert [match[:3] for match in scanner.find([text.encode()])[0]] == [
            (*template[:2], score)
        ] * should_match[-1]
    assert 0.3 < sum(should_match) / len(should_match) < 0.9


def test_does_not_match_scattered_words_or_across_documents():
    scattered = f"Licensed under the {generate_text(1)} under the MIT {generate_text(2)} the MIT License"
    assert (
        SCANNER.find([scattered.encode(), b"All rights", b"", b"reserved"]) == [[]] * 4
    )


def test_preserves_edge_case_rows_and_ignores_formatting(spark):
    commented = (
        "/* © 2024 — ALL RIGHTS\n * RESERVED. Licensed under the “MIT” license */"
    )
    dual_licensed = "Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0."
    expected = [(doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, commented, ["All-Rights-Reserved", "MIT"]),
        (20, f"{LONG_TEXT} {dual_licensed}", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        *[(21, "All rights reserved. " * 200, ["All-Rights-Reserved"])] * 2,
    ]
    scanned_df = SCANNER.scan(
        with_conflicting_columns(make_corpus(spark, [row[:2] for row in expected]))
    )

    assert_same_rows(
        scanned_df.select("doc_id", "text", "licenses").collect(), expected
    )
    assert SCANNER.scan(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.5])
def test_band_count_is_minimal_for_target_miss_probability(similarity):
    num_bands = min_band_count(similarity, 1e-6)
    band_miss_probability = 1 - similarity**ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-6
        < band_miss_probability ** (num_bands - 1)
    )


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(UsageError, match="fewer than 3 words"):
        LicenseScanner([Template("short", "own", "too short")])


def test_spdx_tags_match_exact_license_and_unknown_tags_are_ignored():
    known = [
        "MIT",
        "Apache-2.0",
        "GPL-2.0",
        "LGPL-2.1",
        "BSD-2-Clause",
        "CC-BY-SA-4.0",
        "CC-BY-NC-SA-4.0",
        "Zlib",
    ]
    unknown = ["Apache-1.1", "BSD-4-Clause", "CC-BY-NC-SA-3.0", ""]
    texts = [
        f"/* SPDX-License-Identifier: {name} */\nint main;".encode()
        for name in known + unknown
    ]

    actual = [
        [match[0] for match in matches] for matches in LicenseScanner().find(texts)
    ]
    assert actual == [[name] for name in known] + [[]] * len(unknown)
