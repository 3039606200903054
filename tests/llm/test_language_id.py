"""Tests for language identification on held-out documents and against a reference kernel ridge regression."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest

from blocktime.llm import queries
from blocktime.llm.language_id import MAX_GRAM_BYTES, LanguageIdentifier
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def spectrum(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngram_sizes = range(1, MAX_GRAM_BYTES + 1)
    return {
        normalized[start : start + n]
        for n in ngram_sizes
        for start in range(len(normalized) - n + 1)
    } - {b" "}


def kernel(left_texts, right_texts):
    left_ngrams = list(map(spectrum, left_texts))
    right_ngrams = list(map(spectrum, right_texts))
    return np.array(
        [
            [len(x & y) / max(len(x) * len(y), 1) ** 0.5 for y in right_ngrams]
            for x in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"ka": 300, "el": 30, "zh": 4}
    rows = [
        (n, generate_text(n, 5 + n % 90, language), language)
        for language, count in doc_counts.items()
        for n in range(count)
    ]
    noise_rows = [
        (None, None, "no text"),
        (1, "1 + 2", "no letter"),
        (2, generate_text(2), None),
        *[rows[0]] * 200,
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*rows, *noise_rows, (3, LONG_TEXT, "ka")])
    )
    return LanguageIdentifier.fit(
        docs_df, sample_per_language=40, sample_documents=70, landmarks=24
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_pdf = pd.read_parquet(f"{medium_data}/documents.parquet")
    is_held_out = docs_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(is_held_out, "secret")).to_parquet(
        tmp_path / "documents.parquet"
    )

    result_pdf = (
        queries.document_languages(spark, str(tmp_path)).toPandas().merge(docs_pdf)
    )
    assert sorted(result_pdf.doc_id[result_pdf.held_out]) == sorted(
        docs_pdf.doc_id[is_held_out]
    )
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].groupby(
        result_pdf.lang
    ).mean().min() > 0.97
    assert result_pdf.score.between(0, 1).all() and "secret" not in set(
        result_pdf.lang_pred
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_set = {
        generate_text(n, 4 + n, language): language
        for language in SYLLABLES
        for n in range(6)
    }
    model = LanguageIdentifier.fit(
        make_corpus(spark, [(0, *pair) for pair in train_set.items()]), ridge=0.1
    )
    eval_texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(50, 30, language).upper() for language in SYLLABLES
    ]

    targets = np.equal.outer(list(train_set.values()), model.languages)
    expected = kernel(eval_texts, train_set) @ np.linalg.solve(
        kernel(train_set, train_set) + 0.1 * np.eye(len(train_set)), targets
    )
    assert model.outputs([text.encode() for text in eval_texts]) == pytest.approx(
        expected, abs=1e-5
    )


def test_learns_rare_languages_and_only_texts_without_letters_are_undetermined(
    spark, identifier
):
    expected = {
        None: "und",
        "": "und",
        "12 ½ — \U0001f6eb": "und",
        "7 " * 200_000 + generate_text(9, 9, "zh"): "zh",
    }
    expected |= {
        LONG_TEXT: "ka",
        **{generate_text(999, 12, language): language for language in SYLLABLES},
    }
    docs_df = make_corpus(spark, [(None, text) for text in [*expected, "語"]])
    predictions = dict(docs_df.select("text", identifier.predict()).collect())

    assert identifier.languages == ("el", "ka", "zh")
    assert predictions.pop("語") == ("el", 0)
    assert {
        text: prediction.lang for text, prediction in predictions.items()
    } == expected
    assert all(
        score == 0 if lang == "und" else 0.8 < score <= 1
        for lang, score in predictions.values()
    )


def test_prediction_is_independent_of_other_texts_in_batch(identifier):
    texts = [
        generate_text(n, 7 * n, language).encode()
        for n in range(20)
        for language in SYLLABLES
    ]
    assert identifier.outputs(texts).tolist() == [
        identifier.outputs([text])[0].tolist() for text in texts
    ]


def test_drops_unidentified_documents_and_unrequested_languages(spark, identifier):
    valid_rows = [
        (1, generate_text(500)),
        (1, generate_text(500)),
        (5, f"{generate_text(502)} {generate_text(503, 60, 'zh')}"),
        (None, generate_text(501, 20, "el")),
    ]
    unknown_text = "αυτό είναι γραμμένο με άλλα γράμματα και μία λέξη ko"
    docs_df = with_conflicting_columns(
        make_corpus(
            spark, [*valid_rows, (2, None), (3, "404"), (4, "語学"), (6, unknown_text)]
        )
    )

    expected = with_conflicting_columns(make_corpus(spark, valid_rows)).collect()
    assert_same_rows(identifier.keep_identified(docs_df).collect(), expected)
    assert (
        identifier.keep_identified(docs_df, languages=["el"]).collect() == expected[3:]
    )


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageIdentifier.fit(make_corpus(spark, []))
    assert make_corpus(spark, [(1, "word")]).select(untrained.predict()).collect() == [
        (("und", 0),)
    ]


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    valid_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2, 20, "zh")),
    ]
    docs_df = make_corpus(spark, [*valid_rows, (2, None), (3, ""), (4, "404")])
    untrained = LanguageIdentifier.fit(docs_df)

    assert_same_rows(
        untrained.keep_identified(docs_df).collect(),
        make_corpus(spark, valid_rows).collect(),
    )
    assert untrained.keep_identified(docs_df, languages=["ka"]).collect() == []
