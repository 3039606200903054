"""Test the quality classifier on held-out documents and check its network numerically."""

import zlib

import numpy as np
import pandas as pd
import pytest

from blocktime.llm import queries
from blocktime.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_texts,
)
from blocktime.llm.quality import QualityClassifier
from blocktime.session import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


def make_low_quality_text(seed, num_words=60):
    text = generate_text(seed, num_words)
    return [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * num_words,
    ][seed % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_text(n) if n % 2 else make_low_quality_text(n))
        for n in range(100, 400)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (101, 1),
        (None, 0),
        (0, 1),
        (3, None),
        (4, 7),
        (11, 1),
        (999, 0),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(
            spark, [*rows, rows[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS)]
        )
    )
    labels_df = create_local_dataframe(spark, labels, "doc_id bigint, quality int")
    return QualityClassifier.fit(
        documents_df, labels_df, sample_documents=280, steps=150
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    documents, labels = (
        pd.read_parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1)
    # Flip the held-out labels to detect leakage: a model trained on them would misclassify those documents.
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    documents.assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )

    scores, rerun_scores = (
        queries.quality_scores(spark, data_dir).toPandas()
        for data_dir in (medium_data, str(tmp_path))
    )
    test_set = scores[scores.held_out].merge(labels)
    assert sorted(test_set.doc_id) == sorted(labels.doc_id[held_out])
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() > 0.9
    assert_same_rows(
        rerun_scores.round(5).itertuples(index=False),
        scores.round(5).itertuples(index=False),
    )


def test_filter_uses_full_text_and_preserves_columns(spark, classifier):
    good_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(2)),
        (3, f"{make_low_quality_text(3)} {LONG_TEXT}"),
    ]
    bad_rows = [
        (n, f"{generate_text(n, 300)} {make_low_quality_text(n, 9000)}")
        for n in (4, 5, 6)
    ]

    filtered_df = classifier.keep_good(
        with_conflicting_columns(make_corpus(spark, good_rows + bad_rows))
    )
    assert_same_rows(
        filtered_df.collect(),
        with_conflicting_columns(make_corpus(spark, good_rows)).collect(),
    )


def test_edge_case_texts_get_valid_probabilities(spark, classifier):
    scores = dict(
        make_corpus(spark, list(enumerate(EDGE_CASE_TEXTS)))
        .select("text", classifier.score())
        .collect()
    )

    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[""]
    assert classifier.keep_good(make_corpus(spark, [])).collect() == []


def test_classifier_fit_without_labels_keeps_all_documents(spark):
    documents_df = make_corpus(spark, [(1, make_low_quality_text(1))])
    untrained = QualityClassifier.fit(
        documents_df, create_local_dataframe(spark, [], "doc_id bigint, quality int")
    )
    assert untrained.keep_good(documents_df).select(untrained.score()).collect() == [
        (0.5,)
    ]


@pytest.mark.parametrize(
    "length", [CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - FILTER_BYTES + 2, 1000]
)
def test_chunks_cover_every_convolution_window(length):
    def sliding_windows(content):
        return {
            content[start : start + FILTER_BYTES]
            for start in range(len(content) - FILTER_BYTES + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    assert set().union(
        *(sliding_windows(chunk.tobytes()) for chunk in chunk_texts([text])[0])
    ) == sliding_windows(text)


def test_batch_scores_match_individual_scores(classifier):
    texts = [generate_text(n, 7 * n).encode() for n in range(40)]
    individual_scores = [
        classifier.network.probabilities(*chunk_texts([text]))[0] for text in texts
    ]
    assert (
        classifier.network.probabilities(*chunk_texts(texts)).tolist()
        == individual_scores
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.random(rng))
    )
    examples = chunk_texts(
        [generate_text(1).encode(), make_low_quality_text(3).encode(), b"short"]
    )
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name, delta):
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(*examples)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradient(*examples, labels)._asdict().items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
