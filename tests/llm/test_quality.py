from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    read_sample_rows,
)
from tests.support import rows_of, create_df
from wayclock.llm import quality, queries
from wayclock.llm.crf import LinearChainCRF, log_loss
from wayclock.llm.line_features import FEATURES, extract_line_features

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def labelled_folder(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="module")
def model(spark, labelled_folder):
    docs_df = queries.read_table(spark, labelled_folder, "documents")
    return queries.train_quality_model(docs_df, labelled_folder)


def enumerate_label_sequences(
    model: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible label sequences for one chain and their probabilities."""
    scores = features @ model.weights + model.bias
    labels = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        labels @ scores - model.change_cost * np.abs(np.diff(labels)).sum(axis=1)
    )
    return labels, potentials / potentials.sum()


def test_forward_backward_and_loss_match_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2])
    features = rng.normal(size=(12, 6))
    base_params = rng.normal(size=8)
    model = LinearChainCRF(base_params[:6], *base_params[6:])
    chains = [
        enumerate_label_sequences(model, chain)
        for chain in np.split(features, np.cumsum(lengths)[:-1])
    ]
    expected = np.concatenate([probs @ labels for labels, probs in chains])
    np.testing.assert_allclose(model.marginals(features, lengths), expected)

    def compute_loss(params):
        return log_loss(
            params, features, np.concatenate([c[0][1] for c in chains]), lengths
        )

    loss, gradient = compute_loss(base_params)
    assert loss == pytest.approx(-sum(np.log(probs[1]) for _, probs in chains))
    numerical_gradient = [
        (compute_loss(base_params + step)[0] - loss) / 1e-7 for step in np.eye(8) * 1e-7
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_line_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c d a b c d", "a b c d", "AB ab 12!\n\né."]
    batch_features, lengths, line_counts = extract_line_features(pa.array(texts))
    per_text_features = [
        extract_line_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    np.testing.assert_array_equal(batch_features, np.concatenate(per_text_features))
    assert line_counts.tolist() == [(text or "").count("\n") + 1 for text in texts]
    assert lengths[-3:].tolist() == [10, 1, 3]
    features = dict(zip(FEATURES, batch_features[-3]))
    assert (features["capitals"], features["digits"], features["stutters"]) == (
        2 / 22,
        2 / 22,
        1 / 5,
    )


def test_held_out_recall_is_high_for_both_labels(spark, labelled_folder):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(labelled_folder, "labels")
    }
    scored_rows = rows_of(queries.quality_scores(spark, labelled_folder))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored_rows)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.95


def test_mixed_quality_lines_are_classified_and_weighted_by_length(
    spark, model, labelled_folder
):
    # Insert synthetic spam between lines taken from a document labelled good.
    good_ids = {
        row["doc_id"]
        for row in read_sample_rows(labelled_folder, "labels")
        if row["quality"]
    }
    docs = (
        doc
        for doc in read_sample_rows(labelled_folder, "documents")
        if doc["doc_id"] in good_ids
    )
    good_line = next(
        line for doc in docs for line in doc["text"].split("\n") if len(line) > 600
    )
    lines = [good_line[:300], "BUY!! NOW!! CHEAP!! " * 20, good_line[300:]]
    (row,) = rows_of(quality.score_quality(documents(spark, ["\n".join(lines)]), model))
    assert [line["good"] for line in row["lines"]] == [True, False, True]
    weights = [len(line) + 1 for line in lines]
    weighted_mean = np.average(
        [line["score"] for line in row["lines"]], weights=weights
    )
    assert row["score"] == pytest.approx(weighted_mean)


def test_scores_edge_case_and_very_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000, "x\n" * 50_000]
    scores = collect_column(
        quality.score_quality(documents(spark, texts * 2), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(texts)] == scores[len(texts) :]
    assert scores[0] == scores[1]


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [f"{n}\nsecond line" for n in range(50)] + ["long\n" * 99]
    )
    labels = [(n, n % 2) for n in range(3, 51)] + [(None, 1), (0, None), (1, 7), (3, 1)]
    labels = create_df(spark, labels, LABELS_SCHEMA)
    assert quality._sample_labelled_texts(docs_df, labels, 1000, 1000).count() == 48
    assert quality._sample_labelled_texts(docs_df, labels, 5, 1000).count() == 5
    assert quality._sample_labelled_texts(docs_df, labels, 1000, 21).count() == 10


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    model = quality.fit_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_column(quality.drop_low_quality(docs_df, model), "text")
        == EDGE_CASE_TEXTS
    )
