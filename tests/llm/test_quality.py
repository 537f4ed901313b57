import zlib

import numpy as np
import pytest

from filmlake.llm import queries
from filmlake.llm.attention import GatedAttention, fit_gated_attention
from filmlake.llm.quality import train_quality_model
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text_with_spam(seed: int, words_before: int, words_after: int) -> str:
    """Generate text containing one synthetic spam passage."""
    return f"{generate_text(seed, words_before)} {'BUY NOW!!! $$$ ' * 30}{generate_text(-seed, words_after)}"


def make_labelled_rows():
    texts = [
        (
            generate_text(seed, 300)
            if seed % 2
            else generate_text_with_spam(seed, seed % 250, 250 - seed % 250)
        )
        for seed in range(1, 301)
    ]
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts, 1)], [
        (doc_id, doc_id % 2) for doc_id in range(1, 301)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows()
    edge_case_labels = [
        (9001, 1),
        (9002, None),
        (None, 0),
        (9006, 1),
        (9006, 1),
        (777_777, 0),
    ]
    return train_quality_model(
        make_corpus_df(spark, rows + make_edge_case_rows()),
        make_df(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_attention_detects_spam_at_end_of_long_text(model):
    score, attention = model.explain(generate_text_with_spam(5000, 1000, 0).encode())
    assert score < 0.3 < model.explain(generate_text(5000, 1000).encode())[0]
    assert attention[-2:].sum() > 0.5


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    scored = collect_rows(
        make_corpus_df(spark, make_edge_case_rows()).select("text", model.score())
    )
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and score == model.explain((text or "").encode())[0]
        for text, score in scored
    )
    assert make_corpus_df(spark, []).select(model.score()).collect() == []


def test_score_is_neutral_without_labels(spark):
    untrained_model = train_quality_model(
        make_corpus_df(spark, [(1, "text")]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.explain(b"anything")[0] == 0.5


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in fit_gated_attention([], np.zeros(0), 5, 0)
        )
    )
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probabilities = network.forward(instances, bag_sizes).probabilities
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, gradients in zip(
        network, network.gradient(instances, bag_sizes, labels)
    ):
        base_loss = compute_loss()
        weights.flat[0] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients.flat[0], abs=1e-5
        )


def test_predicts_held_out_labels_accurately(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    rows, labels = make_labelled_rows()
    flipped_labels = [
        (doc_id, 1 - label if zlib.crc32(str(doc_id).encode()) % 5 == 0 else label)
        for doc_id, label in labels
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp("labels"), rows, label_rows)
        for label_rows in (labels, flipped_labels)
    ]
    original_scores, flipped_scores = (
        sorted(collect_rows(queries.quality_scores(spark, data_dir)))
        for data_dir in data_dirs
    )
    assert original_scores == flipped_scores


def test_long_document_is_not_duplicated_within_training_step(monkeypatch):
    instances_per_step = []
    original_gradient = GatedAttention.gradient

    def spy_gradient(network, instances, bag_sizes, labels):
        instances_per_step.append(len(instances))
        return original_gradient(network, instances, bag_sizes, labels)

    monkeypatch.setattr(GatedAttention, "gradient", spy_gradient)
    fit_gated_attention(
        [np.ones((500, 3)), np.zeros((1, 3))], np.array([1, 0]), 3, seed=0
    )
    assert max(instances_per_step) == 501
