"""Tests for the label model on votes with known ground truth, and the classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from policyrisk.llm import quality, queries
from policyrisk.llm.quality import QualityModel
from policyrisk.llm.weak_labels import (
    ABSTAIN,
    BAD,
    LABELLING_FUNCTIONS,
    LabelModel,
    compute_votes,
)
from policyrisk.llm.words import Words
from policyrisk.sources.tables import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def junk(seed):
    """Generate low-quality text by applying one of four synthetic corruptions to prose."""
    words = prose(seed).split()
    corrupted_texts = [
        " > ".join(words),
        " ".join(f"~~{word}~~" for word in words),
        " ".join(f"{word.upper()}!" for word in words),
        " ".join(words[:4] * 30),
    ]
    return corrupted_texts[seed % len(corrupted_texts)]


@pytest.fixture(scope="module")
def mixed_docs(spark):
    return make_documents(
        spark, [junk(i) if i % 5 == 0 else prose(i) for i in range(400)]
    )


@pytest.fixture(scope="module")
def model(mixed_docs):
    return QualityModel.fit(mixed_docs, training_documents=200)


def test_word_statistics_are_computed_per_document():
    words = Words(pa.array([" a a b a a ", "", "a\u2003b", "b"]))
    assert words.per_text.tolist() == [5, 0, 2, 1]
    assert words.count(words.is_new).tolist() == [2, 0, 2, 1]
    assert words.count(words.is_echo).tolist() == [2, 0, 0, 0]
    assert words.top_share().tolist() == [0.8, 0, 0.5, 1]


def test_is_stale_flags_repeated_trigrams_within_document():
    words = Words(pa.array(["a b c a b c a", "a b c", "a b x a b y", ""]))
    assert words.count(words.is_stale).tolist() == [2, 0, 0, 0]


def test_labelling_functions_do_not_flag_long_book_as_repetitive():
    # Generate a synthetic book whose word frequencies follow Zipf's law.
    vocabulary = list(dict.fromkeys(prose(1, 200_000).split()))
    zipf_weights = np.arange(1, len(vocabulary) + 1) ** -1.1
    book = " ".join(
        np.random.default_rng(0).choice(
            vocabulary, 1_500_000, p=zipf_weights / zipf_weights.sum()
        )
    )
    assert BAD not in compute_votes(Words(pa.array([book])), LABELLING_FUNCTIONS)


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(6)
    accuracy = np.array([[0.9, 0.5, 0.8, 0.6, 0.5], [0.95, 0.99, 0.8, 0.6, 0.5]])
    true_labels = (rng.random(100_000) < 0.7).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracy[true_labels],
        true_labels[:, None],
        1 - true_labels[:, None],
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean() + 0.03


def test_sample_predictions_match_manual_labels(spark, sample_dir):
    predictions = dict(
        queries.document_quality(spark, sample_dir).select("doc_id", "keep").collect()
    )
    assert len(predictions) == len(read_sample_rows(sample_dir, "documents"))
    labels = read_sample_rows(sample_dir, "labels")
    bad_doc_preds, good_doc_preds = (
        [predictions[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    assert np.mean(good_doc_preds) >= 0.99 and np.mean(bad_doc_preds) <= 0.05


def test_classifies_unseen_documents_using_full_text(spark, model):
    good_texts = [
        *map(prose, range(500, 540)),
        "A short note.",
        junk(1) + " " + prose(1, 3000),
    ]
    bad_texts = [*map(junk, range(500, 540)), prose(1) + f" {junk(1)}" * 30]
    filtered_df = model.keep_good(make_documents(spark, good_texts + bad_texts))
    assert [row.text for row in sorted(filtered_df.collect())] == good_texts


def test_model_is_independent_of_partitioning(mixed_docs, model):
    refitted_model = QualityModel.fit(mixed_docs.repartition(3), training_documents=200)
    np.testing.assert_array_equal(refitted_model.weights, model.weights)


def test_training_sample_is_bounded_by_feature_count(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(quality, "_train", lambda sample, seed: samples.append(sample))
    QualityModel.fit(
        make_documents(spark, [prose(i, 1000) for i in range(30)]),
        training_features=5000,
    )
    feature_counts = [len(buckets) for buckets in samples[0].sort_by("draw")["buckets"]]
    assert sum(feature_counts[:-1]) < 5000 <= sum(feature_counts)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents(spark, [prose(i, n_words=3 + i) for i in range(200)])
    assert QualityModel.fit(docs_df).keep_good(docs_df).count() == 200


def test_classifies_all_edge_case_rows(spark, nodes):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "quality_score"
    )
    model = QualityModel.fit(docs_df)
    classified_rows = model.classify(docs_df).collect()
    filtered_df = model.keep_good(docs_df)
    assert_same_rows([row[:3] for row in classified_rows], rows)
    assert all(
        (row.quality_score == 0) == (not (row.text or "").strip())
        for row in classified_rows
    )
    assert all(row.keep for row in classified_rows if (row.doc_id or 0) >= 100)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and len(nodes(filtered_df, "ArrowEvalPython|Exchange")) == 1
    )
    assert_same_rows(
        [row[:3] for row in filtered_df.collect()],
        [row[:3] for row in classified_rows if row.keep],
    )


def test_model_without_training_data_keeps_all_nonempty_documents(spark):
    model = QualityModel.fit(make_documents(spark, []))
    assert model.classify(make_documents(spark, [])).collect() == []
    assert [
        row.keep
        for row in model.classify(make_documents(spark, [junk(0), ""])).collect()
    ] == [True, False]
