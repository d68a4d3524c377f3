"""Tests for the label model on votes of known accuracy and the quality scorer on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import queries
from modelyard.llm.quality import QualitySettings, fit_quality_model
from modelyard.llm.weak_labels import LabelModel
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_from_texts,
    make_prose,
    add_conflicting_columns,
    words_of,
)


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    is_correct = rng.random((20_000, 5)) < accuracies
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 5)) < 0.7
    )
    votes_df = create_literal_df(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    )
    model = LabelModel.fit(votes_df, {name: F.col(name) for name in votes_df.columns})
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    is_model_correct = np.sign(model.chance_good(votes) - 0.5) == true_labels[:, 0]
    assert (
        is_model_correct.mean()
        > (np.sign(votes.sum(axis=1)) == true_labels[:, 0]).mean() + 0.05
    )


def test_sample_corpus_predictions_match_labels(spark, data_dir, quality_labels):
    result = queries.quality_scores(spark, data_dir).toPandas().set_index("doc_id")
    is_kept = result.kept[quality_labels.index]
    assert is_kept[quality_labels == 1].mean() > 0.99
    assert is_kept[quality_labels == 0].mean() < 0.05


def test_scorer_generalizes_beyond_labeling_function_coverage(spark):
    # Synthetic ads: the labeling function matches one keyword, and the scorer learns co-occurring words.
    texts = [
        make_prose(12, n) + (" pills cheap offer" if n % 2 else " thesis")
        for n in range(200)
    ]
    labeling_functions = {
        "advert": F.when(F.col("text").contains("pills"), -1),
        "learned": F.when(F.col("text").contains("thesis"), 1),
    }
    model = fit_quality_model(
        make_documents_from_texts(spark, texts), labeling_functions
    )
    unseen_df = make_documents_from_texts(
        spark, [make_prose(12, 999), make_prose(12, 999) + " cheap offer"]
    )
    plain_score, ad_score = (
        row.quality_score for row in model.score(unseen_df).collect()
    )
    assert ad_score < 0.5 < plain_score


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents_from_texts(
        spark, [make_prose(3 + 5 * n, n) for n in range(100)]
    )
    model = fit_quality_model(docs, settings=QualitySettings(sample_rows=30))
    assert model.labels.n_rows == 100
    assert all(row.kept for row in model.score(docs).collect())


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, no_docs):
    docs = add_conflicting_columns(odd_docs, "kept", "n_words", "votes")
    rows = fit_quality_model(docs).score(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.n_words for row in rows} == {
        "mine"
    }
    assert all((row.quality_score == 0) == (not words_of(row.text)) for row in rows)
    kept_ids = [row.doc_id for row in rows if row.kept]
    assert kept_ids[:5] == [4, 4, 5, None, 7] and 9 not in kept_ids

    untrained_model = fit_quality_model(no_docs)
    assert untrained_model.score(no_docs).collect() == []
    predictions = set(
        collect_sorted_tuples(untrained_model.score(odd_docs), "quality_score", "kept")
    )
    assert predictions == {(0.0, False), (0.5, True)}
