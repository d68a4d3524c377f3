"""Tests for language identification on held-out texts."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import queries
from modelyard.llm.language import LanguageSettings, fit_language_model
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, add_conflicting_columns


def test_held_out_accuracy_and_calibration(spark, data_dir, corpus):
    result = (
        queries.language_id(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[corpus.index]
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in corpus.index
    ]
    is_correct = (result.lang_pred == corpus.lang)[result.held_out]
    assert is_correct.mean() > 0.98
    assert result.score.between(0, 1).all()
    assert result.score[result.held_out].mean() == pytest.approx(
        is_correct.mean(), abs=0.04
    )


def test_small_sample_model_is_accurate_and_independent_of_partitioning(
    spark, data_dir
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    settings = LanguageSettings(sample_rows=100)
    model = fit_language_model(docs.where("doc_id < 700"), settings)
    refit_model = fit_language_model(
        docs.where("doc_id < 700").repartition(5), settings
    )
    assert np.array_equal(model.weights, refit_model.weights) and np.array_equal(
        model.idf, refit_model.idf
    )
    assert 0 < np.count_nonzero(model.weights) < 0.01 * model.weights.size
    predictions_df = model.predict(docs.where("doc_id >= 700"))
    assert predictions_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.97


def test_document_frequencies_count_every_labeled_text(spark):
    rows = [(n, "a" if n < 30 else "b", "xx", None) for n in range(99)] + [
        (99, "a", None, None)
    ]
    settings = LanguageSettings(longest_ngram=1, sample_rows=1)
    idf = fit_language_model(make_documents_df(spark, rows), settings).idf
    assert np.unique(idf) == pytest.approx(1 + np.log(100 / np.array([100, 70, 31, 1])))


def test_predict_does_not_truncate_long_text(spark):
    rows = [(1, "aba abba", "aa", None), (2, "ozo ozzo", "oo", None)]
    model = fit_language_model(make_documents_df(spark, rows))
    long_text_df = make_documents_df(
        spark, [(1, "1 " * 200_000 + "ozo ozzo", None, None)]
    )
    assert model.predict(long_text_df).first().lang_pred == "oo"


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs):
    docs = add_conflicting_columns(odd_docs, "score", "label", "_fields")
    rows = fit_language_model(docs).predict(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("de", "en", "fr") if has_letter else ("und",))
        assert 0 < row.score <= 1 if has_letter else row.score == 0
        assert row.label == "mine"


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert set(
        collect_sorted_tuples(model.predict(odd_docs), "lang_pred", "score")
    ) == {("und", 0.0)}
    assert model.predict(no_docs).collect() == []


def test_rejects_too_many_distinct_labels(odd_docs):
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(odd_docs, LanguageSettings(max_languages=2))
