"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded,
class-balanced sample, part of which is held out to calibrate the probabilities. Prediction uses the
full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import arrow_structs, sizes_to_offsets
from modelyard.llm.frames import (
    apply_text_udf,
    quoted_col,
    sample_texts,
    with_struct_fields,
)
from modelyard.llm.linear import (
    Ftrl,
    SparseRows,
    fit_temperature,
    softmax,
    sparse_column,
)
from modelyard.llm.words import text_chunks

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identification model.

    ``sample_rows`` limits how many texts have their features collected to fit the weights and the
    temperature; one in ``calibrate_every`` per language is held out for the latter. The model has
    ``2 ** feature_bits`` weights for each of at most ``max_languages``, regardless of corpus size.
    """

    longest_ngram: int = 3
    feature_bits: int = 18
    sample_rows: int = 3_000
    calibrate_every: int = 5
    max_languages: int = 256
    optimizer: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, as returned by ``fit_language_model``."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, replacing any columns with those names.

        Predictions depend only on the text, so duplicate rows get the same result. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken alphabetically.
        """
        schema = "lang_pred string, score double"
        return with_struct_fields(
            docs, apply_text_udf(self._predict, schema, quoted_col(text))
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        if self.languages and has_letter.true_count:
            vectors = _tf_idf(self.settings, self.idf, texts.filter(has_letter))
            probs = softmax(vectors.logits(self.weights) / self.temperature)
            mask = has_letter.to_numpy(zero_copy_only=False)
            predictions[mask], scores[mask] = probs.argmax(axis=1), probs.max(axis=1)
        class_names = pa.array([*self.languages, UNDETERMINED])
        return arrow_structs(lang_pred=class_names.take(predictions), score=scores)


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter; there may be none.

    Duplicate rows all count towards the document frequencies but are sampled only once.
    """
    rows = docs.select(
        quoted_col(text).cast("string"), quoted_col(label).cast("string")
    ).toDF("text", "lang")
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    class_counts = dict(rows.groupBy("lang").count().take(settings.max_languages + 1))
    if len(class_counts) > settings.max_languages:
        raise ValueError(f"{label} has more than {settings.max_languages} values")
    if not class_counts:
        return LanguageModel(settings, (), np.zeros(0), np.zeros((0, 0)), 1.0)
    languages = sorted(class_counts)
    idf = _compute_idf(rows, sum(class_counts.values()), settings)

    label_idx = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample_rates = [
        settings.sample_rows / len(languages) / class_counts[lang] for lang in languages
    ]
    vector = sparse_column(partial(_tf_idf, settings, idf), F.col("text"))
    sample = sample_texts(
        rows, F.get(F.lit(sample_rates), label_idx), settings.sample_rows
    )
    sample = sample.select(label_idx, F.xxhash64("text"), vector).toDF(
        "label", "hash", "vector"
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("hash", "ascending")])

    vectors = SparseRows.from_arrow(sample["vector"])
    labels = sample["label"].to_numpy()
    index_in_class = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = (index_in_class + 1) % settings.calibrate_every == 0
    targets = np.eye(len(languages))[labels]
    weights = settings.optimizer.fit(
        vectors, targets, len(idf), np.flatnonzero(~is_holdout)
    )
    temperature = fit_temperature(
        vectors.logits(weights)[is_holdout], labels[is_holdout]
    )
    return LanguageModel(settings, tuple(languages), idf, weights, temperature)


def _compute_idf(
    rows: DataFrame, n_rows: int, settings: LanguageSettings
) -> np.ndarray:
    n_features = 2**settings.feature_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                features = _count_ngrams(settings, batch["text"][chunk]).features
                counts += np.bincount(features, minlength=n_features)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen, "n_texts": counts[seen]})

    partial_counts = rows.select("text").mapInArrow(
        count_partition, "feature long, n_texts long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_frequencies = np.zeros(n_features)
    doc_frequencies[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (np.log((1 + n_rows) / (1 + doc_frequencies)) + 1).astype(np.float32)


def _tf_idf(settings: LanguageSettings, idf: np.ndarray, texts: pa.Array) -> SparseRows:
    counts = _count_ngrams(settings, texts)
    sublinear_tf = 1 + np.log(counts.values.astype(np.float32))
    return replace(counts, values=sublinear_tf * idf[counts.features]).normalized()


def _count_ngrams(settings: LanguageSettings, texts: pa.Array) -> SparseRows:
    features, counts = zip(
        *map(partial(_hash_ngrams, settings), texts.to_pylist()), strict=True
    )
    sizes = [len(doc_features) for doc_features in features]
    return SparseRows(
        sizes_to_offsets(sizes), np.concatenate(features), np.concatenate(counts)
    )


def _hash_ngrams(
    settings: LanguageSettings, text: str
) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_FACTOR]
    for length in range(1, settings.longest_ngram):
        prev_hashes = hashes[-1][:-1]
        hashes.append(
            ((prev_hashes ^ (prev_hashes >> 15)) + code_points[length:]) * _HASH_FACTOR
        )
    return np.unique(
        np.concatenate(hashes) >> (32 - settings.feature_bits), return_counts=True
    )
