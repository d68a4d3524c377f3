"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from modelyard.llm import queries, syncmers
from tests.llm.texts import make_documents_df, make_prose, add_conflicting_columns


def run_stages(spark, docs, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        yield docs.orderBy("_metadata.file_name", "_metadata.row_index").toPandas()


def test_each_stage_produces_expected_output(spark, tmp_path):
    sources = ["hot" if n % 2 else f"site{n % 38}" for n in range(380)]
    rows = [
        (n, f"{make_prose(900, n)}\nAccept cookies.", "en", name)
        for n, name in enumerate(sources)
    ]
    rows += [
        (400 + n, make_prose(200, n).replace(" ", "$$$ "), "en", "hot")
        for n in range(20)
    ]
    rows += [
        (500, make_prose(900, 2), "en", "hot"),
        (501, make_prose(880, 4), "en", "hot"),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    filtered, cleaned, deduplicated, mixed, packed = run_stages(spark, docs, tmp_path)

    assert all(
        list(stage.columns) == docs.columns
        for stage in (filtered, cleaned, deduplicated, mixed)
    )
    assert sorted(filtered.doc_id) == sorted(cleaned.doc_id) == [*range(380), 500, 501]
    assert cleaned[cleaned.text.str.contains("cookies")].doc_id.tolist() == [0]
    assert (cleaned.n_chars == cleaned.text.str.len()).all()
    assert sorted(deduplicated.doc_id) == list(range(380))
    assert (mixed.source == "hot").mean() == pytest.approx(0.09, abs=0.03)
    assert (mixed.source != "hot").sum() > 170 and mixed.source.head(60).nunique() == 20
    assert sorted(packed.doc_id) == sorted(mixed.doc_id)
    assert packed.set_index("doc_id").sequence_id[mixed.doc_id[0]] == 1


def test_handles_edge_case_rows_and_conflicting_columns(spark, odd_docs, tmp_path):
    docs = add_conflicting_columns(
        odd_docs, "kept", "row", "n_removed_lines", "_place", "n_tokens", "file"
    )
    *stages, packed = run_stages(spark, docs, tmp_path)
    for stage in stages:
        assert list(stage.columns) == docs.columns
        assert set(stage.kept) == set(stage.n_removed_lines) == {"mine"}
    assert packed.doc_id.nunique() == stages[-1].doc_id.nunique()


def test_empty_input_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_fingerprinting_mixing_and_line_dedup_run_without_python_workers(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert syncmers.with_fingerprints(docs).collect()
    assert queries.source_mix(spark, small_dir).collect()
    assert queries.line_dedup(spark, small_dir).collect()
