"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` columns and pass extra columns through unchanged,
regardless of their names. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.boilerplate import BoilerplateRule, remove_boilerplate
from modelyard.llm.frames import (
    SMALL_BATCHES,
    attach,
    quoted_col,
    read_corpus_table,
    settle,
    unique_column_name,
)
from modelyard.llm.jaccard import drop_near_duplicates
from modelyard.llm.packing import pack_documents
from modelyard.llm.quality import fit_quality_model
from modelyard.llm.queries import mix_by_words
from modelyard.llm.tokens import Tokenizer
from modelyard.llm.words import WORD_PATTERN
from modelyard.runtime import build_session, get_shared_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null and blank texts.

    Only the text is scored, so nulls in other columns are ignored and duplicate rows get the same
    result. As the first stage, this also configures the session to send small batches to Python.
    """
    spark.conf.set(*SMALL_BATCHES)
    packed_df = _pack_other_columns(docs, "text")
    return _unpack_columns(
        fit_quality_model(packed_df).score(packed_df).filter("kept"), docs.columns
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources and update ``n_chars``.

    Each shared line is kept only in its first document. Documents that lose all their words are
    dropped. All others are kept, including duplicate rows and texts that were already null or
    blank. Null sources count as a single source, and a document with a null id never ranks first.
    """
    packed_df = _pack_other_columns(docs.drop("n_chars"), "doc_id", "source", "text")
    cleaned = remove_boilerplate(packed_df, BoilerplateRule(keep_first=True))
    cleaned = cleaned.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _unpack_columns(
        cleaned.withColumn("n_chars", F.length("text").cast("long")), docs.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each cluster's smallest id.

    If that document has duplicate rows, one is kept. Rows with no words or a null id never match
    and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents whose start is selected for the source mix, untruncated and in mix order.

    Null is treated as a regular source. Rows with the same source and id (null-safe) share a
    position. Documents with no words have no position and are dropped.
    """
    doc_starts = mix_by_words(docs).filter("selected AND doc_offset = 0")
    join_key = F.struct("doc_id", "source")
    position_col = unique_column_name(docs, "_place")
    positions = settle(doc_starts.select(join_key, F.struct("slot", "block_offset")))
    mixed = attach(docs, join_key, positions, position_col).filter(
        F.col(position_col).isNotNull()
    )
    return mixed.orderBy(position_col).drop(position_col)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences, in stored row order.

    Rows are deduplicated by id (null-safe). A null or empty text yields a row with no sequence.
    """
    indexed_df = docs.select(
        "doc_id",
        "text",
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    token_counts = indexed_df.withColumn(
        "n_tokens", Tokenizer.load().count(F.col("text"))
    )
    return pack_documents(token_counts, "n_tokens", order=("file", "split", "row"))


def _pack_other_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and nest the rest in an ``others`` struct to avoid name collisions."""
    others = F.struct(*(quoted_col(name) for name in docs.columns if name not in names))
    return docs.select(*names, others.alias("others"))


def _unpack_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    packed_cols = rows.schema["others"].dataType.names
    return rows.select(
        *(F.col("others")[n].alias(n) if n in packed_cols else n for n in columns)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    run_dir = f"{get_shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the layout of the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
