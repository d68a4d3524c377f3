"""Queries that apply each corpus operator to the sample tables, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import url_rules
from modelyard.llm.boilerplate import remove_boilerplate
from modelyard.llm.frames import read_corpus_table, settle
from modelyard.llm.jaccard import Similarity, jaccard_join
from modelyard.llm.language import fit_language_model
from modelyard.llm.mixing import capped_weights, mix_sources
from modelyard.llm.packing import pack_documents
from modelyard.llm.passages import remove_repeated_passages
from modelyard.llm.quality import fit_quality_model
from modelyard.llm.repetition import measure_repetition
from modelyard.llm.tokens import Tokenizer
from modelyard.llm.words import word_count
from modelyard.runtime import create_literal_df

# Site allow/block rules for the sample project, as (host, path, verdict).
SITES = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)
# Cap each source's mixing weight at that of a source with this fraction of all words.
MAX_SOURCE_SHARE = 0.05


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which documents pass the minimum length and repetition filters."""
    metrics = measure_repetition(read_corpus_table(spark, data_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("too_repetitive")).alias("kept"),
        *("n_maximal_repeats", "longest_repeat", "covered_fraction"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mix_by_words(docs: DataFrame) -> DataFrame:
    """Schedule documents by word count, capping the weight of large sources."""
    word_counts = settle(
        docs.select("doc_id", "source", word_count("text").alias("n_words"))
    )
    return mix_sources(
        word_counts, capped_weights(word_counts, "n_words", MAX_SOURCE_SHARE), "n_words"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave sources in blocks of words so that no source dominates any part of training."""
    return mix_by_words(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained only on heuristic labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs).score(docs).select("doc_id", "quality_score", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to a common ``pattern``."""
    sites = create_literal_df(spark, SITES, "host string, path string, verdict string")
    patterns = create_literal_df(
        spark, url_rules.COMMON_PATTERNS, "pattern string, verdict string"
    )
    rules = url_rules.site_rules(sites).union(url_rules.pattern_rules(patterns))
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, rules).select(
        *("page_id", "host", "path"),
        F.when(F.col("rule_kind") == url_rules.SITE, F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == url_rules.PATTERN, F.col("rule")).alias("pattern"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, Similarity(shingle_words=4, threshold=0.85))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that duplicate part of an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_removed_words",
        F.array_distinct("passages.source_id").alias("source_doc_ids"),
        "passages",
        "text",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 512 to 8,192 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_counts = docs.withColumn(
        "n_tokens", Tokenizer.load().count(F.col("text"))
    )
    return pack_documents(docs_with_counts, "n_tokens")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs).select("doc_id", "n_removed_lines", "text")
