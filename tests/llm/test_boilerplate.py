"""Tests for cross-site boilerplate removal against a brute-force reference implementation."""

from collections import Counter, defaultdict

import pytest

from modelyard.llm import queries
from modelyard.llm.boilerplate import (
    BoilerplateRule,
    find_boilerplate_lines,
    remove_boilerplate,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, add_conflicting_columns

WHITESPACE_CHARS = " \t\r\x0b\x0c"


def brute_force_boilerplate(rows, rule):
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, _, site in rows:
        for line in filter(
            None, (line.strip(WHITESPACE_CHARS) for line in (text or "").split("\n"))
        ):
            sites_by_line[line].add(site)
            doc_ids_by_line[line] |= {doc_id} - {None}

    def should_keep_line(doc_id, line):
        is_first = doc_id is not None and doc_id == min(
            doc_ids_by_line[line], default=None
        )
        return len(sites_by_line[line]) < rule.min_sites or (
            rule.keep_first and is_first
        )

    result = Counter()
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if should_keep_line(doc_id, line.strip(WHITESPACE_CHARS))
        ]
        result[
            doc_id, text and "\n".join(retained_lines), len(lines) - len(retained_lines)
        ] += 1
    return result


def outcome(rows):
    return Counter(collect_sorted_tuples(rows, "doc_id", "text", "n_removed_lines"))


@pytest.mark.parametrize("keep_first", [False, True])
def test_counts_distinct_sites_not_occurrences(spark, either_size, keep_first):
    rows = [
        (n, f"own footer\nbody {n}\n\n cookies \r\ncookies", None, "hot")
        for n in range(200)
    ]
    rows += [
        (200 + n, f"cookies\non two\n\nend {n}\n", None, "ab"[n]) for n in range(2)
    ]
    rows += [(None, "cookies", None, "a")]
    rule = BoilerplateRule(min_sites=3, keep_first=keep_first)
    assert outcome(
        remove_boilerplate(make_documents_df(spark, rows), rule)
    ) == brute_force_boilerplate(rows, rule)


def test_uses_exact_counts_only_near_threshold(spark):
    site_counts = [5, *range(190, 211), 600]
    lines = [[f"on {n} sites" for n in site_counts if site < n] for site in range(600)]
    docs = make_documents_df(
        spark,
        [
            (n, "\n".join(site_lines), None, f"s{n}")
            for n, site_lines in enumerate(lines)
        ],
    )
    boilerplate_df = find_boilerplate_lines(
        docs, BoilerplateRule(min_sites=200, sketch_bits=7)
    )
    (estimate, _), *exact_counts = collect_sorted_tuples(
        boilerplate_df, "n_sites", "is_exact"
    )[::-1]
    assert exact_counts[::-1] == [(n_sites, True) for n_sites in range(200, 211)]
    assert boilerplate_df.filter(
        "NOT is_exact"
    ).count() == 1 and estimate == pytest.approx(600, rel=0.3)


def test_handles_edge_cases_and_column_name_conflicts(odd_docs, no_docs):
    docs = add_conflicting_columns(
        odd_docs, "n_removed_lines", "line", "position", "row", "_cuts"
    )
    cleaned_df = remove_boilerplate(docs, BoilerplateRule(min_sites=2))
    assert outcome(cleaned_df) == brute_force_boilerplate(
        EDGE_CASE_ROWS, BoilerplateRule(min_sites=2)
    )
    assert cleaned_df.columns == docs.columns and set(
        collect_sorted_tuples(cleaned_df, "_cuts")
    ) == {("mine",)}
    assert remove_boilerplate(no_docs).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, data_dir, corpus):
    rows = list(corpus[["text", "lang", "source"]].itertuples())
    assert outcome(queries.line_dedup(spark, data_dir)) == brute_force_boilerplate(
        rows, BoilerplateRule()
    )
