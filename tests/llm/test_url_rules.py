"""Test indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import re
from itertools import product

import pandas as pd
import pytest

from modelyard.llm import queries, url_rules
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples
from tests.llm.texts import add_conflicting_columns

PATTERNS = (*url_rules.COMMON_PATTERNS, ("track*pixel", "block"), ("a+b(", "block"))
HOSTS = (
    *(
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "notexample.com",
        "com",
        "net",
        "",
    ),
    *(
        "x.net",
        "x.net:80",
        "me@x.net",
        "x.net.",
        "x.internet",
        "É.org",
        "x\n.net",
        "ads.x.org",
    ),
    *(
        "roads.org",
        "casino-win.org",
        "occasinos.org",
        "adult-education.org",
        "adult.org",
    ),
)
PATHS = (
    *(
        "",
        "/",
        "/en",
        "/en/",
        "/EN/a",
        "/es/1?x=/fr/",
        "/fr/#a",
        "?q=a.com/",
        "#/en/",
        "/en/\n",
    ),
    *(
        "/Banner/a/b.gif",
        "/tracking/apixels",
        "/a+b(",
        "/go?to=http://x.net/es/",
        "/a.exe",
    ),
)


def make_rules_df(spark, sites=queries.SITES, patterns=PATTERNS):
    sites = create_literal_df(spark, sites, "host string, path string, verdict string")
    patterns = create_literal_df(spark, patterns, "pattern string, verdict string")
    return url_rules.site_rules(sites).union(url_rules.pattern_rules(patterns))


def make_pages_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id long, url string")


def fits(pattern, address):
    wildcard_regexes = {"*": ".*", "^": r"(?:[^a-z0-9]|\A|\Z)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char))
        for char in pattern.removeprefix("||")
    )
    anchor = r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else ""
    return re.search(anchor + body, address, re.IGNORECASE | re.DOTALL | re.ASCII)


def judge(url, patterns):
    host, rest = re.match(
        r"([^/?#]*)(.*)", (url or "").partition("://")[2], re.DOTALL
    ).groups()
    host, path = host.encode().lower().decode(), re.split("[?#]", rest)[0]
    site_matches = [
        (site + prefix, verdict)
        for site, prefix, verdict in queries.SITES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    matches = site_matches or [rule for rule in patterns if fits(rule[0], host + rest)]
    return (
        host,
        path,
        *max(matches, key=lambda r: (len(r[0]), r[1], r[0]), default=(None, "allow")),
    )


def test_verdicts_match_brute_force(spark, either_size):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://x.com/",
        "http://x.org/" + "a/" * 50_000 + "poker",
    ]
    urls += ["http://example.com/en/"] * 200
    pages_df = add_conflicting_columns(
        make_pages_df(spark, urls), "host", "rule", "token", "address", "_winner"
    )
    rows = url_rules.apply_url_rules(pages_df, make_rules_df(spark)).collect()
    assert sorted(row.page_id for row in rows) == list(range(len(urls)))
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == judge(
            row.url, PATTERNS
        ), row.url
        assert row.token == row["_winner"] == "mine"


def test_rules_are_indexed_by_rarest_complete_token(spark):
    addresses = [("example.com/en/",)] * 3 + [("shop.com/en/",), ("example.com/de/",)]
    sites = [
        ("example.com", "/de/", "block"),
        ("shop.com", "/rar", "allow"),
        (None, "/", "block"),
    ]
    rules_df = make_rules_df(
        spark, sites, [("part*/en/x", "block"), ("part", "block"), (None, "block")]
    )
    index_df = url_rules.index_rules(
        rules_df, create_literal_df(spark, addresses, "address string")
    )
    expected_tokens = {
        "example.com/de/": "de",
        "shop.com/rar": "shop",
        "part*/en/x": "en",
        "part": "",
    }
    assert dict(collect_sorted_tuples(index_df, "rule", "token")) == expected_tokens


def test_handles_tied_rules_empty_inputs_and_invalid_verdicts(spark):
    pages_df = make_pages_df(spark, ["http://x.org/"])
    tied_rules_df = make_rules_df(
        spark, [("x.org", None, "allow"), ("x.org", None, "block")], []
    )
    assert url_rules.apply_url_rules(pages_df, tied_rules_df).first().verdict == "block"
    assert (
        url_rules.apply_url_rules(pages_df, make_rules_df(spark, [], []), "block")
        .first()
        .verdict
        == "block"
    )
    assert (
        url_rules.apply_url_rules(make_pages_df(spark, []), tied_rules_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        url_rules.apply_url_rules(
            pages_df, make_rules_df(spark, [("x.org", "/", "maybe")])
        )


def test_url_verdicts_on_sample_pages(spark, data_dir):
    urls = pd.read_parquet(f"{data_dir}/pages.parquet").set_index("page_id").url
    rows = queries.url_verdicts(spark, data_dir).collect()
    actual = {r.page_id: (r.host, r.path, r.rule or r.pattern, r.verdict) for r in rows}
    assert actual == {
        page_id: judge(url, url_rules.COMMON_PATTERNS) for page_id, url in urls.items()
    }
    assert any(row.pattern for row in rows)
