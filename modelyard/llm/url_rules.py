"""URL filtering with rules that are indexed by their rarest literal token.

A token is a sequence of ASCII letters and digits. Each rule is indexed by whichever of its tokens
appears in the fewest URLs. Joining on a URL's tokens yields a small set of candidate rules, and
only their regexes are evaluated. Rules are stored in a DataFrame, so they can scale to millions.

A rules DataFrame has ``rule`` (the name), ``kind``, ``verdict``, ``tokens`` and ``regex`` columns.
The regex is searched for in the URL's address: everything after ``://``, with the host lowercased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import (
    attach,
    lower_ascii,
    quoted_col,
    settle,
    unique_column_name,
    with_struct_fields,
)
from modelyard.operators.skew import fits_broadcast, skew_aware_left_join

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# URL patterns that rarely yield useful text: gambling, adult, drug spam, advertising, account
# pages and binary files. The allow rules are exceptions to shorter block rules.
COMMON_PATTERNS = (
    ("^casino^", BLOCK),
    ("^poker^", BLOCK),
    ("^bets^", BLOCK),
    ("^betting^", BLOCK),
    ("^adult^", BLOCK),
    ("^adult^education^", ALLOW),
    ("^porn^", BLOCK),
    ("^xxx^", BLOCK),
    ("^cheap^pills^", BLOCK),
    ("^viagra^", BLOCK),
    ("||spam^", BLOCK),
    ("||ads^", BLOCK),
    ("||adserver^", BLOCK),
    ("/banner/*.gif^", BLOCK),
    ("/wp-login.php^", BLOCK),
    ("/checkout/", BLOCK),
    (".exe^", BLOCK),
    (".torrent^", BLOCK),
)

_SUBDOMAINS = r"\A(?:[^/?#]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"
# Index key for rules with no literal token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from (host, path, verdict) rows, named by concatenating host and path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. Only the
    path is case-sensitive. A null path is treated as empty and matches any path. Rows with a null
    host or verdict are dropped.
    """
    sites = sites.dropna(subset=["host", "verdict"])
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_SUBDOMAINS),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    # Host labels are complete tokens, but the path is a prefix and may end mid-token.
    token_source = F.concat(F.lit("."), host, F.lit("/"), path)
    return _build_rules(sites, F.concat(host, path), SITE, token_source, regex)


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build case-insensitive rules from (pattern, verdict) rows, matching anywhere in the address.

    ``*`` matches any characters. ``^`` matches one character other than an ASCII letter or digit,
    or either end of the address. A leading ``||`` anchors to the start of the host or one of its
    labels. Rows with a null pattern or verdict are dropped.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\|", ""))
    body = F.replace(
        F.replace(body, F.lit(r"\*"), F.lit(".*?")), F.lit(r"\^"), F.lit(_SEPARATOR)
    )
    anchor = F.when(pattern.startswith("||"), _SUBDOMAINS).otherwise("")
    regex = F.concat(F.lit("(?is)"), anchor, body)
    return _build_rules(
        patterns.dropna(subset=["pattern", "verdict"]), pattern, PATTERN, pattern, regex
    )


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Replace each rule's tokens with the one ``token`` that appears in the fewest addresses."""
    rules = settle(rules.distinct())
    if not rules.filter(~F.col("verdict").isin(ALLOW, BLOCK)).isEmpty():
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    rule = F.struct("rule", "kind", "verdict", "regex").alias("rule")
    rule_tokens = rules.select(rule, F.explode_outer("tokens").alias("token")).fillna(
        _WILDCARD_TOKEN, "token"
    )
    url_tokens = addresses.select(
        F.explode(_tokenize_url(F.col("address"))).alias("token")
    )
    candidate_tokens = rule_tokens.select("token")
    if fits_broadcast(candidate_tokens):
        url_tokens = url_tokens.join(
            F.broadcast(candidate_tokens), "token", "left_semi"
        )
    rule_tokens = skew_aware_left_join(
        rule_tokens, settle(url_tokens.groupBy("token").count()), "token"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    indexed_rules = rule_tokens.groupBy("rule").agg(
        F.min(sort_key)["token"].alias("token")
    )
    return settle(indexed_rules.select("token", "rule.*"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``rule_kind`` and the ``verdict``.

    Precedence is site rules over patterns, then the longest rule, then block over allow, then the
    name that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``. A
    null URL or one without ``://`` has an empty address, host and path. All rows are preserved,
    including duplicates, and existing columns with the same names are overwritten.
    """
    address = _normalize_url(quoted_col(url_col))
    addresses = pages.select(address.alias("address"))
    tokens = addresses.withColumn("token", F.explode(_tokenize_url(F.col("address"))))
    candidates = skew_aware_left_join(tokens, index_rules(rules, addresses), "token")
    priority = F.struct(
        F.col("kind") == SITE, F.length("rule"), "verdict", "rule", "kind"
    )
    matches = candidates.filter(F.regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max(priority))

    match_col = unique_column_name(pages, "_winner")
    joined = attach(pages, address, settle(best_matches), match_col)
    result = F.struct(
        F.regexp_extract(address, r"\A[^/?#]*", 0).alias("host"),
        F.regexp_extract(address, r"\A[^/?#]*([^?#]*)", 1).alias("path"),
        F.col(match_col)["rule"].alias("rule"),
        F.col(match_col)["kind"].alias("rule_kind"),
        F.coalesce(F.col(match_col)["verdict"], F.lit(default)).alias("verdict"),
    )
    return with_struct_fields(joined, result).drop(match_col)


def _build_rules(
    rows: DataFrame, name: Column, kind: str, token_source: Column, regex: Column
) -> DataFrame:
    """Build rules, keeping tokens of ``token_source`` with a literal separator on both sides."""
    token_pattern = F.lit(r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^a-z0-9*])")
    tokens = F.regexp_extract_all(lower_ascii(token_source), token_pattern, 0)
    rules = rows.select(name, F.lit(kind), "verdict", tokens, regex)
    return rules.toDF("rule", "kind", "verdict", "tokens", "regex")


def _normalize_url(url: Column) -> Column:
    url_or_empty = F.coalesce(url, F.lit(""))
    host, rest = (
        F.regexp_extract(url_or_empty, r"(?s)://([^/?#]*)(.*)", group)
        for group in (1, 2)
    )
    return F.concat(lower_ascii(host), rest)


def _tokenize_url(address: Column) -> Column:
    return F.array_union(
        F.split(lower_ascii(address), "[^a-z0-9]+"), F.lit([_WILDCARD_TOKEN])
    )


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
