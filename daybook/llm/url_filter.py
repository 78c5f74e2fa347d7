"""Allow or block URLs by matching host and path rules with hashed join keys.

Each URL is expanded into the host suffixes and path prefixes that could match a rule. A semi join on
a 4-byte SHA-256 prefix discards nearly all candidates, and a join on the full digest verifies the
rest. Both lookup tables have fixed-width rows, so their row counts bound their sizes.
"""

from __future__ import annotations

import sys
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.tasks import sanitize_text
from daybook.operators.skew import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the applied ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. ``rules`` has the columns ``host``, ``path`` and ``action``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by the longer host. A rule listed with both actions blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs are expanded
    only to the host depths and path lengths found in the rules. Every page produces one row, even with
    a null or duplicate ID, and other columns are ignored. A rule without a host matches nothing, a null
    path matches every path, and any action other than ``allow`` blocks. Either table may be empty.
    """
    url = sanitize_text("url")
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))

    is_block_rule = ~F.col("action").eqNullSafe(ALLOW)
    rules = rules.select(
        _ascii_lower("host").alias("host"),
        sanitize_text("path").alias("path"),
        is_block_rule.alias("blocks"),
    )
    rules = rules.filter("host <> ''")
    # The size of both collected sets is bounded by the length of the longest rule.
    depths = F.collect_set(_count_host_labels("host"))
    lengths = F.collect_set(F.length("path"))
    num_rules, depths, lengths = rules.agg(F.count("*"), depths, lengths).first()
    digests = rules.groupBy(_digest("host", "path").alias("digest")).agg(
        F.max("blocks").alias("blocks")
    )

    digest_prefix = F.substring("digest", 1, prefix_bytes).alias("short")
    expressions = _expand_url_expressions(urls, depths, lengths).select(
        "*", digest_prefix
    )
    candidates = join_lookup(
        expressions,
        digests.select(digest_prefix),
        ["short"],
        "left_semi",
        size=num_rules,
    )
    matches = join_lookup(candidates, digests, ["digest"], "inner", size=num_rules)

    rule = F.concat("suffix", "prefix")
    precedence = F.struct(
        F.length(rule), F.length("suffix"), rule.alias("rule"), "blocks"
    )
    best_matches = matches.groupBy(*urls.columns).agg(F.max(precedence).alias("winner"))
    verdict = (
        F.when(F.col("winner.blocks"), BLOCK)
        .when(~F.col("winner.blocks"), ALLOW)
        .otherwise(default)
    )
    return _join_winning_rules(urls, best_matches).select(
        *urls.columns, "winner.rule", verdict.alias("verdict")
    )


def _join_winning_rules(urls: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Add each page's best matching rule as ``winner``. Heavily duplicated pages are spread across tasks."""
    page = F.struct(*urls.columns)
    join_key = F.xxhash64(*urls.columns).alias("key")
    best_matches = best_matches.select(join_key, page.alias("page"), "winner")
    # This lookup table grows with the number of pages, so treat its size as unbounded.
    return join_lookup(
        urls.select("*", join_key),
        best_matches,
        ["key"],
        size=sys.maxsize,
        where=page == F.col("page"),
    )


def _expand_url_expressions(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode URLs into a host ``suffix``, path ``prefix`` and ``digest`` for each host depth and path length."""
    return (
        urls.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
        .filter(F.col("depth") <= _count_host_labels("host"))
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .filter("length <= length(path)")
        .selectExpr(
            *urls.columns,
            "substring_index(host, '.', -depth) AS suffix",
            "left(path, length) AS prefix",
        )
        .withColumn("digest", _digest("suffix", "prefix"))
    )


def _digest(host_col: str, path_col: str) -> Column:
    # "?" is a safe delimiter because it cannot occur in a URL's host or path.
    return F.unhex(F.sha2(F.concat(host_col, F.lit("?"), path_col), 256))


def _count_host_labels(host_col: str) -> Column:
    return F.length(host_col) - F.length(F.replace(host_col, F.lit("."))) + 1


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
