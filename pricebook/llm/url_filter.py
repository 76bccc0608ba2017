"""URL filtering: allow or block by rule, falling back to boosted trees over lexical features when no rule matches.

Parsing, features, rules and trees are all SQL expressions, so classification runs in one pass with no Python UDFs. It
needs a shuffle only if the suffix statistics are too large for Spark to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated, literal
from pricebook.llm.boosting import BoostedTrees, BoostingTrainer
from pricebook.sources.tables import scratch_table

# Pseudo-count of URLs used to smooth each suffix's block rate towards the global rate.
_SUFFIX_SMOOTHING = 20


def _match_count(column: str, pattern: str) -> str:
    return f"regexp_count({column}, {literal(pattern)})"


def _match_ratio(column: str, pattern: str) -> str:
    return f"{_match_count(column, pattern)} / greatest(length({column}), 1)"


def _entropy(column: str) -> str:
    """Build SQL for Shannon entropy in bits per character, accumulating n * log2(n) over runs of sorted characters."""
    run_length = "IF(letter = seen.letter, seen.run + 1, 1)"
    next_total = f"seen.total + {run_length} * log2({run_length}) - ({run_length} - 1) * log2(greatest({run_length} - 1, 1))"
    length = f"greatest(length({column}), 1)"
    return (
        f"aggregate(sort_array(split({column}, '')), named_struct('letter', '', 'run', 0, 'total', 0D),"
        f" (seen, letter) -> named_struct('letter', letter, 'run', {run_length}, 'total', {next_total}),"
        f" seen -> log2({length}) - seen.total / {length})"
    )


FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": _match_count("host", r"[^.]+"),
    "path_depth": _match_count("path", r"[^/]+"),
    "host_hyphens": _match_count("host", "-"),
    "url_digit_ratio": _match_ratio("url", "[0-9]"),
    "host_digit_ratio": _match_ratio("host", "[0-9]"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "parameters": _match_count("query", "[^&]+"),
    "escapes": _match_count("url", "%[0-9A-Fa-f]{2}"),
    "suffix_length": "length(suffix)",
    "suffix_frequency": "coalesce(suffix_share, 0)",
    "suffix_risk": "coalesce(suffix_excess, 0)",
}


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: the boosted trees and per-host-suffix statistics over all training URLs."""

    trees: BoostedTrees
    suffixes: DataFrame


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> UrlModel:
    """Train a model on the ``url`` and ``label`` columns, where 1 means block and 0 means allow.

    Suffix frequency is computed over all URLs, and suffix risk over all labelled ones. Only the trees are fitted on a
    sample: a deterministic, hash-based selection of at most ``max_rows`` labelled URLs. Null URLs are ignored, labels
    other than 0 and 1 are treated as missing, and URLs are deduplicated, keeping the highest label. A model trained
    with no labelled rows allows everything.
    """
    label = F.expr("max(IF(label IN (0, 1), label, NULL)) AS label")
    distinct_urls = scratch_table(
        labelled.filter("url IS NOT NULL").groupBy("url").agg(label)
    )
    num_urls, global_rate = distinct_urls.selectExpr(
        "greatest(count(*), 1)", "coalesce(avg(label), 0)"
    ).first()
    num_labelled = F.count("row.label")
    excess_rate = (F.sum("row.label") - num_labelled * global_rate) / (
        num_labelled + _SUFFIX_SMOOTHING
    )
    aggregates = (F.count("*") / num_urls).alias("suffix_share"), excess_rate.alias(
        "suffix_excess"
    )
    suffix_stats = scratch_table(
        _parse_urls(distinct_urls).groupBy("suffix").agg(*aggregates)
    )
    sampled_urls = (
        distinct_urls.filter("label IS NOT NULL")
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_rows)
    )
    parsed_sample = _parse_urls(scratch_table(sampled_urls))
    examples = sorted(
        _with_features(parsed_sample, suffix_stats)
        .select("row.label", *FEATURES)
        .collect()
    )
    matrix = np.array(examples, float).reshape(-1, 1 + len(FEATURES))
    return UrlModel(boosting.fit(matrix[:, 1:], matrix[:, 0]), suffix_stats)


def url_features(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return each ``url`` with the model's input ``FEATURES``, to help explain a verdict."""
    return _with_features(_parse_urls(pages), model.suffixes).select(
        "row.url", *FEATURES
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` columns.

    The host runs from the first "://" to "/", "?" or "#", with A-Z lowercased, and the path from there to "?" or "#".
    Both are empty for a null URL or one without "://". The longest matching rule takes precedence, with block winning
    ties. If no rule matches, ``rule`` is null and URLs scoring above ``threshold`` are blocked. Existing columns with
    these five names are overwritten, and duplicate rows are preserved.
    """
    margin = model.trees.margin_sql(list(FEATURES))
    scored = _with_features(_parse_urls(pages), model.suffixes).selectExpr(
        "row",
        "host",
        "path",
        f"{_first_matching_rule(rules)} AS fitting",
        f"1 / (1 + exp(-({margin}))) AS block_score",
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    result = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.concat("fitting.host", "fitting.path"))
        .withField("verdict", F.coalesce("fitting.verdict", model_verdict))
        .withField("block_score", F.col("block_score"))
    )
    return scored.select(result.alias("row")).select("row.*")


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Parse each URL into its components, keeping the original columns in a ``row`` struct."""
    host = f"translate(regexp_extract(url, '://([^/?#]*)'), '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        pages.selectExpr("struct(*) AS row", "coalesce(url, '') AS url")
        .selectExpr(
            "*",
            f"{host} AS host",
            "regexp_extract(url, '://[^/?#]*([^?#]*)') AS path",
            "regexp_extract(url, '^[^?#]*[?]([^#]*)') AS query",
        )
        .selectExpr(
            "*", "substring_index(substring_index(host, '.', -1), ':', 1) AS suffix"
        )
    )


def _with_features(parsed: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    features = [
        f"double({expression}) AS {name}" for name, expression in FEATURES.items()
    ]
    return parsed.join(suffix_stats, "suffix", "left").selectExpr(
        "row", "host", "path", *features
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> str:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule either allows or blocks, got {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rule_structs = comma_separated(
        f"struct({comma_separated(map(literal, rule))})" for rule in sorted_rules
    )
    rule_array = f"CAST(array({rule_structs}) AS array<struct<verdict: string, host: string, path: string>>)"
    match_condition = (
        "endswith('.' || host, '.' || entry.host) AND startswith(path, entry.path)"
    )
    return f"get(filter({rule_array}, entry -> {match_condition}), 0)"
