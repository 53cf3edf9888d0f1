"""URL filtering with allow/block rules, falling back to a trained model when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    lit,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from tickerlake.llm.url_model import score_urls, url_key
from tickerlake.operators.lookups import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as a list would spell it, such as ``example.net/en/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    examples: DataFrame,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``apply_rules`` output with ``score_urls`` scores and a non-null ``verdict``.

    If no rule matches, a URL is blocked when its ``rejection`` score is at least ``threshold``.

    Null or empty URLs have no score and are allowed. URLs that match no rule are also allowed if
    there are too few ``examples`` for calibration. Null page ids do not affect the result, and
    duplicate rows are preserved. Empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules).withColumn("url_key", url_key(col("url")))
    model_verdict = when(col("rejection") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        join_lookup(rule_results, score_urls(pages, examples), "url_key", how="left")
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop("url_key")
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, matched ``rule`` and ``verdict`` per row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    continues to ``?`` or ``#``. Both are empty if there is no ``://``. The longest matching rule
    applies, with ties broken by list order. If none matches, rule and verdict are null.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    matches = [
        when(_matches_rule(rule), struct(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*matches, lit(None)).cast(
        "struct<rule string, verdict string>"
    )
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return parsed_urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def build_seed_examples(
    pages: DataFrame, rules: Sequence[UrlRule], host_keywords: Sequence[str]
) -> DataFrame:
    """Build heuristically labelled training examples from an unlabelled crawl.

    A URL is rejected if its rule blocks it, or if no rule matches and its host, split on dots and
    hyphens, contains one of ``host_keywords``. All other URLs are accepted.
    """
    has_keyword = exists(split("host", "[.-]"), lambda word: word.isin(*host_keywords))
    rejected = coalesce(col("verdict") == BLOCK, has_keyword)
    return apply_rules(pages, rules).select("url", rejected.alias("rejected"))


def _matches_rule(rule: UrlRule) -> Column:
    in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
    return in_domain & col("path").startswith(rule.path)
