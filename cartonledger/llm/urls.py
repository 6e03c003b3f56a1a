"""Allow or block pages by their URL."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    translate,
)

from cartonledger.llm.globs import GlobAutomaton, escape

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule],
    blocked_patterns: Sequence[str] = (),
    default_verdict: Literal["allow", "block"] = "allow",
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``, without a shuffle.

    URLs are canonicalised to host plus path. Rules and patterns are compiled into a single :class:`GlobAutomaton`,
    which matches each canonical URL in one pass. The longest matching rule takes precedence, with ties going to the
    first. A URL that matches no rule is blocked if it matches any of ``blocked_patterns``, and otherwise gets
    ``default_verdict``.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated independently and without
    truncation, so duplicate rows are preserved and empty input returns no rows.

    Returns:
        ``pages_df`` with ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` columns added or overwritten.
        ``rule`` and ``pattern`` identify the match that determined the verdict, and are otherwise null.
    """
    patterns, outcomes = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        patterns += [f"{escape(rule.name)}**", f"*.{escape(rule.name)}**"]
        outcomes += [(rule.name, rule.verdict, None)] * 2
    automaton = GlobAutomaton([*patterns, *blocked_patterns])
    outcomes += [
        *((None, "block", pattern) for pattern in blocked_patterns),
        (None, default_verdict, None),
    ]
    fields = ("rule", "verdict", "pattern")
    outcome_lookup = pa.array(
        outcomes, pa.struct([(name, pa.string()) for name in fields])
    )

    @arrow_udf(", ".join(f"{name} STRING" for name in fields))
    def match_urls(canonical_urls: pa.Array) -> pa.Array:
        return outcome_lookup.take(automaton.first_match(canonical_urls))

    outcome = match_urls(concat("host", "path"))
    parsed_df = pages_df.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed_df.withColumns({name: outcome[name] for name in fields})


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
