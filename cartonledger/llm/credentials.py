"""Detect secrets in text by matching known patterns and estimating the guessability of values in credential contexts."""

import re
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartonledger.llm.guessing import cheapest_segmentation
from cartonledger.llm.tasks import map_text_batches

# Patterns reported as secrets regardless of guessability, as (kind, regex, minimum value length).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "hard_to_guess", "weak_password")

# Common passwords, roughly in the order a dictionary attack would try them.
COMMON_PASSWORDS = """
    password admin welcome letmein login secret changeme default root test guest user pass iloveyou monkey dragon
    master sunshine princess football baseball shadow superman hello freedom whatever trustno hunter love summer
    winter spring autumn example sample dummy your here token key api
""".split()

_PASSWORD_KEY_PATTERN = "pass(?:word|wd|phrase|code)|pwd"
_OTHER_KEY_PATTERN = (
    "secret|token|credentials?|(?:api|access|secret|private|auth)[_ -]?key"
)
_ASSIGNMENT_PATTERN = r"""["']?[ \t]*(?:=>|:=|[:=])[ \t]*"""
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"',;]+))"""
# Contexts in which a credential can appear, as (regex, whether the context indicates a password).
_CONTEXT_PATTERNS = (
    (
        rf"(?i:(?:{_PASSWORD_KEY_PATTERN}){_ASSIGNMENT_PATTERN}|--(?:{_PASSWORD_KEY_PATTERN}) +){_VALUE_PATTERN}",
        True,
    ),
    (r"://[^\s/:@]*:([^\s/@]+)@", True),
    (rf"(?i:{_OTHER_KEY_PATTERN}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}", False),
    (
        rf"""(?i:authorization{_ASSIGNMENT_PATTERN}["']?(?:bearer|basic)) +{_VALUE_PATTERN}""",
        False,
    ),
)
# Text that fails this prefilter cannot match any secret or context pattern.
_PREFILTER_PATTERN = rf"(?i:{_PASSWORD_KEY_PATTERN}|{_OTHER_KEY_PATTERN}|authorization)|://[^\s/]*@|AKIA|[0-9a-f]{{16}}"
# Template placeholders and masked values.
_PLACEHOLDER_PATTERN = r"\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|%\w+%|[*xX.]+"

_SPANS_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, log10_guesses: DOUBLE, patterns: ARRAY<STRING>, "
    "value_start: BIGINT>>"
)


def scan_secrets(
    docs: DataFrame, extra_words: Iterable[str] = (), min_log10_guesses: float = 10.0
) -> DataFrame:
    """Scan the full text of each document for secrets, without a shuffle.

    Each of ``SECRET_PATTERNS`` is matched leftmost and without overlap, and the full match becomes a span if its value
    meets the minimum length. Each value in a credential context is also scored by its minimum-cost segmentation into
    words, dates, repeats, keyboard walks and brute force. A score of at least ``min_log10_guesses`` is reported as
    ``hard_to_guess``. A lower score is reported as ``weak_password`` in a password context; in other contexts, such as
    ``token: example``, the value is treated as prose.

    Null or empty text has no spans. Rows are scanned independently, so duplicates are preserved, a null ``doc_id``
    stays null and empty input gives empty output. Other columns are ignored.

    Args:
        extra_words: Additional dictionary words ranked after ``COMMON_PASSWORDS``, most likely first.

    Returns:
        ``doc_id`` and ``spans``, sorted by start and then in ``SECRET_KINDS`` order. Offsets are in code points, end
        exclusive. An ``assign`` span starts at the key name. The secret value runs from ``value_start`` to the end of
        the span, and ``log10_guesses`` and the segment ``patterns`` describe only that value.
    """
    ranked_words = dict.fromkeys(
        word.lower() for word in (*COMMON_PASSWORDS, *extra_words)
    )
    word_ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        spans = [[]] * len(batch)
        for row_index in np.flatnonzero(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        ):
            spans[row_index] = _find_spans(
                batch["text"][row_index].as_py(), word_ranks, min_log10_guesses
            )
        return batch["doc_id"], spans

    return map_text_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        scan_batch,
        f"doc_id BIGINT, spans {_SPANS_SCHEMA}",
    )


def _find_spans(
    text: str, word_ranks: Mapping[str, int], min_log10_guesses: float
) -> list[tuple]:
    estimate_cache = {}

    def estimate_guesses(start: int, end: int) -> tuple[float, list[str]]:
        if (value := text[start:end]) not in estimate_cache:
            log10_guesses, segments = cheapest_segmentation(value, word_ranks)
            estimate_cache[value] = log10_guesses, [
                segment.pattern for segment in segments
            ]
        return estimate_cache[value]

    spans = {
        (kind, *match.span(), match.start(1))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    }
    for context_pattern, is_password_context in _CONTEXT_PATTERNS:
        for match in re.finditer(context_pattern, text, re.ASCII):
            if re.fullmatch(_PLACEHOLDER_PATTERN, match[match.lastindex]):
                continue
            value_span = match.span(match.lastindex)
            if estimate_guesses(*value_span)[0] >= min_log10_guesses:
                spans.add(("hard_to_guess", *value_span, value_span[0]))
            elif is_password_context:
                spans.add(("weak_password", *value_span, value_span[0]))
    sorted_spans = sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )
    return [
        (kind, start, end, *estimate_guesses(value_start, end), value_start)
        for kind, start, end, value_start in sorted_spans
    ]
