"""Estimate the number of guesses needed to crack a password, following zxcvbn (Wheeler, USENIX Security 2016).

An attacker tries sequences of common patterns before brute force, so the cost of a value is that of its minimum-cost
segmentation. Costs are base-10 logarithms of guess counts, which makes segment costs additive.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from math import comb, inf, log10
from typing import NamedTuple

from cartonledger.llm.words import MAX_WORD_LENGTH

PATTERNS = ("word", "date", "repeat", "walk", "brute_force")
# Per-segment penalty: the attacker must also guess which pattern each segment uses.
SEGMENT_COST = log10(len(PATTERNS))

# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (*layers, indent) in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD_ROWS))
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Maps common leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("4@31!05$7", "aaeiiosst")

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
# Date formats as (regex, number of possible dates). The lookahead allows overlapping matches.
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (re.compile(rf"(?=({first}([-./_]?){second}\2{third}))"), 366 * n_years)
    for year, n_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{{period}}})\1+", re.DOTALL) for period in range(1, 17)
]
_MIN_MATCH_LENGTH = 3


class Segment(NamedTuple):
    """The substring ``value[start:end]``, matched as one of ``PATTERNS``."""

    start: int
    end: int
    pattern: str
    cost: float


def cheapest_segmentation(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum guess cost of ``value`` and its segments. ``ranks`` maps lowercase words to 1-based ranks."""
    matches_by_end = defaultdict(list)
    for match in find_pattern_matches(value, ranks):
        matches_by_end[match.end].append(match)

    costs, backpointers = [0.0], [None]
    # Track the cheapest brute-force span ending at the current position, which keeps the search linear.
    run_start, run_cost = 0, inf
    for end, character in enumerate(value, 1):
        if costs[-1] < costs[run_start] + run_cost:
            run_start, run_cost = end - 1, 0.0
        run_cost += brute_force_cost(character)
        candidates = [
            *matches_by_end.pop(end, ()),
            Segment(run_start, end, "brute_force", run_cost),
        ]
        best = min(
            candidates, key=lambda candidate: costs[candidate.start] + candidate.cost
        )
        costs.append(costs[best.start] + best.cost + SEGMENT_COST)
        backpointers.append(best)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return costs[-1], segments[::-1]


def find_pattern_matches(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all dictionary words, dates, repeats and keyboard walks in ``value``."""
    return chain(
        _match_words(value, ranks),
        _match_dates(value),
        _match_repeats(value, ranks),
        _match_keyboard_walks(value),
    )


def brute_force_cost(character: str) -> float:
    """Return the cost of brute-forcing one character, based on the size of its character class."""
    if not character.isascii():
        return log10(100)
    return log10(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _match_words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowered = "".join(character.lower()[0] for character in value)
    for variant in dict.fromkeys([lowered, lowered.translate(_LEET_TRANSLATION)]):
        for start in range(len(value)):
            for end in range(
                start + _MIN_MATCH_LENGTH, min(start + MAX_WORD_LENGTH, len(value)) + 1
            ):
                if rank := ranks.get(variant[start:end]):
                    token = value[start:end]
                    n_upper = (
                        len(token) if token.istitle() else sum(map(str.isupper, token))
                    )
                    n_substitutions = sum(
                        map(str.__ne__, variant[start:end], lowered[start:end])
                    )
                    yield Segment(
                        start,
                        end,
                        "word",
                        log10(rank * 2**n_substitutions)
                        + _shift_cost(len(token), n_upper),
                    )


def _match_dates(value: str) -> Iterator[Segment]:
    for regex, n_dates in _DATE_PATTERNS:
        for match in regex.finditer(value):
            yield Segment(
                *match.span(1),
                "date",
                log10(n_dates if match[1].isdigit() else 4 * n_dates),
            )


def _match_repeats(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for regex in _REPEAT_PATTERNS[: len(value) // 2]:
        for match in regex.finditer(value):
            unit = match[1]
            # Skip units that are themselves periodic; they were already matched with a shorter period.
            if unit not in (unit + unit)[1:-1]:
                cost, _ = cheapest_segmentation(unit, ranks)
                yield Segment(
                    *match.span(), "repeat", cost + log10(len(match[0]) // len(unit))
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    positions = [_KEY_POSITIONS.get(character) for character in value]
    steps = (
        prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
        for prev, curr in pairwise(positions)
    )
    start = 0
    for is_adjacent, run in groupby(steps, _ADJACENT_KEY_OFFSETS.__contains__):
        run = list(run)
        end = start + len(run) + 1
        if is_adjacent and end - start >= _MIN_MATCH_LENGTH:
            n_legs = sum(1 for _ in groupby(run))
            n_walks = (
                len(_SHIFTED_KEYS)
                * len(run)
                * comb(len(run) - 1, n_legs - 1)
                * len(_ADJACENT_KEY_OFFSETS) ** n_legs
            )
            n_shifted = sum(key in _SHIFTED_KEYS for key in value[start:end])
            yield Segment(
                start, end, "walk", log10(n_walks) + _shift_cost(end - start, n_shifted)
            )
        start = end - 1


def _shift_cost(length: int, n_shifted: int) -> float:
    return log10(2 * comb(length, n_shifted)) if n_shifted else 0.0
