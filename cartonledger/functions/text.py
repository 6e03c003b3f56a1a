"""String matching and normalization for SKUs, warehouses and headers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    translate,
    when,
)

from cartonledger.rules import LOCATION_ALIASES, LOCATIONS, DEFAULT_RULES, Rules

_ASCII_CHARS = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def string_array(values: Sequence[str]) -> Column:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return lit(list(values)).cast("array<string>")


def is_sku(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a cell starts with a SKU prefix (case-sensitive), which distinguishes products from captions."""
    return reduce(
        operator.or_, (text.startswith(prefix) for prefix in rules.sku_prefixes)
    )


def is_blank(text: Column) -> Column:
    """Check whether a cell is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def location_of(warehouse: Column) -> Column:
    """Return the location code that a warehouse name starts with (case-insensitive), or null."""
    lowercased = lower(warehouse)
    return coalesce(
        *(when(lowercased.startswith(location), location) for location in LOCATIONS)
    )


def normalize_text(text: Column) -> Column:
    """Convert text to lowercase and half-width, then join its letter tokens and digit tokens with single spaces."""
    normalized = lower(translate(text, _FULL_WIDTH_CHARS, _ASCII_CHARS))
    return array_join(
        regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+|\p{N}+"), 0), " "
    )


def named_location(text: Column) -> Column:
    """Return the first location whose code or alias appears as a word in the text, or null."""
    location_by_name = {location: location for location in LOCATIONS} | LOCATION_ALIASES
    # Chinese has no spaces between words, so only ASCII names require word boundaries.
    pattern = "|".join(
        f"(?<![^ ]){name}(?![^ ])" if name.isascii() else name
        for name in location_by_name
    )
    location_map = create_map(
        *(lit(part) for pair in location_by_name.items() for part in pair)
    )
    return location_map[regexp_substr(normalize_text(text), lit(pattern))]


def match_header_leaders(header: Column, leaders: Sequence[str]) -> Column:
    """Return an array of the leaders whose name is a prefix of the lowercase ``header``."""
    return F.filter(string_array(leaders), lambda leader: header.startswith(leader))
