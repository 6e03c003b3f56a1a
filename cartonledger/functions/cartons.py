"""Parse pack sizes and convert box quantities to cartons."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, translate, when

from cartonledger.functions.numbers import round_half_even
from cartonledger.rules import DEFAULT_RULES, Rules

# Matches a complete digit sequence followed by whitespace and "bar". The lookbehind prevents the search
# from restarting inside a sequence, which keeps matching linear in the length of the text.
PACK_SIZE_PATTERN = (
    r"\p{Nd}(?<!\p{Nd}\p{Nd})\p{Nd}*+(?=[\p{IsWhite_Space}\x1c-\x1f]++(?i:bar))"
)

_LONG_LIMIT = 2.0**63


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents, as arguments for ``F.translate``."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)


def pack_size(item_name: Column) -> Column:
    """Extract the bars per box from an item name such as ``Mint 10 Bars``, or return null if absent."""
    digits = regexp_substr(item_name, lit(PACK_SIZE_PATTERN))
    return translate(digits, *_build_digit_translation()).try_cast("bigint")


def boxes_to_cartons(
    bars_per_box: Column, boxes: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Convert boxes to cartons, rounding half to even; null if an input is null or the result overflows 64 bits."""
    cartons = round_half_even(
        bars_per_box.cast("double") * boxes / rules.bars_per_carton
    )
    return when((cartons >= -_LONG_LIMIT) & (cartons < _LONG_LIMIT), cartons)
