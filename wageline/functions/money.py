"""Money parsing.

Published amounts come as ``123,456.78``, ``$123,456.78``, ``-$500.00``,
``$ 12.00``, ``1.2797e+05`` and also as junk such as ``(500.00)``, ``-`` or
``TBD``. After removing every ``,`` and ``$`` and stripping white space, a
value is a number only if it is a plain decimal numeral (optional sign,
digits with at most one point, optional exponent). Numbers are parsed
straight to ``decimal(38,10)``: never through double, so ``1d``, ``nan`` and
``inf`` are not numbers and cents are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wageline.functions.text import WHITESPACE, strip_ws

NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PARSED_TYPE = "decimal(38,10)"
# The numeral between any white space, as one group.
_PADDED_NUMERAL = rf"^[{WHITESPACE}]*({NUMERAL_PATTERN[1:-1]})[{WHITESPACE}]*\z"


def money_text(col: Column) -> Column:
    """The value with every ``,`` and ``$`` removed and outer white space stripped."""
    return strip_ws(F.translate(col, ",$", ""))


def is_money_numeral(col: Column) -> Column:
    """True when the cleaned text of ``col`` is a decimal numeral (null stays null)."""
    return money_text(col).rlike(NUMERAL_PATTERN)


def parse_money(col: Column) -> Column:
    """Parse to ``decimal(38,10)``; null when the text is not a numeral.

    A numeral too large for the type fails the job (ANSI cast) instead of
    silently becoming zero.
    """
    found = F.regexp_extract(F.translate(col, ",$", ""), _PADDED_NUMERAL, 1)
    return F.nullif(found, F.lit("")).cast(PARSED_TYPE)
