"""Display formatting for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(col: Column, digits: int) -> Column:
    """A double as text with ``digits`` decimals, rounded half to even, no separators.

    ``format_number`` rounds the exact binary value half to even (as Python's
    format does); its thousands separators are removed.
    """
    return F.regexp_replace(F.format_number(col.cast("double"), digits), ",", "")


def whole_dollars(col: Column) -> Column:
    """An amount as ``$1,235``, rounded half to even; a minus sign stands behind the ``$``."""
    return F.concat(F.lit("$"), F.format_number(col.cast("double"), 0))
