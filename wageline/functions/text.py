"""Text expressions used by cleaning.

All three stay inside the JVM (regular expressions and higher-order array
functions), so they run in whole-stage generated code without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wageline.schemas import NA_TOKENS

# Characters stripped from both ends of a value: every character with the
# Unicode White_Space property, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of letters, or a run of non-letters.
WORD_PATTERN = r"\p{L}+|\P{L}+"


def null_tokens(col: Column, tokens=NA_TOKENS) -> Column:
    """Null when the value is exactly one of ``tokens`` (case-sensitive, no trimming)."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays.

    Trimming looks at the ends only, where a pattern would be tried at every character.
    """
    return F.trim(col, F.lit(WHITESPACE))


def _capital(word: Column) -> Column:
    """Lower-cases all but the first letter; an upper-cased first letter may have become two, as with ß."""
    return F.concat(F.substring(word, 1, 1), F.lower(F.substring(word, 2, 1 << 30)))


def title_case(col: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case other letters.

    The value is split into alternating letter and non-letter runs; each letter
    run becomes its first letter upper-cased and the rest lower-cased, and
    non-letter runs are kept as they are. ``O'NEIL,PAT`` -> ``O'Neil,Pat``,
    ``3rd shift`` -> ``3Rd Shift``.
    """
    runs = F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)
    cased = F.transform(
        runs,
        lambda w: F.when(w.rlike(r"^\p{L}"),
                         _capital(F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))))
        .otherwise(w),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
