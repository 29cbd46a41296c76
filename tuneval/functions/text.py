"""Text expressions: Unicode white space stripping and coercion to judge-ready text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. Spark's trim() removes only
# spaces, so every strip in this package uses btrim with this set.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LF = "\n"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def has_text(col: Column | str) -> Column:
    """True when the value is non-null and not empty after stripping white space."""
    stripped = strip_ws(col)
    return stripped.isNotNull() & (F.length(stripped) > 0)


def non_empty(col: Column | str) -> Column:
    """True when the value is non-null with length > 0 (white space counts as content)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(c) > 0)


def coerce_string(col: Column | str) -> Column:
    """A string value as judge-ready text: null gives '', anything else is kept exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def coerce_list(col: Column | str) -> Column:
    """A list value as judge-ready text.

    Null gives ''. Otherwise null and empty items are dropped, the rest are stripped of white
    space and joined with a line feed; items that became empty by stripping stay.
    """
    c = F.col(col) if isinstance(col, str) else col
    kept = F.filter(c, lambda x: x.isNotNull() & (F.length(x) > 0))
    joined = F.array_join(F.transform(kept, lambda x: strip_ws(x)), LF)
    return F.coalesce(joined, F.lit(""))


def first_code_points(col: Column | str, n: int) -> Column:
    """The first ``n`` Unicode code points, '' when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.substring(c, 1, n), F.lit(""))
