"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping text: ASCII tab, line feed, vertical tab, form feed, carriage
# return, the information separators 0x1C-0x1F, space, next line, no-break space, and the Unicode space and line
# separators (the set Python's str.strip removes).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_outer(col: Column | str) -> Column:
    """Remove all leading and trailing whitespace, Unicode spaces, tabs, CR and LF included; null stays null.

    ``trim`` only removes ASCII spaces; ``btrim`` with the whole character set does the job without a regular
    expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def split_host(path: Column | str) -> Column:
    """The part of a relative file path before its first ``/`` (the whole path when it has none)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", 1)


# The same whitespace set written for RE2-based SQL engines, used by reference SQL in tests.
WHITESPACE_CLASS_RE2 = (
    "[\\t\\n\\x0b\\f\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
    "\\x{3000}]"
)


def strip_outer_sql(expr: str) -> str:
    """DuckDB expression that strips the same outer whitespace as :func:`strip_outer`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS_RE2}+|{WHITESPACE_CLASS_RE2}+$', '', 'g')"
