"""Strict and lenient parsing of numbers and dates that arrive as text.

Lenient forms return null for malformed text; strict forms make the query fail when a non-null value is malformed.
Failing is done with ``raise_error`` inside the projected column, so it fires exactly when the value is computed and
cannot be pruned away while the column is part of the output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount text: an optional minus sign, ASCII digits, and an optional fraction of one or more digits.
DECIMAL_TEXT_PATTERN = "^-?[0-9]+([.][0-9]+)?\\z"

# Date-time text: year-month-day (month and day may be unpadded), optionally followed by " HH:MM:SS", or by
# "THH:MM" with optional seconds.
DATETIME_TEXT_PATTERN = (
    "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    "(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})|T([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?\\z"
)

# Date text only: year-month-day with optionally unpadded month and day.
DATE_TEXT_PATTERN = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal of amount text, or null when the text is null or malformed."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def is_malformed_decimal(text: Column | str) -> Column:
    """True for non-null text that is not amount text; false for null."""
    t = _col(text)
    return F.coalesce(t.isNotNull() & ~t.rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def is_negative(text: Column | str) -> Column:
    """True for amount text below 0, however close to it: ``-0.001`` is negative although it rounds to 0."""
    t = _col(text)
    return F.coalesce(t.rlike(DECIMAL_TEXT_PATTERN) & t.startswith("-") & t.rlike("[1-9]"), F.lit(False))


def timestamp_or_null(text: Column | str) -> Column:
    """Timestamp (without zone) of date-time text; null when null, malformed or an impossible date or time.

    A regular expression admits only the accepted shapes; the cast then rejects impossible dates and times
    (February 30, hour 24, second 60) by returning null.
    """
    t = _col(text)
    return F.when(t.rlike(DATETIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def is_malformed_timestamp(text: Column | str) -> Column:
    """True for non-null text that is not a valid date-time; false for null."""
    t = _col(text)
    return F.coalesce(t.isNotNull() & timestamp_or_null(t).isNull(), F.lit(False))


def date_or_null(text: Column | str) -> Column:
    """Calendar date of year-month-day text (unpadded allowed); null when null, malformed or impossible."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def strict(value: Column, text: Column | str, what: str) -> Column:
    """Return ``value``, failing the query when ``text`` is non-null but ``value`` came out null."""
    t = _col(text)
    return F.when(
        t.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), t)),
    ).otherwise(value)


def is_sound(value: Column, text: Column | str, what: str) -> Column:
    """True, or the query fails as in :func:`strict`. In a filter, it holds whichever columns are selected later."""
    t = _col(text)
    return F.when(t.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), t)).cast("boolean")).otherwise(True)


def strict_decimal(text: Column | str, what: str, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal of amount text; malformed non-null text fails the query."""
    return strict(decimal_or_null(text, precision, scale), text, what)


def strict_timestamp(text: Column | str, what: str) -> Column:
    """Timestamp of date-time text; malformed non-null text fails the query."""
    return strict(timestamp_or_null(text), text, what)


def strict_date(text: Column | str, what: str) -> Column:
    """Calendar date of year-month-day text; malformed non-null text fails the query."""
    return strict(date_or_null(text), text, what)


# ---------------------------------------------------------------------------------------------------------------
# The same parsing rules as DuckDB expressions, used by reference SQL in tests.


def decimal_or_null_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({expr} AS DECIMAL(18,2)) END"


def timestamp_or_null_sql(expr: str) -> str:
    p = DATETIME_TEXT_PATTERN.removeprefix("^").removesuffix("\\z")

    def g(i: int) -> str:
        return f"NULLIF(regexp_extract({expr}, '^{p}$', {i}), '')"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', CAST({g(1)} AS INT), CAST({g(2)} AS INT), CAST({g(3)} AS INT), "
        f"CAST(COALESCE({g(4)}, {g(7)}, '0') AS INT), CAST(COALESCE({g(5)}, {g(8)}, '0') AS INT), "
        f"CAST(COALESCE({g(6)}, {g(9)}, '0') AS INT))"
    )
    return (
        f"CASE WHEN regexp_full_match({expr}, '{p}') AND CAST(COALESCE({g(4)}, {g(7)}, '0') AS INT) < 24 "
        f"THEN TRY_CAST({text} AS TIMESTAMP) END"
    )
