"""Strict readers for text that arrives untrimmed and unvalidated.

Spark's own ``try_cast`` is lenient in ways a cleaning job should not be (it
trims control characters, and its rules differ between versions), so the
readers here first test the text against an explicit pattern and only then
cast.  All of them are plain Column expressions: they stay in whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An integer: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits, optional fraction; spaces around allowed.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
# Text that is empty or white space only.
BLANK_PATTERN = r"^\s*$"

# Epoch seconds accepted as event times: 2000-01-01T00:00:00Z up to, not
# including, 2100-01-01T00:00:00Z.  Millisecond values fall outside.
EPOCH_MIN = 946_684_800
EPOCH_MAX_EXCLUSIVE = 4_102_444_800


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text read as a 64-bit integer, else null.

    Surrounding spaces are trimmed; the rest must be an optional sign and
    digits, within range.  ``' 0123 '`` gives 123; ``'C-1'``, ``'1.5'``,
    ``'12345-6789'`` and overflowing digits give null.  Non-text columns are
    cast with ``try_cast``.
    """
    t = F.trim(_c(c).cast("string"))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """A money amount: the text without its first character, read as a plain decimal.

    The first character is a currency sign in clean data.  ``'$1234.50'``
    gives 1234.5; ``'$1,234.50'``, ``' $5.00'`` and ``''`` give null, and so
    does a value whose first character was a digit (``'123.45'`` gives 23.45).
    """
    rest = chop_first(c)
    return F.when(rest.rlike(DECIMAL_PATTERN), F.trim(rest).try_cast("double"))


def chop_first(c: Column | str) -> Column:
    """The text without its first character (code point); null stays null."""
    return F.substr(_c(c), F.lit(2))


def epoch_seconds(c: Column | str) -> Column:
    """Text read as epoch seconds between 2000 and 2100 (exclusive), else null."""
    v = parse_long(c)
    return F.when((v >= F.lit(EPOCH_MIN)) & (v < F.lit(EPOCH_MAX_EXCLUSIVE)), v)


def utc_day(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(seconds) / F.lit(86_400)).cast("int"))


def hour_start(seconds: Column | str) -> Column:
    """The start of the UTC hour holding the given epoch seconds, as a timestamp."""
    s = _c(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3_600)))


def trim_whitespace(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) around text."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def collapse_whitespace(c: Column | str) -> Column:
    """Trim white space around text and collapse inner runs of it to one space."""
    return F.regexp_replace(trim_whitespace(c), r"\s+", " ")


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or white space only; null for null."""
    return _c(c).rlike(BLANK_PATTERN)
