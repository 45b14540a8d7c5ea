"""SQL text for DuckDB that states, independently of Spark, what the jobs return.

The constants built from these snippets sit beside each job and are used by
the test suite as a second implementation to compare with.
"""

from __future__ import annotations


def long_of(x: str) -> str:
    """Text read as a 64-bit integer: spaces trimmed, optional sign and digits only, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END)"
    )


def amount_of(x: str) -> str:
    """Text without its first character read as a plain decimal, else NULL."""
    rest = f"substr({x}, 2)"
    return (
        f"(CASE WHEN regexp_full_match({rest}, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
        f"THEN TRY_CAST(trim({rest}, ' ') AS DOUBLE) END)"
    )


def epoch_of(x: str) -> str:
    """Text read as epoch seconds in [2000-01-01, 2100-01-01), else NULL."""
    v = long_of(x)
    return f"(CASE WHEN {v} >= 946684800 AND {v} < 4102444800 THEN {v} END)"


def day_of(seconds: str) -> str:
    """UTC date of epoch seconds."""
    return f"(DATE '1970-01-01' + CAST(floor({seconds} / 86400) AS INTEGER))"
