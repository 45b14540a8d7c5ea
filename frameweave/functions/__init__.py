"""Column helpers that read dirty text strictly, entirely inside the JVM."""

from frameweave.functions.parsing import (
    EPOCH_MAX_EXCLUSIVE,
    EPOCH_MIN,
    chop_first,
    collapse_whitespace,
    epoch_seconds,
    hour_start,
    is_blank,
    parse_amount,
    parse_long,
    trim_whitespace,
    utc_day,
)

__all__ = [
    "EPOCH_MAX_EXCLUSIVE",
    "EPOCH_MIN",
    "chop_first",
    "collapse_whitespace",
    "epoch_seconds",
    "hour_start",
    "is_blank",
    "parse_amount",
    "parse_long",
    "trim_whitespace",
    "utc_day",
]
