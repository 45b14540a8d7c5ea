"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a longest run of characters other than space and the controls tab,
line feed, vertical tab, form feed and carriage return.  Operators that
compare word sequences work on these hashes and never build Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Leaves only runs of letters: every ASCII character but A-Z and a-z separates.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE_VALUES[np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)]
_STEP = 0x9E3779B97F4A7C1B
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_powers = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    return values ^ (values >> _SHIFT)


def _powers_of(base: int, count: int) -> np.ndarray:
    # base**0, base**1, ... modulo 2**64, kept for the worker's next batches.
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte position in ``data``
    end: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offset of each text in them; null is empty."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = SPACES) -> Words:
    """Find and hash the words of every text; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(texts)
    size = len(data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data)
    inside = ~separators[data]
    # A word begins after a space or where a text begins, and ends likewise.
    cut = np.zeros(size + 1, dtype=bool)
    cut[offsets] = True
    cut[1:size] |= ~inside[:-1]
    start = np.flatnonzero(inside & cut[:size])
    cut[:] = False
    cut[offsets] = True
    cut[1:size] |= ~inside[1:]
    end = np.flatnonzero(inside & cut[1:]) + 1
    # Polynomial hash of any byte range from running sums.
    sums = np.zeros(size + 1, dtype=np.uint64)
    values = (_FOLDED if fold_case else _BYTE_VALUES)[data]
    np.cumsum(values * _powers_of(_STEP, size), out=sums[1:])
    back = _powers_of(pow(_STEP, -1, 2**64), size)
    hashes = mixed((sums[end] - sums[start]) * back[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        upto = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        upto = min(max(upto, row + 1), batch.num_rows)
        yield batch.slice(row, upto - row)
        row = upto


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` neighbouring hashes, in order of its first member."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if length <= 8:
        total = np.zeros(count, dtype=np.uint64)
        for k in range(length):
            total = total * np.uint64(_STEP) + hashes[k : count + k]
        return mixed(total)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers_of(_STEP, len(hashes)), out=sums[1:])
    back = _powers_of(pow(_STEP, -1, 2**64), len(hashes))
    return mixed((sums[length:] - sums[:count]) * back[:count])
