"""Benchmark passages in documents, found by embedding edit distance into Hamming distance.

A random walk reads a sequence of words and either stays at a word or moves on,
as a random bit of step and word says.  What it reads is the CGK embedding:
sequences a few edits apart fall into step again and so read the same word at
most steps.  Sampling a few steps gives a locality-sensitive hash; repeated
with other walks it reaches the wanted recall.  Candidates are confirmed by
their exact edit distance in words.

Windows as long as a benchmark item slide over each whole text.  Walks over long
sequences drift apart, so a long item is sought by its pieces: if the whole is
within the allowed edits, so is one piece at least.  Only windows
with enough of the benchmark's word pairs to be within the allowed distance
are embedded.  Benchmarks are read in blocks of bounded size, each against all
documents.  A block's passages are written before the next block is read, so
no process ever holds more than one block.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.llm.staging import staged
from frameweave.llm.words import mixed, sequence_hashes, slices, split_words

#: Edits per word of an item, in percent.
MAX_EDIT_PERCENT = 20
WALKS = 20
SAMPLED_STEPS = 3
BLOCK_WORDS = 1_000_000
#: Longer items are sought by equal pieces of this many words at most.
PIECE_WORDS = 64
_PAIR_BITS = np.uint64(20)
_SEVERAL = -1

_random = np.random.default_rng(8)
_SAMPLES = np.sort(_random.random((WALKS, SAMPLED_STEPS)), axis=1)
_FACTORS: list[np.ndarray] = []
_TOGETHER = 2048


def _factors(step: int) -> np.ndarray:
    # One odd multiplier per walk; the top bit of its product with a word is the walk's random bit.
    while len(_FACTORS) <= step:
        _FACTORS.append(_random.integers(0, 2**63, (WALKS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    return _FACTORS[step]


def walk_keys(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For windows of the given lengths, one hash per walk of what it reads at its sampled steps."""
    parts = [np.zeros((WALKS, 0), dtype=np.uint64)]
    for i in range(0, len(starts), _TOGETHER):
        start, length = starts[i : i + _TOGETHER], lengths[i : i + _TOGETHER]
        # A walk moves on at every other step on average, so it leaves the window after about 2 * length.
        sampled = (_SAMPLES[:, :, None] * 1.8 * length).astype(np.int64)
        last = start + length - 1
        at = np.repeat(start[None, :], WALKS, axis=0)
        path = np.empty((sampled.max() + 1, *at.shape), dtype=np.int64)
        for step in range(len(path)):
            path[step] = at
            at = at + ((words[np.minimum(at, last)] * _factors(step)) >> np.uint64(63)).astype(np.int64)
        keys = np.repeat(length[None, :].astype(np.uint64), WALKS, axis=0)
        for k in range(SAMPLED_STEPS):
            read = np.take_along_axis(path, sampled[None, :, k], axis=0)[0]
            keys = mixed(keys + np.where(read <= last, words[np.minimum(read, last)], np.uint64(0)))
        parts.append(keys)
    return np.concatenate(parts, axis=1)


def closest_span(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance of the item to any span of the text, and that span."""
    # For each end of a span its distance in the upper half of a number and its begin in the lower half.
    edit = 1 << 32
    best = np.arange(len(text) + 1, dtype=np.int64)
    added = best * edit
    for word in item:
        new = best + edit
        np.minimum(new[1:], best[:-1] + np.where(text == word, 0, edit), out=new[1:])
        best = np.minimum.accumulate(new - added) + added
    end = int((best // edit).argmin())
    return int(best[end] // edit), int(best[end] % edit), end


class BenchmarkIndex:
    """The items of one block with their word pairs and walk keys."""

    def __init__(self, ids: list, texts: list[str]):
        found = split_words(pa.array(texts, pa.string()), fold_case=True)
        self.ids = ids
        self.items: dict[int, np.ndarray] = {}
        # For each word pair the length of the piece that has it, or _SEVERAL.
        self.pairs = np.zeros(1 << int(_PAIR_BITS), dtype=np.int32)
        # Each piece's item, first word within the item, first word in the block, and length.
        pieces = []
        for number in np.flatnonzero(np.diff(found.first)).tolist():
            first, end = int(found.first[number]), int(found.first[number + 1])
            self.items[number] = found.hashes[first:end]
            cuts = np.linspace(first, end, -(-(end - first) // PIECE_WORDS) + 1).astype(np.int64).tolist()
            pieces += [(number, low - first, low, high - low) for low, high in zip(cuts, cuts[1:])]
        self.item_of, self.offset, starts, sizes = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
        for start, size in zip(starts.tolist(), sizes.tolist()):
            codes = self._codes(found.hashes[start : start + size])
            self.pairs[codes] = np.where(np.isin(self.pairs[codes], (0, size)), size, _SEVERAL)
        self.lengths = np.unique(sizes).tolist()
        # Stands behind the last text, for items that lost words there.
        self.filler = np.zeros(max(self.lengths, default=0) * MAX_EDIT_PERCENT // 100, dtype=np.uint64)
        self.single_words = found.hashes[starts[sizes == 1]]
        # Walk keys in order, to look many up at once.
        self.keys, self.pieces = [], []
        for keys in walk_keys(found.hashes, starts, sizes):
            order = np.argsort(keys, kind="stable")
            self.keys.append(keys[order])
            self.pieces.append(order)

    @staticmethod
    def _codes(hashes: np.ndarray) -> np.ndarray:
        return (sequence_hashes(hashes, 2) >> (np.uint64(64) - _PAIR_BITS)).astype(np.int32)

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Each confirmed passage once: text, item, first word, word after the last, edits."""
        starts, lengths = [np.flatnonzero(np.isin(hashes, self.single_words))], [1]
        n_words = len(hashes)
        hashes = np.concatenate([hashes, self.filler])
        pairs = self.pairs[self._codes(hashes)]
        known = np.append(0, np.cumsum(pairs != 0, dtype=np.int32))
        for length in self.lengths:
            if 1 < length <= len(hashes):
                # An edit takes away two of a piece's word pairs at most.
                enough = length - 1 - 2 * (length * MAX_EDIT_PERCENT // 100)
                likely = np.flatnonzero((known[length - 1 :] - known[: len(known) - length + 1] >= enough)[:n_words])
                inside = np.lib.stride_tricks.sliding_window_view(pairs, length - 1)[likely]
                starts.append(likely[((inside == length) | (inside == _SEVERAL)).sum(axis=1) >= enough])
                lengths.append(length)
        if not sum(map(len, starts)):
            return
        starts, lengths = np.concatenate(starts), np.repeat(lengths, [len(s) for s in starts])
        done: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for keys, known_keys, pieces in zip(walk_keys(hashes, starts, lengths), self.keys, self.pieces):
            low = np.searchsorted(known_keys, keys)
            high = np.searchsorted(known_keys, keys, side="right")
            for hit in np.flatnonzero(high > low).tolist():
                start = int(starts[hit])
                text = int(np.searchsorted(first, start, side="right")) - 1
                for piece in pieces[low[hit] : high[hit]].tolist():
                    number, begin = int(self.item_of[piece]), start - int(self.offset[piece])
                    found = self._confirm(number, begin, hashes, int(first[text]), int(first[text + 1]), done[text, number])
                    if found:
                        yield text, number, *found

    def _confirm(self, number: int, start: int, hashes: np.ndarray, begin: int, end: int, done: list) -> tuple | None:
        """The item's span near ``start`` in the text from ``begin`` to ``end``, unless ``done`` covers it."""
        if any(low <= start < high for low, high in done):
            return None
        item = self.items[number]
        edits = len(item) * MAX_EDIT_PERCENT // 100
        low = max(begin, start - edits)
        around = hashes[low : max(low, min(end, start + len(item) + edits))]
        if len(set(item.tolist()).difference(around.tolist())) > edits:  # each missing word takes an edit
            done.append((start, start + 1))
            return None
        changed, at, upto = closest_span(item, around)
        if changed > edits:
            done.append((start, start + 1))
            return None
        done.append((low + at - 2 * edits, low + upto))
        return low + at - begin, low + upto - begin, changed


def _finder(index: BenchmarkIndex, item_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), fold_case=True)
                rows = list(index.matches(words.hashes, words.first))
                if rows:
                    text, item, begin, end, edits = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text)), pa.array([index.ids[i] for i in item], item_type),
                         *(pa.array(x, pa.int64()) for x in (begin, end, edits))],
                        ["id", "item", "begin_word", "end_word", "edits"],
                    )

    return find


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += row[1].count(" ") + 1
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Passages of documents within an edit for every five words of a benchmark item.

    Returns one row per passage: the document's id, the item's id, the words
    it spans (``begin_word`` to before ``end_word``) and the number of
    ``edits``.  Clean documents have no row; neither have null texts, and
    items without words match nothing.  A-Z and a-z are alike.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item_col), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    id_type, item_type = texts.schema["id"].dataType, items.schema[0].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, begin_word long, end_word long, edits long"
    found = [
        staged(texts.mapInArrow(_finder(BenchmarkIndex(*block), to_arrow_type(item_type)), schema), "benchmark-passages")
        for block in _blocks(items)
    ]
    if not found:
        return docs.sparkSession.createDataFrame([], schema).withColumnsRenamed({"id": id_col, "item": item_col})
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ``benchmark`` passage in the whole ``documents`` table."""
    read = lambda name: spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    return find_benchmark_passages(read("documents"), read("benchmark"))
