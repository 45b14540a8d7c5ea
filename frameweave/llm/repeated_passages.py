"""Removal of long word passages that occur more than once, found by recompression.

Recompression rewrites every text in rounds: first two equal neighbours become
one symbol, then neighbours of a "left" and a "right" symbol do.  A new symbol
is named by a hash of its parts, so names agree over the whole corpus without
a shared dictionary.  Whether two symbols join depends on them alone: equal
passages get equal symbols everywhere but near their ends.

Each window of words is known by one of its inner symbols, the one with the
smallest name.  Equal windows choose equal symbols, and neighbouring windows
mostly share one, so far fewer symbols than words are counted.  Only windows
whose symbol occurs elsewhere are then hashed in full and compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.llm.words import Words, mixed, sequence_hashes, slices, split_words

WINDOW_WORDS = 35
_PAIR = np.uint64(0x9E3779B97F4A7C1B)
_POSITION_BITS = np.uint64(28)


def longest_symbol(window: int) -> int:
    """The most words a symbol may span so that every window holds whole ones that its surroundings can't change.

    Rounds may change as many words at either end of a window as the longest
    symbol has.  What remains holds a whole symbol wherever symbols begin, and
    several to choose from: the more there are, the more windows share one.
    """
    longest = 1
    while 16 * longest <= window + 1:
        longest *= 2
    return longest


def recompress(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the texts' symbols, each of up to ``longest`` words, and the word where each begins."""
    names, start = words.hashes, np.arange(len(words.hashes))
    last = np.zeros(len(names) + 1, dtype=bool)
    last[words.first[1:] - 1] = True  # an empty first text marks the spare place
    last = last[: len(names)]
    span, first_round = 1, True
    while span < longest and len(names):
        joins = np.zeros(len(names), dtype=bool)
        if first_round:
            equal = np.zeros(len(names) + 2, dtype=bool)
            equal[1:-2] = (names[1:] == names[:-1]) & ~last[:-1]
            joins = equal[1:-1] & ~equal[:-2] & ~equal[2:]  # a run of exactly two
        else:
            left = (mixed(names + np.uint64(span)) & np.uint64(1)).astype(bool)
            joins[:-1] = left[:-1] & ~left[1:] & ~last[:-1]
        at = np.flatnonzero(joins)
        names = names.copy()
        names[at] = mixed(names[at] * _PAIR + names[at + 1])
        last = last.copy()
        last[at] = last[at + 1]
        stays = np.ones(len(names), dtype=bool)
        stays[at + 1] = False
        names, start, last = names[stays], start[stays], last[stays]
        span, first_round = span * 2, False
    return names, start


def window_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows known by one symbol: a hash of it and its surroundings, the text, the first and last window."""
    longest = longest_symbol(window)
    names, start = recompress(words, longest)
    total = len(words.hashes)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    begin = np.arange(max(total - window + 1, 0))
    begin = begin[text[begin] == text[begin + window - 1]] if len(begin) else begin
    if not len(begin):
        return names[:0], begin, begin, begin
    # The leftmost symbol of the smallest name: order by name, then by position.
    keys = ((names >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(names), dtype=np.uint64)
    ends = np.append(start[1:], total)
    before = np.searchsorted(start, np.arange(total + 1))
    within = np.searchsorted(ends, np.arange(total + 1), side="right")
    low, high = before[begin + longest], within[begin + window - longest]
    smallest, width, chosen = keys, 1, np.zeros(len(begin), dtype=np.uint64)
    while True:
        here = (high - low >= width) & (high - low < 2 * width)
        chosen[here] = np.minimum(smallest[low[here]], smallest[high[here] - width])
        if width * 2 > window:
            break
        smallest = np.minimum(smallest[:-width], smallest[width:]) if len(smallest) > width else smallest
        width *= 2
    symbol = (chosen & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, (symbol[1:] != symbol[:-1]) | (begin[1:] != begin[:-1] + 1)))
    upto = np.append(new[1:], len(begin)) - 1
    owner = text[begin[new]]
    # Short symbols recur by chance.  Every window of the run also holds the words around its symbol.
    around = sequence_hashes(words.hashes, 2 * longest)[start[symbol[new]] - longest]
    return around, owner, begin[new] - words.first[owner], begin[upto] - words.first[owner]


def _places(part: pa.RecordBatch, owner: np.ndarray, word: np.ndarray) -> pa.Array:
    # Version of the text and word in one number: the rows are many, so they are kept short.  What changes from
    # row to row stands first and what a text's rows share stands last, which shuffles compress best.
    version = part.column("version").to_numpy(zero_copy_only=False).astype(np.int64)
    return pa.array((version[owner] << 32) | word)


def _anchors(window: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                name, owner, low, high = window_anchors(split_words(part.column("text")), window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), _places(part, owner, low), pa.array((high - low).astype(np.int32)),
                     part.column("key").take(pa.array(owner))],
                    ["anchor", "place", "more", "key"],
                )

    return anchors


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                runs = part.column("runs")
                owner = np.repeat(np.arange(part.num_rows), np.diff(np.asarray(runs.offsets)))
                low, more = (f.to_numpy(zero_copy_only=False).astype(np.int64) for f in runs.flatten().flatten())
                sizes = more + 1
                before = np.cumsum(sizes) - sizes
                inside = np.arange(sizes.sum()) + np.repeat(low - before, sizes)
                owner = np.repeat(owner, sizes)
                hashes = sequence_hashes(words.hashes, window)[words.first[owner] + inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), _places(part, owner, inside), part.column("key").take(pa.array(owner))],
                    ["passage", "place", "key"],
                )

    return windows


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, removed, kept = [], [], []
                for text, begins in zip(part.column("text"), part.column("begins")):
                    words = (text.as_py() or "").encode().split()
                    sizes.append(len(words))
                    if begins.is_valid:
                        edge = np.zeros(len(words) + 1, dtype=np.int64)
                        at = np.unique(begins.values.to_numpy(zero_copy_only=False))
                        edge[at] += 1
                        edge[at + window] -= 1
                        words = list(compress(words, np.cumsum(edge[:-1]) == 0))
                    removed.append(sizes[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"],
                )

    return remove


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which occur anywhere else too.

    All copies go, the first included, and all are judged on the texts as
    given.  Returns one row per input row: the id, ``n_words``, ``n_removed``
    and ``kept_text``, the kept words with one space between them.  A null
    text has no words.  Rows that repeat an id are separate texts.
    """
    docs = docs.select(
        F.xxhash64(id_col).alias("key"), F.hash(text_col).alias("version"),
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
    )
    texts = ["key", "version"]  # tell texts apart, never null
    anchors = docs.mapInArrow(_anchors(window), "anchor long, place long, more int, key long")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    version, word = F.shiftright("place", 32).cast("int"), F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    runs = anchors.join(shared, "anchor").groupBy("key", version.alias("version")).agg(
        F.collect_set(F.struct(word.alias("low"), "more")).alias("runs")
    )
    windows = docs.join(runs, texts).mapInArrow(_windows(window), "passage long, place long, key long")
    repeated = windows.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    begins = windows.join(repeated, "passage").groupBy("key", version.alias("version")).agg(
        F.collect_list(word).alias("begins")
    )
    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(begins, texts, "left").select("id", "text", "begins").mapInArrow(
        _remove(window), f"id {kind}, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_col)


def repeated_passages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the whole ``documents`` table; return counts and a digest of what is kept."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
