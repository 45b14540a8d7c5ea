"""Token ids of texts through a table of distinct words, and back to text through a table of pieces.

A tokenizer whose pieces stay within words gives a word the same ids wherever
it stands.  So texts are split into words, each distinct word is encoded once,
and its ids and pieces are joined back by position.

Each task keeps a table of the words that it has met.  A table for the whole
corpus would have to be joined with every block of text that holds a word, and
where a fifth of all words are rare that moves several times the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from frameweave.llm.words import slices

#: A task starts a new table beyond this number of words.
TABLE_WORDS = 400_000
_ENCODED_TOGETHER = 10_000
_PART = 1 << 20
# No word of a tokenizer runs from a character that isn't blank over a space.  "▁" is a written space.
_BETWEEN_WORDS = re.compile(r"(?<=[^\s▁]) (?=\S)")


def text_parts(text: str) -> Iterator[str]:
    """Cut a long text between words, so that its words need not all be held at once."""
    begin = 0
    while len(text) - begin > _PART and (cut := _BETWEEN_WORDS.search(text, begin + _PART)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def _ragged(values: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[first[r]:first[r + 1]]`` for each of ``rows``; also where each begins."""
    sizes = (first[1:] - first[:-1])[rows]
    begin = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum(sizes, out=begin[1:])
    at = np.arange(begin[-1]) + np.repeat(first[rows] - begin[:-1], sizes)
    return values[at], begin


class WordTable(dict):
    """Numbers words when they are first asked for, and knows the ids of each and the bytes that they stand for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: Sequence[bytes]):
        super().__init__()
        self._encode, self._pieces = encode, pieces
        self._new: list[str] = []
        self._ids, self._first_id = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self._bytes, self._first_byte = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self._new.append(word)
        return number

    def encode_new(self) -> None:
        """Encode the words met since the last call."""
        # In parts, for a library's results hold far more than the ids.
        ids = [i for at in range(0, len(self._new), _ENCODED_TOGETHER) for i in self._encode(self._new[at : at + _ENCODED_TOGETHER])]
        decoded = [b"".join(map(self._pieces.__getitem__, i)) for i in ids]
        self._new = []
        ends = lambda first, found: np.append(first, first[-1] + np.cumsum([len(x) for x in found], dtype=np.int64))
        self._first_id, self._first_byte = ends(self._first_id, ids), ends(self._first_byte, decoded)
        self._ids = np.append(self._ids, np.fromiter((i for word in ids for i in word), np.int32))
        self._bytes = np.append(self._bytes, np.frombuffer(b"".join(decoded), np.uint8))

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, str]:
        """The ids of a sequence of words, and its text."""
        text = _ragged(self._bytes, self._first_byte, numbers)[0].tobytes()
        return _ragged(self._ids, self._first_id, numbers)[0], text.decode("utf-8", "replace")


def encode_by_words(
    docs: DataFrame,
    words_of: Callable[[str], Iterable[list[str]]],
    encoder: Callable[[], Callable[[list[str]], list[list[int]]]],
    pieces: Sequence[bytes],
    text_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """The columns ``keep`` with the ``ids`` of each text and what they stand for, ``decoded``.

    ``words_of`` gives a text's words in lists.  ``encoder`` is called once in a
    task and returns what encodes lists of words.  A null text has no words.
    """
    # Numbered names, for a kept column may be called as one of those added here.
    kept = docs.select(*(F.col(c).alias(f"kept{k}") for k, c in enumerate(keep)), F.col(text_col).alias("text"))
    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        table = WordTable(encode, pieces)
        for batch in batches:
            for part in slices(batch, "text"):
                if len(table) > TABLE_WORDS:
                    table = WordTable(encode, pieces)
                texts = []
                for text in part.column("text"):
                    lists = words_of(text.as_py() or "")
                    texts.append(np.concatenate([np.zeros(0, np.int64), *(np.fromiter(map(table.__getitem__, w), np.int64, len(w)) for w in lists)]))
                table.encode_new()
                ids, decoded = zip(*map(table.look_up, texts))
                columns = [*part.columns[:-1], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], "ids", "decoded"])

    rows = kept.mapInArrow(encoded, StructType([*kept.schema.fields[:-1], *added]))
    return rows.select(*(F.col(f"kept{k}").alias(c) for k, c in enumerate(keep)), "ids", "decoded")


def join_pieces(rows: DataFrame, pieces: Sequence[bytes], key: str) -> DataFrame:
    """Join each id of the arrays ``ids`` to its piece: (key, ``ids``, ``bytes``).

    ``key`` is unique and never null.  Ids without a piece stand for nothing.
    """
    table = rows.sparkSession.createDataFrame([(i, p.hex()) for i, p in enumerate(pieces)], "id int, piece string")
    parts = rows.select(key, F.posexplode_outer("ids").alias("at", "id")).join(F.broadcast(table), "id", "left")
    lists = parts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "id", "piece"))).alias("parts"))
    # Bytes of one character may come from several pieces, so they are joined before they are read.
    joined = F.unhex(F.array_join(F.transform("parts", lambda part: part["piece"]), ""))
    ids = F.filter(F.transform("parts", lambda part: part["id"]), lambda i: i.isNotNull())
    return lists.select(key, ids.alias("ids"), joined.alias("bytes"))
