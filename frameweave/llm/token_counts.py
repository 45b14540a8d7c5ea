"""Token counts under a byte-pair vocabulary of pieces, without building the tokens.

Merging starts from single characters kept in a linked list.  A heap holds
every adjacent pair that is a piece; the pair of lowest rank is popped and
merged until none is left.  Each merge removes one symbol, so the count is the
number of symbols at the start minus the number of merges, and no identifiers
are made.  Characters outside the vocabulary count as their UTF-8 bytes.

No piece continues over the start of a word, so words are counted apart and
each worker remembers the words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Stands for a space in the pieces.
SPACE = "▁"
MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
_REMEMBERED_WORDS = 400_000
_REMEMBERED_LENGTH = 60


def piece_ranks(model_file: str) -> dict[str, float]:
    """The mergeable pieces of a model file, lowest rank first to merge."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return {
        model.id_to_piece(i): -model.get_score(i)
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))
    }


def count_merges(symbols: list[str], ranks: dict[str, float]) -> int:
    """How many merges a sequence of symbols allows; the list is used up."""
    end = len(symbols)
    before = list(range(-1, end - 1))
    after = list(range(1, end + 1))
    heap = [(ranks[pair], at, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, at, pair = heappop(heap)
        right = after[at]
        # Either side may have been merged since the pair was put on the heap.
        if right >= end or not symbols[at] or symbols[at] + symbols[right] != pair:
            continue
        merges += 1
        symbols[at], symbols[right] = pair, ""
        following = after[at] = after[right]
        if following < end:
            before[following] = at
            if (wider := pair + symbols[following]) in ranks:
                heappush(heap, (ranks[wider], at, wider))
        previous = before[at]
        if previous >= 0 and (wider := symbols[previous] + pair) in ranks:
            heappush(heap, (ranks[wider], previous, wider))
    return merges


class WordCounts(dict):
    """Token counts of words, worked out when first asked for."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        symbols = list(word)
        count = sum(1 if s in self.ranks else len(s.encode()) for s in symbols) - count_merges(symbols, self.ranks)
        if len(word) <= _REMEMBERED_LENGTH:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, _WORD.findall(SPACE + text.replace(" ", SPACE))))


_counts: WordCounts | None = None


def _worker_counts(ranks: dict[str, float]) -> WordCounts:
    # A worker runs many tasks and keeps the words of earlier ones.
    global _counts
    if _counts is None or _counts.ranks is not ranks and _counts.ranks != ranks:
        _counts = WordCounts(ranks)
    return _counts


def token_count(text: Column, ranks: Broadcast) -> Column:
    """The number of tokens of a text column; ``ranks`` is a broadcast result of ``piece_ranks``."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _worker_counts(ranks.value)
        for texts in batches:
            yield texts.map(counts.of_text).astype("int64")

    return counted(text)


def count_tokens(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Size of each text in bytes and tokens, and whether it has more than ``limit`` tokens.

    The counts are those of the model's own library for plain text: no begin or
    end tokens, nothing cut.  One row per input row; a null text counts as
    empty and has no tokens.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(piece_ranks(model_file))
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), ranks).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_of_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table; the model lies in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return count_tokens(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), model)
