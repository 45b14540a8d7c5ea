"""Encoding texts to the ids of a SentencePiece model and back.

The model marks white space and its pieces don't cross these marks.  So a text
is cut into marked words; each distinct one is segmented once and its ids are
joined back by position (see ``word_table``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.llm.word_table import encode_by_words, join_pieces, text_parts

MODEL = "piece_bpe_32k.model"
#: Stands for a space in the pieces.
MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n+")
_CROSSING = re.compile(f"[^{MARK}]{MARK}|\n.|.\n", re.DOTALL)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file's content, from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def marked_words(text: str) -> Iterator[list[str]]:
    """The marked words of a text in order.  The model puts a space before every text that isn't empty."""
    for part in text_parts(" " + text if text else ""):
        yield _WORD.findall(part.replace(" ", MARK))


def piece_table(model: bytes) -> list[bytes]:
    """What each id stands for, in bytes.  Raises if a piece runs over the start of a word."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)

    def meaning(i: int) -> bytes:
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        if library.is_control(i):
            return b""
        if not library.is_unknown(i) and _CROSSING.search(piece):
            raise ValueError(f"piece {piece!r} doesn't stay within a word")
        return library.decode([i]).encode() if library.is_unknown(i) else piece.replace(MARK, " ").encode()

    return [meaning(i) for i in range(library.get_piece_size())]


def encode_texts(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """The ids of each text and the text that they stand for: the id, the columns ``keep``, ``ids`` and ``decoded``.

    There are no begin or end ids.  One row per input row; a null text counts
    as empty and has no ids.
    """

    def encoder():
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Behind a line break a word stands as it is; a space and the break come first.
        return lambda words: [ids[2:] for ids in library.encode(["\n" + word for word in words], num_threads=1)]

    encoded = encode_by_words(docs, marked_words, encoder, piece_table(model), text_col, [id_col, *keep])
    return encoded.withColumn("decoded", F.substring("decoded", 2, 2**31 - 1))


def decode_ids(rows: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """The texts that stored arrays ``ids`` stand for: (key, ``ids``, ``decoded``).

    ``key`` is unique and never null.  The space that the model puts before a
    text is left out again.  Null ids give an empty text; an id outside the
    vocabulary stands for nothing.
    """
    joined = join_pieces(rows, piece_table(model), key)
    text = F.make_valid_utf8(F.col("bytes").cast("string"))
    return joined.select(key, "ids", F.regexp_replace(text, "^ ", "").alias("decoded"))


def round_trip_of_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; return counts and digests of ids and texts."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return encode_texts(docs, read_model(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
