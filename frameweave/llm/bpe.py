"""Encoding texts to byte-pair token ids and back.

Texts are split into the words that the vocabulary merges within; each
distinct word is encoded once and its ids are joined back by position (see
``word_table``).  Decoding joins ids to the vocabulary's pieces and puts their
bytes together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from frameweave.llm.word_table import encode_by_words, join_pieces, text_parts

TOKENIZER = "byte_bpe_50k.json"
_BLANK = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The byte-level split: endings after an apostrophe, letters, digits, other signs, white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)


def special_tokens(tokenizer_json: str) -> list[str]:
    """The strings that the tokenizer reads as one token wherever they stand."""
    return [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]


def word_splitter(specials: Sequence[str]):
    """A function that gives all words of a text in order, special strings apart; together they are the whole text."""
    word = regex.compile(WORD_PATTERN)
    around_specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

    def words_of(text: str) -> Iterator[list[str]]:
        for part in text_parts(text):
            for k, piece in enumerate(around_specials.split(part) if around_specials else [part]):
                yield [piece] if k % 2 else word.findall(piece)

    return words_of


def piece_table(tokenizer_json: str) -> list[bytes]:
    """The bytes of every piece, by id."""
    # Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    spec = json.loads(tokenizer_json)
    pieces = {i: piece for piece, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    table = [b""] * (max(pieces) + 1)
    for i, piece in pieces.items():
        known = all(c in byte_of for c in piece)
        table[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return table


def encode_texts(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """The token ids of each text and the text that they stand for: the id, the columns ``keep``, ``ids`` and ``decoded``.

    One row per input row.  A null text counts as empty and has no ids.
    """

    def encoder():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda words: [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]

    words_of = word_splitter(special_tokens(tokenizer_json))
    return encode_by_words(docs, words_of, encoder, piece_table(tokenizer_json), text_col, [id_col, *keep])


def decode_ids(rows: DataFrame, tokenizer_json: str, key: str = "doc_id") -> DataFrame:
    """The texts that stored arrays ``ids`` stand for, special tokens included: (key, ``ids``, ``decoded``).

    ``key`` is unique and never null.  Bytes that aren't UTF-8 become
    replacement characters; null ids give an empty text, and an id outside the
    vocabulary stands for nothing.
    """
    joined = join_pieces(rows, piece_table(tokenizer_json), key)
    return joined.select(key, "ids", F.make_valid_utf8(F.col("bytes").cast("string")).alias("decoded"))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's content, from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def round_trip_of_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table; return counts and digests of ids and texts."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return encode_texts(docs, read_tokenizer(tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
