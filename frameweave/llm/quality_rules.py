"""Line-first cleaning: drop lines that aren't prose, then documents that lose too much.

Each line is judged alone.  It fails as shouted or piled-up punctuation, as
navigation (a list of short entries between separators) or as boilerplate
such as licence and cookie notices.  The rest of the text stays as it is; a
document that loses more than half of its text is rejected.  All of it is
SQL expressions on the text of one row, without a shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
REPEAT_WINDOW = 3

_SPACE = r"[\x20\x09-\x0D]+"
_HAS_WORD = r"[^\x20\x09-\x0D]"
#: A line fails with three or more piled-up marks, or without any letter or digit.
PILED_MARKS = r"[!?*#]{2,}"
NO_LETTER = r"^[^\p{L}\p{N}]+$"
#: Entries of at most three words between separators, four entries or more.
NAVIGATION = r"^\s*(?:[^\s|»›•·]+(?:\s+[^\s|»›•·]+){0,2}\s*[|»›•·]\s*){3}"
#: Short lines with these phrases are notices, not prose.
BOILERPLATE = (
    r"(?i)^.{0,200}\b(?:all rights reserved|copyright|licen[cs]ed under|released under|cookies?|privacy policy"
    r"|terms of (?:use|service)|enable javascript|subscribe|newsletter|sign in|log in|click here)\b.{0,200}$"
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def line_fails(line: Column) -> Column:
    """True for a line that breaks the punctuation, navigation or boilerplate rule."""
    return (
        (F.regexp_count(line, F.lit(PILED_MARKS)) >= 3) | line.rlike(NO_LETTER)
        | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)
    )


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by three-word windows that occur twice or more in ``words``."""
    n = REPEAT_WINDOW
    window = lambda at: F.struct(F.xxhash64(*(F.get("words", at + k) for k in range(n))).alias("hash"), at.alias("at"))
    docs = docs.withColumn(
        "windows",
        F.when(F.size("words") > n, F.array_sort(F.transform(F.sequence(F.lit(0), F.size("words") - n), window))),
    )
    # Equal windows stand side by side once sorted.
    same = lambda w, at: (F.get("windows", at - 1)["hash"] == w["hash"]) | (F.get("windows", at + 1)["hash"] == w["hash"])
    docs = docs.withColumn("repeats", F.filter("windows", lambda w, at: F.coalesce(same(w, at), F.lit(False))))
    docs = docs.withColumn("starts", F.sort_array(F.transform("repeats", lambda w: w["at"])))
    # A window adds the words that the next one doesn't cover.
    added = lambda at, k: F.least(F.lit(n), F.coalesce(F.get("starts", k + 1) - at, F.lit(n)))
    total = F.aggregate(F.transform("starts", added), F.lit(0), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("windows", "repeats", "starts")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean each text line by line and judge what is left.

    Returns one row per input row: the id; ``n_words``, ``word_chars``,
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words``; ``base_failed`` for
    texts under 50 words or mostly made of repeated windows; ``n_failed_lines``,
    ``lost_chars`` and ``clean_text``; and ``kept``, true when the base rules
    hold and at most half of the text was lost.  A null text counts as empty
    and fails.
    """
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("words", words_of(F.col("text"))).withColumn("lines", F.split("text", "\n"))
    docs = docs.withColumn("good_lines", F.filter("lines", lambda line: ~line_fails(line)))
    docs = docs.withColumn("worded_lines", F.filter("lines", lambda line: line.rlike(_HAS_WORD)))
    docs = _repeated_words(docs)
    docs = docs.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        (F.size("lines") - F.size("good_lines")).cast("long").alias("n_failed_lines"),
        F.char_length("text").cast("long").alias("n_chars"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    docs = docs.withColumn("base_failed", failed)
    docs = docs.withColumn("lost_chars", F.col("n_chars") - F.char_length("clean_text"))
    kept = ~F.col("base_failed") & (100 * F.col("lost_chars") <= MAX_LOST_PERCENT * F.col("n_chars"))
    return docs.withColumn("kept", kept).drop("n_chars")


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_failed_lines", "lost_chars",
    )
