"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A text's
own most frequent n-grams are compared with each profile by how far each is
out of place; the language with the smallest total distance wins.

N-grams are runs of one to three letters; any other characters between words
count as one blank.  Corpus counts are summed in Spark over all training texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.llm.words import slices

PROFILE_SIZE = 400
UNKNOWN = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")
_BITS = 21  # of a code point


def text_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of a text and how often each occurs; nothing for a text without letters."""
    letters = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not letters:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    two = (one[:-1] << _BITS) | one[1:]
    three = (two[:-1] << _BITS) | one[2:]
    # An n-gram may touch a blank at its ends but not run over one.
    codes = np.concatenate([one[one != 32], two, three[one[1:-1] != 32]])
    return np.unique(codes, return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The codes of the ``size`` largest counts in order; ties go to the smaller code."""
    if len(counts) > 4 * size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))[:size]]


def _corpus_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Sums within a task's slices of text; Spark adds them up.
    for batch in batches:
        for part in slices(batch, "text"):
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                chosen = part.column("text").filter(pa.array(langs == lang))
                codes, counts = text_ngrams(" ".join(filter(None, chosen.to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts.astype(np.int64))],
                    ["lang", "ngram", "n"],
                )


def language_profiles(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE_SIZE
) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, learnt from every row with a language and a text."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = known.mapInArrow(_corpus_ngrams, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n")
    )
    entry = F.struct((-F.col("n")).alias("order"), "ngram")
    counts = counts.persist()
    try:
        languages = [row["lang"] for row in counts.select("lang").distinct().collect()]
        return {
            lang: [row["ngram"] for row in counts.where(F.col("lang") == lang).orderBy(entry).limit(size).collect()]
            for lang in sorted(languages)
        }
    finally:
        counts.unpersist()


def _identifier(profiles: dict[str, list[int]], size: int):
    langs = sorted(profiles)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One table of all profiled n-grams with the rank in each language, ``size`` where missing.
        table = np.array(sorted({code for p in profiles.values() for code in p}), dtype=np.int64)
        ranks = np.full((len(table) + 1, len(langs)), size, dtype=np.int64)
        for k, lang in enumerate(langs):
            ranks[np.searchsorted(table, profiles[lang]), k] = np.arange(len(profiles[lang]))
        for batch in batches:
            predicted, scores = [], []
            for text in batch.column("text"):
                top = most_frequent(*text_ngrams(text.as_py()), size)
                if not len(top) or not langs:
                    predicted.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(table, top)
                at[(at == len(table)) | (table[np.minimum(at, len(table) - 1)] != top)] = len(table)
                found = ranks[at]
                away = np.where(found == size, size, np.abs(found - np.arange(len(top))[:, None])).sum(axis=0)
                best = int(np.argmin(away))
                predicted.append(langs[best])
                scores.append(1.0 - float(away[best]) / (size * len(top)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"],
            )

    return identify


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text", size: int = PROFILE_SIZE
) -> DataFrame:
    """The closest language of each text: (id, ``lang_pred``, ``score``), one row per input row.

    The score is 1 for a text that ranks its n-grams as the profile does and 0
    for one that shares none.  A text that is null or has no letters gets
    ``und`` and 0.  Equal distances go to the first language by name.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_identifier(profiles, size), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def languages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every row of ``documents`` from profiles learnt on two thirds of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = language_profiles(docs.where(~held_out))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
