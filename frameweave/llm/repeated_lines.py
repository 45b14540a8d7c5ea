"""Removal of repeated runs of lines with a suffix array over line ids.

Every line with a word gets an id, a hash of its text; a document is a
sequence of ids and each line begins a suffix.  Suffixes are sorted by prefix
doubling: once they are ranked by their first ``n`` lines, the pair of ranks
at a line and ``n`` lines on ranks them by ``2 n``.  Suffixes that agree on
their first lines stand together in this order and form the intervals of a
common prefix; the first occurrence of each interval stays and the others are
deleted.

Repeated runs go at their whole, maximal length.  They are found by the
windows that cover them: those with enough words that fall short without their
last line, and those that fall short without their first.  Any line of a long
enough run lies in such a window inside the run, and every window of a repeated
run is repeated itself.  So these windows together are the maximal runs.  They
have no more lines than a run needs words, which bounds the depth of sorting.
Only intervals are ranked that hold two suffixes or more.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frameweave.llm.staging import staged

#: A run of lines counts as repeated from this many words on.
MIN_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]+"
_DOCUMENT = ("id", "version")


def _suffixes(docs: DataFrame) -> DataFrame:
    """One row per line with a word: document, ``at`` among such lines, ``line`` in the text, line id, word count."""
    lines = docs.select(
        *_DOCUMENT,
        F.filter(
            F.transform(
                F.split("text", "\n"),
                lambda line, k: F.struct(
                    k.alias("line"),
                    F.xxhash64(line).alias("rank"),
                    F.size(F.array_remove(F.split(line, _SPACE), "")).alias("words"),
                ),
            ),
            lambda line: line["words"] > 0,
        ).alias("lines"),
    )
    # Rows repeated in full are one document.
    once = lines.groupBy(*_DOCUMENT).agg(F.first("lines").alias("lines"))
    return once.select(*_DOCUMENT, F.posexplode("lines").alias("at", "found")).select(*_DOCUMENT, "at", "found.*")


def _ahead(column: str, steps: int | Column) -> Column:
    return F.lead(column, steps).over(Window.partitionBy(*_DOCUMENT).orderBy("at"))


def _ranked(suffixes: DataFrame, keys: list[str], to: str) -> DataFrame:
    """Add the place of ``keys`` in the order of all repeated keys; null where they occur once."""
    repeated = suffixes.where(F.col(keys[-1]).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    # Numbers that grow along a sorted table, with gaps between its parts.
    order = staged(repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias(to)), "line-ranks")
    known = suffixes.where(F.col(keys[-1]).isNotNull()).join(order, keys, "left")
    return known.unionByName(suffixes.where(F.col(keys[-1]).isNull()).withColumn(to, F.lit(None).cast("long")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete from each document: (id, version, ``lines``), for documents that have any."""
    suffixes = _suffixes(docs)
    # The windows to compare at each line: from the fewest lines with enough words
    # to the most that fall short without the first.
    words_after = F.sum("words").over(Window.partitionBy(*_DOCUMENT).orderBy("at"))
    suffixes = suffixes.withColumn("upto", words_after)
    fewest, most = F.lit(None), F.lit(1)
    for n in range(min_words, 0, -1):
        enough = _ahead("upto", n - 1) - F.col("upto") + F.col("words") >= min_words
        fewest = F.when(enough, F.lit(n)).otherwise(fewest)
    for n in range(2, min_words + 1):
        most = F.when(_ahead("upto", n - 1) - F.col("upto") < min_words, F.lit(n)).otherwise(most)
    suffixes = suffixes.withColumn("fewest", fewest.cast("int")).withColumn("most", F.greatest("fewest", most))
    suffixes = staged(suffixes.drop("upto", "words"), "lines")
    suffixes = _ranked(suffixes.withColumnRenamed("rank", "line_id"), ["line_id"], "rank1").drop("line_id")
    depth = 1
    while depth * 2 <= min_words:
        suffixes = suffixes.withColumn("next", F.when(F.col(f"rank{depth}").isNotNull(), _ahead(f"rank{depth}", depth)))
        suffixes = staged(_ranked(suffixes, [f"rank{depth}", "next"], f"rank{2 * depth}").drop("next"), "suffixes")
        depth *= 2
    # Two overlapping ranked prefixes cover a window of any length between two depths.
    windows = []
    for n in range(1, min_words + 1):
        covered = 1 << (n.bit_length() - 1)
        last = _ahead(f"rank{covered}", n - covered) if n > covered else F.col(f"rank{covered}")
        windows.append(F.struct(F.lit(n).alias("run"), F.col(f"rank{covered}").alias("first"), last.alias("second")))
    ranked = lambda window: window["first"].isNotNull() & window["second"].isNotNull()
    compared = lambda window: window["run"].between(F.col("fewest"), F.col("most")) & ranked(window)
    runs = suffixes.select(*_DOCUMENT, "at", "line", "fewest", "most", F.array(*windows).alias("windows"))
    runs = staged(runs.select(*_DOCUMENT, "at", "line", F.filter("windows", compared).alias("windows")), "line-runs")
    open_runs = runs.select(*_DOCUMENT, "at", F.inline("windows"))
    place = F.struct(*_DOCUMENT, "at")
    firsts = open_runs.groupBy("run", "first", "second").agg(F.min(place).alias("original"))
    copies = open_runs.join(firsts, ["run", "first", "second"]).where(place != F.col("original"))
    gone = copies.select(*_DOCUMENT, F.explode(F.sequence("at", F.col("at") + F.col("run") - 1)).alias("at"))
    return gone.distinct().join(runs.select(*_DOCUMENT, "at", "line"), [*_DOCUMENT, "at"]).groupBy(*_DOCUMENT).agg(
        F.collect_list("line").alias("lines")
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Delete lines that repeat an earlier run of lines of ``min_words`` words or more.

    Earlier means a smaller id, then an earlier line.  Later copies of a run go
    as a whole, with their short lines.  Of the first occurrence only lines go
    that belong to a copy of another run.  Lines without words are never
    compared or deleted.
    Keeps every row and column of ``docs``, with the text changed, and adds
    ``n_lines`` and ``n_removed_lines``, unless ``docs`` has a column of that name.  A null text stays null with no lines;
    rows without an id and rows repeated in full stay as they are.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("version"), F.col(text_col).alias("text"))
    found = repeated_lines(keyed.where("id is not null and text is not null"), min_words)
    found = found.select(F.col("id").alias("__id"), F.col("version").alias("__version"), F.col("lines").alias("__gone"))
    same = (docs[id_col] == found["__id"]) & (F.hash(docs[text_col]) == found["__version"])
    joined = docs.join(found, same, "left")
    lines = F.split(F.col(text_col), "\n")
    stays = lambda line, k: ~F.array_contains("__gone", k)
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    counts = {"n_lines": F.size(lines), "n_removed_lines": F.size("__gone")}
    return joined.select(
        *(text.alias(c) if c == text_col else docs[c] for c in docs.columns),
        *(F.coalesce(n, F.lit(0)).alias(name) for name, n in counts.items() if name not in docs.columns),
    )


def deduplicated_lines_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated runs of lines."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text")
    return remove_repeated_lines(docs)
