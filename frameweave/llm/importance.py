"""Importance resampling: draw the documents that look most like a target, with a random part.

Documents and target texts are counted as hashed features.  An array holds the
gain of each hash bucket, how much more frequent it is in the target; a
document's weight is the mean gain of its features.  Adding Gumbel noise to
the weights and taking the highest scores draws without replacement, each
document in proportion to its weight.

The scores are ranked by a distributed radix sort from the least significant
digit on.  Each pass is a stable counting sort: rows are counted per digit and
range of rows, running sums of the counts say where each count's rows begin,
and every row moves to its destination.  After the last digit a row's
place is its rank.  No task sees more than one range of rows of one digit.
"""

from __future__ import annotations

import math
import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frameweave.llm.staging import staged

BUCKETS = 10_000
SEED = 2024
#: Shorter documents are scored but never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 10
#: Everything but digits, small letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DIGIT_BITS = 12
#: Rows that are numbered together within a pass.
RANGE_ROWS = 1_000_000


def hashed_features(text: Column, run_words: int, buckets: int) -> tuple[Column, Column]:
    """The words of a text, and the bucket of every run of one to ``run_words`` words."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.array_remove(F.split(lowered, SEPARATORS), "")

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        joined = F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))
        return F.when(F.size(words) >= n, joined).otherwise(F.array().cast("array<string>"))

    features = F.concat(words, *(runs(n) for n in range(2, run_words + 1))) if run_words > 1 else words
    return words, F.transform(features, lambda feature: (F.crc32(feature.cast("binary")) % buckets).cast("int"))


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """How many features of a table fall into each bucket."""
    counts = [0] * buckets
    for row in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():  # at most one row a bucket
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """By how many thousandths of a nat each bucket is more likely in the target, with one count added everywhere."""
    size, all_corpus, all_target = len(corpus), sum(corpus), sum(target)
    return [
        math.floor(1000 * math.log(float((t + 1) * (all_corpus + size)) / float((s + 1) * (all_target + size))))
        for s, t in zip(corpus, target)
    ]


def gumbel(id_text: Column, seed: int) -> Column:
    """Repeatable noise for an id, in thousandths."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_text, F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((hashed.cast("double") + 0.5) / F.lit(4294967296.0))))


def _moved(rows: DataFrame, digit: Column, range_rows: int) -> DataFrame:
    """One pass: put rows in the order of ``digit``, rows with the same digit as they were."""
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("range", "digit").agg(F.count("*").alias("n"))
    starts = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 2 ** DIGIT_BITS rows
    before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("digit").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(starts), "digit")
    offsets = offsets.select("range", "digit", (F.col("start") + F.col("earlier")).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("range", "digit").orderBy("at"))
    moved = rows.withColumn("nth", nth).join(offsets, ["range", "digit"]).withColumn("at", F.col("offset") + F.col("nth") - 1)
    return moved.withColumn("range", F.floor(F.col("at") / range_rows)).drop("digit", "nth", "offset")


def radix_sorted(
    rows: DataFrame, keys: list[str], to: str = "rank", digit_bits: int = DIGIT_BITS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Add each row's rank from 1 on, ordered by integer columns, the first of them most significant.

    Nulls come last.  Rows equal in all keys get neighbouring ranks.
    """
    ends = rows.agg(*(f(k).alias(f"{n}{i}") for i, k in enumerate(keys) for n, f in (("low", F.min), ("high", F.max)))).first()
    digits = []
    for i, key in reversed(list(enumerate(keys))):
        bits = max((ends[f"low{i}"] or 0).bit_length(), (ends[f"high{i}"] or 0).bit_length(), 1)
        shifts = range(0, bits, digit_bits)
        digits += [F.coalesce(F.shiftright(key, shift).bitwiseAND((1 << digit_bits) - 1), F.lit(0)) for shift in shifts[:-1]]
        # The last digit keeps the sign; behind all others stands one for nulls.
        digits.append(F.coalesce(F.shiftright(key, shifts[-1]), F.lit(1 << digit_bits)))
    order = F.monotonically_increasing_id()
    placed = staged(rows.withColumns({"at": order, "range": F.shiftright(order, 33)}), "unsorted")
    for number, digit in enumerate(digits, 1):
        placed = staged(_moved(placed, digit, range_rows), f"sorted-by-{number}-digits")
    return placed.withColumn(to, F.col("at") + 1).drop("at", "range")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    run_words: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS, drawn_percent: int = DRAWN_PERCENT, seed: int = SEED,
) -> DataFrame:
    """Score all documents and draw ``drawn_percent`` of those with ``min_words`` words or more.

    ``id_col`` holds integers; a repeated id has the same noise in each of its
    rows.  Returns one row per input row: the id, ``n_features``, ``weight``,
    ``score`` and ``rank``, from 1 for the highest score on and null for
    documents not drawn.  Equal scores are ranked by id, null ids last.  A text
    that is null or has no words weighs 0 and is never drawn; without target
    texts only the corpus counts decide.
    """
    words, features = hashed_features(F.col(text_col), run_words, buckets)
    hashed = staged(docs.select(F.col(id_col).alias("id"), F.size(words).alias("n_words"), features.alias("features")), "features")
    _, wanted = hashed_features(F.col(target_text_col), run_words, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(target.select(wanted.alias("features")), buckets))
    total = F.aggregate("features", F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(F.lit(gains), bucket))
    scored = hashed.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_words", F.size("features").cast("long").alias("n_features"),
        F.coalesce(F.floor(F.try_divide(total, F.size("features"))), F.lit(0)).alias("weight"),
    )
    scored = staged(scored.withColumn("score", F.col("weight") + gumbel(F.col("id").cast("string"), seed)), "scores")
    drawable = scored.where(F.col("n_words") >= min_words).select("row", "id", (-F.col("score")).alias("order"))
    drawn = drawable.count() * drawn_percent // 100
    ranks = radix_sorted(drawable, ["order", "id"]).where(F.col("rank") <= drawn).select("row", "rank")
    return scored.join(ranks, "row", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` towards the texts of ``benchmark``."""
    read = lambda name: spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    return resample(read("documents"), read("benchmark"))
