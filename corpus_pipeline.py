"""A training corpus from raw documents: the stages in order, each reading what the one before wrote.

Run with ``run(spark, folder)``, where the folder holds ``documents``,
``labels`` and ``benchmark`` as Parquet.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.llm import bpe, decontamination, near_duplicates, quality_model, repeated_lines
from frameweave.llm.staging import staged


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = quality_model.rejected_by_people(_table(spark, sf_dir, "labels"))
    weights = quality_model.train_quality_model(docs, labels)
    return quality_model.score_quality(docs, weights, to="__quality").where("__quality >= 0.5").drop("__quality")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated lines; a document left without a word goes."""
    cleaned = repeated_lines.remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of rows with the same id and text."""
    kept = near_duplicates.near_duplicate_groups(docs).where("kept").select("doc_id").distinct()
    with_id = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return with_id.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    # Ids may be missing or repeated; this key is neither, save for rows with the same text.
    keyed = docs.withColumn("__row", F.concat_ws(" ", "doc_id", F.md5("text")))
    found = decontamination.find_benchmark_passages(keyed, _table(spark, sf_dir, "benchmark"), id_col="__row")
    return keyed.join(found.select("__row").distinct(), "__row", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and whether they decode to the very text: (doc_id, ``n_tokens``, ``ids``, ``round_trip``)."""
    # A digest goes along instead of the text.
    digest = lambda text: F.md5(F.coalesce(text, F.lit("")))
    encoded = bpe.encode_texts(docs.withColumn("__digest", digest(F.col("text"))), bpe.read_tokenizer(), keep=["__digest"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (digest(F.col("decoded")) == F.col("__digest")).alias("round_trip")
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
