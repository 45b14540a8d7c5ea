"""Shards of nearly equal bytes from a k-d tree over document metadata.

Every node of the tree is cut in two at the weighted median of its widest
dimension, with sizes as weights.  All nodes of a level are cut together.  A
median is found from histograms: sums of bytes per bucket are made in Spark,
and the bucket that holds the middle is divided further until what it holds
no longer matters.  The driver sees only these bounded histograms.

The tree is built over distinct texts, so copies of a text always share a
shard.  Only copies that outweigh a whole shard are dealt out in pieces.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType

from frameweave.llm.staging import staged

SHARDS = 16
DIMENSIONS = ("lang", "source", "n_chars")
#: Copies of one text that outweigh a shard are dealt out in pieces of this part of a shard.
PIECE = 0.01
#: A cut may be off by this part of one shard.
TOLERANCE = 0.002
ROWS_PER_NUMBERED_GROUP = 2000
_DIGIT = 12  # bits, so a histogram has at most 4096 buckets for each node
_VALUE_DIGITS, _TEXT_DIGITS, _ROW_DIGITS = 2, 2, 1
_DIGITS = _VALUE_DIGITS + _TEXT_DIGITS + _ROW_DIGITS


def _code(column: Column, bits: int) -> Column:
    """The top bits of a well-mixed hash as a number from 0."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - bits)


def _place(widest: list[int]) -> Column:
    """A row's place in its node's order: value of the node's dimension, then text, then row."""
    value = F.element_at("values", F.element_at(F.lit(widest), F.col("node") + 1))
    return (
        F.shiftleft(value, _DIGIT * (_TEXT_DIGITS + _ROW_DIGITS))
        + F.shiftleft(F.col("text_code"), _DIGIT * _ROW_DIGITS)
        + F.col("row_code")
    )


def _medians(rows: DataFrame, widest: list[int], totals: list[int], slack: float) -> list[int]:
    """For each node, the place from which its rows belong to the second half."""
    placed = rows.select("node", "size", _place(widest).alias("place"))
    low = [0] * len(totals)  # start of the bucket being divided
    before = [0] * len(totals)  # bytes in front of it
    cuts: dict[int, int] = {n: 0 for n, total in enumerate(totals) if not total}
    for depth in range(_DIGITS):
        unit = 1 << (_DIGIT * (_DIGITS - 1 - depth))
        start = F.element_at(F.lit(low), F.col("node") + 1)
        bucket = F.floor((F.col("place") - start) / F.lit(unit)).cast("long")
        open_nodes = [n for n in range(len(totals)) if n not in cuts]
        if not open_nodes:
            break
        # Arrays of constants, not constants in the code: every level then runs the code compiled for the first.
        undecided = F.element_at(F.lit([n not in cuts for n in range(len(totals))]), F.col("node") + 1)
        found = (
            placed.where(undecided & (F.col("place") >= start) & (F.col("place") < start + unit * (1 << _DIGIT)))
            .groupBy("node", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        sizes: dict[int, list[tuple[int, int]]] = {n: [] for n in open_nodes}
        for row in found:
            sizes[row["node"]].append((row["bucket"], row["size"]))
        for n in open_nodes:
            half, reached = totals[n] / 2, before[n]
            for number, size in sorted(sizes[n]):
                if reached + size >= half:
                    break
                reached += size
            at = low[n] + number * unit
            if size <= slack or depth == _DIGITS - 1:
                cuts[n] = at if half - reached < reached + size - half else at + unit
            else:
                low[n], before[n] = at, reached
    return [cuts[n] for n in range(len(totals))]


def split_by_metadata(rows: DataFrame, dimensions: list[str], levels: int) -> DataFrame:
    """Add ``shard`` from 0 to ``2 ** levels - 1``.

    ``rows`` has ``size``, ``text_code``, ``row_code`` and the numeric columns
    ``dimensions``; a null dimension counts as its smallest value.
    """
    ends = rows.agg(F.sum("size").alias("total"), *(f(F.col(d).cast("double")).alias(f"{n}{k}") for k, d in enumerate(dimensions)
                                 for n, f in (("low", F.min), ("high", F.max)))).first()
    steps = (1 << (_DIGIT * _VALUE_DIGITS)) - 1

    def scaled(k: int, name: str) -> Column:
        low, high = ends[f"low{k}"] or 0.0, ends[f"high{k}"] or 0.0
        part = (F.col(name).cast("double") - F.lit(low)) / F.lit((high - low) or 1.0)
        return F.coalesce(F.floor(part * steps), F.lit(0)).cast("long")

    nodes = rows.withColumn("values", F.array(*(scaled(k, d) for k, d in enumerate(dimensions)))).withColumn("node", F.lit(0))
    slack = TOLERANCE * (ends["total"] or 0) / 2**levels
    for level in range(levels):
        widths = [F.max(F.col("values")[k]) - F.min(F.col("values")[k]) for k in range(len(dimensions))]
        found = nodes.groupBy("node").agg(F.sum("size").alias("size"), F.array(*widths).alias("widths")).collect()
        totals, widest = [0] * 2**level, [1] * 2**level
        for row in found:
            totals[row["node"]] = row["size"]
            widest[row["node"]] = 1 + max(range(len(dimensions)), key=lambda k: row["widths"][k])
        cuts = _medians(nodes, widest, totals, slack)
        second = _place(widest) >= F.element_at(F.lit(cuts), F.col("node") + 1)
        # Written out, for the next level would otherwise repeat every earlier cut in each expression.
        nodes = staged(nodes.withColumn("node", F.col("node") * 2 + second.cast("int")), f"level-{level + 1}")
    return nodes.withColumnRenamed("node", "shard").drop("values")


def numbered(rows: DataFrame, group: str, order: list[str], to: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, however large a group is."""
    total = rows.count()
    parts = max(1, math.ceil(total / 2**4 / ROWS_PER_NUMBERED_GROUP))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = rows.groupBy(group, "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order))
    return rows.withColumn(to, within).join(offsets, [group, "part"]).withColumn(
        to, (F.col(to) - 1 + F.col("offset")).cast("long")
    ).drop("part", "offset")


def _number(docs: DataFrame, name: str) -> Column:
    """A dimension as a number: text by its first six bytes, which keep its order."""
    if not isinstance(docs.schema[name].dataType, StringType):
        return F.col(name).cast("double")
    return F.conv(F.rpad(F.substring(F.hex(F.col(name).cast("binary")), 1, 12), 12, "0"), 16, 10).cast("double")


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Put each document into one of ``shards`` shards (a power of two) of nearly equal bytes.

    ``dimensions`` are the columns of metadata by which the tree divides the
    documents; copies of a text count under the smallest values among them.  A
    document's size is its UTF-8 length plus one; a null text has length 0 and
    the checksum of an empty one.  Returns one row per input row with the id,
    ``size``, ``text_crc32``, ``shard`` and ``slot``, the row's number within
    its shard.
    """
    levels = shards.bit_length() - 1
    if shards != 2**levels:
        raise ValueError(f"the number of shards must be a power of two, not {shards}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"dimension{k}" for k in range(len(dimensions))]
    rows = staged(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        *(_number(docs, d).alias(name) for d, name in zip(dimensions, names)),
    ), "document-sizes")
    same_text = ["text_hash", "text_crc32", "piece"]
    shard_size = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    # Fewer texts than there are shards can outweigh one.
    heavy = rows.groupBy("text_hash").agg(F.sum("size").alias("size")).where(F.col("size") > shard_size).collect()
    pieces = F.lit(1)
    for found in heavy:
        pieces = F.when(F.col("text_hash") == found["text_hash"], math.ceil(found["size"] / shard_size / PIECE)).otherwise(pieces)
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("row"), pieces))
    texts = rows.groupBy(*same_text).agg(F.sum("size").alias("size"), *(F.min(name).alias(name) for name in names))
    texts = texts.withColumn("text_code", _code(F.col("text_hash"), _DIGIT * _TEXT_DIGITS)).withColumn("row_code", _code(F.col("piece"), _DIGIT * _ROW_DIGITS))
    split = split_by_metadata(staged(texts, "text-sizes"), names, levels).select(*same_text, "shard")
    placed = staged(rows.join(split, same_text).select("id", "size", "text_crc32", "shard"), "sharded")
    return numbered(placed, "shard", ["id", "size", "text_crc32"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def shards_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of the whole ``documents`` table, even in bytes."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
