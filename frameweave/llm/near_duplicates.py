"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its distinct runs of a few words.  Every hash permutation
gives two signature values, the smallest and the largest hash of the set, so
a signature needs half the hash evaluations of plain MinHash.  Values are
banded; documents that agree on a whole band are candidates.

Candidates are confirmed on full sets without comparing all pairs of a bucket:

1. Equal sets are one node from the start.
2. Each set has an odd sketch: bits that its shingles flip.  What two sets share
   flips the same bits in both, so the bits in which they differ are never
   more than the shingles in which they differ.  Pairs with too many are out.
3. Each bucket's members are compared with the bucket's most central member
   only.  Those that pass are linked through it.
4. Members that fail might still match another member.  Such pairs are compared
   if their sketches allow it, and only if links to centres don't connect them
   already.  A pair that meets in several buckets counts in the first.

So no group of candidates falls apart, however large a bucket is.  A pair at
the threshold itself escapes all bands with a probability below one in a
million; more similar pairs with far less.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frameweave.llm.staging import staged
from frameweave.llm.words import mixed, sequence_hashes, slices, split_words
from frameweave.operators.graph import connected_components

#: Words of a run, unless the caller says otherwise.
SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
BANDS = 36
BAND_VALUES = 5
PERMUTATIONS = BANDS * BAND_VALUES // 2

_random = np.random.default_rng(41)
_FACTORS = _random.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_SALTS = _random.integers(0, 2**64, BANDS, dtype=np.uint64)
_LEAST_BITS = 256
_BLOCK = 4096


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = split_words(texts, fold_case=True)
    runs = sequence_hashes(words.hashes, shingle_words)
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - begin >= shingle_words:
            yield np.unique(runs[begin : end - shingle_words + 1])
        elif end > begin:
            yield sequence_hashes(words.hashes[begin:end], end - begin) ^ np.uint64(end - begin)
        else:
            yield runs[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the smallest and largest hash under each permutation."""
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    for at in range(0, len(codes), _BLOCK):
        permuted = codes[at : at + _BLOCK, None] * _FACTORS
        np.minimum(low, permuted.min(axis=0), out=low)
        np.maximum(high, permuted.max(axis=0), out=high)
    values = np.concatenate([low, high]).astype(np.uint64).reshape(BAND_VALUES, BANDS)
    keys = _BAND_SALTS.copy()
    for row in values:
        keys = mixed(keys + row)
    return keys.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each number of shingles that is odd; at least as many bits as shingles, by powers of two."""
    bits = max(_LEAST_BITS, 1 << (len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts, keys, bands, sketches = [], [], [], []
            for shingles in shingle_sets(part.column("text"), shingle_words):
                some = len(shingles) > 0
                counts.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
                bands.append(band_keys(shingles) if some else None)
                sketches.append(odd_sketch(shingles) if some else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands", "sketch"],
            )


def _similar(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose texts reach the threshold; rows come sorted by ``b``, whose set is kept from row to row."""
    last, other = None, None
    for batch in batches:
        for part in slices(batch, "a_text"):
            ids = part.column("b").to_pylist()
            linked = []
            for row, shingles in enumerate(shingle_sets(part.column("a_text"), shingle_words)):
                text = part.column("b_text")[row].as_py()
                if last is None or last != (ids[row], text):
                    last = (ids[row], text)
                    other = next(shingle_sets(pa.array([text], pa.string()), shingle_words))
                shared = 0
                if len(other):
                    at = np.minimum(np.searchsorted(other, shingles), len(other) - 1)
                    shared = int((other[at] == shingles).sum())
                union = len(shingles) + len(other) - shared
                linked.append(shared > 0 and 100 * shared >= THRESHOLD_PERCENT * union)
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _linked(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Those of the pairs (a, b) that reach the threshold on their full sets."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text")
    kind = pairs.schema["a"].dataType.simpleString()
    return joined.mapInArrow(lambda batches: _similar(batches, shingle_words), f"a {kind}, b {kind}")


def _can_link(x: str, y: str) -> Column:
    """Whether sizes and sketches leave it open that two sets reach the threshold."""
    total = F.col(f"{x}_size") + F.col(f"{y}_size")
    allowed = lambda differences: (100 + THRESHOLD_PERCENT) * differences <= (100 - THRESHOLD_PERCENT) * total
    mine, other = F.col(f"{x}_sketch"), F.col(f"{y}_sketch")
    # Sets of similar size have sketches of one length, or one twice as long, which folds into half.
    length = F.least(F.size(mine), F.size(other))
    folded = lambda sketch, k: F.get(sketch, k).bitwiseXOR(F.coalesce(F.get(sketch, k + length), F.lit(0).cast("long")))
    flipped = F.aggregate(
        F.sequence(F.lit(0), length - 1),
        F.lit(0),
        lambda n, k: n + F.bit_count(folded(mine, k).bitwiseXOR(folded(other, k))),
    )
    return allowed(F.abs(F.col(f"{x}_size") - F.col(f"{y}_size"))) & allowed(flipped)


def _links(members: DataFrame, sketches: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Confirmed links (src, dst) that connect whatever the buckets' exact pairs would connect."""
    sizes = members.groupBy("band").agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
    members = staged(members.join(sizes, "band"), "bucket-members")
    central = members.groupBy("id").agg(F.sum("bucket_size").alias("weight"), F.collect_set("band").alias("bands"))
    centres = members.join(central, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"))
    members = members.join(centres, "band").where("id != centre").select("band", "id", "centre")

    named = lambda df, name: df.select(*(F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in df.columns))
    stars = members.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    stars = stars.join(named(sketches, "a"), "a").join(named(sketches, "b"), "b").where(_can_link("a", "b"))
    spokes = staged(_linked(stars.select("a", "b").distinct(), texts, shingle_words).distinct(), "centre-links")

    # Most members of a large group reach the same centre in one or two links, and need no other.
    hubs = spokes.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("hub"))
    groups = spokes.join(hubs, "b", "left").groupBy(F.col("a").alias("id")).agg(F.min(F.least("b", "hub")).alias("reached"))
    to_centre = spokes.select(F.col("a").alias("id"), F.col("b").alias("centre"), F.lit(True).alias("linked"))
    members = members.join(to_centre, ["id", "centre"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    members = staged(members.drop("centre"), "bucket-links")

    unlinked = members.where("not linked").select("band").distinct()
    seen = members.join(unlinked, "band", "left_semi").join(groups, "id", "left").withColumn("reached", F.coalesce("reached", "id"))
    seen = seen.join(central.select("id", "bands"), "id").join(sketches, "id")
    x, y = named(seen.where("not linked"), "x"), named(seen, "y")
    once = F.col("y_linked") | (F.col("x") < F.col("y"))
    apart = F.col("x_reached") != F.col("y_reached")
    first = F.array_min(F.array_intersect("x_bands", "y_bands")) == F.col("x_band")
    met = (F.col("x_band") == F.col("y_band")) & apart & once & _can_link("x", "y") & first
    open_pairs = x.join(y, met).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    return spokes.unionByName(_linked(open_pairs, texts, shingle_words)).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Label each document with the smallest id among the documents it is linked with, directly or not.

    Two documents are linked when their sets of runs of ``shingle_words`` words
    have a Jaccard similarity of 0.8 or more; A-Z and a-z are alike.  Returns one row per
    input row: the id, ``n_shingles``, ``component_id`` and ``kept`` (true for
    the document that stands for its group).

    Texts that are null or without words have an empty set and are linked with
    nothing.  Rows that repeat an id are versions of one document.  A row
    without an id is linked with nothing, has no ``component_id`` and is kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    signed = staged(
        docs.mapInArrow(
            lambda batches: _sign(batches, shingle_words),
            f"id {kind}, n_shingles long, set_key binary, bands array<long>, sketch array<long>",
        ),
        "signatures",
    )
    linkable = F.col("set_key").isNotNull() & F.col("id").isNotNull()
    with_set = signed.where(linkable)
    nodes = with_set.groupBy("set_key").agg(F.min("id").alias("node"))
    placed = with_set.join(nodes, "set_key")
    # One document of each set of copies goes into the buckets.
    firsts = placed.where("id = node").select("id", F.explode("bands").alias("band"))
    sketches = with_set.select("id", F.col("n_shingles").alias("size"), "sketch").distinct()
    links = _links(firsts, sketches, docs.where("id is not null and text is not null"), shingle_words)
    # An id with several texts ties their sets together.
    spread = placed.groupBy("id").agg(F.min("node").alias("dst"), F.max("node").alias("top")).where("dst != top")
    ties = placed.join(spread, "id").select(F.col("node").alias("src"), "dst")
    groups = connected_components(links.unionByName(ties))
    grouped = placed.join(groups, "node", "left").select("id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    alone = signed.where(~linkable).select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_duplicates_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, by runs of four words."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")), shingle_words=4)
