"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

A row's leaf is a digest of its fields.  Within a group of rows, such as a
language, every run of ``FAN_OUT`` neighbours is hashed into their parent,
level by level, up to the group's subroot; subroots are hashed likewise into
the root.

The manifest is a content-addressed store of records that lead from a digest
to its children.  A record spans ``SEGMENT_LEVELS`` levels of the tree, so its
children are the nodes that many levels below.  Requests for the proofs of leaves
descend from the root: the digits of a leaf's rank choose the way at each
level, and the children not chosen are collected.  All requests that pass a node
travel as one row, so no digest is a hot key.  Each record adds a segment of the
path; segments are reversed, for a proof reads from the leaf to the root.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from frameweave.llm.staging import staged

#: Neighbours that are hashed into one parent.
FAN_OUT = 2
#: Levels of the tree that one record spans; with 2 ** 10 children it stays under 70 KB.
SEGMENT_LEVELS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The digest of a row: each field's length in bytes and its text, ``-`` for null."""
    texts = [c.cast("string") for c in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _height(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves = -(-leaves // FAN_OUT)
        levels += 1
    return levels


def _levels(leaves: int, depth: int, segment_levels: int) -> int:
    """How many levels the records of a tree span that stand ``depth`` records above its leaves."""
    return min(max(_height(leaves) - depth * segment_levels, 0), segment_levels)


def _rows_to_root(children: list[str], levels: int) -> list[list[str]]:
    rows = [children]
    for _ in range(levels):
        below = rows[-1]
        rows.append([digest("".join(below[i : i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return rows


def _segment_path(rows: list[list[str]], child: int) -> list[tuple[str, str]]:
    """What stands before and after the chosen node at each level, from the child up."""
    collected = []
    for level in range(len(rows) - 2, -1, -1):
        chosen = child // FAN_OUT**level
        first = chosen - chosen % FAN_OUT
        run = rows[level][first : first + FAN_OUT]
        collected.append(("".join(run[: chosen - first]), "".join(run[chosen - first + 1 :])))
    return collected[::-1]


def fold_path(leaf: str, path: Iterator[tuple[str, str]] | Sequence[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, a row's place within its ``tree`` from 0 on, and ``leaves``, the number of rows there.

    Rows are sorted by ranges spread over all tasks; only counts per range are
    compared between tasks, so one tree may hold most rows.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = staged(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    counts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("leaves"),
    )
    return placed.join(offsets, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _folded(depth: int, segment_levels: int) -> Callable[[pa.Table], pa.Table]:
    def fold(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        first = nodes.slice(0, 1)
        levels = _levels(first["leaves"][0].as_py(), depth, segment_levels)
        children = nodes["digest"].to_pylist()
        top = _rows_to_root(children, levels)[-1][0]
        columns = {
            "tree": first["tree"], "at": pa.array([first["at"][0].as_py() // FAN_OUT**segment_levels]), "leaves": first["leaves"],
            "digest": pa.array([top]), "levels": pa.array([levels], pa.int32()), "children": pa.array([children], pa.list_(pa.string())),
        }
        return pa.table(columns)

    return fold


def _segment(segment_levels: int) -> Column:
    return F.floor(F.col("at") / FAN_OUT**segment_levels).alias("segment")


def build_records(leaves: DataFrame, segment_levels: int = SEGMENT_LEVELS) -> list[DataFrame]:
    """The records of all trees, those next to the leaves first.

    ``leaves`` has ``tree``, ``at``, ``leaves`` and ``digest``.  A record has
    its ``digest`` and ``children`` and the ``levels`` between them, with the
    ``tree`` and its place ``at`` among the tree's records of its height.
    """
    largest = leaves.agg(F.max("leaves")).first()[0]
    records, nodes = [], leaves.select("tree", "at", "leaves", "digest")
    for depth in range(max(1, -(-_height(largest or 1) // segment_levels))):
        segments = nodes.groupBy("tree", _segment(segment_levels)).applyInArrow(
            _folded(depth, segment_levels), "tree string, at long, leaves long, digest string, levels int, children array<string>"
        )
        records.append(staged(segments, "manifest-records"))
        nodes = records[-1].select("tree", "at", "leaves", "digest")
    return records


def _found(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Look up the record of each request's digest."""
    store = records.select("digest", "levels", "children").dropDuplicates(["digest", "levels"])
    levels = records.select("tree", "at", "levels")
    return requests.join(levels, ["tree", "at"]).join(store, ["digest", "levels"])


def _next_requests(segment_levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(name) for name in ("tree", "at", "digest", "path")])
            for node in batch.to_pylist():
                rows = _rows_to_root(node["children"], node["levels"])
                below = [
                    {
                        "tree": node["tree"], "at": node["at"] * FAN_OUT**segment_levels + k, "digest": child,
                        "path": [{"before": b, "after": a} for b, a in _segment_path(rows, k)] + node["path"],
                    }
                    for k, child in enumerate(rows[0])
                ]
                yield pa.RecordBatch.from_pylist(below, schema=schema)

    return follow


def descend(requests: DataFrame, records: Sequence[DataFrame], segment_levels: int = SEGMENT_LEVELS) -> DataFrame:
    """Follow requests (``tree``, ``at``, ``digest``, ``path``) down through records, lowest first, to all nodes below."""
    for store in reversed(records):
        found = _found(requests, store).select("tree", "at", "digest", "levels", "children", "path")
        requests = found.mapInArrow(_next_requests(segment_levels), f"tree string, at long, digest string, path {_PATH}")
    return requests


def _proved(leaves: pa.Table, above: pa.Table) -> pa.Table:
    node = above.to_pylist()[0]
    rows = _rows_to_root(node["children"], node["levels"])
    upper = [(step["before"], step["after"]) for step in node["path"]]
    proofs, folded = [], []
    for at, leaf in zip(leaves["at"].to_pylist(), leaves["claimed"].to_pylist()):
        path = _segment_path(rows, at - node["first"]) + upper
        proofs.append(digest("".join(before + after for before, after in path)))
        folded.append(fold_path(leaf, path))
    repeated = lambda name: pa.array([node[name]] * len(leaves), pa.string())
    return pa.table({
        "id": leaves["id"], "leaf": leaves["digest"], "subroot": repeated("subroot"), "root": repeated("root"),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def prove_rows(
    docs: DataFrame, claimed: dict[str, Column] | None = None, fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id", group_col: str = "lang", segment_levels: int = SEGMENT_LEVELS,
) -> DataFrame:
    """Build the manifest of ``docs`` and check a claimed version of every row against it.

    ``claimed`` maps fields to what someone says they hold; other fields are as
    in ``docs``.  Returns one row per input row: the id; its ``leaf``, the
    ``subroot`` of its group and the ``root``; ``proof_sha256``, a digest of the
    proof; ``folded_root``, to which the claimed row and the proof lead; and
    ``verified``, whether that is the root.

    Null ids come first within a group, a null group before all others.  Rows
    that repeat an id are ordered by their leaves, and each has a proof of its
    own.  An empty table gives no rows.
    """
    original = [F.col(f) for f in fields]
    versions = [(claimed or {}).get(f, F.col(f)) for f in fields]
    leaf = leaf_digest(original)
    same = F.lit(True)
    for f in claimed or {}:
        same = same & F.col(f).eqNullSafe(claimed[f])
    leaves = docs.select(
        F.col(id_col).alias("id"),
        # A null group sorts before all others, also before an empty name.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        F.when(~same, leaf_digest(versions)).alias("claimed"),
    )
    leaves = ranked(staged(leaves, "leaves"), ["id", "digest"])
    records = build_records(leaves, segment_levels)
    subroots = records[-1].select("tree", "digest")
    forest = ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest"), ["member"])
    upper = build_records(forest, segment_levels)
    top = upper[-1].select("tree", "at", "digest", F.array().cast(_PATH).alias("path"))
    root = top.select(F.col("digest").alias("root"))  # one row, or none for an empty table
    paths = descend(top, upper, segment_levels).select("at", "path").join(forest.select("at", "member", F.col("digest").alias("subroot")), "at")
    requests = records[-1].select("tree", "at", "digest").join(paths.select(F.col("member").alias("tree"), "path"), "tree")
    lowest = _found(descend(requests, records[1:], segment_levels), records[0])
    ends = lowest.join(paths.select(F.col("member").alias("tree"), "subroot"), "tree").join(F.broadcast(root))
    first = (F.col("at") * FAN_OUT**segment_levels).alias("first")
    ends = ends.select("tree", F.col("at").alias("segment"), first, "levels", "children", "path", "subroot", "root")
    claims = F.coalesce("claimed", "digest").alias("claimed")
    rows = leaves.select("id", "tree", "at", "digest", claims, _segment(segment_levels))
    kind = leaves.schema["id"].dataType.simpleString()
    proved = rows.groupBy("tree", "segment").cogroup(ends.groupBy("tree", "segment")).applyInArrow(
        _proved, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)


def manifest_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prove every row of ``documents``, with one more character claimed for every seventh or so."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return prove_rows(docs, {"n_chars": F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
