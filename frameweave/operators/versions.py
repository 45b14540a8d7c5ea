"""Latest version per key, and merging new versions into a keyed table.

The latest version of a key is the row with the greatest ordering tuple
(nulls lowest).  It is computed as ``max`` over a struct whose leading
fields are the ordering, which Spark aggregates partially on every task
before the shuffle, so a key with many versions never gathers its rows in
one place.  Because "keep the greater version" is associative, commutative
and idempotent, merging batches in any split and any order, or merging a
batch twice after a retry, yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def latest_by_key(
    df: DataFrame,
    key: str,
    order: Sequence[tuple[str, Column]],
    payload: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """One row per non-null ``key``: the row whose ``order`` columns are greatest.

    ``order`` and ``payload`` are ``(name, Column)`` pairs; the output holds
    the key, the order columns and the payload columns, in that order.
    """
    fields = [c.alias(n) for n, c in order] + [c.alias(n) for n, c in payload]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*fields)).alias("_best"))
    )
    return best.select(key, *[F.col("_best").getField(n).alias(n) for n, _ in list(order) + list(payload)])


def merge_latest(
    current: DataFrame | None,
    updates: DataFrame,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Upsert ``updates`` into a keyed table ``current`` (same columns).

    New keys are inserted, older versions replaced and newer ones kept;
    ``order`` names the columns that rank versions (nulls lowest).
    """
    both = updates if current is None else current.unionByName(updates)
    rest = [c for c in both.columns if c != key and c not in order]
    return latest_by_key(
        both,
        key,
        [(c, F.col(c)) for c in order],
        [(c, F.col(c)) for c in rest],
    ).select(*both.columns)


def _snapshots(spark: SparkSession, table_dir: str) -> tuple[list[int], int]:
    # Finished snapshot numbers, and the next unused number (past unfinished ones too).
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return [], 0
    finished, highest = [], -1
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot=") and name[9:].isdigit():
            n = int(name[9:])
            highest = max(highest, n)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                finished.append(n)
    return sorted(finished), highest + 1


def read_keyed_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current snapshot of a keyed table folder, or None when it has none yet."""
    found, _ = _snapshots(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/snapshot={found[-1]}") if found else None


def upsert_keyed_table(
    spark: SparkSession,
    table_dir: str,
    versions: DataFrame,
    key: str,
    order: Sequence[str],
) -> DataFrame:
    """Merge ``versions`` into the keyed table kept in ``table_dir`` and return the new table.

    The table is a folder of ``snapshot=<n>`` copies; the current one is the
    highest that finished writing.  A merge reads it, keeps the greater
    version of every key (see ``merge_latest``) and writes the next
    snapshot, so readers never see a half-written table and a failed merge
    leaves the current one in place.  One writer at a time.
    """
    found, next_number = _snapshots(spark, table_dir)
    current = spark.read.parquet(f"{table_dir}/snapshot={found[-1]}") if found else None
    merged = versions if current is None else merge_latest(current, versions, key, order)
    target = f"{table_dir}/snapshot={next_number}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
