"""Merging new versions into a stored table that is split by a hash of the key.

The table is a folder with one Parquet partition per hash value.  A merge reads
only the partitions that new versions fall into and rewrites only those in
which a version really changed, by Spark's dynamic partition overwrite.  All
other files stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from frameweave.operators.versions import latest_by_key
from frameweave.session import scratch_path
from frameweave.sources.files import path_exists

# Partitions of a table; choose it so that one of them is about a gigabyte.
PARTS = 32
_PART = "__part"


def read_parts(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """A table written by ``merge_into_parts`` from versions of this schema; empty before the first merge."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField(_PART, IntegerType())])
    return spark.read.schema(stored).parquet(table_dir).select(*schema.names)


def merge_into_parts(
    spark: SparkSession, table_dir: str, versions: DataFrame, key: str, order: Sequence[str], parts: int = PARTS
) -> list[int]:
    """Merge ``versions`` (one row per key) into the table in ``table_dir``; returns the partitions rewritten.

    ``order`` names the columns that rank versions, nulls lowest.  An older or
    equal version changes nothing, so merging a batch again, in whole or after
    a failure halfway, ends in the same table.  One writer at a time; ``parts``
    stays the same for the life of a table.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    columns = versions.columns
    incoming = versions.where(F.col(key).isNotNull()).select(*columns, F.lit(False).alias("__stored"))
    touched = [r[0] for r in incoming.select(part).distinct().collect()]  # at most ``parts`` values
    both = incoming
    if path_exists(spark, table_dir):
        stored = spark.read.schema(StructType([*versions.schema.fields, StructField(_PART, IntegerType())])).parquet(table_dir)
        both = incoming.unionByName(stored.where(F.col(_PART).isin(touched)).select(*columns, F.lit(True).alias("__stored")))
    # Of equal versions the stored one wins, so what isn't stored is a change.
    ranked = [*order, "__stored"]
    rest = [c for c in columns if c != key and c not in order]
    merged = latest_by_key(both, key, [(c, F.col(c)) for c in ranked], [(c, F.col(c)) for c in rest])
    staging = scratch_path(spark, "merged-parts")
    merged.withColumn(_PART, part).write.parquet(staging)
    merged = spark.read.parquet(staging)
    changed = sorted(r[0] for r in merged.where(~F.col("__stored")).select(_PART).distinct().collect())
    if changed or not path_exists(spark, table_dir):
        rewritten = merged.where(F.col(_PART).isin(changed)).select(*columns, _PART).hint("rebalance", _PART)
        rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(table_dir)
    return changed
