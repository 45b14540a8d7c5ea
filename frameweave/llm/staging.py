"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from frameweave.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a read of the table, not a rerun
    of what made it.  Each call writes to a new folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
