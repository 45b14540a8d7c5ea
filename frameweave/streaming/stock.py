"""Stock payloads as a stream: the latest count of every warehouse kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from frameweave.operators.nested import json_object_text, json_value
from frameweave.plans.stock import LATEST_STOCK_PER_WAREHOUSE_SQL, produce_count, produce_entries
from frameweave.session import scratch_path
from frameweave.streaming.runner import latest_changes, parquet_stream, table_file_glob, update_change_log

STOCK_SCHEMA = StructType([StructField("warehouse_loc", StringType(), True), StructField("data", StringType(), True)])
LATEST_SCHEMA = StructType(
    [
        StructField("warehouse_loc", StringType(), True),
        StructField("counted_at", StringType(), True),
        StructField("data", StringType(), True),
    ]
)


def stream_latest_stock_to(
    spark: SparkSession, input_path: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each warehouse's latest stock payload current while payload files stream in.

    The state holds one row per warehouse: the payload with the greatest
    counted_at text (ties to the greatest payload text).  Totals are computed
    only for the current winners when the table is read.
    """
    stream = parquet_stream(spark, input_path, STOCK_SCHEMA, max_files_per_trigger)
    parsed = stream.where(F.col("warehouse_loc").isNotNull()).withColumn("_v", json_value(F.col("data")))
    counted_at = F.try_variant_get("_v", "$.counted_at", "variant")
    usable = json_object_text(F.col("data"), F.col("_v")) & ~F.is_variant_null(counted_at)
    rows = parsed.select(
        "warehouse_loc",
        F.struct(F.when(usable, F.try_variant_get(counted_at, "$", "string")).alias("counted_at"), F.col("data")).alias("w"),
    ).where(F.col("w.counted_at").isNotNull())
    best = rows.groupBy("warehouse_loc").agg(F.max("w").alias("w")).select("warehouse_loc", "w.*")
    update_change_log(best, f"{output_dir}/table", f"{output_dir}/checkpoint")
    latest = latest_changes(spark, f"{output_dir}/table", ["warehouse_loc"], LATEST_SCHEMA)
    counts = F.filter(
        F.transform(F.map_values(produce_entries(json_value(F.col("data")))), produce_count), lambda x: x.isNotNull()
    )
    return latest.select(
        "warehouse_loc",
        "counted_at",
        F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)).alias("total_units"),
        F.size(counts).cast("long").alias("n_products"),
    )


def stream_latest_stock(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stock payloads read as a stream into the latest count and total units per warehouse."""
    out = output_dir or scratch_path(spark, "stream_latest_stock")
    return stream_latest_stock_to(spark, table_file_glob(data_dir, "stock_levels"), out)


STREAM_LATEST_STOCK_SQL = LATEST_STOCK_PER_WAREHOUSE_SQL
