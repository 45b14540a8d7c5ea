"""The order feed as a stream: deduplicated essential orders, hourly counts, latest versions,
and an incremental typed load.

Each job takes the input path and an output folder holding ``checkpoint``
and ``table``; running it again on the same folder resumes where it
stopped, and the final table does not depend on how the input was split
into batches or where the stops fell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from frameweave.functions.parsing import epoch_seconds, hour_start, parse_long
from frameweave.plans.orders import (
    ESSENTIAL_ORDERS_TYPED_SQL,
    FEED_COLUMNS,
    ORDER_LATEST_STATE_UPSERT_SQL,
    is_essential,
    typed_latest_orders,
    typed_orders,
)
from frameweave.plans.sqltext import epoch_of
from frameweave.session import scratch_path
from frameweave.streaming.runner import (
    append_to_files,
    latest_changes,
    parquet_stream,
    table_file_glob,
    update_change_log,
)

# The raw feed: five text columns.
FEED_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS])


def feed_stream(spark: SparkSession, input_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, input_path, FEED_SCHEMA, max_files_per_trigger)


# --- deduplicated essential orders ------------------------------------------------------------


def stream_essential_orders_to(
    spark: SparkSession, input_path: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a deduplicated table of typed essential orders from a stream of feed files.

    Rows seen in earlier batches are dropped by streaming deduplication,
    whose state (one entry per distinct typed row) lives in the checkpoint.
    Returns the table.
    """
    rows = typed_orders(feed_stream(spark, input_path, max_files_per_trigger).where(is_essential()))
    append_to_files(rows.dropDuplicates(), f"{output_dir}/table", f"{output_dir}/checkpoint")
    return spark.read.parquet(f"{output_dir}/table")


def stream_essential_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The order feed read as a stream into a deduplicated table of typed essential orders."""
    out = output_dir or scratch_path(spark, "stream_essential_orders")
    return stream_essential_orders_to(spark, table_file_glob(data_dir, "order_feed"), out)


# --- hourly counts -------------------------------------------------------------------------------

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("n_rows", LongType(), True),
        StructField("n_essential", LongType(), True),
    ]
)


def stream_orders_per_hour_to(
    spark: SparkSession, input_path: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders and essential orders per event-time hour, updated as batches arrive.

    Rows are counted whatever their arrival order: there is no watermark to
    drop late rows, and the state holds one row per hour of event time, so
    it grows with the time span covered, not with the data volume.  Each
    batch logs the hours it changed; the result is the newest count per hour.
    """
    ts = epoch_seconds(F.col("timestamp"))
    rows = feed_stream(spark, input_path, max_files_per_trigger).select(
        ts.alias("ts"), is_essential().alias("essential")
    ).where(F.col("ts").isNotNull())
    hourly = rows.groupBy(hour_start(F.col("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("essential")).alias("n_essential")
    )
    update_change_log(hourly, f"{output_dir}/table", f"{output_dir}/checkpoint")
    return latest_changes(spark, f"{output_dir}/table", ["window_start"], HOURLY_SCHEMA)


def stream_orders_per_hour(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The order feed read as a stream into order counts per UTC hour, late rows included."""
    out = output_dir or scratch_path(spark, "stream_orders_per_hour")
    return stream_orders_per_hour_to(spark, table_file_glob(data_dir, "order_feed"), out)


# --- latest version of every order -------------------------------------------------------------

# The keyed table of latest versions: order id, then the ranking columns (raw except the time).
VERSIONS_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("timestamp", LongType(), True),
        StructField("essential_item", StringType(), True),
        StructField("zipcode", StringType(), True),
        StructField("customer_id", StringType(), True),
    ]
)


def stream_order_upsert_to(
    spark: SparkSession, input_path: str, output_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the latest version of every order current while feed files stream in.

    The keyed state holds, per order id, the greatest version so far (by
    timestamp, then essential_item, zipcode and customer_id as raw text,
    nulls lowest); each batch logs the orders it changed.  Since "keep the
    greater version" is order-independent, the table equals the batch merge
    of the whole feed.
    """
    rows = feed_stream(spark, input_path, max_files_per_trigger).select(
        parse_long("order_id").alias("order_id"),
        F.struct(
            parse_long("timestamp").alias("timestamp"),
            F.col("essential_item"),
            F.col("zipcode"),
            F.col("customer_id"),
        ).alias("v"),
    ).where(F.col("order_id").isNotNull())
    best = rows.groupBy("order_id").agg(F.max("v").alias("v")).select("order_id", "v.*")
    update_change_log(best, f"{output_dir}/table", f"{output_dir}/checkpoint")
    return typed_latest_orders(latest_changes(spark, f"{output_dir}/table", ["order_id"], VERSIONS_SCHEMA))


def stream_order_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The order feed read as a stream into the table of latest order versions."""
    out = output_dir or scratch_path(spark, "stream_order_upsert")
    return stream_order_upsert_to(spark, table_file_glob(data_dir, "order_feed"), out)


# --- incremental typed load -------------------------------------------------------------------


def incremental_order_load(
    spark: SparkSession, input_dir: str, output_dir: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Load feed files arriving in ``input_dir`` into a typed table, each file exactly once.

    The checkpoint remembers which files are committed; a restart reads only
    files not yet committed, and a batch interrupted mid-file is redone from
    the start with its uncommitted output ignored.  Repeated input rows are
    kept.  Returns the table.
    """
    rows = typed_orders(feed_stream(spark, input_dir, max_files_per_trigger))
    append_to_files(rows, f"{output_dir}/table", f"{output_dir}/checkpoint")
    return spark.read.parquet(f"{output_dir}/table")


STREAM_ESSENTIAL_ORDERS_SQL = f"SELECT DISTINCT * FROM ({ESSENTIAL_ORDERS_TYPED_SQL})"

STREAM_ORDERS_PER_HOUR_SQL = f"""
WITH t AS (SELECT {epoch_of('"timestamp"')} AS ts, essential_item FROM order_feed)
SELECT make_timestamp(CAST((ts - ts % 3600) AS BIGINT) * 1000000) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE essential_item = 'YES') AS n_essential
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_ORDER_UPSERT_SQL = ORDER_LATEST_STATE_UPSERT_SQL


def start_incremental_order_load(
    spark: SparkSession, input_dir: str, output_dir: str, max_files_per_trigger: int = 1, every: str = "0 seconds"
):
    """Start the incremental load as a long-running stream polling ``input_dir``.

    Returns the running query; stop it at any time and restart it (here or
    with ``incremental_order_load``) on the same folders without losing or
    repeating input.
    """
    rows = typed_orders(feed_stream(spark, input_dir, max_files_per_trigger))
    return (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{output_dir}/table")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(processingTime=every)
        .start()
    )
