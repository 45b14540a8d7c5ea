"""Running restartable streams over file sources, and their change-log sinks.

Progress lives in a checkpoint folder: the source logs which files each
micro-batch takes before running it, and the sink commits the batch's
output before progress moves on.  A stopped or crashed stream restarted on
the same folders re-runs at most the unfinished batch, with the same input,
and never takes a committed file again.

Stateful results (hourly counts, latest version per key) are emitted in
update mode: each batch writes the keys it changed to its own
``batch_id=<n>`` folder, replacing that folder if the batch is re-run.  The
current table is the newest change of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from frameweave.sources.files import escape_glob


def table_file_glob(data_dir: str, name: str) -> str:
    """A path glob matching exactly the table ``<data_dir>/<name>.parquet`` (file or folder).

    File stream sources need a folder or a pattern, not a single file; glob
    characters in the folder and table names are escaped.
    """
    return f"{escape_glob(data_dir.rstrip('/'))}/{{{escape_glob(name)}.parquet}}"


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of Parquet files appearing under ``path`` (a folder or glob).

    A file is read whatever its date; by default Spark skips files dated more
    than a week before the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def append_to_files(stream: DataFrame, table_path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append a stream to files exactly once, processing everything available, then stop.

    The file sink records committed files in ``_spark_metadata``; readers
    of ``table_path`` see only committed batches.
    """
    query = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def _write_changes(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting this batch's own folder makes a re-run of the batch idempotent.
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write


def update_change_log(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run a stateful stream in update mode, logging each batch's changed rows; stop when caught up."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_write_changes(table_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def latest_changes(spark: SparkSession, table_path: str, key: Sequence[str], schema: StructType) -> DataFrame:
    """The current table of a change log: the newest change of every key.

    Picked with a partially aggregated ``max`` over (batch_id, row), no sort.
    """
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])
    log = spark.read.schema(full).parquet(table_path)
    others = [f.name for f in schema.fields if f.name not in key]
    best = log.groupBy(*key).agg(F.max(F.struct("batch_id", *others)).alias("_w"))
    return best.select(*key, *[F.col("_w").getField(c).alias(c) for c in others]).select(*schema.fieldNames())
