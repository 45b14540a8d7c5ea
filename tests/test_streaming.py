"""Streams over feed files that arrive over time, stopped and restarted; the final tables
must equal the batch jobs over the same rows."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from frameweave.plans import orders, stock
from frameweave.streaming import orders as stream_orders
from frameweave.streaming import runner
from frameweave.streaming import stock as stream_stock


@pytest.fixture(scope="module")
def feed_files(spark, data_root, tmp_path_factory):
    """The odd order feed split in row order into six Parquet files."""
    src = os.path.join(data_root, "odd")
    out = str(tmp_path_factory.mktemp("feed"))
    feed = orders.order_feed(spark, src).withColumn("_pos", F.monotonically_increasing_id())
    feed.repartitionByRange(6, "_pos").drop("_pos").write.parquet(f"{out}/parts")
    return sorted(os.path.join(f"{out}/parts", f) for f in os.listdir(f"{out}/parts") if f.endswith(".parquet"))


def _arrive(files, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(inbox, f"feed-{i:02d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_incremental_load_survives_stops(spark, feed_files, tmp_path, data_root):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    _arrive(feed_files, inbox, 2)
    stream_orders.incremental_order_load(spark, inbox, out)
    _arrive(feed_files, inbox, 4)
    query = stream_orders.start_incremental_order_load(spark, inbox, out)
    deadline = time.time() + 60
    while time.time() < deadline and not query.status["isTriggerActive"]:
        time.sleep(0.02)
    query.stop()
    _arrive(feed_files, inbox, 6)
    table = stream_orders.incremental_order_load(spark, inbox, out)
    want = orders.typed_orders(orders.order_feed(spark, os.path.join(data_root, "odd")))
    assert _rows(table) == _rows(want)


def test_streams_in_batches_with_restarts_equal_batch_jobs(spark, feed_files, tmp_path, data_root):
    odd = os.path.join(data_root, "odd")
    inbox = str(tmp_path / "inbox")
    outs = {k: str(tmp_path / k) for k in ("dedupe", "hourly", "upsert")}
    # Files arrive in reverse order, so late rows come long after newer ones.
    order = list(reversed(feed_files))
    for upto in (2, 5, 6):
        _arrive(order, inbox, upto)
        dedupe = stream_orders.stream_essential_orders_to(spark, inbox, outs["dedupe"], max_files_per_trigger=1)
        hourly = stream_orders.stream_orders_per_hour_to(spark, inbox, outs["hourly"], max_files_per_trigger=2)
        upsert = stream_orders.stream_order_upsert_to(spark, inbox, outs["upsert"], max_files_per_trigger=1)
    assert _rows(dedupe) == _rows(orders.essential_orders_typed(spark, odd).distinct())
    assert _rows(upsert) == _rows(orders.order_latest_state_upsert(spark, odd))
    batch_hourly = (
        orders.order_feed(spark, odd)
        .select(stream_orders.epoch_seconds(F.col("timestamp")).alias("ts"), orders.is_essential().alias("e"))
        .where("ts is not null")
        .groupBy(stream_orders.hour_start(F.col("ts")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("e").alias("n_essential"))
    )
    assert _rows(hourly) == _rows(batch_hourly)


def test_stream_latest_stock_equals_batch(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    inbox = str(tmp_path / "stock")
    stock.stock_levels(spark, odd).repartition(4).write.parquet(inbox)
    streamed = stream_stock.stream_latest_stock_to(spark, inbox, str(tmp_path / "out"), max_files_per_trigger=1)
    assert _rows(streamed) == _rows(stock.latest_stock_per_warehouse(spark, odd))


def test_stream_reads_a_table_in_a_folder_with_glob_characters(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    folder = tmp_path / "in[1]{a}"
    folder.mkdir()
    shutil.copy(os.path.join(odd, "stock_levels.parquet"), folder / "stock_levels.parquet")
    shutil.copy(os.path.join(odd, "stock_levels.parquet"), folder / "stock_levels_copy.parquet")
    streamed = stream_stock.stream_latest_stock(spark, str(folder), output_dir=str(tmp_path / "out"))
    batch = stock.latest_stock_per_warehouse(spark, str(folder))
    assert _rows(streamed) == _rows(batch) == _rows(stock.latest_stock_per_warehouse(spark, odd))


def test_stream_reads_a_table_stored_as_a_folder_of_parts(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    folder = tmp_path / "tables"
    orders.order_feed(spark, odd).repartition(3).write.parquet(str(folder / "order_feed.parquet"))
    streamed = stream_orders.stream_order_upsert(spark, str(folder), output_dir=str(tmp_path / "out"))
    assert _rows(streamed) == _rows(orders.order_latest_state_upsert(spark, odd))


def test_stream_reads_a_file_dated_long_before_the_others(spark, feed_files, tmp_path, data_root):
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    counts = []
    for upto in (1, 2):
        _arrive(feed_files, inbox, upto)
        if upto == 2:
            month_ago = time.time() - 30 * 86400
            os.utime(os.path.join(inbox, "feed-01.parquet"), (month_ago, month_ago))
        stream = runner.parquet_stream(spark, inbox, spark.read.parquet(inbox).schema)
        runner.append_to_files(stream, out, str(tmp_path / "checkpoint"))
        counts.append(spark.read.parquet(out).count())
    assert counts[1] > counts[0]
