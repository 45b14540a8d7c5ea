import os

import pytest

from frameweave.__main__ import main, resolve_job
from frameweave.plans import orders
from frameweave.streaming import orders as stream_orders


def test_resolve_job_by_module_path():
    assert resolve_job("orders.dedupe_order_feed") is orders.dedupe_order_feed
    assert resolve_job("streaming.orders.stream_order_upsert") is stream_orders.stream_order_upsert
    with pytest.raises(ValueError):
        resolve_job("dedupe_order_feed")
    with pytest.raises(ValueError):
        resolve_job("orders.no_such_job")


def test_main_writes_the_result(spark, data_root, tmp_dir):
    odd = os.path.join(data_root, "odd")
    out = os.path.join(tmp_dir, "dedupe")
    main(["orders.dedupe_order_feed", odd, out])
    assert spark.read.parquet(out).count() == orders.dedupe_order_feed(spark, odd).count()
