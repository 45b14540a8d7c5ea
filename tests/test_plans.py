"""Every job against its SQL statement on the odd tables (nulls, repeated rows, repeated keys)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from frameweave.plans import  orders, people, stock, zipdocs
from oracle import duck


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd)


def test_approx_distinct_customers_within_bounds(spark, odd, con):
    got = {r.zip: r.approx_customers for r in orders.approx_distinct_customers_per_zip(spark, odd).collect()}
    want = dict(con.sql(orders.APPROX_DISTINCT_CUSTOMERS_PER_ZIP_SQL).fetchall())
    assert set(got) == set(want)
    for z, exact in want.items():
        assert abs(got[z] - exact) <= (2 if exact < 40 else 0.05 * exact), z


def test_sample_is_a_bounded_repeatable_sub_multiset(spark, odd):
    a = orders.sample_order_feed(spark, odd)
    n = orders.order_feed(spark, odd).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
    assert sorted(map(str, a.collect())) == sorted(map(str, orders.sample_order_feed(spark, odd).collect()))
    assert a.exceptAll(orders.order_feed(spark, odd)).count() == 0


def test_zip_root_table_links_rebuild_arrays(spark, odd, tmp_dir):
    from frameweave.operators.nested import parse_json_rows, relationalize

    docs = parse_json_rows(zipdocs.zip_texts(spark, odd), "json")
    tables = relationalize(docs, "root", f"{tmp_dir}/stage")
    root, child = tables["root"], tables["root_customers"]
    assert root.count() == docs.count()
    non_null = root.where("customers is not null")
    assert non_null.select("customers").distinct().count() == non_null.count()
    assert root.where("customers is null").count() == docs.where("customers is null").count()
    rebuilt = child.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("index").alias("m"))
    assert rebuilt.where("m + 1 != n").count() == 0
    assert child.count() == docs.select(F.sum(F.size("customers"))).first()[0]
    assert zipdocs.zip_documents_root_table(spark, odd).columns == ["zip", "customers"]


def test_stock_totals_survive_overflowing_counts(spark, tmp_dir):
    # Made-up payloads whose counts overflow a 64-bit total.
    big = "9223372036854775807"
    rows = [("TX", f'{{"kiwi":"{big}","fig":"1","counted_at":"2023-01-01T00:00:00"}}'), ("TX", f'{{"kiwi":{big}}}')]
    spark.createDataFrame(rows, "warehouse_loc string, data string").write.parquet(f"{tmp_dir}/stock_levels.parquet")
    totals = {r.produce: (r.n_counts, r.total_units) for r in stock.stock_totals_by_produce(spark, tmp_dir).collect()}
    assert totals == {"kiwi": (2, None), "fig": (1, 1)}
    latest = stock.latest_stock_per_warehouse(spark, tmp_dir).collect()
    assert [(r.total_units, r.n_products) for r in latest] == [(None, 2)]


def test_order_versions_merge_in_any_split_and_order(spark, odd):
    feed = orders.order_feed(spark, odd).withColumn("_part", F.pmod(F.xxhash64("order_id", "timestamp", "zipcode"), F.lit(3)))
    parts = [feed.where(F.col("_part") == i).drop("_part") for i in range(3)]
    want = sorted(map(str, orders.typed_latest_orders(orders.merge_order_versions(None, feed.drop("_part"))).collect()))
    for sequence in ([0, 1, 2], [2, 0, 1]):
        table = None
        for i in sequence:
            table = orders.merge_order_versions(table, parts[i])
        assert sorted(map(str, orders.typed_latest_orders(table).collect())) == want


def test_stock_payload_cleanup_outputs(spark, odd, tmp_dir):
    out = f"{tmp_dir}/cleanup"
    cleaned = stock.stock_payload_cleanup(spark, odd, output_dir=out)
    raw = stock.stock_levels(spark, odd)
    assert cleaned.count() == raw.count()
    assert "data.recall_note" not in cleaned.columns and "data.papaya" in cleaned.columns
    schema = cleaned.schema
    sides = [spark.read.schema(schema).json(f"{out}/{name}").count() for name in stock.SPLIT_NAMES]
    assert sum(sides) == raw.count()
    assert spark.read.json(f"{out}/sample").count() == 1
    counts = spark.read.json(f"{out}/counts")
    assert "warehouse_loc" in counts.columns and "data.counted_at" not in counts.columns


def test_upserting_batches_into_one_keyed_table(spark, odd, tmp_dir):
    from frameweave.operators.versions import read_keyed_table, upsert_keyed_table

    feed = orders.order_feed(spark, odd).withColumn("_part", F.pmod(F.xxhash64("order_id", "zipcode"), F.lit(3)))
    table = f"{tmp_dir}/orders_latest"
    assert read_keyed_table(spark, table) is None
    for i in (2, 0, 1, 0):  # the last batch arrives twice
        batch = orders.latest_order_versions(feed.where(F.col("_part") == i).drop("_part"))
        upsert_keyed_table(spark, table, batch, "order_id", orders.VERSION_ORDER)
    got = sorted(map(str, orders.typed_latest_orders(read_keyed_table(spark, table)).collect()))
    want = sorted(map(str, orders.order_latest_state_upsert(spark, odd).collect()))
    assert got == want
    again = orders.order_latest_state_upsert(spark, odd, table_dir=table)
    assert sorted(map(str, again.collect())) == want
    # An unfinished snapshot (no _SUCCESS marker) is skipped by readers and writers.
    os.makedirs(f"{table}/snapshot=99")
    assert sorted(map(str, orders.typed_latest_orders(read_keyed_table(spark, table)).collect())) == want
    upsert_keyed_table(spark, table, orders.latest_order_versions(feed.drop("_part")), "order_id", orders.VERSION_ORDER)
    assert os.path.exists(f"{table}/snapshot=100/_SUCCESS")


def test_next_day_air_marks_one_zip_and_leaves_the_rest_null(spark, tmp_dir):
    # Orders made up for the test.
    rows = [("1", "7", "YES", "1690000000", " 37143"), ("2", "7", "NO", "1690000000", "37143-0001"), ("3", None, "NO", "", "10115")]
    spark.createDataFrame(
        rows, "order_id string, customer_id string, essential_item string, timestamp string, zipcode string"
    ).write.parquet(f"{tmp_dir}/order_feed.parquet")
    flagged = orders.flag_next_day_air(spark, tmp_dir, zip_code=37143).select("order_id", "zip", "next_day_air")
    assert sorted(map(tuple, flagged.collect())) == [(1, 37143, True), (2, None, None), (3, 10115, None)]


def test_standard_names_of_the_intake_register(spark, tmp_dir):
    # Names made up for the test.
    names = ["Ünal,  BOB", " bob unal ", None, " "]
    spark.createDataFrame(list(enumerate(names)), "record_id long, name string").write.parquet(f"{tmp_dir}/person_intake.parquet")
    found = people.intake_standard_names(spark, tmp_dir).collect()
    assert {r.record_id: r.standard_name for r in found} == {0: "bob unal", 1: "bob unal", 2: None, 3: None}
