"""The physical plans Spark picks for the jobs: pushed filters, pruned scans, no Python in
native jobs, one shuffle where one suffices, broadcasts only of small sides."""

import os
import re

import pytest

from frameweave.operators.nested import parse_json_rows
from frameweave.plans import  orders, people, stock, zipdocs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, odd):
    p = plan(orders.essential_orders_typed(spark, odd))
    assert "PushedFilters: [IsNotNull(essential_item), EqualTo(essential_item,YES)]" in p
    assert "Exchange" not in p
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,20)]" in plan(people.filter_age_above(spark, odd))


def test_versions_of_an_order_take_one_shuffle(spark, odd):
    p = plan(orders.order_corrections(spark, odd))
    assert p.count("Exchange hashpartitioning") == 1


def test_rollup_after_dedupe_takes_two_shuffles(spark, odd):
    p = plan(orders.essential_orders_by_zip_day(spark, odd))
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_count" in p


def test_customer_summary_aggregates_partially_before_each_shuffle(spark, odd):
    p = plan(orders.customer_order_summary(spark, odd))
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_max" in p and "partial_count" in p


def test_anti_join_runs_on_deduplicated_keys(spark, odd):
    p = plan(zipdocs.orders_without_known_customer(spark, odd))
    assert "LeftAnti" in p
    join_input = p.split("LeftAnti", 1)[1]
    assert "HashAggregate(keys=[customer_id" in join_input


def test_stock_split_scans_and_parses_once(spark, odd):
    plan = stock.stock_rows_split(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("parseJson") == 1


def estimated_bytes(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@pytest.mark.parametrize("parse", [lambda texts: parse_json_rows(texts, "json"), zipdocs.zip_documents])
def test_parsed_documents_are_not_taken_for_small(spark, tmp_path, parse):
    spark.createDataFrame([('{"zip": 75001, "customers": [{"id": 7, "address": "a"}]}',)], "json string").write.parquet(
        f"{tmp_path}/zip_customers.parquet"
    )
    texts = zipdocs.zip_texts(spark, str(tmp_path))
    assert estimated_bytes(parse(texts)) >= estimated_bytes(texts)


def test_order_corrections_take_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orders, "GROUPED_ROWS_PER_TASK", 10)
    rows = [(str(i % 900), "7", "YES", str(i // 950), "75001") for i in range(1000)]
    spark.createDataFrame(rows, orders.FEED_COLUMNS).write.parquet(f"{tmp_path}/order_feed.parquet")
    corrections = orders.order_corrections(spark, str(tmp_path))
    assert re.search(r"hashpartitioning\(order_id#\d+, 100\)", plan(corrections))
    assert {tuple(r) for r in corrections.collect()} == {(str(i), 2, 2) for i in range(50, 100)}


def test_orders_of_one_customer_are_not_grouped_in_one_task(spark, tmp_path):
    spark.createDataFrame([('{"zip": 75001, "customers": [{"id": 7, "address": "a"}]}',)], "json string").write.parquet(
        f"{tmp_path}/zip_customers.parquet"
    )
    rows = [("1", "7", "YES", "0", "75001"), ("2", "7", "YES", "0", "75002"), ("2", "7", "NO", "1", "75002"),
            ("3", "8", "NO", "1", "75002")]
    spark.createDataFrame(rows, orders.FEED_COLUMNS).write.parquet(f"{tmp_path}/order_feed.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        outside = zipdocs.orders_outside_customer_zips(spark, str(tmp_path))
        assert "hashpartitioning(order_id" in plan(outside).split("SortMergeJoin", 1)[0]
        assert [tuple(r) for r in outside.collect()] == [(2, 7, 75002)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
