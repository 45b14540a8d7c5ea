"""Merges, registers, repairs and other jobs: hand-written rows, and SQL over the tables."""

import os
import uuid
from glob import glob

import pytest
from pyspark.errors import PySparkException

from frameweave.operators.schema import merge_by_name
from frameweave.operators.upserts import merge_into_parts, read_parts
from frameweave.plans import child_tables, orders, registers, stock, zipdocs
from oracle import assert_same_rows, duck


@pytest.mark.parametrize("job, sql", [
    (orders.order_version_history, orders.ORDER_VERSION_HISTORY_SQL),
    (orders.repair_order_records, orders.REPAIR_ORDER_RECORDS_SQL),
    (zipdocs.order_shipping_list, zipdocs.ORDER_SHIPPING_LIST_SQL),
    (stock.stock_movements, stock.STOCK_MOVEMENTS_SQL),
])
def test_jobs_against_sql(spark, data_root, job, sql):
    for scale in ("sf0.001", "odd"):
        assert_same_rows(job(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), sql)


def test_merge_rewrites_only_changed_parts(spark, tmp_dir):
    table, schema = f"{tmp_dir}/table", "k long, v long, note string"
    files = lambda: {p: os.stat(p).st_mtime_ns for p in glob(f"{table}/*/*.parquet")}
    merge = lambda rows: merge_into_parts(spark, table, spark.createDataFrame(rows, schema), "k", ["v"], parts=8)
    assert merge([(k, 1, "first") for k in range(100)] + [(None, 9, "no key")]) == list(range(8))
    before = files()
    (changed,) = merge([(5, 2, "newer"), (6, 0, "older"), (7, 1, "first"), (8, None, "null")])
    assert {p for p, time in files().items() if before.get(p) == time} == {p for p in before if f"__part={changed}/" not in p}
    after = files()
    assert merge([(5, 2, "newer")]) == [] and files() == after
    assert merge([(1000, None, None)]) != []
    found = {r["k"]: (r["v"], r["note"]) for r in read_parts(spark, table, spark.createDataFrame([], schema).schema).collect()}
    assert found == {k: (1, "first") for k in range(100)} | {5: (2, "newer"), 1000: (None, None)}


def test_faulty_mappings_write_nothing(spark, data_root, tmp_dir):
    found = {r["mapping"]: r for r in orders.apply_mapping_errors(spark, f"{data_root}/sf0.001", tmp_dir).collect()}
    assert {name: (r["fails"], r["culprit"]) for name, r in found.items()} == {
        "valid": (False, None), "wrong_source_type": (True, "customer_id"), "unknown_path": (True, "zip_code"),
        "duplicate_target": (True, "order_id"), "target_within_target": (True, "order_id"),
    }
    assert all(r["culprit"] in r["message"] for r in found.values() if r["fails"])
    assert os.listdir(tmp_dir) == ["valid"]


def test_repairing_a_record():
    raw = {"order_id": " 9223372036854775807", "customer_id": "C-12 ", "essential_item": "y", "timestamp": "1672531200999", "zipcode": "01234-5678"}
    mended = orders.repair_order(raw)
    assert mended == {
        "order_id": "9223372036854775807", "customer_id": "12", "essential_item": "YES", "timestamp": "1672531200", "zipcode": "01234", "repaired": True,
    }
    again = orders.repair_order({k: v for k, v in mended.items() if k != "repaired"})
    assert "repaired" not in again
    odd = {"order_id": None, "customer_id": "C-", "essential_item": "Nope", "timestamp": "2023-02-30T00:00:00Z", "zipcode": "1234-5678"}
    assert orders.repair_order(odd) == odd
    assert orders.repair_order({**odd, "timestamp": "2023-01-01T00:00:01Z"})["timestamp"] == "1672531201"


def test_merged_person_registers(spark, tmp_dir):
    # People, identifiers and spellings are made up for the test.
    ids = lambda *pairs: [{"scheme": s, "identifier": i} for s, i in pairs]
    schema = "name string, birth_date string, gender string, identifiers array<struct<scheme:string,identifier:string>>"
    spark.createDataFrame([
        ("b", "Łucja Ångström", "1970-01-02", "female", ids(("x", "1"))), ("b", "Łucja Ångström", "1970-01-02", "female", ids(("x", "1"))),
        ("a", "ANGSTROM, lucja", None, None, ids(("x", "1"), ("y", None))), ("c", "Ulle Bo", "1980", "male", None), ("d", "Ulle Bo", "1980", "male", []),
    ], "id string, " + schema).write.parquet(f"{tmp_dir}/persons.parquet")
    spark.createDataFrame([
        (10, "  lucja   angstrom ", "1970-01-02", None, None), (9, "Tesk Varn", "1990-05-05", None, ids(("z", "7"))),
        (100, "Varn Tesk", None, "other", ids(("z", "7"))), (-3, "VARN-TESK", "1990-05-05", None, None), (5, None, "1970-01-02", None, None),
        (6, "...", "1970-01-02", None, ids(("x", "1"))), (7, "!", "1970-01-02", None, ids(("x", "1"))),
    ], "record_id long, " + schema).write.parquet(f"{tmp_dir}/person_intake.parquet")
    found = {(r["source"], r["record_id"]): (r["person_id"], r["n_records"]) for r in registers.merge_person_registers(spark, tmp_dir, f"{tmp_dir}/out").collect()}
    assert found == {
        ("persons", "a"): ("a", 3), ("persons", "b"): ("a", 3), ("person_intake", "10"): ("a", 3), ("persons", "c"): ("c", 1), ("persons", "d"): ("d", 1),
        **{("person_intake", r): ("-3", 3) for r in ("9", "100", "-3")}, **{("person_intake", r): (r, 1) for r in ("5", "6", "7")},
    }
    people = {r["person_id"]: r for r in spark.read.parquet(f"{tmp_dir}/out/people").collect()}
    assert len(people) == 7 and (people["a"]["name"], people["a"]["birth_date"], people["-3"]["gender"]) == ("ANGSTROM, lucja", "1970-01-02", "other")


def test_child_tables_reach_their_roots(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    found = child_tables.relationalized_child_tables(spark, folder, tmp_dir)
    entries = duck(folder).sql(f"SELECT zip::VARCHAR AS zip, address FROM ({zipdocs.ENTRIES_SQL})").fetchall()
    listed = found.where("table_name = 'root_customers' and field = 'customers.val.address'")
    assert sorted((r["value"] or "") for r in listed.collect()) == sorted((a or "") for _, a in entries)
    links = duck(folder).sql(
        "SELECT p.id, unnest(p.links).url FROM persons p JOIN memberships m ON p.id = m.person_id JOIN organizations o ON o.id = m.organization_id"
    ).fetchall()
    traced = found.where("table_name = 'hist_root_links' and field = 'links.val.url'").select("root_key", "value").collect()
    assert sorted(map(str, map(tuple, traced))) == sorted(map(str, links))
    assert found.select("table_name").distinct().count() == 6


def test_a_broken_link_stops_the_job(spark):
    root = spark.createDataFrame([(1, "r1")], "items long, key string")
    child = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "id long, index long, `items.val` string")
    with pytest.raises(PySparkException, match="no root row has the link 2"):
        child_tables.child_values(root, child, "root_items", "items", "key").collect()


def test_merge_by_name_keeps_all_values(spark):
    frames = [spark.createDataFrame([("007", 1)], "a string, b int"), spark.createDataFrame([(2, 8, None)], "b int, a long, c string")]
    assert [tuple(r) for r in merge_by_name(frames).orderBy("b").collect()] == [("007", 1, None), ("8", 2, None)]
