import uuid

from frameweave.sources.files import (
    list_files,
    read_json,
    read_table,
    register_files_as_table,
)

ROWS = [("a,b", None, 'q"x', " pad "), ("", "1", None, ""), ("é", "2", "3.5", "x")]
SCHEMA = "c1 string, c2 string, c3 string, c4 string"


def test_json_files_by_path_and_as_catalog_table(spark, tmp_dir):
    lines = ['{"zip": 75091, "customers": [{"id": 1}]}', '{"zip": "07023"}', '{"zip": 1', '{"zip": 5, "customers": null}']
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(2).write.text(f"{tmp_dir}/docs")
    files = list_files(spark, f"{tmp_dir}/docs", ".txt")
    by_path = read_json(spark, files)
    assert sorted(r.zip for r in by_path.collect()) == ["07023", "5", "75091"]
    name = register_files_as_table(
        spark, "testdb", f"docs_{uuid.uuid4().hex[:8]}", f"{tmp_dir}/docs", "json", {"mode": "DROPMALFORMED"},
        database_location=f"{tmp_dir}/catalog",
    )
    assert sorted(map(str, read_table(spark, name).collect())) == sorted(map(str, by_path.collect()))
