import json

from pyspark.sql import Row, functions as F

from frameweave.operators.nested import json_object_rows
from frameweave.operators.nested import (
    flatten_structs,
    infer_json_schema,
    parse_json_rows,
    relationalize,
    select_from_collection,
    unbox_json,
)

# Customer documents made up for the tests: addresses contain commas, zip and id vary in type.
DOCS = [
    '{"customers": [{"address": "Mill Lane 4, North", "id": 17}, {"id": 29, "address": "Quay 2, Harbour"}], "zip": 30159}',
    '{"zip": 44135, "customers": [{"id": 58, "address": null}]}',
    '{"zip": "01067", "customers": [{"since": 2021, "id": "71", "address": "Elm Court 9, South"}]}',
    '{"customers": [], "zip": 90093}',
    '{"zip": 11111, "customers": null}',
    '{"zip": 22222}',
    '{ "zip": 1',
    None,
    "[1, 2]",
]


def test_parse_json_rows_infers_from_all_documents(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "json string")
    out = parse_json_rows(df, "json")
    assert out.columns == ["customers", "zip"]
    assert out.schema["customers"].dataType.elementType.simpleString() == "struct<address:string,id:string,since:bigint>"
    rows = {r.zip: r.customers for r in out.collect()}
    assert set(rows) == {"30159", "44135", "01067", "90093", "11111", "22222"}
    assert rows["01067"][0] == Row(address="Elm Court 9, South", id="71", since=2021)
    assert rows["30159"][1].id == "29"
    assert rows["90093"] == [] and rows["11111"] is None and rows["22222"] is None


def test_unbox_flatten_and_null_only_fields(spark):
    # Warehouse payloads with quoted counts, stray whitespace and an always-null field.
    data = [
        ("TX_WAREHOUSE", '{  "strawberry":"220",\n "pineapple":"560", "mango":"350", "pears":null}'),
        ("CA_WAREHOUSE", '{ "strawberry":"34", "pineapple":"123", "mango":"42", "pears":null}   '),
        ("CO_WAREHOUSE", '{"strawberry":"340","pineapple":180,"mango":"2","pears":null}'),
        ("BAD", '{"strawberry":'),
    ]
    df = spark.createDataFrame(data, "warehouse_loc string, data string")
    flat = flatten_structs(unbox_json(df, "data"))
    assert flat.columns == ["warehouse_loc", "data.mango", "data.pears", "data.pineapple", "data.strawberry"]
    got = {r[0]: r[3] for r in flat.collect()}
    assert got == {"TX_WAREHOUSE": "560", "CA_WAREHOUSE": "123", "CO_WAREHOUSE": "180", "BAD": None}
    with_corrupt = unbox_json(df, "data", corrupt_column="_corrupt")
    assert {r.warehouse_loc: r._corrupt for r in with_corrupt.collect()} == {
        "TX_WAREHOUSE": None,
        "CA_WAREHOUSE": None,
        "CO_WAREHOUSE": None,
        "BAD": '{"strawberry":',
    }


def test_infer_json_schema_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,), ("{",)], "json string")
    assert infer_json_schema(df, "json").fields == []


def _nested(spark):
    rows = [
        Row(key=1, name="a", tags=["x", None, "y"], items=[Row(k="p", sub=[1, 2]), None]),
        Row(key=2, name="b", tags=[], items=None),
        Row(key=3, name="c", tags=None, items=[Row(k=None, sub=[])]),
        Row(key=4, name="c", tags=["x", None, "y"], items=[Row(k="p", sub=[1, 2]), None]),
    ]
    return spark.createDataFrame(rows, "key long, name string, tags array<string>, items array<struct<k:string,sub:array<int>>>")


def _rebuild_tags(tables, link_column="tags"):
    root = tables["root"]
    child = tables["root_tags"]
    arrays = child.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("index", "`tags.val`"))).alias("a"))
    back = root.join(arrays, root[link_column] == arrays["id"], "left").select(
        "key",
        F.when(F.col(link_column).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.transform("a", lambda e: e.getField("tags.val")), F.array().cast("array<string>"))
        ).alias("tags"),
    )
    return {r.key: r.tags for r in back.collect()}


def test_relationalize_with_key_rebuilds_arrays(spark):
    df = _nested(spark)
    tables = relationalize(df, "root", key="key")
    assert sorted(tables) == ["root", "root_items", "root_items_val_sub", "root_tags"]
    assert tables["root_tags"].columns == ["id", "index", "tags.val"]
    assert tables["root_items"].columns == ["id", "index", "items.val.k", "items.val.sub"]
    assert _rebuild_tags(tables) == {r.key: r.tags for r in df.collect()}
    assert tables["root_items"].where("id = 1").count() == 2  # the null element keeps its row
    assert select_from_collection(tables, "root").columns == ["key", "name", "tags", "items"]


def test_relationalize_without_key_stages_generated_ids(spark, tmp_dir):
    df = _nested(spark).repartition(3)
    tables = relationalize(df, "root", staging_path=f"{tmp_dir}/staging")
    root = tables["root"]
    assert root.where("tags is not null").select("tags").distinct().count() == 3
    assert _rebuild_tags(tables) == {r.key: r.tags for r in df.collect()}
    links = {r.key: r.items for r in root.collect()}
    assert links[2] is None and links[1] != links[4]
    assert tables["root_items"].count() == 5
    subs = tables["root_items_val_sub"].collect()
    assert len(subs) == 4 and {json.loads(r.id)["index"] for r in subs} == {0}
    assert len({json.loads(r.id)["id"] for r in subs}) == 2


def test_flatten_then_nest_restores_the_leaves(spark):
    from frameweave.operators.fields import apply_mapping

    df = spark.createDataFrame(
        [Row(k=1, provider=Row(id=7, name="A", zip=None), charges=Row(covered=1.5)), Row(k=2, provider=Row(id=None, name=None, zip=9), charges=None)],
        "k long, provider struct<id:bigint,name:string,zip:bigint>, charges struct<covered:double>",
    )
    flat = flatten_structs(df)
    assert flat.columns == ["k", "provider.id", "provider.name", "provider.zip", "charges.covered"]
    mapping = [(f"`{c}`", t, c, t) for c, t in flat.dtypes]
    nested = apply_mapping(flat, mapping)
    assert nested.schema.simpleString() == df.schema.simpleString()
    got = {r.k: r for r in nested.collect()}
    assert got[1] == Row(k=1, provider=Row(id=7, name="A", zip=None), charges=Row(covered=1.5))
    assert got[2].provider == Row(id=None, name=None, zip=9)
    assert got[2].charges == Row(covered=None)  # a null struct comes back as a struct of nulls


def test_keyed_relationalize_needs_no_shuffle(spark):
    tables = relationalize(_nested(spark), "root", key="key")
    for name, table in tables.items():
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString(), name


def test_text_after_a_json_object_makes_it_malformed(spark):
    # Made up, with deliberately corrupted documents.
    texts = ['{"zip": 4}', ' {"zip": 5}\n', '{"zip": 4} x', '{"zip": 4} {"zip": 5}', '{"zip": 4}]', '[{"zip": 4}]', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "json string")
    assert [r["json"] for r in json_object_rows(rows, "json").collect()] == texts[:2]


def test_only_one_whole_object_makes_a_row(spark):
    # Texts made up for the test: one object, two objects with a comma or without, an array, text after the object.
    texts = ['{"a":1}', '{"a":1},{"a":2}', '{"a":1}{"a":2}', '[{"a":1}]', '{"a":1} x', None]
    rows = json_object_rows(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    assert [r.t for r in rows.select("t").collect()] == ['{"a":1}']
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
