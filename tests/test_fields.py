import pytest
from pyspark.sql import Row

from frameweave.operators.fields import (
    apply_mapping,
    drop_fields,
    drop_null_fields,
    rename_field,
    select_fields,
    split_fields,
)
from frameweave.plans.orders import ORDER_MAPPING

# Orders made up for the tests.
ORDERS = [
    ("31", "8", "NO", "1690000000", "10115"),
    ("32", "8", "YES", "1690003600", "20095"),
    ("47", "5", "NO", "1690090000", "50667"),
]
ORDER_SCHEMA = "order_id string, customer_id string, essential_item string, timestamp string, zipcode string"


def test_apply_mapping_retypes_and_renames(spark):
    out = apply_mapping(spark.createDataFrame(ORDERS, ORDER_SCHEMA), ORDER_MAPPING)
    assert out.dtypes == [
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("essential_item", "string"),
        ("timestamp", "bigint"),
        ("zip", "bigint"),
    ]
    assert out.where("zip = 20095").first().order_id == 32


def test_apply_mapping_reads_integers_strictly(spark):
    rows = [(" 0123 ",), ("C-1",), ("1.5",), ("12345-6789",), ("99999999999999999999",), (None,), ("+7",), ("",)]
    out = apply_mapping(spark.createDataFrame(rows, "v string"), [("v", "string", "v", "long")])
    assert [r.v for r in out.collect()] == [123, None, None, None, None, None, 7, None]


def test_apply_mapping_nests_dotted_targets_in_order_of_first_mention(spark):
    df = spark.createDataFrame([("A", 1, "x", "2.5")], "drg string, id long, name string, amt string")
    out = apply_mapping(
        df,
        [
            ("drg", "string", "drg", "string"),
            ("id", "long", "provider.id", "long"),
            ("amt", "string", "charges.covered", "double"),
            ("name", "string", "provider.name", "string"),
        ],
    )
    assert out.columns == ["drg", "provider", "charges"]
    assert out.schema["provider"].dataType.simpleString() == "struct<id:bigint,name:string>"
    assert out.first().charges.covered == 2.5


def test_apply_mapping_rejects_bad_mappings(spark):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(TypeError):
        apply_mapping(df, [("a", "long", "a", "long")])
    with pytest.raises(ValueError):
        apply_mapping(df, [("a", "string", "x", "long"), ("a", "string", "x", "string")])
    with pytest.raises(ValueError):
        apply_mapping(df, [("a", "string", "x", "long"), ("a", "string", "x.y", "string")])
    with pytest.raises(KeyError):
        apply_mapping(df, [("b", "string", "b", "string")])


def test_literal_dotted_names_and_nested_paths(spark):
    df = spark.createDataFrame(
        [Row(**{"a": Row(b=1, c=2), "a.b": "literal", "x y": 3})],
    )
    assert select_fields(df, ["`a.b`"]).first()[0] == "literal"
    assert select_fields(df, ["a.b"]).first().a == Row(b=1)
    dropped = drop_fields(df, ["a.b", "`x y`"])
    assert dropped.columns == ["a", "a.b"]
    assert dropped.schema["a"].dataType.fieldNames() == ["c"]
    # Dropping the last field of a struct removes the struct.
    assert drop_fields(df, ["a.b", "a.c"]).columns == ["a.b", "x y"]
    renamed = rename_field(df, "`a.b`", "plain")
    assert renamed.columns == ["a", "plain", "x y"]
    assert rename_field(df, "a.c", "d").schema["a"].dataType.fieldNames() == ["b", "d"]


def test_null_struct_stays_null_after_rebuild(spark):
    df = spark.createDataFrame([(None,), (Row(b=1, c=2),)], "s struct<b:int,c:int>")
    out = drop_fields(df, "s.c").collect()
    assert out[0].s is None and out[1].s == Row(b=1)


def test_drop_null_fields_decides_by_values(spark):
    df = spark.createDataFrame(
        [("TX", Row(strawberry="220", pears=None)), ("CA", Row(strawberry=None, pears=None))],
        "loc string, data struct<strawberry:string,pears:string>",
    )
    out = drop_null_fields(df)
    assert out.schema["data"].dataType.fieldNames() == ["strawberry"]
    empty = spark.createDataFrame([], df.schema)
    assert drop_null_fields(empty).columns == ["loc", "data"]


def test_split_fields_keeps_keys_on_both_sides(spark):
    df = spark.createDataFrame([("TX", "220", "560", "350")], "loc string, s string, p string, m string")
    parts = split_fields(df, ["s", "p"], "a", "b", keep=["loc"])
    assert parts["a"].columns == ["s", "p", "loc"]
    assert parts["b"].columns == ["loc", "m"]


def test_leading_dot_and_backtick_names(spark):
    from frameweave.paths import split_path

    assert split_path("`.k`") == [".k"]
    assert split_path("`a``b`.c") == ["a`b", "c"]
    df = spark.createDataFrame([(1, 2, 3)], "`.k` int, `a``b` int, c int")
    assert select_fields(df, ["`a``b`", "`.k`"]).columns == ["a`b", ".k"]
    assert drop_fields(df, "`.k`").columns == ["a`b", "c"]
    assert rename_field(df, "`a``b`", "ab").columns == [".k", "ab", "c"]
    with pytest.raises(KeyError):
        select_fields(df, ["missing"])
