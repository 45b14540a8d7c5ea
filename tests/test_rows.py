from pyspark.sql.types import BooleanType, StructField

from frameweave.operators.rows import (
    filter_above,
    filter_records,
    map_records,
    preview,
    require_not_null,
    scalar_udf,
    split_rows,
    where_sql,
)

PEOPLE = [("charly", 15), ("fabien", 18), ("sam", 21), ("sam", 25), ("nick", 19), ("nick", 40)]


def test_filter_above_is_strict_and_drops_nulls(spark):
    df = spark.createDataFrame(PEOPLE + [("edge", 20), ("none", None), (None, 30)], "name string, age long")
    got = sorted(filter_above(df, "age", 20).collect(), key=lambda r: (r.age, r.name or ""))
    assert [(r.name, r.age) for r in got] == [("sam", 21), ("sam", 25), (None, 30), ("nick", 40)]


def test_filter_records_with_python_predicate_matches_column_predicate(spark):
    df = spark.createDataFrame(PEOPLE, "name string, age long")
    py = filter_records(df, lambda r: r["name"] == "sam")
    col = filter_records(df, df.name == "sam")
    assert sorted(py.collect()) == sorted(col.collect())
    assert where_sql(df, "age = 15 or age = 40").count() == 2
    with_nulls = spark.createDataFrame([("a", None), ("b", 3)], "name string, age long")
    assert [r.name for r in filter_records(with_nulls, lambda r: r["age"] is None).collect()] == ["a"]


def test_split_rows_partitions_the_input(spark):
    rows = [("a", "150"), ("b", "15"), ("c", "1500"), ("d", None), ("e", "x"), ("f", " 199 "), ("g", "200")]
    df = spark.createDataFrame(rows, "k string, v string")
    parts = split_rows(df, {"v": {">": 100, "<": 200}})
    matched = sorted(r.k for r in parts["matched"].collect())
    rest = sorted(r.k for r in parts["rest"].collect())
    assert matched == ["a", "f"]
    assert rest == ["b", "c", "d", "e", "g"]
    # A text bound compares text: "15" and "1500" lie between "100" and "200", " 199 " does not.
    text = split_rows(df, {"v": {">": "100", "<": "200"}}, "in", "out")
    assert sorted(r.k for r in text["in"].collect()) == ["a", "b", "c"]


def test_require_not_null_and_preview(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "x int, y string")
    assert require_not_null(df, "x", "y").count() == 1
    assert [r.x for r in preview(df.where("x is not null"), 1, ["x"]).collect()] == [1]


def test_map_records_sets_field_on_some_records(spark):
    # The first number has no exact floating-point form.
    df = spark.createDataFrame([(9007199254740993, "crate"), (12, "bag"), (None, None)], "weight long, packing string")

    def mark_heavy(parcel):
        return parcel | {"heavy": True} if (parcel["weight"] or 0) > 1000 else parcel

    out = map_records(df, mark_heavy, [StructField("heavy", BooleanType())])
    assert {tuple(r) for r in out.collect()} == {(9007199254740993, "crate", True), (12, "bag", None), (None, None, None)}


def test_scalar_udf_skips_nulls(spark):
    df = spark.createDataFrame([("$12.50",), ("",), (None,), ("é€x",)], "v string")
    calls = scalar_udf(lambda s: s[1:], "string")
    assert [r[0] for r in df.select(calls("v")).collect()] == ["12.50", "", None, "€x"]


def test_scalar_udf_takes_several_columns_and_keeps_integers(spark):
    df = spark.createDataFrame([(9007199254740993, "n"), (None, "n"), (4, None)], "v long, unit string")
    label = scalar_udf(lambda value, unit: f"{value} {unit}")
    assert [r[0] for r in df.coalesce(1).select(label("v", "unit")).collect()] == ["9007199254740993 n", None, None]


def test_scalar_udf_with_a_numeric_result(spark):
    df = spark.createDataFrame([("abc",), (None,), ("",)], "v string")
    length = scalar_udf(lambda s: len(s), "long")
    assert [r[0] for r in df.select(length("v")).collect()] == [3, None, 0]
