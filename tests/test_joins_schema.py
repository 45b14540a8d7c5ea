from frameweave.operators.schema import count_nulls, infer_text_types, profile_types, resolve_choice


def test_resolve_choice_and_count_nulls(spark):
    df = spark.createDataFrame([("10",), (" 11 ",), ("UNKNOWN",), ("1O0234",), (None,), ("#REF!",)], "pid string")
    out = resolve_choice(df, [("pid", "cast:long")])
    assert [r.pid for r in out.collect()] == [10, 11, None, None, None, None]
    assert count_nulls(out, "pid").first().asDict() == {"n_rows": 6, "n_null": 4}


def test_profile_types(spark):
    df = spark.createDataFrame(
        [("1", "$5.00", 1), ("-2", "1.5", None), (None, "", 3), ("99999999999999999999", "x", 4)],
        "a string, b string, c long",
    )
    got = {(r.column_name, r.observed_type): r.n_rows for r in profile_types(df).collect()}
    assert got == {
        ("a", "bigint"): 2,
        ("a", "null"): 1,
        ("a", "string"): 1,
        ("b", "string"): 3,
        ("b", "double"): 1,
        ("c", "bigint"): 3,
        ("c", "null"): 1,
    }


def test_infer_text_types_reads_every_row(spark):
    rows = [("1", "1", "1.5", "1", None, "5")] * 50 + [("2", "3000000000", "2", "x", None, " 6")]
    df = spark.createDataFrame(rows, "i string, l string, d string, s string, n string, sp string")
    assert infer_text_types(df) == {"i": "int", "l": "bigint", "d": "double", "s": "string", "n": "string", "sp": "string"}


def test_variant_columns_resolve_per_value(spark):
    from pyspark.sql import functions as F

    from frameweave.operators.fields import apply_mapping

    df = spark.createDataFrame([('{"id": 623}',), ('{"id": "343"}',), ('{"id": "C-1"}',), ('{"id": null}',)], "j string")
    v = df.select(F.try_variant_get(F.parse_json("j"), "$.id", "variant").alias("id"))
    assert [r.id for r in resolve_choice(v, [("id", "cast:long")]).collect()] == [623, 343, None, None]
    mapped = apply_mapping(v, [("id", "string", "cust_id", "string")])
    assert [r.cust_id for r in mapped.collect()] == ["623", "343", "C-1", None]
