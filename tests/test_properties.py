"""Property checks against plain-Python statements of the same rules, one Spark job per batch."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from frameweave.functions import parse_amount, parse_long
from frameweave.operators.rows import split_rows

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" +-0123456789.,$x\t", max_size=24),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
)


def long_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


def amount_rule(s):
    if s is None:
        return None
    rest = s[1:]
    if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", rest):
        return float(rest.strip(" "))
    return None


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_text_readers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.n, r.a) for r in df.select("i", parse_long("v").alias("n"), parse_amount("v").alias("a")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (long_rule(v), amount_rule(v)), v


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, max_size=200), st.integers(-50, 50), st.integers(-50, 50))
def test_split_rows_always_partitions(spark, values, low, high):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    parts = split_rows(df, {"v": {">": low, "<": high}})
    matched = {r.i for r in parts["matched"].collect()}
    rest = {r.i for r in parts["rest"].collect()}
    assert matched | rest == set(range(len(values))) and not matched & rest
    assert matched == {i for i, v in enumerate(values) if long_rule(v) is not None and low < long_rule(v) < high}


ARRAYS = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=6))


@settings(max_examples=6, deadline=None)
@given(st.lists(ARRAYS, min_size=1, max_size=40))
def test_relationalize_then_join_restores_arrays(spark, arrays):
    from pyspark.sql import functions as F

    from frameweave.operators.nested import relationalize

    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "k long, xs array<int>")
    tables = relationalize(df, "root", key="k")
    child = tables["root_xs"].groupBy("id").agg(F.sort_array(F.collect_list(F.struct("index", "`xs.val`"))).alias("e"))
    back = tables["root"].join(child, F.col("xs") == F.col("id"), "left").select(
        "k",
        F.when(F.col("xs").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.transform("e", lambda e: e.getField("xs.val")), F.array().cast("array<int>"))
        ).alias("xs"),
    )
    assert {r.k: r.xs for r in back.collect()} == dict(enumerate(arrays))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=1, max_size=80))
def test_connected_components_match_union_find(spark, edges):
    from frameweave.operators.graph import connected_components

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {x: find(x) for x in parent}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == want
