import random

import numpy as np
from pyspark.sql import functions as F

from frameweave.operators.graph import connected_components
from frameweave.operators.stats import exact_median, linear_fit
from frameweave.operators.versions import latest_by_key, merge_latest


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long chain
    edges += [(2000, 2000)]  # a self-loop alone
    df = spark.createDataFrame(edges + [(None, 5)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_exact_median_matches_numpy_including_a_hot_group(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 5000, 20001)]
    rows += [("even", float(v)) for v in (1, 2, 3, 10)]
    rows += [("one", 7.0), ("ties", 5.0), ("ties", 5.0), ("ties", 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, "g", "x", accuracy=200).collect()}
    assert got["hot"] == (20001, float(np.median([v for g, v in rows if g == "hot"])))
    assert got["even"] == (4, 2.5)
    assert got["one"] == (1, 7.0)
    assert got["ties"] == (3, 5.0)
    assert "nulls" not in got


def test_exact_median_narrows_brackets_of_big_groups(spark):
    rng = np.random.default_rng(5)
    hot = [float(v) for v in rng.normal(1000.0, 300.0, 30001).round(2)]
    ties = [5.0] * 9000 + [1.0] * 4000 + [9.0] * 4001
    rows = [("hot", v) for v in hot] + [("ties", v) for v in ties] + [("small", v) for v in (3.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, "g", "x", accuracy=1000, max_bracket=40).collect()}
    assert got["hot"] == (30001, float(np.median(hot)))
    assert got["ties"] == (17001, 5.0)
    assert got["small"] == (3, 2.0)


def test_linear_fit_recovers_a_line(spark):
    rows = [("a", float(x), 3.0 + 2.0 * x) for x in range(40)] + [("b", 1.0, None)]
    fit = {r.g: r for r in linear_fit(spark.createDataFrame(rows, "g string, x double, y double"), "g", "x", "y").collect()}
    assert fit["a"].n == 40 and abs(fit["a"].slope - 2.0) < 1e-9 and abs(fit["a"].intercept - 3.0) < 1e-9
    assert abs(fit["a"].r2 - 1.0) < 1e-9


def test_merging_batches_in_any_order_gives_the_same_table(spark):
    rows = [(1, 10, "NO"), (1, 12, "YES"), (2, None, "YES"), (2, 5, "NO"), (3, 7, None), (3, 7, "NO"), (None, 9, "x")]
    df = spark.createDataFrame(rows, "k long, ts long, v string")
    whole = latest_by_key(df, "k", [("ts", F.col("ts")), ("v", F.col("v"))])
    want = sorted(whole.collect())
    assert want == sorted(
        [(1, 12, "YES"), (2, 5, "NO"), (3, 7, "NO")]
    )
    parts = [df.where(F.col("ts") == t) for t in (7, 12, 9)] + [df.where((F.col("ts").isNull()) | F.col("ts").isin(5, 10))]
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]):
        current = None
        for i in order:
            batch = latest_by_key(parts[i], "k", [("ts", F.col("ts")), ("v", F.col("v"))])
            current = merge_latest(current, batch, "k", ["ts", "v"])
            current = merge_latest(current, batch, "k", ["ts", "v"])  # a retried batch changes nothing
        assert sorted(current.collect()) == want
