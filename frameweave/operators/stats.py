"""Per-group statistics that stay correct and bounded when one group is huge.

Exact medians usually gather each group's values in one place, which fails
when one group holds a third of the data.  ``exact_median`` never does:

1. per group, the count and an approximate bracket ``[lo, hi]`` around the
   middle rank (``percentile_approx``, rank error at most n / accuracy),
   holding about 6n / accuracy values;
2. while a group's bracket may hold more than ``max_bracket`` distinct
   values, a 101-point percentile grid of the values inside it narrows it
   to the grid cells around the middle ranks, about 30 times fewer values
   per round;
3. per group, the values below ``lo`` are counted and the distinct values
   inside the bracket are histogrammed; a running count over that bounded
   histogram picks the exact middle values.

Every pass is partially aggregated on each task, and each small per-group
result is checkpointed to the shared checkpoint folder so no pass is ever
recomputed.  A bracket that misses the middle (not expected, but checked)
is narrowed again from the whole range of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from frameweave.operators.joins import bounded_broadcast
from frameweave.session import ensure_checkpoint_dir

# Rank accuracy of the approximate brackets.
MEDIAN_ACCURACY = 10_000
# Most values a group's bracket may hold when its exact histogram is built.
MAX_BRACKET = 1_000_000
# Percentages of the grid that narrows a bracket: 0%, 1%, ..., 100%.
NARROWING_GRID = [i / 100 for i in range(101)]
# Narrowing rounds before giving up; each shrinks a bracket about 30 times.
MAX_NARROWING = 12


def exact_median(
    df: DataFrame, group: str, value: str, accuracy: int = MEDIAN_ACCURACY, max_bracket: int = MAX_BRACKET
) -> DataFrame:
    """Per group, the exact median of the non-null ``value``s.

    The middle value, or the mean of the two middle values for an even
    count.  Returns ``(group, n, median)`` for groups with at least one value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull())
    delta = 2.0 / accuracy
    first = vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("b"),
    )
    bounds = first.select(
        "g",
        "n",
        F.col("b")[0].alias("lo"),
        F.col("b")[1].alias("hi"),
        F.floor((F.col("n") + 1) / 2).cast("long").alias("k1"),
        (F.floor(F.col("n") / 2) + 1).cast("long").alias("k2"),
        F.least(F.col("n"), F.ceil(F.col("n") * 6.0 / accuracy) + 2).alias("est"),
    ).checkpoint()
    bounds = _narrow(vals, bounds, accuracy, max_bracket)
    picked = _pick(vals, bounded_broadcast(bounds)).checkpoint()
    missed = picked.where(F.col("median").isNull()).select("g")
    if missed.limit(1).count() > 0:
        wide = bounds.join(missed, "g").select(
            "g", "n", F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"), "k1", "k2", F.col("n").alias("est")
        )
        wide = _narrow(vals, wide.checkpoint(), accuracy, max_bracket)
        redo = _pick(vals.join(bounded_broadcast(missed), "g", "left_semi"), bounded_broadcast(wide))
        picked = picked.where(F.col("median").isNotNull()).unionByName(redo)
    return picked.select(F.col("g").alias(group), "n", "median")


def _narrow(vals: DataFrame, bounds: DataFrame, accuracy: int, max_bracket: int) -> DataFrame:
    # Narrow the brackets of groups whose estimated size exceeds max_bracket.
    for _ in range(MAX_NARROWING):
        big = bounds.where(F.col("est") > max_bracket)
        if big.limit(1).count() == 0:
            return bounds
        b = bounded_broadcast(big)
        j = vals.join(b, "g")
        inside = (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi"))
        stats = j.groupBy("g").agg(
            F.count_if(F.col("x") < F.col("lo")).alias("below"),
            F.count_if(inside).alias("m"),
            F.approx_count_distinct(F.when(inside, F.col("x")), 0.05).alias("d"),
            F.percentile_approx(F.when(inside, F.col("x")), NARROWING_GRID, accuracy).alias("q"),
        )
        r = big.join(stats, "g")
        t1 = F.col("k1") - F.col("below")
        t2 = F.col("k2") - F.col("below")
        valid = (F.col("m") > 0) & (t1 >= 1) & (t2 <= F.col("m"))
        i1 = F.greatest(F.floor(t1 * 100.0 / F.col("m")) - 1, F.lit(0)).cast("int")
        i2 = F.least(F.ceil(t2 * 100.0 / F.col("m")) + 1, F.lit(100)).cast("int")
        # A bracket with few distinct values (ties) is small enough however many rows it holds.
        done = valid & (F.col("d") * 1.2 <= max_bracket)
        narrowed = r.select(
            "g",
            "n",
            F.when(done, F.col("lo")).when(valid, F.col("q")[i1]).otherwise(F.lit(float("-inf"))).alias("lo"),
            F.when(done, F.col("hi")).when(valid, F.col("q")[i2]).otherwise(F.lit(float("inf"))).alias("hi"),
            "k1",
            "k2",
            F.when(done, F.lit(0))
            .when(valid, F.ceil(F.col("m") * (i2 - i1 + 2) / 100.0) + 2)
            .otherwise(F.col("n"))
            .alias("est"),
        )
        bounds = bounds.join(big.select("g"), "g", "left_anti").unionByName(narrowed).checkpoint()
    raise RuntimeError("median brackets did not narrow")


def _pick(vals: DataFrame, bounds: DataFrame) -> DataFrame:
    # One aggregation: values below the bracket collapse to a null key, values
    # inside keep their own key; values above are dropped.
    j = vals.join(bounds, "g").where(F.col("x") <= F.col("hi"))
    key = F.when(F.col("x") >= F.col("lo"), F.col("x"))
    hist = j.groupBy("g", key.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    below = hist.where(F.col("v").isNull()).select("g", F.col("c").alias("below"))
    inside = hist.where(F.col("v").isNotNull())
    run = inside.withColumn(
        "cum", F.sum("c").over(Window.partitionBy("g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    )
    ranked = run.join(bounds.select("g", "n", "k1", "k2"), "g").join(below, "g", "left").withColumn(
        "below", F.coalesce("below", F.lit(0))
    )
    picks = ranked.groupBy("g", "n", "k1", "k2", "below").agg(
        F.min(F.when(F.col("below") + F.col("cum") >= F.col("k1"), F.col("v"))).alias("x1"),
        F.min(F.when(F.col("below") + F.col("cum") >= F.col("k2"), F.col("v"))).alias("x2"),
    )
    valid = (F.col("below") < F.col("k1")) & F.col("x1").isNotNull() & F.col("x2").isNotNull()
    median = F.when(valid, (F.col("x1") + F.col("x2")) / 2)
    groups = bounds.select("g", "n")
    return groups.join(picks.select("g", median.alias("median")), "g", "left")


def linear_fit(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group, the least-squares line ``y = intercept + slope * x`` and its R².

    Uses Spark's regression aggregates, which merge centred moments (stable
    for large values) and aggregate partially on every task.  Rows with a
    null ``x`` or ``y`` are ignored.
    """
    return df.groupBy(group).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )


def rank_column(*order: Column) -> Column:
    """1-based position by ``order``; for use on an already limited result."""
    return F.row_number().over(Window.orderBy(*order)).cast("int")
