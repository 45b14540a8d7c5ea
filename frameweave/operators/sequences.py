"""Operators on ordered rows within a key: merging time spans, running totals of changes, previous values.

A window over all rows of a key would put a busy key into one task.  Each
operator here first reduces the rows to what can be told apart by day (or by
another bounded step), which Spark does partially on every task; the windows
then see at most one row per key and step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from frameweave import paths as P

# The end of a span that has none, later than any day.
OPEN_END = 2**31 - 1


def merge_day_spans(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge the spans of each key that overlap or follow each other without a free day.

    ``start`` and ``end`` are date columns, both days included; a null end is
    open.  Returns the keys, ``start``, ``end`` (null if any merged span is
    open) and ``n_spans``, how many rows were merged.  Rows without a start are
    ignored.
    """
    key_columns = [P.column([k]).alias(k) for k in keys]
    days = df.where(P.column([start]).isNotNull()).select(
        *key_columns,
        F.unix_date(P.column([start])).cast("long").alias("__from"),
        F.coalesce(F.unix_date(P.column([end])).cast("long"), F.lit(OPEN_END)).alias("__to"),
    )
    # Of spans that begin on one day only the longest matters: at most one row per key and day.
    quoted = [P.quote(k) for k in keys]
    days = days.groupBy(*quoted, "__from").agg(F.max("__to").alias("__to"), F.count(F.lit(1)).alias("__n"))
    in_order = Window.partitionBy(*quoted).orderBy("__from")
    reached = F.max("__to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("__from") > reached + 1, F.lit(True))
    numbered = days.withColumn("__begins", begins.cast("int")).withColumn("__period", F.sum("__begins").over(in_order))
    merged = numbered.groupBy(*quoted, "__period").agg(
        F.min("__from").alias("__from"), F.max("__to").alias("__to"), F.sum("__n").alias("n_spans")
    )
    last_day = F.when(F.col("__to") < OPEN_END, F.date_from_unix_date(F.col("__to").cast("int")))
    return merged.select(
        *key_columns, F.date_from_unix_date(F.col("__from").cast("int")).alias(start), last_day.alias(end), "n_spans"
    )


def count_over_time(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """How many spans of each key hold on a day: one row (keys, ``day``, ``n``) per day on which that changes.

    Both days of a span are included; a null end is open.
    """
    quoted = [P.quote(k) for k in keys]
    change = F.array(
        F.struct(P.column([start]).alias("day"), F.lit(1).alias("by")),
        F.struct(F.date_add(P.column([end]), 1).alias("day"), F.lit(-1).alias("by")),
    )
    changes = spans.select(*[P.column([k]).alias(k) for k in keys], F.inline(change)).where(F.col("day").isNotNull())
    daily = changes.groupBy(*quoted, "day").agg(F.sum("by").alias("by")).where(F.col("by") != 0)
    return daily.withColumn("n", F.sum("by").over(Window.partitionBy(*quoted).orderBy("day"))).drop("by")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, step: Column, value: str, to: str) -> DataFrame:
    """Add ``to``: the ``value`` of the row before in ``order`` within the same keys, null for the first.

    ``step`` is a coarser form of ``order``, such as the day of a time: rows
    with a smaller step come earlier.  Rows are compared within a step, and the
    last value of each step is handed on to the next.  ``order`` is unique
    within the keys; keys and values are not null.
    """
    stepped = df.withColumn("__step", step)
    quoted = [P.quote(k) for k in keys]
    last = stepped.groupBy(*quoted, "__step").agg(F.max_by(value, order).alias("__last"))
    handed_on = last.withColumn("__before", F.lag("__last").over(Window.partitionBy(*quoted).orderBy("__step"))).drop("__last")
    within = F.lag(value).over(Window.partitionBy(*quoted, "__step").orderBy(order))
    joined = stepped.withColumn("__within", within).join(handed_on, [*keys, "__step"])
    return joined.withColumn(to, F.coalesce("__within", "__before")).select(*df.columns, to)
