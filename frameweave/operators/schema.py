"""Type resolution and profiling of columns whose values disagree on a type.

A file scan that declares a type drops the values that do not fit, so
suspect columns are read as text, profiled here, and resolved explicitly.
Every profile is a single aggregate pass: one counter per (column, type),
partially aggregated on each task before a tiny shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from frameweave import paths as P
from frameweave.functions.parsing import BLANK_PATTERN
from frameweave.operators.fields import convert

# Observed-type labels, in report order.
OBSERVED_TYPES = ("null", "bigint", "double", "string")

# Integer text: optional minus sign and digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Decimal text: optional minus sign, digits, a point and digits.
SIGNED_FRACTION = r"^-?[0-9]+\.[0-9]+\z"


def resolve_choice(df: DataFrame, specs: Sequence[tuple[str, str]]) -> DataFrame:
    """Force fields to one type with ``(path, "cast:<type>")`` specs.

    Values that cannot be cast become null; the row is kept.  Text cast to
    an integer type is read strictly (trimmed spaces, sign and digits only).
    """
    out = df
    for path, action in specs:
        kind, _, type_name = action.partition(":")
        if kind != "cast" or not type_name:
            raise ValueError(f"unsupported resolution {action!r}; only cast:<type> is supported")
        segs = P.split_path(path)
        if len(segs) != 1:
            raise ValueError("resolve_choice works on top-level fields")
        source = P.field_type(out.schema, segs)
        out = out.withColumn(segs[0], convert(P.column(segs), source, type_name))
    return out


def observed_type(c: Column, dtype: DataType) -> Column:
    """Label what one value looks like: 'null', 'bigint', 'double' or 'string'.

    Text is inspected raw (untrimmed): 'bigint' is an optional minus sign and
    digits within 64 bits, 'double' adds a point and digits, anything else
    (the empty string included) is 'string'.  Typed columns are labelled by
    their type.
    """
    if isinstance(dtype, StringType):
        return (
            F.when(c.isNull(), "null")
            .when(c.rlike(SIGNED_DIGITS) & c.try_cast("bigint").isNotNull(), "bigint")
            .when(c.rlike(SIGNED_FRACTION), "double")
            .otherwise("string")
        )
    return F.when(c.isNull(), "null").otherwise(_typed_label(dtype))


def profile_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count how many values of each column look like each type.

    Returns ``(column_name, observed_type, n_rows)`` for every pair with at
    least one value.  A column with two non-null observed types holds a
    choice.  One pass computes all counters; the single result row is then
    unpivoted.
    """
    names = list(columns) if columns is not None else df.columns
    labels: list[tuple[str, str]] = []
    aggs = []
    for name in names:
        dtype = P.field_type(df.schema, [name])
        tag = observed_type(P.column([name]), dtype)
        kinds = OBSERVED_TYPES if isinstance(dtype, StringType) else ("null", _typed_label(dtype))
        for kind in kinds:
            aggs.append(F.count_if(tag == F.lit(kind)).alias(f"n{len(labels)}"))
            labels.append((name, kind))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("observed_type"), F.col(f"n{i}").alias("n_rows"))
                for i, (n, k) in enumerate(labels)
            ]
        )
    )
    return counts.select(stacked.alias("p")).select("p.*").where(F.col("n_rows") > 0)


def _typed_label(dtype: DataType) -> str:
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return "bigint"
    if isinstance(dtype, (FloatType, DoubleType, DecimalType)):
        return "double"
    return dtype.simpleString()


def count_nulls(df: DataFrame, column: str) -> DataFrame:
    """One row: ``n_rows`` and ``n_null``, the rows where the column is null (for example a failed cast)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(P.column(column).isNull()).alias("n_null"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row, null and blank counts for every top-level column that is not an array.

    Returns ``(table_name, column_name, n_rows, n_null, n_blank)``; blank
    means text that is empty or white space only.  One aggregate pass.
    """
    cols = [f for f in df.schema.fields if not isinstance(f.dataType, ArrayType)]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(cols):
        c = P.column([f.name])
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    counts = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.col("n_rows"),
                    F.col(f"z{i}").alias("n_null"),
                    F.col(f"b{i}").alias("n_blank"),
                )
                for i, f in enumerate(cols)
            ]
        )
    )
    return counts.select(stacked.alias("p")).select("p.*")


# --- type inference for text columns ------------------------------------------------------

def infer_text_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Infer a type for each text column from every row, in one aggregate pass.

    'int' when every non-null value is an optional minus sign and digits
    within 32 bits, else 'bigint' within 64 bits, else 'double' when every
    non-null value is a plain decimal number, else 'string'.  A value with
    spaces, a currency sign, a comma or a letter is text.  An all-null
    column is 'string'.
    """
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for i, name in enumerate(names):
        c = P.column([name])
        digits = c.rlike(SIGNED_DIGITS)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(digits & c.try_cast("int").isNotNull()).alias(f"i{i}"),
            F.count_if(digits & c.try_cast("bigint").isNotNull()).alias(f"l{i}"),
            F.count_if(digits | c.rlike(SIGNED_FRACTION)).alias(f"d{i}"),
        ]
    row = df.agg(*aggs).first()
    out = {}
    for i, name in enumerate(names):
        n = row[f"n{i}"]
        if n == 0:
            out[name] = "string"
        elif row[f"i{i}"] == n:
            out[name] = "int"
        elif row[f"l{i}"] == n:
            out[name] = "bigint"
        elif row[f"d{i}"] == n:
            out[name] = "double"
        else:
            out[name] = "string"
    return out


def merge_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of frames whose columns differ in number, order or type.

    Columns are matched by name and are null where a frame lacks them.  A column
    that comes in several types becomes text, so no value is lost.
    """
    types: dict[str, set[str]] = {}
    for field in (f for frame in frames for f in frame.schema.fields):
        types.setdefault(field.name, set()).add(field.dataType.simpleString())
    texts = [name for name, found in types.items() if len(found) > 1]
    as_text = lambda frame: frame.withColumns({c: P.column([c]).cast("string") for c in texts if c in frame.columns})
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(as_text, frames))
