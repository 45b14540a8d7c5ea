"""Row operators: filters, splits, ordering and user callbacks.

Predicates given as Columns or SQL text are pushed by Catalyst down to the
scan.  Python callables are the slow path and run Arrow-batched: a record
predicate or mapper sees one record at a time as a dict, but records travel
between the JVM and Python in columnar batches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StringType, StructField, StructType

from frameweave import paths as P
from frameweave.functions.parsing import parse_long


def filter_records(df: DataFrame, predicate: Column | str | Callable[[dict], bool]) -> DataFrame:
    """Keep the records for which a predicate holds.

    A Column or SQL string is evaluated by Spark and pushed down.  A Python
    callable receives each record as a dict (null fields as None); a false
    answer drops it.
    """
    if isinstance(predicate, (Column, str)):
        return df.where(predicate)
    fn = predicate
    names = df.columns

    @F.arrow_udf("boolean")
    def keep(batch: pa.Array) -> pa.Array:
        return pa.array([bool(fn(r)) for r in batch.to_pylist()], pa.bool_())

    return df.where(keep(F.struct(*[P.column([n]) for n in names])))


def filter_above(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows whose ``column`` is strictly above ``value``; nulls are dropped."""
    return df.where(P.column(column) > F.lit(value))


def where_sql(df: DataFrame, condition: str) -> DataFrame:
    """Keep rows matching a SQL predicate such as ``"id = 10 or id = 75"``."""
    return df.where(condition)


def require_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null (for example a failed cast)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & P.column(c).isNotNull()
    return df.where(cond)


_COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def comparison_condition(df: DataFrame, comparisons: Mapping[str, Mapping[str, object]]) -> Column:
    """AND of ``{path: {op: bound}}`` comparisons.

    An integer bound compares a text column read as an integer (spaces
    trimmed); a float bound compares it read as a double; a text bound
    compares text.  Unreadable values give null, not an error.
    """
    cond: Column | None = None
    for path, ops in comparisons.items():
        dtype = P.field_type(df.schema, path)
        c = P.column(path)
        for op, bound in ops.items():
            if op not in _COMPARISONS:
                raise ValueError(f"unsupported comparison {op!r}")
            lhs = c
            if isinstance(dtype, StringType) and not isinstance(bound, str):
                if isinstance(bound, bool):
                    raise TypeError("boolean bounds are not supported on text")
                lhs = parse_long(c) if isinstance(bound, int) else F.trim(c).try_cast("double")
            term = _COMPARISONS[op](lhs, F.lit(bound))
            cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("no comparisons given")
    return cond


def split_rows(
    df: DataFrame,
    comparisons: Mapping[str, Mapping[str, object]],
    name1: str = "matched",
    name2: str = "rest",
) -> dict[str, DataFrame]:
    """Split by row: ``name1`` gets rows meeting every comparison, ``name2`` all others.

    Rows whose condition is null go to ``name2``, so the two frames partition
    the input exactly.
    """
    matched = F.coalesce(comparison_condition(df, comparisons), F.lit(False))
    return {name1: df.where(matched), name2: df.where(~matched)}


def row_side(
    df: DataFrame, comparisons: Mapping[str, Mapping[str, object]], name1: str = "matched", name2: str = "rest"
) -> Column:
    """Which side of ``split_rows`` each row goes to, for labelling all rows in one pass."""
    return F.when(comparison_condition(df, comparisons), name1).otherwise(name2)


def order_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Sort ascending by several columns (Columns may carry their own direction)."""
    return df.orderBy(*[P.column(c) if isinstance(c, str) else c for c in columns])


def preview(df: DataFrame, n: int = 20, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The leading ``n`` rows; with an order this is a top-k, planned without a full sort."""
    if order:
        return order_by(df, *order).limit(n)
    return df.limit(n)


# --- Python callbacks -------------------------------------------------------------------


def map_records(
    df: DataFrame,
    fn: Callable[[dict], dict],
    added: StructType | Sequence[StructField] = (),
) -> DataFrame:
    """Apply a record-to-record function that may set fields on only some records.

    The function gets each record as a dict and returns it (changed or
    not).  Fields it may add must be declared in ``added`` because Spark
    fixes the schema before running; records that do not set them get null.
    Records move through Python in Arrow batches and hold exact Python
    values: integers stay integers beside nulls.
    """
    extra = list(added.fields if isinstance(added, StructType) else added)
    out_schema = StructType(list(df.schema.fields) + extra)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(r) for r in batch.to_pylist()], schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def scalar_udf(
    fn: Callable[..., object], return_type: DataType | str = "string", skip_nulls: bool = True
) -> Callable[..., Column]:
    """Wrap a user's Python function of one or more values as an Arrow-batched column function.

    A null among the inputs gives null without calling the function.  With
    ``skip_nulls=False`` the function is called for every row and gets None for null.
    """
    dtype = DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    arrow_type = to_arrow_type(dtype)

    @F.arrow_udf(dtype)
    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([None if skip_nulls and None in row else fn(*row) for row in rows], arrow_type)

    return apply
