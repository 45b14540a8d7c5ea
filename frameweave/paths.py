"""Field paths: parsing, quoting and schema walks.

A path names a field inside possibly nested records.  Dots descend into
structs (``provider.id``); a segment in backticks is one literal name, dots
included (`` `data.pears` ``); a doubled backtick inside quotes stands for
one backtick.  Spark's own string forms disagree on quoting (``col`` needs
backticks, ``drop`` and ``withColumnRenamed`` ignore them), so every operator
splits a path once and builds Columns from the segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def split_path(path: str | Sequence[str]) -> list[str]:
    """Split a path into its segments; a list or tuple is taken as segments."""
    if not isinstance(path, str):
        return list(path)
    segments: list[str] = []
    current: list[str] = []
    i, n = 0, len(path)
    quoted = False
    while i < n:
        ch = path[i]
        if quoted:
            if ch == "`":
                if i + 1 < n and path[i + 1] == "`":
                    current.append("`")
                    i += 2
                    continue
                quoted = False
            else:
                current.append(ch)
        elif ch == "`":
            quoted = True
        elif ch == ".":
            segments.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    if quoted:
        raise ValueError(f"unbalanced backtick in field path {path!r}")
    segments.append("".join(current))
    if any(s == "" for s in segments) and len(segments) > 1:
        raise ValueError(f"empty segment in field path {path!r}")
    return segments


def quote(segment: str) -> str:
    """One segment as a backtick-quoted identifier."""
    return "`" + segment.replace("`", "``") + "`"


def join_path(segments: Sequence[str]) -> str:
    """The quoted string form of a list of segments."""
    return ".".join(quote(s) for s in segments)


def column(path: str | Sequence[str]) -> Column:
    """A Column for a field path."""
    return F.col(join_path(split_path(path)))


def field_type(schema: StructType, path: str | Sequence[str]) -> DataType:
    """The type at a path; raises KeyError for an unknown path."""
    current: DataType = schema
    for seg in split_path(path):
        if not isinstance(current, StructType) or seg not in current.fieldNames():
            raise KeyError(f"no field {join_path(split_path(path))} in {schema.simpleString()}")
        current = current[seg].dataType
    return current


def has_path(schema: StructType, path: str | Sequence[str]) -> bool:
    try:
        field_type(schema, path)
        return True
    except KeyError:
        return False


def leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Every leaf below a struct: descends into structs, stops at arrays, maps and scalars."""
    for f in schema.fields:
        here = prefix + (f.name,)
        if isinstance(f.dataType, StructType) and f.dataType.fields:
            yield from leaves(f.dataType, here)
        else:
            yield here, f.dataType


def is_complex(dt: DataType) -> bool:
    return isinstance(dt, (ArrayType, MapType, StructType))


def top_level(df: DataFrame, name: str) -> Column:
    """A top-level column by its exact name, whatever characters it holds."""
    return df[quote(name)] if "." in name or "`" in name else df[name]
