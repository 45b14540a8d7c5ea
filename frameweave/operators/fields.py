"""Projections: map, select, drop, rename, derive and split fields.

Every operator here is one ``select`` over the input, so Catalyst collapses
chains of them into a single projection and prunes unused columns down to
the scan.  Nested structs are rebuilt field by field; a rebuilt struct stays
null where the original was null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

from frameweave import paths as P
from frameweave.functions.parsing import chop_first, parse_long

# Type names accepted in mappings, in either case, and the Spark SQL type each means.
TYPE_ALIASES = {
    "string": "string",
    "long": "bigint",
    "bigint": "bigint",
    "int": "int",
    "integer": "int",
    "short": "smallint",
    "smallint": "smallint",
    "byte": "tinyint",
    "tinyint": "tinyint",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp_ntz",
    "binary": "binary",
    "variant": "variant",
}

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def spark_type_name(name: str) -> str:
    """Normalise a type name from a mapping (``'Long'``, ``'decimal(10,2)'``) to Spark SQL."""
    key = name.strip().lower()
    if key in TYPE_ALIASES:
        return TYPE_ALIASES[key]
    if key.startswith(("decimal", "array", "struct", "map")):
        return key
    raise ValueError(f"unknown type name {name!r}")


def _parse_type(name: str) -> DataType:
    return DataType.fromDDL(spark_type_name(name))


def convert(c: Column, source: DataType, target: str | DataType) -> Column:
    """Cast a column, turning values that do not fit into null instead of failing.

    Text cast to an integer type is read strictly (see ``parse_long``);
    VARIANT values are extracted with ``try_variant_get``; everything else
    uses ``try_cast``.
    """
    tgt = target if isinstance(target, DataType) else _parse_type(target)
    if source == tgt:
        return c
    if isinstance(source, VariantType):
        return F.try_variant_get(c, "$", tgt.simpleString())
    if isinstance(source, StringType) and isinstance(tgt, _INTEGRAL):
        v = parse_long(c)
        return v if isinstance(tgt, LongType) else v.try_cast(tgt)
    return c.try_cast(tgt)


# --- mappings (select, rename and cast in one step) -------------------------------------


def _fault(kind: type[Exception], field: str, message: str) -> Exception:
    """An error about one field of a mapping, which it names as ``field``."""
    error = kind(message)
    error.field = field
    return error


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast fields from ``(source, source_type, target, target_type)`` tuples.

    Unmapped fields are dropped.  A dotted target (``provider.id``) is
    gathered into a struct with the other targets sharing its prefix; a
    backticked target is one literal name.  Output fields keep the order of
    their first mention.  Values that fail the cast become null.  A source
    type that disagrees with the data raises, except for VARIANT columns,
    which hold any type.  Duplicate targets, or both ``a`` and ``a.b``, raise.
    The errors name the field at fault as ``field``.
    """
    tree: dict[str, object] = {}
    for src, src_type, dst, dst_type in mappings:
        if not P.has_path(df.schema, src):
            raise _fault(KeyError, src, f"the mapping's source {src} is no field of {df.schema.simpleString()}")
        actual = P.field_type(df.schema, src)
        declared = _parse_type(src_type)
        if not isinstance(actual, VariantType) and actual != declared:
            raise _fault(
                TypeError, src, f"the mapping declares {src} as {declared.simpleString()}, but it is {actual.simpleString()}"
            )
        value = convert(P.column(src), actual, dst_type)
        node = tree
        segs = P.split_path(dst)
        for seg in segs[:-1]:
            child = node.setdefault(seg, {})
            if not isinstance(child, dict):
                raise _fault(ValueError, seg, f"target {dst!r} nests under {seg}, which is already a value")
            node = child
        if segs[-1] in node:
            raise _fault(ValueError, dst, f"target {dst!r} is mapped twice or also used as a struct")
        node[segs[-1]] = value
    return df.select(*_tree_columns(tree))


def _tree_columns(tree: Mapping[str, object]) -> list[Column]:
    out = []
    for name, node in tree.items():
        if isinstance(node, dict):
            out.append(F.struct(*_tree_columns(node)).alias(name))
        else:
            out.append(node.alias(name))
    return out


# --- structural projections -----------------------------------------------------------

# A rule maps a path to one of: "keep" (whole subtree), "drop", "descend"
# (struct rebuilt from its children) or ("rename", new_name).
Rule = Callable[[tuple[str, ...]], object]


def _rebuild(df: DataFrame, rule: Rule, order: Sequence[str] | None = None) -> DataFrame:
    def build(prefix: tuple[str, ...], dtype: StructType, col: Column | None) -> list[tuple[str, Column]]:
        out = []
        for f in dtype.fields:
            path = prefix + (f.name,)
            action = rule(path)
            child = col.getField(f.name) if col is not None else P.column([f.name])
            if action == "drop":
                continue
            if action == "keep":
                out.append((f.name, child.alias(f.name)))
            elif isinstance(action, tuple) and action[0] == "rename":
                out.append((action[1], child.alias(action[1])))
            elif action == "descend":
                if not isinstance(f.dataType, StructType):
                    raise KeyError(f"{P.join_path(path)} is not a struct")
                inner = build(path, f.dataType, child)
                if inner:
                    rebuilt = F.when(child.isNotNull(), F.struct(*[c for _, c in inner]))
                    out.append((f.name, rebuilt.alias(f.name)))
            else:
                raise ValueError(f"bad projection rule {action!r}")
        return out

    named = build((), df.schema, None)
    if order is not None:
        rank = {n: i for i, n in enumerate(order)}
        named.sort(key=lambda nc: rank.get(nc[0], len(rank)))
    return df.select(*[c for _, c in named])


def _prefix_rule(selected: list[list[str]], inside: str, outside: str) -> Rule:
    sel = [tuple(s) for s in selected]

    def rule(path: tuple[str, ...]) -> object:
        for s in sel:
            if path[: len(s)] == s:
                return inside
        for s in sel:
            if s[: len(path)] == path:
                return "descend"
        return outside

    return rule


def select_fields(df: DataFrame, paths: Sequence[str] | str) -> DataFrame:
    """Keep only the listed fields; nested paths keep their enclosing structs.

    Top-level fields come out in the order listed.  An unknown path raises.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    segs = [P.split_path(p) for p in plist]
    for s in segs:
        P.field_type(df.schema, s)
    order = []
    for s in segs:
        if s[0] not in order:
            order.append(s[0])
    return _rebuild(df, _prefix_rule(segs, "keep", "drop"), order)


def drop_fields(df: DataFrame, paths: Sequence[str] | str) -> DataFrame:
    """Remove fields; takes one path or a list.

    Dropping the last remaining field of a struct removes the struct.  An
    unknown path raises.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    segs = [P.split_path(p) for p in plist]
    for s in segs:
        P.field_type(df.schema, s)
    return _rebuild(df, _prefix_rule(segs, "drop", "keep"))


def rename_field(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one field; ``new`` is the new last segment or a full path with the same parent."""
    old_s = P.split_path(old)
    P.field_type(df.schema, old_s)
    new_s = P.split_path(new)
    if len(new_s) > 1:
        if new_s[:-1] != old_s[:-1]:
            raise ValueError("rename_field keeps a field under the same parent")
        new_s = new_s[-1:]
    parent = P.field_type(df.schema, old_s[:-1]) if len(old_s) > 1 else df.schema
    if new_s[0] != old_s[-1] and new_s[0] in parent.fieldNames():
        raise ValueError(f"field {new_s[0]!r} already exists")
    target = tuple(old_s)

    def rule(path: tuple[str, ...]) -> object:
        if path == target:
            return ("rename", new_s[0])
        if target[: len(path)] == path:
            return "descend"
        return "keep"

    return _rebuild(df, rule)


def derive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append (or replace) computed columns in one projection."""
    return df.withColumns(dict(columns))


def strip_prefix(c: Column | str) -> Column:
    """Drop the first character of text (a currency sign) so it can be read as a number."""
    return chop_first(c)


# --- value-dependent projections --------------------------------------------------------


def null_only_fields(df: DataFrame) -> list[tuple[str, ...]]:
    """Leaf paths that are null in every row, found with one aggregate over all leaves.

    A VARIANT holding JSON null counts as null.  An empty input reports none.
    """
    leaves = list(P.leaves(df.schema))
    if not leaves:
        return []
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (path, dtype) in enumerate(leaves):
        c = P.column(list(path))
        if isinstance(dtype, VariantType):
            present = c.isNotNull() & ~F.is_variant_null(c)
        else:
            present = c.isNotNull()
        aggs.append(F.count_if(present).alias(f"c{i}"))
    row = df.agg(*aggs).first()
    if row["n"] == 0:
        return []
    return [path for i, (path, _) in enumerate(leaves) if row[f"c{i}"] == 0]


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Remove fields that are null in every record (decided by values, not types)."""
    empty = null_only_fields(df)
    if not empty:
        return df
    return drop_fields(df, [list(p) for p in empty])


def split_fields(
    df: DataFrame,
    paths: Sequence[str],
    name1: str,
    name2: str,
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Split by column: ``name1`` holds the listed fields, ``name2`` the rest.

    Fields listed in ``keep`` (such as a key) are copied to both sides so
    the halves can be joined again.
    """
    first = select_fields(df, list(paths) + [k for k in keep if k not in paths])
    second = drop_fields(df, list(paths)) if paths else df
    return {name1: first, name2: second}
