"""Nested data: parse JSON text, flatten structs, normalise arrays into tables.

Schema inference reads every document, never a prefix: each task merges the
schemas of its documents (``schema_of_variant_agg``), so one small aggregate
yields the schema of the whole column.  Fields that hold both numbers and text
become text, as in a JSON reader.  But an array or object in most documents
keeps its type when a few documents hold something else there.

``relationalize`` turns a nested frame into a root table plus one child
table per array.  Root and children are separate plans over the same input,
so their link ids must be fixed before either is computed: with a unique key
column the key is the link (no shuffle, repeatable); without one the frame
gets generated ids and is written once to a staging folder, and every table
is derived from that copy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    Row,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from frameweave import paths as P

# --- JSON values ---------------------------------------------------------------------------


def json_value(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed or null text gives null.

    The parser stops after the first value and ignores what follows.  So the
    value is parsed as the first element of an array whose second is a
    checksum of the text: only when that is reached has all text been read.

    If an object repeats a key, the last value counts.  Spark takes this from
    the session, where it is set here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    c = F.col(text) if isinstance(text, str) else text
    checksum = F.xxhash64(c)
    closed = F.concat(F.lit("["), c, F.lit(","), checksum.cast("string"), F.lit("]"))
    values = F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")
    whole = lambda found: (F.size(found) == 2) & (F.try_variant_get(F.get(found, F.lit(1)), "$", "bigint") == checksum)
    # The lambda names the parsed array, so the text is parsed once for all uses.
    return F.transform(F.array(values), lambda found: F.when(whole(found), F.get(found, F.lit(0))))[0]


def json_kind(v: Column) -> Column:
    """The JSON type of a VARIANT value: number, string, null, array, object or boolean.

    SQL null (an absent path) gives 'absent'.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), "absent")
        .when(F.is_variant_null(v), "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def json_text(v: Column) -> Column:
    """A JSON value as text: a string's content or a number's digits; JSON null gives null."""
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def is_json_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (inspects its type; prefer ``json_object_text``)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_object_text(text: Column, v: Column) -> Column:
    """True when ``text`` parsed (as ``v``) into a JSON object.

    Valid JSON whose first and last characters besides blanks are ``{`` and
    ``}`` is an object, so cheap anchored patterns on the text replace
    inspecting the parsed value.
    """
    braces = text.rlike(r"^\s*\{") & F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    return v.isNotNull() & F.coalesce(braces, F.lit(False))


def json_object_rows(df: DataFrame, column: str, value_name: str = "_doc") -> DataFrame:
    """Keep rows whose text parses as a JSON object, adding the parsed VARIANT.

    The text is parsed once and every later field extraction reads that
    value: it comes out of ``explode``, so no filter can copy the parse.
    """
    text = P.column(column)
    parsed = df.withColumn(value_name, F.explode(F.array(json_value(text))))
    return parsed.where(json_object_text(text, F.col(value_name)))


def select_from_documents(docs: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Only ``columns``, taken from the parsed values that ``json_object_rows`` adds.

    They come out of ``inline``, so that Spark takes the result to be as large
    as the documents.  A plain select would be estimated by column widths, where
    a VARIANT counts for 2 KB: the rest then seems tiny, and a join sends it
    whole to the driver and to every task.
    """
    return docs.select(F.inline(F.array(F.struct(*columns)))) if columns else docs.select()


# --- schema inference ----------------------------------------------------------------------

def _variant_schema_to_ddl(text: str) -> str:
    """Rewrite a ``schema_of_variant`` string as Spark DDL, leaving quoted names alone."""
    out = []
    i = 0
    while i < len(text):
        if text[i] == "`":
            j = i + 1
            while j < len(text):
                if text[j] == "`":
                    if j + 1 < len(text) and text[j + 1] == "`":
                        j += 2
                        continue
                    break
                j += 1
            out.append(text[i : j + 1])
            i = j + 1
        elif text.startswith("OBJECT<", i):
            out.append("STRUCT<")
            i += len("OBJECT<")
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def widen(dtype: DataType) -> DataType:
    """Make an inferred type usable as a reading schema.

    Conflicts (VARIANT) and null-only fields become text; fractional
    decimals become double and whole decimals bigint; structs, arrays and
    maps are widened inside.
    """
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, widen(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(widen(dtype.elementType), True)
    if isinstance(dtype, MapType):
        return MapType(widen(dtype.keyType), widen(dtype.valueType), True)
    if isinstance(dtype, (VariantType, NullType)):
        return StringType()
    if isinstance(dtype, DecimalType):
        return DoubleType() if dtype.scale > 0 else LongType()
    return dtype


def _kinds(v: Column) -> list[Column]:
    """Aggregates over JSON values: their common schema, that of the objects alone, and how many are of which kind."""
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    is_array = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    return [
        F.schema_of_variant_agg(v).alias("schema"),
        F.schema_of_variant_agg(F.when(is_object, v)).alias("objects"),
        F.count_if(is_object).alias("n_objects"),
        F.count_if(is_array).alias("n_arrays"),
        F.count_if(~F.is_variant_null(v)).alias("n_values"),
    ]


def _common_type(found: Row, elements: Callable[[], DataFrame]) -> DataType:
    """The type of values summed up by ``_kinds``; ``elements`` gives the elements of those that are arrays."""

    def parsed(text: str) -> DataType:
        return DataType.fromDDL(_variant_schema_to_ddl(text))

    schema = parsed(found["schema"]) if found["schema"] else NullType()
    if isinstance(schema, VariantType) and 2 * found["n_objects"] > found["n_values"]:
        return parsed(found["objects"])
    mostly_arrays = isinstance(schema, VariantType) and 2 * found["n_arrays"] > found["n_values"]
    if mostly_arrays or (isinstance(schema, ArrayType) and isinstance(schema.elementType, VariantType)):
        inner = elements()
        return ArrayType(_common_type(inner.agg(*_kinds(F.col("v"))).first(), lambda: _elements(inner, F.col("v"))))
    return schema


def _elements(df: DataFrame, v: Column) -> DataFrame:
    return df.select(F.explode(F.try_variant_get(v, "$", "array<variant>")).alias("v"))


def infer_json_schema(df: DataFrame, column: str) -> StructType:
    """The schema of all JSON objects in a text column, inferred from every row.

    Fields come back sorted by name.  Text that is null, malformed or not an
    object is ignored.  An all-empty column gives an empty struct.  Documents
    are read once; only arrays of mixed elements are looked at again.
    """
    docs = json_object_rows(df.select(P.column(column).alias("_text")), "_text")
    entries = docs.select(F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")).alias("name", "v"))
    fields = entries.groupBy("name").agg(*_kinds(F.col("v"))).orderBy("name").collect()
    return StructType([
        StructField(f["name"], widen(_common_type(f, lambda: _elements(entries.where(F.col("name") == f["name"]), F.col("v")))))
        for f in fields
    ])


def parse_json_rows(df: DataFrame, column: str, schema: StructType | None = None) -> DataFrame:
    """Turn a column of JSON documents into a table, one row per JSON object.

    Without a schema the schema is inferred from all documents.  Null and
    malformed text give no row.  Values convert field by field: a number
    read as text keeps its digits, a quoted value its content.
    """
    schema = schema if schema is not None else infer_json_schema(df, column)
    docs = json_object_rows(df.select(P.column(column).alias("_text")), "_text")
    return select_from_documents(docs, [_variant_field(F.col("_doc"), f).alias(f.name) for f in schema.fields])


def _variant_field(v: Column, field: StructField) -> Column:
    return _convert_variant(F.try_variant_get(v, f"$.{_json_key(field.name)}", "variant"), field.dataType)


def _json_key(name: str) -> str:
    if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        return name
    return "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _convert_variant(v: Column, dtype: DataType) -> Column:
    """Convert a VARIANT to a Spark type one field at a time, so one bad field spoils nothing else."""
    if isinstance(dtype, StructType):
        fields = [
            _convert_variant(F.try_variant_get(v, f"$.{_json_key(f.name)}", "variant"), f.dataType).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(v.isNotNull() & ~F.is_variant_null(v), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(items, lambda e: _convert_variant(e, dtype.elementType))
    if isinstance(dtype, StringType):
        return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))
    return F.try_variant_get(v, "$", dtype.simpleString())


def unbox_json(
    df: DataFrame, path: str, schema: StructType | None = None, corrupt_column: str | None = None
) -> DataFrame:
    """Parse a JSON text field into a struct in place; malformed text becomes a null struct.

    Without a schema the schema is inferred from all rows.  With
    ``corrupt_column``, a column of that name keeps the raw text of
    non-null values that are not JSON objects.
    """
    segs = P.split_path(path)
    if len(segs) != 1:
        raise ValueError("unbox_json works on a top-level field")
    schema = schema if schema is not None else infer_json_schema(df, segs[0])
    text = P.column(segs)
    parsed = df.withColumn("_unbox", json_value(text))
    value = _convert_variant(F.col("_unbox"), schema) if schema.fields else F.lit(None)
    unboxed = F.when(json_object_text(text, F.col("_unbox")), value)
    cols = [unboxed.alias(f.name) if f.name == segs[0] else P.column([f.name]) for f in df.schema.fields]
    if corrupt_column is not None:
        ok = json_object_text(text, F.col("_unbox"))
        cols.append(F.when(text.isNotNull() & ~ok, text).alias(corrupt_column))
    return parsed.select(*cols)


# --- flattening ----------------------------------------------------------------------------


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Lift struct fields to top-level columns named ``parent.child``.

    Arrays and maps are kept whole; the row count is unchanged.  A flattened
    name that collides with another raises.
    """
    cols = []
    seen: set[str] = set()
    for path, _ in P.leaves(df.schema):
        name = sep.join(path)
        if name in seen:
            raise ValueError(f"flattened name {name!r} occurs twice")
        seen.add(name)
        cols.append(P.column(list(path)).alias(name))
    return df.select(*cols)


# --- normalisation into linked tables ------------------------------------------------------


def relationalize(
    df: DataFrame,
    root_name: str,
    staging_path: str | None = None,
    key: str | None = None,
) -> dict[str, DataFrame]:
    """Normalise a nested frame into ``root_name`` plus one table per array.

    Structs are flattened into ``parent.child`` columns.  Each array column
    ``a`` becomes table ``<root>_a`` with ``id`` (the link), ``index`` (zero
    based position) and ``a.val`` or ``a.val.<field>`` columns; null
    elements keep their row, null and empty arrays give no rows.  In the
    root the array column is replaced by the link, null exactly where the
    array was null, so joining on the link and ordering by ``index``
    rebuilds every array.  Arrays inside elements recurse, linked by the
    parent row's ``id`` and ``index`` as JSON text; dots in a table name
    become underscores.

    ``key`` names a unique, non-null column to use as the link.  Without it
    ``staging_path`` is required: the frame gets a generated 64-bit id and
    is written there once so all tables read the same ids.
    """
    flat = flatten_structs(df)
    link = "__link"
    if key is not None:
        if key not in flat.columns:
            raise KeyError(f"key column {key!r} not found")
        staged = flat.withColumn(link, P.column([key]))
    else:
        if staging_path is None:
            raise ValueError("relationalize needs a unique key column or a staging path")
        spark = df.sparkSession
        flat.withColumn(link, F.monotonically_increasing_id()).write.mode("errorifexists").parquet(staging_path)
        staged = spark.read.parquet(staging_path)
    tables: dict[str, DataFrame] = {}
    _normalise(staged, root_name, root_name, link, tables)
    return tables


def _normalise(frame: DataFrame, name: str, root_name: str, link: str, tables: dict[str, DataFrame]) -> None:
    arrays = [f for f in frame.schema.fields if isinstance(f.dataType, ArrayType)]
    root_cols = []
    for f in frame.schema.fields:
        if f.name == link:
            continue
        c = P.column([f.name])
        if isinstance(f.dataType, ArrayType):
            root_cols.append(F.when(c.isNotNull(), F.col(link)).alias(f.name))
        else:
            root_cols.append(c)
    if name in tables:
        raise ValueError(f"table name {name!r} occurs twice")
    tables[name] = frame.select(*root_cols)

    for f in arrays:
        child_name = f"{root_name}_{f.name.replace('.', '_')}"
        exploded = frame.select(
            F.col(link).alias("id"),
            F.posexplode(P.column([f.name])).alias("index", "val"),
        ).withColumn("index", F.col("index").cast("long"))
        elem = f.dataType.elementType
        cols = [F.col("id"), F.col("index")]
        if isinstance(elem, StructType):
            for path, _ in P.leaves(elem):
                cols.append(_get(F.col("val"), path).alias(".".join((f.name, "val") + path)))
        else:
            cols.append(F.col("val").alias(f"{f.name}.val"))
        child = exploded.select(*cols)
        if any(isinstance(x.dataType, ArrayType) for x in child.schema.fields):
            child = child.withColumn(link, F.to_json(F.struct("id", "index")))
            _normalise(child, child_name, root_name, link, tables)
        else:
            if child_name in tables:
                raise ValueError(f"table name {child_name!r} occurs twice")
            tables[child_name] = child


def _get(c: Column, path: tuple[str, ...]) -> Column:
    for seg in path:
        c = c.getField(seg)
    return c


def select_from_collection(collection: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Take one table of a named collection; only the chosen plan ever runs."""
    if key not in collection:
        raise KeyError(f"no table {key!r}; the collection holds {sorted(collection)}")
    return collection[key]

