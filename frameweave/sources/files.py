"""Readers: Parquet tables, JSON and CSV files, catalog tables.

Paths may be any Hadoop-compatible URI (local, HDFS, object stores) and a
list of them is read as one table.  Schema inference, where used, reads
every row, never a prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from frameweave import paths as P
from frameweave.operators.nested import json_object_rows, parse_json_rows
from frameweave.operators.schema import infer_text_types

# JSON and CSV timestamps are written and read with microseconds; the
# default format keeps only milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


# Characters with a meaning in Hadoop path globs.
GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(text: str) -> str:
    """A path with glob characters escaped, so it names exactly one file or folder."""
    return "".join("\\" + ch if ch in GLOB_CHARACTERS else ch for ch in text)


def read_table_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(escape_glob(f"{data_dir.rstrip('/')}/{name}.parquet"))


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read JSON files (one document per line unless ``multi_line``).

    Without a schema the schema is inferred from every line.  Lines that are
    not JSON objects, or hold more text than one, give no row.
    """
    formats = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}
    if multi_line:
        reader = spark.read.options(mode="DROPMALFORMED", multiLine=True, **formats)
        return (reader.schema(schema) if schema is not None else reader).json(_paths(paths))
    lines = spark.read.text(_paths(paths))
    if schema is None:
        return parse_json_rows(lines, "value")
    return json_object_rows(lines, "value").select(F.from_json("value", schema, formats).alias("row")).select("row.*")


# An empty unquoted field is null and an empty quoted field an empty string:
# only unquoted empties reach the parser as this never-occurring marker.
CSV_NULL_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": CSV_NULL_MARKER,
    "multiLine": False,
    "mode": "PERMISSIVE",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}


def read_csv(spark: SparkSession, paths: str | Sequence[str], **options: object) -> DataFrame:
    """Read CSV files with a header row, keeping every column as text.

    Quoted values keep commas and spaces; an empty quoted value is an empty
    string and an empty unquoted field is null.  No type is guessed, so
    mixed-type columns lose nothing at scan time.
    """
    opts = {**CSV_READ_OPTIONS, "inferSchema": False, **options}
    return spark.read.options(**opts).csv(_paths(paths))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], **options: object) -> tuple[DataFrame, dict[str, str]]:
    """Read CSV files, inferring each column's type from all rows.

    Returns the typed frame and the inferred type of each column ('int',
    'bigint', 'double' or 'string', see ``infer_text_types``).  Inference is
    one aggregate pass over the text; the typed frame casts lazily from the
    same text, so no value is ever dropped by a too-narrow scan type.
    """
    text = read_csv(spark, paths, **options)
    types = infer_text_types(text)
    typed = text.select(
        *[
            (P.column([n]).try_cast(t) if t != "string" else P.column([n])).alias(n)
            for n, t in types.items()
        ]
    )
    return typed, types


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name (``db.table``)."""
    return spark.table(name)


def register_files_as_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    database_location: str | None = None,
) -> str:
    """Register files as an external catalog table and return its qualified name.

    The table's schema is inferred from the files when it is created.
    """
    loc = f" LOCATION '{_sql_text(database_location)}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {P.quote(database)}{loc}")
    name = f"{P.quote(database)}.{P.quote(table)}"
    opts = {"path": path, **(options or {})}
    opt_sql = ", ".join(f"'{_sql_text(k)}' '{_sql_text(v)}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} OPTIONS ({opt_sql})")
    return name


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """The data files directly under a folder (hidden and marker files skipped), sorted by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            names.append(status.getPath().toString())
    return sorted(names)
