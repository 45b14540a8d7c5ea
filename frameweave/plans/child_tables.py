"""The child tables of normalised data, each row traced back to its root row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave import paths as P
from frameweave.operators.nested import parse_json_rows, relationalize
from frameweave.plans.legislators import membership_history
from frameweave.plans.zipdocs import zip_texts
from frameweave.session import scratch_path
from frameweave.sources.sinks import write_concurrently, write_parquet

# The fields read from zip documents, all as text.
ZIP_DOCUMENT = "struct<zip:string,customers:array<struct<address:string,id:string,since:string>>>"
PERSON_ARRAYS = ["links", "images", "identifiers", "other_names", "contact_details"]


def child_values(root: DataFrame, child: DataFrame, name: str, array: str, key: str) -> DataFrame:
    """A child table as one row per element and field, with the ``key`` of the root row that it is linked to.

    Fails if a row's link isn't found in the root table.
    """
    links = root.where(P.column([array]).isNotNull()).select(P.column([array]).alias("id"), P.column([key]).alias("key"), F.lit(True).alias("found"))
    broken = F.raise_error(F.concat(F.lit(f"{name}: no root row has the link "), F.col("id").cast("string")))
    fields = [
        F.struct(F.lit(c).alias("field"), P.column([c]).cast("string").alias("value")) for c in child.columns if c not in ("id", "index")
    ]
    return child.join(links, "id", "left").select(
        F.lit(name).alias("table_name"), F.when(F.col("found"), F.col("key")).otherwise(broken.cast("string")).alias("root_key"),
        "index", F.inline(F.array(*fields)),
    )


def relationalized_child_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All child tables of the zip documents and of the membership history, as one row per element and field.

    The tables themselves (``id``, ``index`` and ``<array>.val.<field>``) are
    written to ``output_dir``, one folder each.
    """
    out = output_dir or scratch_path(spark, "child_tables")
    schema = spark.createDataFrame([], f"d {ZIP_DOCUMENT}").schema["d"].dataType
    documents = parse_json_rows(zip_texts(spark, data_dir), "json", schema)
    history = membership_history(spark, data_dir).select("id", *PERSON_ARRAYS)
    found = []
    for root, frame, key in (("root", documents, "zip"), ("hist_root", history, "id")):
        tables = relationalize(frame, root, f"{out}/staging_{root}")
        write_concurrently(*[(lambda n=n, t=t: write_parquet(t, f"{out}/{n}")) for n, t in tables.items()])
        saved = {n: spark.read.parquet(f"{out}/{n}") for n in tables}
        found += [child_values(saved[root], t, n, n[len(root) + 1 :], key) for n, t in saved.items() if n != root]
    return reduce(DataFrame.unionByName, found)
