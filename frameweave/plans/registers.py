"""One register of persons out of two that number and spell people their own way.

Records match when their names agree apart from spelling and they share a
birth date or an identifier.  Everything that can make two records match is
written as a key; records with the same key are linked through the smallest of
them, never pairwise, and matching is closed over all links.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.operators.graph import connected_components
from frameweave.operators.rows import scalar_udf
from frameweave.session import scratch_path
from frameweave.sources.files import read_table_file
from frameweave.sources.sinks import write_concurrently, write_parquet


def name_key(name: str) -> str:
    """A name without case, accents, punctuation and order: its runs of letters and digits, sorted."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    plain = "".join("l" if c == "ł" else c if unicodedata.category(c)[0] in "LN" else " " for c in letters)
    return " ".join(sorted(plain.split()))


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of both registers, one row each, as ``node``, which sorts known persons first and others by number."""
    columns = ["name", "birth_date", "gender", "identifiers"]
    known = read_table_file(spark, data_dir, "persons").dropDuplicates(["id"])
    intake = read_table_file(spark, data_dir, "person_intake").dropDuplicates(["record_id"])
    # Shifted so that negative numbers sort as text, too.
    number = (F.col("record_id").cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("string")
    return known.select(
        F.concat(F.lit("0"), "id").alias("node"), F.lit("persons").alias("source"), F.col("id").alias("record_id"), *columns
    ).unionByName(
        intake.select(
            F.concat(F.lit("1"), F.lpad(number, 20, "0")).alias("node"), F.lit("person_intake").alias("source"),
            F.col("record_id").cast("string").alias("record_id"), *columns,
        )
    )


def matching_keys(records: DataFrame) -> DataFrame:
    """(``node``, ``key``): a name with a whole birth date, or with an identifier and its scheme."""
    named = records.withColumn("name_key", scalar_udf(name_key)(F.col("name"))).where(F.col("name_key") != "")
    born = F.when(F.col("birth_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.array(F.struct(F.lit("").alias("kind"), F.col("birth_date").alias("value"))))
    held = F.transform(
        F.filter("identifiers", lambda i: i["scheme"].isNotNull() & i["identifier"].isNotNull()),
        lambda i: F.struct(F.concat(F.lit("="), i["scheme"]).alias("kind"), i["identifier"].alias("value")),
    )
    none = F.array().cast("array<struct<kind:string,value:string>>")
    shared = F.explode(F.concat(F.coalesce(born, none), F.coalesce(held, none)))
    return named.select("node", "name_key", shared.alias("shared")).select("node", F.struct("name_key", "shared").alias("key"))


def merge_person_registers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every record of both registers with the one person that it denotes.

    A person goes by the smallest known id of their records, or else by the
    smallest number in the second register.  Writes the merged register to
    ``output_dir``: ``people``, one row per person with the values of the first
    record that has them, and ``identifiers``, every identifier of each person.
    """
    out = output_dir or scratch_path(spark, "merged_register")
    write_parquet(person_records(spark, data_dir), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    keys = matching_keys(records)
    first = keys.groupBy("key").agg(F.min("node").alias("first"))
    links = keys.join(first, "key").where(F.col("node") != F.col("first")).select(F.col("node").alias("src"), F.col("first").alias("dst"))
    groups = connected_components(links)
    owned = records.join(groups, "node", "left").withColumn("person", F.coalesce("component", "node")).drop("component")
    sizes = owned.groupBy("person").agg(F.count(F.lit(1)).alias("n_records"), F.min_by("record_id", "node").alias("person_id"))
    write_parquet(owned.join(sizes, "person"), f"{out}/matched")
    matched = spark.read.parquet(f"{out}/matched")
    earliest = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("node"))).alias(c)
    people = matched.groupBy("person_id").agg(*map(earliest, ["name", "birth_date", "gender"]), F.first("n_records").alias("n_records"))
    identifiers = matched.select("person_id", F.inline("identifiers")).distinct()
    write_concurrently(lambda: write_parquet(people, f"{out}/people"), lambda: write_parquet(identifiers, f"{out}/identifiers"))
    return matched.select("source", "record_id", "person_id", "n_records")
