"""Jobs over the people table (name, age) and the intake register of persons."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from frameweave.operators.rows import filter_above, map_records
from frameweave.sources.files import read_table_file

# People must be strictly older than this to be kept.
AGE_THRESHOLD = 20


def filter_age_above(spark: SparkSession, data_dir: str, threshold: int = AGE_THRESHOLD) -> DataFrame:
    """People whose age is strictly above ``threshold``; null ages are dropped, repeats kept.

    The comparison is pushed into the Parquet scan.
    """
    return filter_above(read_table_file(spark, data_dir, "people"), "age", threshold)


FILTER_AGE_ABOVE_SQL = f"SELECT name, age FROM people WHERE age > {AGE_THRESHOLD}"


def standard_name(record: dict) -> dict:
    """Set ``standard_name``: given name first, lower case, no accents, single spaces; not set without a name."""
    family, comma, given = (record["name"] or "").partition(",")
    letters = unicodedata.normalize("NFKD", f"{given} {family}" if comma else family)
    plain = "".join(c for c in letters if not unicodedata.combining(c)).lower().split()
    if plain:
        record["standard_name"] = " ".join(plain)
    return record


def intake_standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake record with its name as written and in one standard form, so that spellings can be compared.

    Taking accents off needs Unicode decomposition, which Spark has no
    function for, so records pass through a Python function in Arrow batches.
    """
    records = read_table_file(spark, data_dir, "person_intake").select("record_id", "name")
    return map_records(records, standard_name, [StructField("standard_name", StringType())])
