"""Person records that probably denote the same person despite different ids or spellings.

Records are compared through blocking keys, never pairwise.  Each key
combines two independent agreements, because any single attribute (a name,
an identifier number, an e-mail derived from a name) is shared by chance
between different people:

* ``name_birth``: the folded name (lower case, accents removed, white space
  collapsed, tokens sorted so "Kari Jorte" meets "JORTE  KARI") and the
  birth date text;
* ``identifier``: a ``(scheme, identifier)`` pair and the folded family name;
* ``email``: an e-mail address (case-insensitive) and the birth year.

All records sharing a key are linked as a star around the block's smallest
id, so a block of k records costs k edges, not k²; connected components then
merge overlapping blocks.  Every record of a group of two or more, except the
group's smallest id, is reported against that id with the kinds of evidence
that placed it there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.functions.parsing import collapse_whitespace
from frameweave.operators.graph import connected_components
from frameweave.plans.legislators import distinct_persons

# Accented lower-case letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćĉċčďđèéêëēĕėęěĝğġģĥħìíîïĩīĭįıĵķĺļľŀłñńņňŉòóôõöøōŏőŕŗřśŝşšţťŧùúûüũūŭůűųŵýÿŷźżž"
PLAIN = "aaaaaaaaacccccddeeeeeeeeegggghhiiiiiiiiijklllllnnnnnooooooooorrrsssstttuuuuuuuuuuwyyyzzz"

def fold_name(c: F.Column) -> F.Column:
    """A name reduced for matching: lower case, accents removed, white space collapsed, tokens sorted."""
    plain = collapse_whitespace(F.translate(F.lower(c), ACCENTED, PLAIN))
    return F.array_join(F.array_sort(F.split(plain, " ")), " ")


def blocking_keys(people: DataFrame) -> DataFrame:
    """``(id, kind, key)`` rows: every blocking key of every person."""
    year = F.substr("birth_date", F.lit(1), F.lit(4))
    has_year = year.rlike(r"^[0-9]{4}$")
    name_birth = people.select(
        "id",
        F.lit("name_birth").alias("kind"),
        F.when(has_year & F.col("name").isNotNull(), F.concat_ws("|", fold_name(F.col("name")), "birth_date")).alias("key"),
    )
    identifier = people.select("id", "family_name", F.explode("identifiers").alias("x")).select(
        "id",
        F.lit("identifier").alias("kind"),
        F.when(
            F.col("x.identifier").isNotNull() & F.col("family_name").isNotNull(),
            F.concat_ws("|", F.coalesce("x.scheme", F.lit("")), F.trim("x.identifier"), fold_name(F.col("family_name"))),
        ).alias("key"),
    )
    email = people.select("id", year.alias("year"), has_year.alias("has_year"), F.explode("contact_details").alias("x")).where(
        F.col("x.type") == "email"
    ).select(
        "id",
        F.lit("email").alias("kind"),
        F.when(F.col("x.value").isNotNull() & F.col("has_year"), F.concat_ws("|", F.lower(F.trim("x.value")), "year")).alias("key"),
    )
    return reduce(DataFrame.unionByName, [name_birth, identifier, email]).where(F.col("key").isNotNull()).distinct()


def person_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs (id, duplicate_of) of person records that probably denote the same person.

    ``duplicate_of`` is the smallest id of the record's group, ``group_size``
    the number of records in the group and ``evidence`` the sorted kinds of
    blocking keys that linked the record.
    """
    people = distinct_persons(spark, data_dir).select(
        "id", "name", "family_name", "birth_date", "identifiers", "contact_details"
    )
    keys = blocking_keys(people)
    blocks = keys.groupBy("kind", "key").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n"))
    shared = keys.join(blocks.where(F.col("n") >= 2), ["kind", "key"])
    edges = shared.where(F.col("id") != F.col("centre")).select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    groups = connected_components(edges)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    evidence = shared.groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("kind")), ",").alias("evidence"))
    linked = groups.where(F.col("node") != F.col("component")).join(sizes, "component")
    return linked.select(F.col("node").alias("id"), F.col("component").alias("duplicate_of"), "group_size").join(
        evidence, "id", "left"
    )
