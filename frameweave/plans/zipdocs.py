"""Jobs over the zip documents: customers grouped by zip code, one JSON text per row.

A document looks like ``{"zip": 75001, "customers": [{"id": 123, "address":
"..."}]}``; the zip is a number or a string, customer ids are numbers,
strings, null or missing, and some texts are null or truncated.  Documents
are parsed once into VARIANT values inside the JVM; fields are then pulled
out one at a time, so one odd value never spoils the rest of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from frameweave.functions.parsing import collapse_whitespace, parse_long
from frameweave.operators.fields import drop_fields, rename_field, select_fields
from frameweave.operators.graph import connected_components
from frameweave.operators.joins import join_same_key
from frameweave.operators.nested import (
    json_kind,
    json_text,
    json_object_rows,
    parse_json_rows,
    relationalize,
    select_from_collection,
    select_from_documents,
)
from frameweave.operators.rows import filter_records
from frameweave.operators.schema import resolve_choice
from frameweave.plans.orders import (
    LATEST_ORDER_VERSIONS_SQL,
    is_essential,
    latest_order_versions,
    order_feed,
    typed_latest_orders,
    typed_orders,
)
from frameweave.plans.sqltext import long_of
from frameweave.session import scratch_path
from frameweave.sources.files import read_table_file


def zip_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "zip_customers")


def zip_documents(texts: DataFrame) -> DataFrame:
    """Documents that parse as JSON objects, with the fields the jobs use.

    Returns ``zip_text`` (the zip as text), ``zip`` (read as an integer) and
    ``customers``, an array of ``(address, id_text, id, since)`` structs
    (null when the array is null or absent), one row per document, repeats
    kept.
    """
    docs = json_object_rows(texts.select("json"), "json")
    zip_v = F.try_variant_get("_doc", "$.zip", "variant")
    elems = F.try_variant_get("_doc", "$.customers", "array<variant>")

    def element(e: F.Column) -> F.Column:
        id_text = json_text(F.try_variant_get(e, "$.id", "variant"))
        return F.struct(
            json_text(F.try_variant_get(e, "$.address", "variant")).alias("address"),
            id_text.alias("id_text"),
            parse_long(id_text).alias("id"),
            F.try_variant_get(e, "$.since", "bigint").alias("since"),
        )

    return select_from_documents(docs, [
        json_text(zip_v).alias("zip_text"),
        parse_long(json_text(zip_v)).alias("zip"),
        F.transform(elems, element).alias("customers"),
    ])


def customer_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer element of every document: zip, id, address (raw)."""
    docs = zip_documents(zip_texts(spark, data_dir))
    return docs.select("zip", F.explode("customers").alias("c")).select(
        "zip", F.col("c.id").alias("customer_id"), F.col("c.address").alias("address")
    )


# SQL: documents that parse as JSON objects, with one row per customer element.
DOCS_SQL = "SELECT json FROM zip_customers WHERE json_valid(json) AND json_type(json) = 'OBJECT'"
ENTRIES_SQL = f"""
SELECT {long_of("json_extract_string(d.json, '$.zip')")} AS zip,
       {long_of("json_extract_string(e.value, '$.id')")} AS customer_id,
       json_extract_string(e.value, '$.address') AS address
FROM ({DOCS_SQL}) d,
     LATERAL unnest(CASE WHEN json_type(d.json, '$.customers') = 'ARRAY'
                         THEN CAST(json_extract(d.json, '$.customers') AS JSON[]) END) AS e(value)
"""


def parse_zip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document column as a nested table whose schema is inferred from all documents.

    Zip and customer id hold numbers and strings, so they come back as text
    (a number's digits or a string's content); fields are sorted by name.
    """
    return parse_json_rows(zip_texts(spark, data_dir), "json")


PARSE_ZIP_DOCUMENTS_SQL = f"""
SELECT CASE WHEN json_type(json, '$.customers') = 'ARRAY' THEN
         list_transform(CAST(json_extract(json, '$.customers') AS JSON[]),
           lambda e: {{'address': json_extract_string(e, '$.address'), 'id': json_extract_string(e, '$.id'),
                  'since': TRY_CAST(json_extract_string(e, '$.since') AS BIGINT)}}) END AS customers,
       json_extract_string(json, '$.zip') AS zip
FROM ({DOCS_SQL})
"""


def customers_in_essential_zips(spark: SparkSession, data_dir: str, staging_path: str | None = None) -> DataFrame:
    """Customer entries of zip documents whose zip has at least one essential order.

    Retype the feed by the mapping, keep essential orders, take their
    distinct zips (a document counts once however many orders match), join
    the parsed documents to them and drop the duplicate ``.zip`` key,
    normalise the customers array into a child table, rename its columns,
    drop the link columns and resolve the id to text.  The zip set has no
    cheap size bound, so the join is left to adaptive execution, which
    broadcasts it when its measured size is small.
    """
    orders = typed_orders(order_feed(spark, data_dir))
    essential = filter_records(orders, is_essential())
    zips = select_fields(essential, ["zip"]).where(F.col("zip").isNotNull()).distinct()
    docs = resolve_choice(parse_json_rows(zip_texts(spark, data_dir), "json"), [("zip", "cast:long")])
    joined = join_same_key(docs, zips, "zip", "zip")
    pruned = drop_fields(joined, "`.zip`")
    staging = staging_path or scratch_path(spark, "customers_in_essential_zips")
    tables = relationalize(pruned, "root", staging)
    child = select_from_collection(tables, "root_customers")
    renamed = rename_field(rename_field(child, "`customers.val.address`", "address"), "`customers.val.id`", "cust_id")
    cleaned = select_fields(renamed, ["address", "cust_id"])
    return resolve_choice(cleaned, [("cust_id", "cast:string")])


CUSTOMERS_IN_ESSENTIAL_ZIPS_SQL = f"""
WITH ez AS (SELECT DISTINCT {long_of('zipcode')} AS zip FROM order_feed WHERE essential_item = 'YES'),
d AS (SELECT json, {long_of("json_extract_string(json, '$.zip')")} AS zip FROM ({DOCS_SQL}))
SELECT json_extract_string(e.value, '$.address') AS address, json_extract_string(e.value, '$.id') AS cust_id
FROM d JOIN ez ON d.zip = ez.zip,
     LATERAL unnest(CASE WHEN json_type(d.json, '$.customers') = 'ARRAY'
                         THEN CAST(json_extract(d.json, '$.customers') AS JSON[]) END) AS e(value)
"""


def zip_documents_root_table(spark: SparkSession, data_dir: str, staging_path: str | None = None) -> DataFrame:
    """The root table of the normalised zip documents.

    ``zip`` is the document's zip as text; ``customers`` is the link to the
    ``root_customers`` child table: null exactly when the array is null or
    absent, unique per document row otherwise (an empty array gets a link
    with no child rows).
    """
    docs = parse_json_rows(zip_texts(spark, data_dir), "json")
    staging = staging_path or scratch_path(spark, "zip_documents")
    return select_fields(relationalize(docs, "root", staging)["root"], ["zip", "customers"])


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per customer id over all documents.

    ``address`` is the smallest normalised address (white space trimmed and
    collapsed), ``n_addresses`` the number of distinct ones, ``zip`` the
    smallest zip the customer is listed under.
    """
    entries = customer_entries(spark, data_dir).where(F.col("customer_id").isNotNull())
    return entries.withColumn("addr", collapse_whitespace("address")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min("addr").alias("address"),
        F.count_distinct("addr").alias("n_addresses"),
        F.min("zip").alias("zip"),
    )


CUSTOMER_DIRECTORY_SQL = f"""
WITH e AS (SELECT zip, customer_id,
             regexp_replace(regexp_replace(address, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS addr
           FROM ({ENTRIES_SQL}) WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS n_entries, min(addr) AS address, count(DISTINCT addr) AS n_addresses,
       min(zip) AS zip
FROM e GROUP BY customer_id
"""


def order_shipping_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order with the address that the zip documents list for its customer under its zip.

    Addresses are reduced to one row per customer and zip before the join, so
    no order multiplies: the smallest one, and how many distinct ones there are.
    """
    entries = customer_entries(spark, data_dir).where("customer_id is not null and zip is not null and address is not null")
    listed = entries.groupBy("customer_id", "zip").agg(
        F.min("address").alias("address"), F.count_distinct("address").alias("n_addresses")
    )
    orders = typed_latest_orders(latest_order_versions(order_feed(spark, data_dir))).select("order_id", "customer_id", "zip")
    return orders.join(listed, ["customer_id", "zip"], "left").select(
        "order_id", "customer_id", "zip", "address", F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses")
    )


ORDER_SHIPPING_LIST_SQL = f"""
WITH listed AS (SELECT zip, customer_id, min(address) AS address, count(DISTINCT address) AS n_addresses FROM ({ENTRIES_SQL}) GROUP BY ALL)
SELECT o.order_id, o.customer_id, o.zip, l.address, coalesce(l.n_addresses, 0) AS n_addresses
FROM ({LATEST_ORDER_VERSIONS_SQL}) o LEFT JOIN listed l ON o.customer_id = l.customer_id AND o.zip = l.zip
"""


def orders_without_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (order_id, customer_id) pairs whose customer appears in no zip document.

    The feed side is deduplicated before the anti-join; the known-customer
    set is a distinct key set, and adaptive execution splits the partition
    of the wholesale account if it is skewed.
    """
    known = customer_entries(spark, data_dir).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    orders = (
        order_feed(spark, data_dir)
        .select(parse_long("order_id").alias("order_id"), parse_long("customer_id").alias("customer_id"))
        .where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    return orders.join(known, "customer_id", "left_anti").select("order_id", "customer_id")


ORDERS_WITHOUT_KNOWN_CUSTOMER_SQL = f"""
WITH o AS (SELECT DISTINCT {long_of('order_id')} AS order_id, {long_of('customer_id')} AS customer_id
           FROM order_feed),
k AS (SELECT DISTINCT customer_id FROM ({ENTRIES_SQL}) WHERE customer_id IS NOT NULL)
SELECT order_id, customer_id FROM o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM k)
"""


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers listed under at least two distinct zips, with the sorted zip list."""
    pairs = (
        customer_entries(spark, data_dir)
        .where(F.col("customer_id").isNotNull() & F.col("zip").isNotNull())
        .select("customer_id", "zip")
        .distinct()
    )
    per = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_zips"), F.sort_array(F.collect_list("zip")).alias("zips")
    )
    return per.where(F.col("n_zips") >= 2)


CUSTOMER_MOVES_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, zip FROM ({ENTRIES_SQL})
           WHERE customer_id IS NOT NULL AND zip IS NOT NULL)
SELECT customer_id, count(*) AS n_zips, list_sort(list(zip)) AS zips FROM p
GROUP BY customer_id HAVING count(*) >= 2
"""


def zip_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct customers per zip, in one aggregation.

    Each document contributes one row for its first element (or one row
    with no element when the array is null or empty), so documents are
    counted on the same rows as the customers.
    """
    docs = zip_documents(zip_texts(spark, data_dir)).where(F.col("zip").isNotNull())
    rows = docs.select("zip", F.posexplode_outer("customers").alias("pos", "c"))
    return rows.groupBy("zip").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("n_documents"),
        F.count_distinct(F.col("c.id")).alias("n_customers"),
    )


ZIP_CUSTOMER_COUNTS_SQL = f"""
WITH d AS (SELECT {long_of("json_extract_string(json, '$.zip')")} AS zip FROM ({DOCS_SQL})),
e AS (SELECT zip, customer_id FROM ({ENTRIES_SQL}))
SELECT zip, (SELECT count(*) FROM d d2 WHERE d2.zip = z.zip) AS n_documents,
       (SELECT count(DISTINCT customer_id) FROM e WHERE e.zip = z.zip) AS n_customers
FROM (SELECT DISTINCT zip FROM d WHERE zip IS NOT NULL) z
"""


def customer_zip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of zips linked through customers listed under several of them.

    Each customer links its zips as a star around its smallest zip (never
    all pairs); connected components then close the relation transitively.
    Every document zip gets its cluster's smallest zip and the cluster size.
    """
    entries = customer_entries(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("zip").isNotNull())
    pairs = entries.select("customer_id", "zip").distinct()
    centre = pairs.groupBy("customer_id").agg(F.min("zip").alias("centre"))
    edges = pairs.join(centre, "customer_id").where(F.col("zip") != F.col("centre")).select(
        F.col("zip").alias("src"), F.col("centre").alias("dst")
    )
    components = connected_components(edges)
    zips = zip_documents(zip_texts(spark, data_dir)).select("zip").where(F.col("zip").isNotNull()).distinct()
    labelled = zips.join(components.withColumnRenamed("node", "zip"), "zip", "left").select(
        "zip", F.coalesce("component", "zip").alias("cluster")
    )
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select("zip", "cluster", "size")


CUSTOMER_ZIP_CLUSTERS_SQL = f"""
WITH RECURSIVE z AS (SELECT DISTINCT {long_of("json_extract_string(json, '$.zip')")} AS zip FROM ({DOCS_SQL})),
p AS (SELECT DISTINCT customer_id, zip FROM ({ENTRIES_SQL}) WHERE customer_id IS NOT NULL AND zip IS NOT NULL),
e AS (SELECT DISTINCT a.zip AS a, b.zip AS b FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.zip <> b.zip),
reach(zip, other) AS (SELECT zip, zip FROM z WHERE zip IS NOT NULL
                      UNION SELECT r.zip, e.b FROM reach r JOIN e ON r.other = e.a),
c AS (SELECT zip, min(other) AS cluster FROM reach GROUP BY zip)
SELECT zip, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM c
"""


def json_field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON types each field of the documents holds, counted per document or element.

    Paths are ``zip`` and ``customers`` per document and ``customers[].id``,
    ``customers[].address`` and ``customers[].since`` per element; a missing
    key counts as 'absent'.  One pass, partially aggregated.
    """
    docs = json_object_rows(zip_texts(spark, data_dir).select("json"), "json")

    def tag(path: str, v: F.Column) -> F.Column:
        return F.struct(F.lit(path).alias("path"), json_kind(v).alias("json_type"))

    doc_tags = F.array(
        tag("zip", F.try_variant_get("_doc", "$.zip", "variant")),
        tag("customers", F.try_variant_get("_doc", "$.customers", "variant")),
    )
    elems = F.coalesce(F.try_variant_get("_doc", "$.customers", "array<variant>"), F.array())
    elem_tags = F.flatten(
        F.transform(
            elems,
            lambda e: F.array(
                tag("customers[].id", F.try_variant_get(e, "$.id", "variant")),
                tag("customers[].address", F.try_variant_get(e, "$.address", "variant")),
                tag("customers[].since", F.try_variant_get(e, "$.since", "variant")),
            ),
        )
    )
    tags = docs.select(F.explode(F.concat(doc_tags, elem_tags)).alias("t")).select("t.*")
    return tags.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("n_values"))


def _duck_kind(expr: str) -> str:
    t = f"json_type({expr})"
    return (
        f"CASE WHEN {expr} IS NULL THEN 'absent' WHEN {t} = 'NULL' THEN 'null' WHEN {t} = 'VARCHAR' THEN 'string' "
        f"WHEN {t} = 'ARRAY' THEN 'array' WHEN {t} = 'OBJECT' THEN 'object' WHEN {t} = 'BOOLEAN' THEN 'boolean' "
        f"ELSE 'number' END"
    )


JSON_FIELD_TYPE_PROFILE_SQL = f"""
WITH d AS ({DOCS_SQL}),
el AS (SELECT e.value AS e FROM d, LATERAL unnest(CASE WHEN json_type(d.json, '$.customers') = 'ARRAY'
                         THEN CAST(json_extract(d.json, '$.customers') AS JSON[]) END) AS e(value)),
t AS (
  SELECT 'zip' AS path, {_duck_kind("json_extract(json, '$.zip')")} AS json_type FROM d
  UNION ALL SELECT 'customers', {_duck_kind("json_extract(json, '$.customers')")} FROM d
  UNION ALL SELECT 'customers[].id', {_duck_kind("json_extract(e, '$.id')")} FROM el
  UNION ALL SELECT 'customers[].address', {_duck_kind("json_extract(e, '$.address')")} FROM el
  UNION ALL SELECT 'customers[].since', {_duck_kind("json_extract(e, '$.since')")} FROM el)
SELECT path, json_type, count(*) AS n_values FROM t GROUP BY ALL
"""


def orders_outside_customer_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders shipped to a zip under which their (known) customer is not listed.

    An address cross-check between the feed and the documents: distinct
    (order_id, customer_id, zip) of the feed, with all three readable as
    integers, whose customer appears in some document but never under that
    zip.  The known customers have no bound, so they are never broadcast.
    Repeats go last and by the whole row: grouped where the joins leave them,
    all orders of the busy wholesale account would be held in one task's memory.
    """
    listed = (
        customer_entries(spark, data_dir)
        .where(F.col("customer_id").isNotNull() & F.col("zip").isNotNull())
        .select("customer_id", "zip")
        .distinct()
    )
    known = listed.select("customer_id").distinct()
    orders = (
        order_feed(spark, data_dir)
        .select(
            parse_long("order_id").alias("order_id"),
            parse_long("customer_id").alias("customer_id"),
            parse_long("zipcode").alias("zip"),
        )
        .where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("zip").isNotNull())
    )
    return (
        orders.join(listed, ["customer_id", "zip"], "left_anti")
        .join(known.hint("merge"), "customer_id", "left_semi")
        .select("order_id", "customer_id", "zip")
        .repartition("order_id", "customer_id", "zip")
        .distinct()
    )


ORDERS_OUTSIDE_CUSTOMER_ZIPS_SQL = f"""
WITH l AS (SELECT DISTINCT customer_id, zip FROM ({ENTRIES_SQL}) WHERE customer_id IS NOT NULL AND zip IS NOT NULL),
o AS (SELECT DISTINCT {long_of('order_id')} AS order_id, {long_of('customer_id')} AS customer_id,
                      {long_of('zipcode')} AS zip FROM order_feed)
SELECT order_id, customer_id, zip FROM o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND zip IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM l)
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.customer_id = o.customer_id AND l.zip = o.zip)
"""
