"""Jobs over warehouse stock payloads: one JSON object of produce counts per row.

Counts arrive mostly as quoted numbers (``"kiwi":"325"``), sometimes
unquoted, ``"N/A"``, negative, empty or null; each payload also carries
``counted_at`` (ISO text) and ``recall_note`` (always null).  Payloads are
parsed once into VARIANT values; the produce entries are then read as a
text map, so any key other than the two bookkeeping fields is a produce
key and no list of produce needs to be known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from frameweave.functions.parsing import parse_long
from frameweave.operators.fields import drop_null_fields, split_fields
from frameweave.operators.nested import (
    flatten_structs,
    json_kind,
    json_object_rows,
    json_object_text,
    json_text,
    json_value,
    unbox_json,
)
from frameweave.operators.rows import row_side, split_rows
from frameweave.operators.sequences import with_previous
from frameweave.session import scratch_path
from frameweave.sources.files import read_table_file
from frameweave.sources.sinks import tap_sample, write_concurrently, write_json, write_parquet

# Payload keys that are bookkeeping, not produce.
NON_PRODUCE_KEYS = ["counted_at", "recall_note"]

PRODUCE_KEYS = [
    "apricot", "blueberry", "cherry", "fig", "guava", "kiwi", "lemon", "lime", "melon", "papaya", "peach", "plum", "quince",
]

# Bounds of the papaya split (exclusive) and the names of its two sides.
PAPAYA_LOW = 100
PAPAYA_HIGH = 200
PAPAYA_RANGE = {"`data.papaya`": {">": PAPAYA_LOW, "<": PAPAYA_HIGH}}
SPLIT_NAMES = ("matched", "rest")
# The payload field the split reads, as text (quoted values' content, numbers' digits).
PAPAYA_SCHEMA = StructType([StructField("papaya", StringType(), True)])


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "stock_levels")


def produce_entries(v: F.Column) -> F.Column:
    """The produce entries of a parsed payload as a map of key to value text (JSON null as null)."""
    m = F.try_variant_get(v, "$", "map<string,string>")
    return F.map_filter(m, lambda k, _: ~k.isin(*NON_PRODUCE_KEYS))


def produce_count(value: F.Column) -> F.Column:
    """A produce value read as a non-negative 64-bit integer, else null."""
    n = parse_long(value)
    return F.when(n >= 0, n)


def latest_stock_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stock count of each warehouse and its total units.

    Per raw warehouse_loc, the payload with the greatest counted_at text
    (ties to the greatest payload text) wins; rows without a warehouse, a
    parsable payload or counted_at are skipped.  The winner is picked by a
    partially aggregated ``max``, and only winners are summed.
    """
    rows = stock_levels(spark, data_dir).where(F.col("warehouse_loc").isNotNull())
    parsed = rows.withColumn("_v", json_value(F.col("data")))
    counted = parsed.select(
        "warehouse_loc",
        "data",
        F.when(
            json_object_text(F.col("data"), F.col("_v")), json_text(F.try_variant_get("_v", "$.counted_at", "variant"))
        ).alias("counted_at"),
    ).where(F.col("counted_at").isNotNull())
    latest = counted.groupBy("warehouse_loc").agg(F.max(F.struct("counted_at", "data")).alias("w"))
    counts = F.filter(
        F.transform(F.map_values(produce_entries(json_value(F.col("w.data")))), produce_count),
        lambda x: x.isNotNull(),
    )
    return latest.select(
        "warehouse_loc",
        F.col("w.counted_at").alias("counted_at"),
        F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)).alias("total_units"),
        F.size(counts).cast("long").alias("n_products"),
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each warehouse's stock of each produce item changed from one count to the next.

    ``change`` is null for an item's first count; counts that can't be read
    are passed over.  Of payloads with one time and warehouse the greatest
    text counts.  Times are text, so their first ten characters, the day, keep
    their order: a busy warehouse is compared day by day.
    """
    rows = json_object_rows(stock_levels(spark, data_dir).where(F.col("warehouse_loc").isNotNull()), "data", "_v")
    time = F.try_variant_get("_v", "$.counted_at", "variant")
    counts = F.array(*(
        F.struct(F.lit(p).alias("produce"), produce_count(json_text(F.try_variant_get("_v", f"$.{p}", "variant"))).alias("units"))
        for p in PRODUCE_KEYS
    ))
    timed = rows.select("warehouse_loc", "data", F.when(json_kind(time) == "string", json_text(time)).alias("counted_at"), counts.alias("counts"))
    payloads = timed.where(F.col("counted_at").isNotNull()).groupBy("warehouse_loc", "counted_at").agg(
        F.max(F.struct("data", "counts")).alias("payload")
    )
    items = payloads.select("warehouse_loc", "counted_at", F.inline("payload.counts")).where(F.col("units").isNotNull())
    compared = with_previous(items, ["warehouse_loc", "produce"], "counted_at", F.substring("counted_at", 1, 10), "units", "before")
    return compared.select("warehouse_loc", "produce", "counted_at", "units", (F.col("units") - F.col("before")).alias("change"))


# SQL: parsed payloads with one row per produce entry (key k, text value x).
_PAYLOADS_SQL = "SELECT * FROM stock_levels WHERE json_valid(data) AND json_type(data) = 'OBJECT'"
_ENTRIES_SQL = f"""
SELECT s.warehouse_loc, s.data, k, json_extract_string(s.data, '$."' || k || '"') AS x
FROM ({_PAYLOADS_SQL}) s, LATERAL unnest(json_keys(s.data)) AS t(k)
WHERE k NOT IN ('counted_at', 'recall_note')
"""


def _count_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim({x}, ' ') AS BIGINT) >= 0 "
        f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END)"
    )


LATEST_STOCK_PER_WAREHOUSE_SQL = f"""
WITH p AS (SELECT warehouse_loc, data, json_extract_string(data, '$.counted_at') AS counted_at
           FROM ({_PAYLOADS_SQL}) WHERE warehouse_loc IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY warehouse_loc ORDER BY counted_at DESC, data DESC) AS rn
                     FROM p WHERE counted_at IS NOT NULL) WHERE rn = 1),
e AS (SELECT w.warehouse_loc, {_count_sql("json_extract_string(w.data, '$.\"' || k || '\"')")} AS c
      FROM w, LATERAL unnest(json_keys(w.data)) AS t(k) WHERE k NOT IN ('counted_at', 'recall_note'))
SELECT w.warehouse_loc, w.counted_at, coalesce(sum(e.c), 0)::BIGINT AS total_units, count(e.c) AS n_products
FROM w LEFT JOIN e USING (warehouse_loc) GROUP BY w.warehouse_loc, w.counted_at
"""


STOCK_MOVEMENTS_SQL = f"""
WITH p AS (SELECT warehouse_loc, json_extract_string(data, '$.counted_at') AS counted_at, max(data) AS data
           FROM ({_PAYLOADS_SQL}) WHERE warehouse_loc IS NOT NULL AND json_type(data, '$.counted_at') = 'VARCHAR' GROUP BY ALL),
e AS (SELECT warehouse_loc, k AS produce, counted_at, {_count_sql("json_extract_string(data, '$.' || k)")} AS units
      FROM p, unnest({PRODUCE_KEYS}) AS t(k))
SELECT warehouse_loc, produce, counted_at, units,
       units - lag(units) OVER (PARTITION BY warehouse_loc, produce ORDER BY counted_at) AS change
FROM e WHERE units IS NOT NULL
"""


def stock_totals_by_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per produce key over all parsed payloads: readable counts, their total, unreadable values.

    Repeated rows count each time; one pass, partially aggregated per key.
    Totals that overflow 64 bits come back null instead of failing the job.
    """
    parsed = stock_levels(spark, data_dir).withColumn("_v", json_value(F.col("data")))
    entries = parsed.select(
        F.explode(F.when(json_object_text(F.col("data"), F.col("_v")), produce_entries(F.col("_v")))).alias(
            "produce", "value"
        )
    ).withColumn("n", produce_count(F.col("value")))
    return entries.groupBy("produce").agg(
        F.count("n").alias("n_counts"),
        F.when(F.count("n") == 0, F.lit(0).cast("long")).otherwise(F.try_sum("n")).alias("total_units"),
        F.count_if(F.col("n").isNull()).alias("n_unreadable"),
    )


STOCK_TOTALS_BY_PRODUCE_SQL = f"""
WITH e AS (SELECT k AS produce, {_count_sql('x')} AS n FROM ({_ENTRIES_SQL}))
SELECT produce, count(n) AS n_counts, coalesce(sum(n), 0)::BIGINT AS total_units,
       count(*) FILTER (WHERE n IS NULL) AS n_unreadable
FROM e GROUP BY produce
"""


def flattened_stock(spark: SparkSession, data_dir: str, schema: StructType | None = None) -> DataFrame:
    """Stock rows with the payload parsed and flattened to ``data.<key>`` columns.

    Without a schema it is inferred from all rows; with one, only its fields are read.
    """
    return flatten_structs(unbox_json(stock_levels(spark, data_dir), "data", schema))


def split_stock_rows(flat: DataFrame) -> dict[str, DataFrame]:
    """Split flattened stock rows on ``PAPAYA_LOW < papaya < PAPAYA_HIGH`` (papaya read as an integer).

    Rows with a missing or unreadable papaya go to the second side, so the
    two sides partition the input.
    """
    return split_rows(flat, PAPAYA_RANGE, *SPLIT_NAMES)


def stock_rows_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two sides of the papaya split, labelled, as one table: warehouse_loc, papaya text, side.

    Every row is labelled in one scan.  Only the papaya field is read from
    each payload, so no inference pass is needed.
    """
    flat = flattened_stock(spark, data_dir, PAPAYA_SCHEMA)
    return flat.select(
        "warehouse_loc",
        F.col("`data.papaya`").cast("string").alias("papaya"),
        row_side(flat, PAPAYA_RANGE, *SPLIT_NAMES).alias("side"),
    )


def _papaya_sql() -> str:
    pap = "json_extract_string(data, '$.papaya')"
    v = f"(CASE WHEN regexp_full_match(trim({pap}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({pap}, ' ') AS BIGINT) END)"
    return f"""
SELECT warehouse_loc,
       CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN {pap} END AS papaya,
       CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' AND {v} > {PAPAYA_LOW} AND {v} < {PAPAYA_HIGH}
            THEN 'matched' ELSE 'rest' END AS side
FROM stock_levels
"""


STOCK_ROWS_SPLIT_SQL = _papaya_sql()


def stock_payload_cleanup(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Open the payloads, prune them, split them, tap a sample and export them.

    Parse each payload into a struct (schema inferred from all rows) and
    flatten it to ``data.<key>`` columns, written once as Parquet so no
    later step parses JSON again; drop fields that are null in every row
    (``recall_note``); split the columns into counts and bookkeeping and the
    rows on the papaya bounds; write a one-record sample of the earliest
    count to a side folder; export the cleaned table as JSON.  Returns the
    export read back.
    """
    out = output_dir or scratch_path(spark, "stock_cleanup")
    write_parquet(flattened_stock(spark, data_dir), f"{out}/flattened")
    cleaned = drop_null_fields(spark.read.parquet(f"{out}/flattened"))
    produce = [c for c in cleaned.columns if c.startswith("data.") and c.split(".", 1)[1] not in NON_PRODUCE_KEYS]
    by_column = split_fields(cleaned, [f"`{c}`" for c in produce], "counts", "bookkeeping", keep=["warehouse_loc"])
    by_row = split_stock_rows(cleaned) if "data.papaya" in cleaned.columns else {}
    order = (
        [F.col("`data.counted_at`").asc_nulls_last(), F.col("warehouse_loc").asc_nulls_last()]
        if "data.counted_at" in cleaned.columns
        else None
    )
    writes = [(lambda n=n, p=p: write_json(p, f"{out}/{n}")) for n, p in {**by_column, **by_row}.items()]
    writes.append(lambda: write_json(tap_sample(cleaned, f"{out}/sample", 1, order), f"{out}/cleaned"))
    write_concurrently(*writes)
    return spark.read.schema(cleaned.schema).json(f"{out}/cleaned")
