"""Jobs over the order feed: typing, validation, deduplication, versions, rollups.

The feed arrives as five text columns (order_id, customer_id,
essential_item, timestamp, zipcode), untrimmed and unvalidated, with exact
repeats, late rows and corrected versions of some orders.  Every job reads
only the columns it needs from Parquet, filters before it shuffles and
aggregates partially on each task, so the wholesale account that owns a
tenth of all rows and the handful of very busy zip codes never land in a
single task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BooleanType, StructField

from frameweave import paths as P
from frameweave.functions.parsing import epoch_seconds, parse_long, utc_day
from frameweave.operators.fields import apply_mapping
from frameweave.operators.rows import filter_records, map_records
from frameweave.operators.upserts import merge_into_parts, read_parts
from frameweave.operators.versions import latest_by_key, merge_latest, upsert_keyed_table
from frameweave.plans.sqltext import day_of, epoch_of, long_of
from frameweave.session import scratch_path
from frameweave.sources.files import read_table_file
from frameweave.sources.sinks import write_concurrently, write_parquet, write_partitioned

FEED_COLUMNS = ["order_id", "customer_id", "essential_item", "timestamp", "zipcode"]

# The retyping of the feed: (source, source type, target, target type).
ORDER_MAPPING = [
    ("order_id", "String", "order_id", "Long"),
    ("customer_id", "String", "customer_id", "Long"),
    ("essential_item", "String", "essential_item", "String"),
    ("timestamp", "String", "timestamp", "Long"),
    ("zipcode", "String", "zip", "Long"),
]

# The zip code that ships next-day air unless a caller picks another.
NEXT_DAY_AIR_ZIP = 75034

# Fraction of rows kept by the feed sample, and its seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20231

# Rows that one task groups in memory: about 600 bytes each.
GROUPED_ROWS_PER_TASK = 500_000


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_file(spark, data_dir, "order_feed")


def typed_orders(feed: DataFrame) -> DataFrame:
    """The feed retyped by ``ORDER_MAPPING``: ids, time and zip read strictly as integers."""
    return apply_mapping(feed, ORDER_MAPPING)


def is_essential() -> F.Column:
    """An order is essential when essential_item is exactly 'YES' (case and spaces matter)."""
    return F.col("essential_item") == F.lit("YES")


# --- row-level jobs ----------------------------------------------------------------------


def essential_orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retype the feed by the field mapping and keep the essential orders.

    The filter is on an unchanged text column, so Catalyst pushes it into the
    Parquet scan ahead of the casts.
    """
    return filter_records(typed_orders(order_feed(spark, data_dir)), is_essential())


TYPED_ORDERS_SQL = f"""
SELECT {long_of('order_id')} AS order_id, {long_of('customer_id')} AS customer_id,
       essential_item, {long_of('timestamp')} AS "timestamp", {long_of('zipcode')} AS zip
FROM order_feed
"""

ESSENTIAL_ORDERS_TYPED_SQL = TYPED_ORDERS_SQL + "WHERE essential_item = 'YES'\n"


def flag_next_day_air(spark: SparkSession, data_dir: str, zip_code: int = NEXT_DAY_AIR_ZIP) -> DataFrame:
    """Retype the feed and flag orders shipping to ``zip_code`` for next-day air.

    The flag is true for that zip and null (never false) otherwise.  It is a
    plain Column expression, so the whole job is one code-generated stage.
    """
    typed = typed_orders(order_feed(spark, data_dir))
    return typed.withColumn("next_day_air", F.when(F.col("zip") == F.lit(zip_code), F.lit(True)))


FLAG_NEXT_DAY_AIR_SQL = f"""
SELECT {long_of('order_id')} AS order_id, {long_of('customer_id')} AS customer_id,
       essential_item, {long_of('timestamp')} AS "timestamp", {long_of('zipcode')} AS zip,
       CASE WHEN {long_of('zipcode')} = {NEXT_DAY_AIR_ZIP} THEN true END AS next_day_air
FROM order_feed
"""


# Changes to ``ORDER_MAPPING`` that are mistakes: the entry they replace, and what stands there instead.
FAULTY_MAPPINGS = {
    "wrong_source_type": ("customer_id", ("customer_id", "Long", "customer_id", "Long")),
    "unknown_path": ("zipcode", ("zip_code", "String", "zip", "Long")),
    "duplicate_target": ("customer_id", ("customer_id", "String", "order_id", "Long")),
    "target_within_target": ("customer_id", ("customer_id", "String", "order_id.customer", "Long")),
}


def apply_mapping_errors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the feed under the right mapping and under each faulty one; report what stops which job.

    A faulty mapping fails when it is applied, before Spark reads or writes a
    row, so only the right one leaves a table in ``output_dir``.  Returns one
    row per mapping with the field at fault and the error's text.
    """
    out = output_dir or scratch_path(spark, "mapped_orders")
    feed = order_feed(spark, data_dir)
    mappings = {"valid": ORDER_MAPPING} | {
        name: [changed if entry[0] == replaced else entry for entry in ORDER_MAPPING]
        for name, (replaced, changed) in FAULTY_MAPPINGS.items()
    }
    found = []
    for name, mapping in mappings.items():
        try:
            write_parquet(apply_mapping(feed, mapping), f"{out}/{name}")
            found.append((name, False, None, None))
        except (KeyError, TypeError, ValueError) as error:
            found.append((name, True, P.split_path(error.field)[0], error.args[0]))
    return spark.createDataFrame(found, "mapping string, fails boolean, culprit string, message string")


def repair_order(record: dict) -> dict:
    """Mend the fields of a feed record and mark it as ``repaired`` if any of them changed.

    Spaces around values go without a mark.  Mended are a ``C-`` before a
    customer's digits, times in milliseconds or as UTC text, the last four
    digits of a long zip code, and other spellings of YES and NO.
    """
    record = {name: value and value.strip(" ") for name, value in record.items()}
    mended = dict(record)
    if re.fullmatch(r"C-[0-9]+", record["customer_id"] or ""):
        mended["customer_id"] = record["customer_id"][2:]
    time = record["timestamp"] or ""
    if re.fullmatch(r"[0-9]{13}", time):
        mended["timestamp"] = str(int(time) // 1000)
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", time):
        try:
            moment = datetime.strptime(time, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
            mended["timestamp"] = str(int(moment.timestamp()))
        except ValueError:
            pass  # no such day or hour
    if re.fullmatch(r"[0-9]{5}-[0-9]{4}", record["zipcode"] or ""):
        mended["zipcode"] = record["zipcode"][:5]
    for answer in ("YES", "NO"):
        if (record["essential_item"] or "").encode().upper() in (answer.encode(), answer[:1].encode()):
            mended["essential_item"] = answer
    if mended != record:
        mended["repaired"] = True
    return mended


def repair_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row mended by ``repair_order`` and typed; ``repaired`` is true for mended rows and null for others."""
    mended = map_records(order_feed(spark, data_dir).select(*FEED_COLUMNS), repair_order, [StructField("repaired", BooleanType())])
    return apply_mapping(mended, [*ORDER_MAPPING, ("repaired", "boolean", "repaired", "boolean")])


REPAIR_ORDER_RECORDS_SQL = f"""
WITH trimmed AS (SELECT trim(order_id, ' ') AS o, trim(customer_id, ' ') AS c, trim(essential_item, ' ') AS e,
                        trim("timestamp", ' ') AS t, trim(zipcode, ' ') AS z FROM order_feed),
mended AS (
  SELECT *, CASE WHEN regexp_full_match(c, 'C-[0-9]+') THEN c[3:] ELSE c END AS c2,
    CASE WHEN regexp_full_match(e, '[Yy]([Ee][Ss])?') THEN 'YES' WHEN regexp_full_match(e, '[Nn][Oo]?') THEN 'NO' ELSE e END AS e2,
    CASE WHEN regexp_full_match(t, '[0-9]{{13}}') THEN (t::BIGINT // 1000)::VARCHAR
         WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
              THEN coalesce(epoch(TRY_CAST(t[:19] AS TIMESTAMP))::BIGINT::VARCHAR, t) ELSE t END AS t2,
    CASE WHEN regexp_full_match(z, '[0-9]{{5}}-[0-9]{{4}}') THEN z[:5] ELSE z END AS z2 FROM trimmed)
SELECT {long_of('o')} AS order_id, {long_of('c2')} AS customer_id, e2 AS essential_item, {long_of('t2')} AS "timestamp",
  {long_of('z2')} AS zip, CASE WHEN c2 <> c OR e2 <> e OR t2 <> t OR z2 <> z THEN true END AS repaired
FROM mended
"""


def sample_order_feed(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``.

    Repeatable with the same seed on the same input; no shuffle.
    """
    return order_feed(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


def validation_reason() -> F.Column:
    """The first failing check of a raw feed row, or null when all pass.

    Checks in column order: order_id and customer_id read as integers,
    essential_item exactly 'YES' or 'NO', timestamp and zipcode read as
    integers.
    """
    return (
        F.when(parse_long("order_id").isNull(), "order_id")
        .when(parse_long("customer_id").isNull(), "customer_id")
        .when(~F.coalesce(F.col("essential_item").isin("YES", "NO"), F.lit(False)), "essential_item")
        .when(parse_long("timestamp").isNull(), "timestamp")
        .when(parse_long("zipcode").isNull(), "zipcode")
    )


def quarantine_bad_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the feed: typed clean rows to one table, failing rows with a reason to a quarantine.

    The feed is scanned once: every row is written with its reason to a
    ``validated`` folder, and both the ``clean`` table (passing rows, typed)
    and the ``quarantine`` folder (failing rows, raw, with reason) are
    derived from that copy.  Returns the validated rows read back.
    """
    out = output_dir or scratch_path(spark, "quarantine_bad_orders")
    validated = order_feed(spark, data_dir).select(*FEED_COLUMNS, validation_reason().alias("reason"))
    write_parquet(validated, f"{out}/validated")
    staged = spark.read.parquet(f"{out}/validated")
    write_concurrently(
        lambda: write_parquet(typed_orders(staged.where(F.col("reason").isNull())), f"{out}/clean"),
        lambda: write_parquet(staged.where(F.col("reason").isNotNull()), f"{out}/quarantine"),
    )
    return staged


QUARANTINE_BAD_ORDERS_SQL = f"""
SELECT order_id, customer_id, essential_item, "timestamp", zipcode,
  CASE WHEN {long_of('order_id')} IS NULL THEN 'order_id'
       WHEN {long_of('customer_id')} IS NULL THEN 'customer_id'
       WHEN essential_item IS NULL OR essential_item NOT IN ('YES', 'NO') THEN 'essential_item'
       WHEN {long_of('"timestamp"')} IS NULL THEN 'timestamp'
       WHEN {long_of('zipcode')} IS NULL THEN 'zipcode' END AS reason
FROM order_feed
"""


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per first failing validation check (``reason`` null for rows that pass).

    One pass over the feed, partially aggregated into at most six groups.
    """
    reasons = order_feed(spark, data_dir).select(validation_reason().alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


QUARANTINE_REASON_COUNTS_SQL = f"SELECT reason, count(*) AS n_rows FROM ({QUARANTINE_BAD_ORDERS_SQL}) GROUP BY reason"


# --- duplicates and versions ---------------------------------------------------------------


def dedupe_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact repeated rows, comparing all five raw columns (nulls equal).

    Spark deduplicates on each task first, then once more after a shuffle on
    all five columns, which spreads even the hottest customer evenly.
    """
    return order_feed(spark, data_dir).select(*FEED_COLUMNS).dropDuplicates()


DEDUPE_ORDER_FEED_SQL = """
SELECT DISTINCT order_id, customer_id, essential_item, "timestamp", zipcode FROM order_feed
"""


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered in more than one differing version.

    A version is a distinct raw row; versions of one order_id are counted
    after a single shuffle on order_id, which both aggregations reuse.  Nearly
    every row is a group of its own, so the number of tasks follows that of the rows.
    """
    feed = order_feed(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(feed.count() / GROUPED_ROWS_PER_TASK))
    by_order = feed.where(F.col("order_id").isNotNull()).repartition(tasks, "order_id")
    versions = by_order.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_order = versions.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("n").alias("n_rows")
    )
    return per_order.where(F.col("n_versions") >= 2)


ORDER_CORRECTIONS_SQL = """
WITH v AS (SELECT order_id, customer_id, essential_item, "timestamp", zipcode, count(*) AS n
           FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, count(*) AS n_versions, sum(n)::BIGINT AS n_rows FROM v
GROUP BY order_id HAVING count(*) >= 2
"""


def latest_order_versions(feed: DataFrame) -> DataFrame:
    """The keyed table of latest versions: one row per order_id read as an integer.

    Ranked by timestamp read as an integer (null lowest), then essential_item,
    zipcode and customer_id as raw text (null lowest).  The raw ranking
    columns are kept so later batches can be merged into the table.
    """
    return latest_by_key(
        feed.select(parse_long("order_id").alias("order_id"), *FEED_COLUMNS[1:]),
        "order_id",
        [
            ("timestamp", parse_long("timestamp")),
            ("essential_item", F.col("essential_item")),
            ("zipcode", F.col("zipcode")),
            ("customer_id", F.col("customer_id")),
        ],
    )


VERSION_ORDER = ["timestamp", "essential_item", "zipcode", "customer_id"]


def merge_order_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw feed rows into the keyed table of latest versions.

    The batch is reduced to one version per order first; into an empty table
    that is the whole merge.
    """
    versions = latest_order_versions(batch)
    return versions if current is None else merge_latest(current, versions, "order_id", VERSION_ORDER)


def typed_latest_orders(versions: DataFrame) -> DataFrame:
    """The keyed table as typed columns: order_id, customer_id, essential_item, timestamp, zip."""
    return versions.select(
        "order_id",
        parse_long("customer_id").alias("customer_id"),
        "essential_item",
        F.col("timestamp"),
        parse_long("zipcode").alias("zip"),
    )


def order_latest_state_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the feed into a keyed table holding the latest version of every order.

    ``table_dir`` holds the keyed table across runs (a new, empty one by
    default): new orders are inserted, older versions replaced, newer ones
    kept.  The feed is merged in ``batches`` parts that each mix all times, as
    late deliveries do; any split and any order give the same table.
    """
    out = table_dir or scratch_path(spark, "order_latest_state")
    for batch in order_feed(spark, data_dir).randomSplit([1.0] * batches, seed=SAMPLE_SEED):
        table = upsert_keyed_table(spark, out, latest_order_versions(batch), "order_id", VERSION_ORDER)
    return typed_latest_orders(table)


def merge_order_deliveries(
    spark: SparkSession, deliveries: Sequence[DataFrame], table_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Merge deliveries of the feed one by one into the same table of latest versions.

    Each merge rewrites only the parts of the table in which an order changed.
    The table is read back after every merge and kept under ``report_dir``.
    Returns those copies, numbered by ``merge`` from 1 on.
    """
    table = table_dir or scratch_path(spark, "order_versions")
    report = report_dir or scratch_path(spark, "order_versions_by_merge")
    for merge, delivery in enumerate(deliveries, 1):
        versions = latest_order_versions(delivery)
        merge_into_parts(spark, table, versions, "order_id", VERSION_ORDER)
        write_parquet(typed_latest_orders(read_parts(spark, table, versions.schema)), f"{report}/merge={merge}")
    merged = spark.read.parquet(report)
    return merged.select(F.col("merge").cast("int").alias("merge"), *merged.drop("merge").columns)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the time span in which it held.

    A version is an order and a timestamp; of rows equal in both, the one
    ranked highest by ``VERSION_ORDER`` counts.  A version holds from
    ``valid_from`` until the next begins, the latest without end; a version
    without a timestamp comes first.
    """
    feed = order_feed(spark, data_dir).select(
        parse_long("order_id").alias("order_id"), parse_long("timestamp").alias("valid_from"), *VERSION_ORDER[1:]
    )
    best = feed.where(F.col("order_id").isNotNull()).groupBy("order_id", "valid_from").agg(F.max(F.struct(*VERSION_ORDER[1:])).alias("best"))
    later = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first())
    return best.select(
        "order_id",
        parse_long("best.customer_id").alias("customer_id"),
        F.col("best.essential_item").alias("essential_item"),
        parse_long("best.zipcode").alias("zip"),
        "valid_from",
        F.lead("valid_from").over(later).alias("valid_to"),
        F.lead("valid_from").over(later).isNull().alias("is_current"),
    )


ORDER_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT {long_of('order_id')} AS oid, {long_of('"timestamp"')} AS ts, essential_item, zipcode, customer_id FROM order_feed),
best AS (SELECT *, row_number() OVER (PARTITION BY oid, ts ORDER BY essential_item DESC NULLS LAST, zipcode DESC NULLS LAST,
                                      customer_id DESC NULLS LAST) AS rn FROM r WHERE oid IS NOT NULL)
SELECT oid AS order_id, {long_of('customer_id')} AS customer_id, essential_item, {long_of('zipcode')} AS zip, ts AS valid_from,
       lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM best WHERE rn = 1 WINDOW w AS (PARTITION BY oid ORDER BY ts NULLS FIRST)
"""


LATEST_ORDER_VERSIONS_SQL = f"""
WITH r AS (
  SELECT {long_of('order_id')} AS oid, {long_of('"timestamp"')} AS ts, essential_item, zipcode, customer_id
  FROM order_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY oid ORDER BY ts DESC NULLS LAST,
         essential_item DESC NULLS LAST, zipcode DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM r WHERE oid IS NOT NULL)
SELECT oid AS order_id, {long_of('customer_id')} AS customer_id, essential_item, ts AS "timestamp",
       {long_of('zipcode')} AS zip
FROM ranked WHERE rn = 1
"""

ORDER_LATEST_STATE_UPSERT_SQL = LATEST_ORDER_VERSIONS_SQL


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, over the latest version of each order: counts and first/last order time.

    Two aggregations: latest version per order (a shuffle on order_id), then
    per customer with partial aggregation, so the wholesale account is
    combined on every task before its few partial rows meet.
    """
    latest = typed_latest_orders(latest_order_versions(order_feed(spark, data_dir)))
    return (
        latest.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(is_essential()).alias("n_essential"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_ORDER_VERSIONS_SQL})
SELECT customer_id, count(*) AS n_orders, count(*) FILTER (WHERE essential_item = 'YES') AS n_essential,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM latest WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


# --- rollups -------------------------------------------------------------------------------


def essential_orders_by_zip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and essential orders per zip code and UTC day, exact repeats counted once.

    Rows without a readable zip or event time are dropped first; the distinct
    step shuffles on all five columns (even spread), the rollup is partially
    aggregated, so a busy zip costs one partial row per task and day.
    """
    feed = order_feed(spark, data_dir)
    keyed = feed.select(
        *FEED_COLUMNS,
        parse_long("zipcode").alias("zip"),
        epoch_seconds("timestamp").alias("ts"),
    ).where(F.col("zip").isNotNull() & F.col("ts").isNotNull())
    distinct_rows = keyed.dropDuplicates(FEED_COLUMNS)
    return distinct_rows.groupBy("zip", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_essential()).alias("n_essential")
    )


ESSENTIAL_ORDERS_BY_ZIP_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, customer_id, essential_item, "timestamp", zipcode FROM order_feed),
k AS (SELECT {long_of('zipcode')} AS zip, {epoch_of('"timestamp"')} AS ts, essential_item FROM d)
SELECT zip, {day_of('ts')} AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE essential_item = 'YES') AS n_essential
FROM k WHERE zip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def typed_orders_with_day(feed: DataFrame) -> DataFrame:
    """Typed orders plus ``day``, the UTC date of the timestamp (null outside 2000-2100)."""
    return feed.select(
        parse_long("order_id").alias("order_id"),
        parse_long("customer_id").alias("customer_id"),
        "essential_item",
        epoch_seconds("timestamp").alias("timestamp"),
        parse_long("zipcode").alias("zip"),
    ).withColumn("day", utc_day("timestamp"))


def orders_partitioned_by_day(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed feed with one folder per order day and count the rows found in each.

    Rows without a valid time go to the null-day folder.  The folder is read
    back with ``day`` as a typed date partition column; counting per
    partition reads no data columns.
    """
    out = output_dir or scratch_path(spark, "orders_by_day")
    typed = typed_orders_with_day(order_feed(spark, data_dir))
    write_partitioned(typed, out, ["day"])
    back = spark.read.schema(typed.schema).parquet(out)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))


ORDERS_PARTITIONED_BY_DAY_SQL = f"""
SELECT {day_of(epoch_of('"timestamp"'))} AS day, count(*) AS n_rows FROM order_feed GROUP BY ALL
"""


def approx_distinct_customers_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customers per zip (an exact count, well within any estimate's error).

    Counted in two partially aggregated steps: distinct (zip, customer)
    pairs, shuffled on both columns so the busiest zip spreads over all
    tasks, then a count per zip.  A HyperLogLog sketch accurate to 1% costs
    about 13 KB per zip on every task, which for tens of thousands of zips
    shuffles far more than the pairs themselves.
    """
    feed = order_feed(spark, data_dir).select(
        parse_long("zipcode").alias("zip"), parse_long("customer_id").alias("customer_id")
    )
    pairs = feed.where(F.col("zip").isNotNull() & F.col("customer_id").isNotNull()).distinct()
    return pairs.groupBy("zip").agg(F.count(F.lit(1)).cast("double").alias("approx_customers"))


APPROX_DISTINCT_CUSTOMERS_PER_ZIP_SQL = f"""
SELECT zip, count(DISTINCT customer_id)::DOUBLE AS approx_customers FROM (
  SELECT {long_of('zipcode')} AS zip, {long_of('customer_id')} AS customer_id FROM order_feed)
WHERE zip IS NOT NULL AND customer_id IS NOT NULL GROUP BY zip
"""


def approx_top_zips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zip codes with the most order rows, with their counts.

    Counts per zip are exact: a zip code has at most five digits, so the
    per-zip table is small and partially aggregated on every task, which
    is cheaper than any sketch and within any error bound.  The top-k is
    taken without sorting all zips.
    """
    counts = (
        order_feed(spark, data_dir)
        .select(parse_long("zipcode").alias("zip"))
        .where(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    )
    top = counts.orderBy(F.desc("est_rows"), F.asc("zip")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("est_rows"), F.asc("zip")))
    return top.select(rank.cast("int").alias("rank"), "zip", "est_rows")


APPROX_TOP_ZIPS_SQL = f"""
WITH c AS (SELECT {long_of('zipcode')} AS zip, count(*)::DOUBLE AS est_rows FROM order_feed
           WHERE {long_of('zipcode')} IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, zip) AS INTEGER) AS rank, zip, est_rows
FROM c ORDER BY est_rows DESC, zip LIMIT 10
"""
