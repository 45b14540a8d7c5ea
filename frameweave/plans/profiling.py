"""Data-quality profiles across all input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from frameweave.operators.schema import null_profile
from frameweave.sources.files import read_table_file

# The raw input tables profiled, in report order.
INPUT_TABLES = [
    "order_feed",
    "zip_customers",
    "stock_levels",
    "persons",
    "memberships",
    "organizations",
    "provider_charges",
    "people",
]


def null_profile_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and blank counts for every scalar column of every input table.

    Each table is scanned once by one aggregate; the union runs as a single job.
    """
    parts = [null_profile(read_table_file(spark, data_dir, t), t) for t in INPUT_TABLES]
    return reduce(DataFrame.unionByName, parts)


# The non-array columns of each input table and whether they hold text.
SCALAR_COLUMNS = {
    "order_feed": [("order_id", True), ("customer_id", True), ("essential_item", True), ("timestamp", True), ("zipcode", True)],
    "zip_customers": [("json", True)],
    "stock_levels": [("warehouse_loc", True), ("data", True)],
    "persons": [
        ("id", True), ("name", True), ("given_name", True), ("family_name", True), ("sort_name", True),
        ("gender", True), ("birth_date", True), ("death_date", True), ("image", True),
    ],
    "memberships": [
        ("person_id", True), ("organization_id", True), ("role", True), ("start_date", True), ("end_date", True),
        ("legislative_period_id", True), ("area_id", True), ("on_behalf_of_id", True),
    ],
    "organizations": [
        ("id", True), ("name", True), ("classification", True), ("founding_date", True),
        ("dissolution_date", True), ("image", True),
    ],
    "provider_charges": [
        ("drg_definition", True), ("provider_id", True), ("provider_name", True), ("provider_street_address", True),
        ("provider_city", True), ("provider_state", True), ("provider_zip_code", True),
        ("hospital_referral_region_description", True), ("total_discharges", True), ("average_covered_charges", True),
        ("average_total_payments", True), ("average_medicare_payments", True),
    ],
    "people": [("name", True), ("age", False)],
}


def _null_profile_sql() -> str:
    parts = []
    for table, cols in SCALAR_COLUMNS.items():
        for col, is_text in cols:
            q = f'"{col}"'
            blank = f"count(*) FILTER (WHERE regexp_full_match({q}, '\\s*'))" if is_text else "0::BIGINT"
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {q} IS NULL) AS n_null, {blank} AS n_blank FROM {table}"
            )
    return " UNION ALL ".join(parts)


NULL_PROFILE_ALL_TABLES_SQL = _null_profile_sql()
