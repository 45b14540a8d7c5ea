"""Jobs over the times of memberships: unbroken periods of service and headcounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frameweave.operators.sequences import count_over_time, merge_day_spans
from frameweave.plans.legislators import memberships

# An end date that stands for "still open" in some exports.
FAR_END = "9999-12-31"


def calendar_day(text: Column, of_year: str) -> Column:
    """A text ``YYYY-MM-DD`` as a date; a bare ``YYYY`` is that year's ``of_year`` (``MM-DD``).  Anything else is null."""
    whole = F.when(text.rlike(r"^[0-9]{4}\z"), F.concat(text, F.lit(f"-{of_year}"))).otherwise(text)
    return F.when(whole.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), whole.try_cast("date"))


def membership_spans(rows: DataFrame) -> DataFrame:
    """Each distinct membership with a known person and organization and valid dates: ``first_day`` to ``last_day``.

    An open membership has no last day.  Rows whose end can't be read or lies
    before their start are left out.
    """
    first, last = calendar_day(F.col("start_date"), "01-01"), calendar_day(F.col("end_date"), "12-31")
    spans = rows.dropDuplicates().select("person_id", "organization_id", "end_date", first.alias("first_day"), last.alias("last_day"))
    known = F.col("person_id").isNotNull() & F.col("organization_id").isNotNull()
    ends = F.col("end_date").isNull() | (F.col("last_day") >= F.col("first_day"))
    return spans.where(known & F.col("first_day").isNotNull() & ends).drop("end_date")


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's unbroken periods of service in an organization.

    Memberships that share a day or follow each other without a free day make
    one period, also through others between them.  ``n_memberships`` counts
    the distinct membership rows of a period.
    """
    merged = merge_day_spans(membership_spans(memberships(spark, data_dir)), ["person_id", "organization_id"], "first_day", "last_day")
    return merged.select(
        "person_id", "organization_id", F.col("first_day").alias("period_start"), F.col("last_day").alias("period_end"),
        F.col("n_spans").alias("n_memberships"),
    )


_MEMBERSHIP_DAYS_SQL = """
SELECT DISTINCT *,
  CASE WHEN regexp_full_match(start_date, '[0-9]{4}') THEN TRY_CAST(start_date || '-01-01' AS DATE)
       WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS first_day,
  CASE WHEN regexp_full_match(end_date, '[0-9]{4}') THEN TRY_CAST(end_date || '-12-31' AS DATE)
       WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS last_day
FROM memberships WHERE person_id IS NOT NULL AND organization_id IS NOT NULL
"""

MEMBERSHIP_PERIODS_SQL = f"""
WITH spans AS (
  SELECT *, CASE WHEN end_date IS NULL THEN DATE '9999-12-31' + 1 ELSE last_day END AS upto
  FROM ({_MEMBERSHIP_DAYS_SQL}) WHERE first_day IS NOT NULL AND (end_date IS NULL OR last_day >= first_day)),
marked AS (
  SELECT *, max(upto) OVER (PARTITION BY person_id, organization_id ORDER BY first_day, upto
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM spans),
numbered AS (
  SELECT *, sum(CASE WHEN reached IS NULL OR first_day > reached + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY person_id, organization_id ORDER BY first_day, upto ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT person_id, organization_id, min(first_day) AS period_start,
       CASE WHEN bool_or(end_date IS NULL) THEN NULL ELSE max(last_day) END AS period_end, count(*) AS n_memberships
FROM numbered GROUP BY person_id, organization_id, period
"""


def organization_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of people in office in each organization, one row per day on which it changes.

    A person with several memberships at a time counts once: their
    memberships are merged into periods first.
    """
    rows = memberships(spark, data_dir).withColumn("end_date", F.nullif(F.col("end_date"), F.lit(FAR_END)))
    periods = merge_day_spans(membership_spans(rows), ["person_id", "organization_id"], "first_day", "last_day")
    return count_over_time(periods, ["organization_id"], "first_day", "last_day").select(
        "organization_id", "day", F.col("n").alias("n_people")
    )


ORGANIZATION_HEADCOUNTS_SQL = f"""
WITH spans AS (
  SELECT person_id, organization_id, first_day,
         CASE WHEN end_date IS NULL OR end_date = '{FAR_END}' THEN NULL ELSE last_day + 1 END AS gone
  FROM ({_MEMBERSHIP_DAYS_SQL}) WHERE first_day IS NOT NULL AND (end_date IS NULL OR last_day >= first_day)),
days AS (SELECT DISTINCT organization_id, first_day AS day FROM spans
         UNION SELECT DISTINCT organization_id, gone FROM spans WHERE gone IS NOT NULL),
counted AS (
  SELECT d.organization_id, d.day,
         count(DISTINCT CASE WHEN s.first_day <= d.day AND (s.gone IS NULL OR d.day < s.gone) THEN s.person_id END) AS n_people
  FROM days d JOIN spans s USING (organization_id) GROUP BY ALL),
changes AS (SELECT *, lag(n_people, 1, 0) OVER (PARTITION BY organization_id ORDER BY day) AS before FROM counted)
SELECT organization_id, day, n_people FROM changes WHERE n_people <> before
"""
