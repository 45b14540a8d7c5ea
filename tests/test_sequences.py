"""Time spans, headcounts and previous values, against hand-written rows and plain Python."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from frameweave.operators.sequences import with_previous
from frameweave.plans import service
from oracle import assert_same_rows, duck

COLUMNS = "person_id string, organization_id string, role string, start_date string, end_date string"
D = date.fromisoformat


def saved(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/memberships.parquet")
    return folder


def test_periods_of_service(spark, tmp_dir):
    rows = [
        # A chain: the first and the third are joined by the second only.
        ("a", "x", "m", "2001-01-01", "2001-03-31"), ("a", "x", "m", "2001-03-01", "2001-06-30"), ("a", "x", "m", "2001-06-30", "2001-07-01"),
        # Adjoining days, then one free day.
        ("a", "x", "m", "2001-07-02", "2001-07-31"), ("a", "x", "m", "2001-08-02", "2001-08-03"),
        # A repeated row counts once, another role is another membership.
        ("b", "x", "m", "1999", "1999"), ("b", "x", "m", "1999", "1999"), ("b", "x", "chair", "1999", "1999"), ("b", "x", "m", "2000", None),
        ("b", "x", "m", "2005-01-01", "2006-01-01"), ("b", "y", "m", "2000-02-29", "9999-12-31"),
        # Not readable, not known or ended before it began.
        ("c", "x", "m", "2001-02-30", None), ("c", "x", "m", "", None), ("c", "x", "m", "2001", ""), ("c", "x", "m", None, "2001"),
        (None, "x", "m", "2001", None), ("c", None, "m", "2001", None), ("c", "x", "m", "2002", "2001"), ("c", "x", "m", "2001-01-01 ", None),
    ]
    found = {tuple(r) for r in service.membership_periods(spark, saved(spark, tmp_dir, rows)).collect()}
    assert found == {
        ("a", "x", D("2001-01-01"), D("2001-07-31"), 4), ("a", "x", D("2001-08-02"), D("2001-08-03"), 1),
        ("b", "x", D("1999-01-01"), None, 4), ("b", "y", D("2000-02-29"), D("9999-12-31"), 1),
    }


def test_periods_and_headcounts_by_day(spark, tmp_dir):
    draw = random.Random(5)
    day = lambda n: (date(2001, 1, 1) + timedelta(n)).isoformat()
    rows = []
    for _ in range(150):
        begin = draw.randrange(200)
        rows.append((draw.choice("abcd"), draw.choice("xy"), draw.choice("mn"), day(begin), day(begin + draw.randrange(9))))
    rows.append(("e", "y", "m", day(150), None))
    folder = saved(spark, tmp_dir, rows)
    served = {}  # every single day of service
    for person, org, _, begin, end in rows:
        last = D(end) if end else D(day(400))
        served.setdefault((person, org), set()).update(D(begin) + timedelta(k) for k in range((last - D(begin)).days + 1))
    periods = {
        (*key, d, next(e for e in sorted(days) if e >= d and e + timedelta(1) not in days))
        for key, days in served.items() for d in days if d - timedelta(1) not in days
    }
    found = service.membership_periods(spark, folder).collect()
    assert {(*r[:3], r[3] or D(day(400))) for r in found} == periods
    assert sum(r["n_memberships"] for r in found) == len(set(rows))
    people = lambda org, d: sum(d in days for (_, o), days in served.items() if o == org)
    changes = {
        (org, D(day(n)), people(org, D(day(n)))) for org in "xy" for n in range(300) if people(org, D(day(n))) != people(org, D(day(n - 1)))
    }
    assert {tuple(r) for r in service.organization_headcounts(spark, folder).collect()} == changes


def test_tables_against_sql(spark, data_root):
    for scale in ("sf0.001", "odd"):
        con = duck(f"{data_root}/{scale}")
        assert_same_rows(service.membership_periods(spark, f"{data_root}/{scale}"), con, service.MEMBERSHIP_PERIODS_SQL)
        assert_same_rows(service.organization_headcounts(spark, f"{data_root}/{scale}"), con, service.ORGANIZATION_HEADCOUNTS_SQL)


def test_previous_value_over_steps(spark):
    rows = [("a", f"2023-01-{d:02}T{h:02}", d * 100 + h) for d in (1, 2, 5, 9) for h in range(0, d * 2)] + [("b", "2023", 7), ("b", "2023-01-02", 8)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t string, v long").repartition(4)
    found = with_previous(df, ["k"], "t", F.substring("t", 1, 10), "v", "before").collect()
    expected = {(k, t, v, max(((t2, v2) for k2, t2, v2 in rows if k2 == k and t2 < t), default=(0, None))[1]) for k, t, v in rows}
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)
