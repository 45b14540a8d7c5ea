import datetime

from pyspark.sql import functions as F

from frameweave.functions.parsing import INTEGER_PATTERN
from frameweave.functions import (
    chop_first,
    collapse_whitespace,
    epoch_seconds,
    hour_start,
    is_blank,
    parse_amount,
    parse_long,
    trim_whitespace,
    utc_day,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_long(spark):
    values = ["42", " 0042 ", "+7", "-7", "", None, "x", "1.5", "1e3", "9223372036854775807", "9223372036854775808", "\t5", "١٢"]
    assert _one(spark, values, parse_long) == [42, 42, 7, -7, None, None, None, None, None, 9223372036854775807, None, None, None]


def test_parse_amount(spark):
    values = ["$32963.07", "$1,234.50", " $5.00", "", None, "123.45", "$-3", "$ 7.5 ", "€9", "$1e5", "$NaN"]
    assert _one(spark, values, parse_amount) == [32963.07, None, None, None, None, 23.45, -3.0, 7.5, 9.0, None, None]
    assert _one(spark, ["é€x", "", None], chop_first) == ["€x", "", None]


def test_epoch_seconds_and_calendar(spark):
    values = ["1672531755", "1672531755000", "0", "946684799", "946684800", "4102444800", "2023-06-12T18:04:12Z", "n/a"]
    assert _one(spark, values, epoch_seconds) == [1672531755, None, None, None, 946684800, None, None, None]
    days = _one(spark, [1672531755, 946684800, 1704067199], utc_day, "long")
    assert days == [datetime.date(2023, 1, 1), datetime.date(2000, 1, 1), datetime.date(2023, 12, 31)]
    hours = spark.createDataFrame([(1672535069,)], "s long").select(F.unix_timestamp(hour_start("s"))).first()[0]
    assert hours == 1672534800


def test_white_space_helpers(spark):
    values = ["  8618  Zello Street,\tMO \n", "", "   ", None, "a b"]
    assert _one(spark, values, collapse_whitespace) == ["8618 Zello Street, MO", "", "", None, "a b"]
    assert _one(spark, values, trim_whitespace) == ["8618  Zello Street,\tMO", "", "", None, "a b"]
    assert _one(spark, values, is_blank) == [False, True, True, None, False]


def test_a_line_break_after_digits_makes_no_number(spark):
    rows = spark.createDataFrame([("123",), ("123\n",)], "v string")
    assert [r["v"] for r in rows.where(rows["v"].rlike(INTEGER_PATTERN)).collect()] == ["123"]
