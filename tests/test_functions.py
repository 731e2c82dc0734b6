"""Column expressions on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException

from tierlake.functions import (
    first_token,
    join_text,
    multiply,
    order_key,
    parse_amount,
    parse_mdy,
    parse_mdy_strict,
    rewrite,
    to_stamp,
)


def test_parse_mdy_valid_and_invalid(spark):
    values = ["3/9/1997", "03/09/1997", "2/29/2016", "12/31/2022",
              "2/30/1997", "3/9/97", "1997-03-09", "13/1/2022", "0/12/2021", "N/A", " 3/9/1997",
              "1/1/20211", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r.p for r in df.select(parse_mdy("d").alias("p")).collect()]
    assert got[:4] == [dt.date(1997, 3, 9), dt.date(1997, 3, 9), dt.date(2016, 2, 29), dt.date(2022, 12, 31)]
    assert got[4:] == [None] * 9


def test_parse_mdy_strict_raises_on_invalid(spark):
    df = spark.createDataFrame([("2/30/1997",)], "d string")
    with pytest.raises(Exception, match="not a M/d/yyyy day"):
        df.select(parse_mdy_strict("d")).collect()
    ok = spark.createDataFrame([("3/9/1997",), (None,)], "d string")
    assert [r[0] for r in ok.select(parse_mdy_strict("d")).collect()] == [dt.date(1997, 3, 9), None]


def test_to_stamp_is_midnight_wall_clock(spark):
    df = spark.createDataFrame([("3/9/2022",), ("N/A",)], "d string")
    out = df.select(to_stamp("d").alias("t"))
    assert out.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert [r.t for r in out.collect()] == [dt.datetime(2022, 3, 9), None]


def test_join_text_skips_nulls_keeps_empty(spark):
    # Made-up name parts for the test.
    rows = [(None, "a", "b"), ("", "a", "b"), (None, None, None), ("MR.", "", "X")]
    df = spark.createDataFrame(rows, "p string, f string, l string")
    assert [r[0] for r in df.select(join_text("p", "f", "l")).collect()] == ["a b", " a b", "", "MR.  X"]


def test_first_token(spark):
    df = spark.createDataFrame([("a-b-c",), ("ab",), ("-a",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(first_token("s", "-")).collect()] == ["a", "ab", "", "", None]
    names = spark.createDataFrame([("Road-15 Red, 4",), (" Road",)], "s string")
    assert [r[0] for r in names.select(first_token("s", " ")).collect()] == ["Road-15", ""]


def test_rewrite_replaces_every_upper_case_s(spark):
    df = spark.createDataFrame([("SOS1s",), (" SO1 ",), (None,)], "s string")
    assert [r[0] for r in df.select(rewrite("s", "S", "T")).collect()] == ["TOT1s", " TO1 ", None]


def test_multiply_nulls_and_overflow(spark):
    df = spark.createDataFrame([(2, 3), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(multiply("a", "b")).collect()] == [6, None]
    big = spark.createDataFrame([(2147483647, 2)], "a int, b int")
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(ArithmeticException):
            big.select(multiply("a", "b")).collect()


def test_order_key_and_amount(spark):
    df = spark.createDataFrame([(" so43864 ", "$60,000"), ("SO1", "60000"), ("SO2", "n/a"), (None, None)],
                               "o string, a string")
    rows = df.select(order_key("o"), parse_amount("a")).collect()
    assert [tuple(r) for r in rows] == [("SO43864", 60000), ("SO1", 60000), ("SO2", None), (None, None)]


def test_strict_curation_fails_on_invalid_day(spark):
    from tierlake.plans.curation import curate_calendar

    df = spark.createDataFrame([("3/9/2022",), ("2/30/2022",)], "Date string")
    assert [r.Date for r in curate_calendar(df).collect()] == [dt.date(2022, 3, 9), None]
    with pytest.raises(Exception, match="not a M/d/yyyy day"):
        curate_calendar(df, strict=True).collect()


def test_preview_is_repeatable_when_ordered(spark):
    from tierlake.plans.lake import preview

    df = spark.range(100).withColumnRenamed("id", "k")
    assert [r.k for r in preview(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]
    assert preview(spark.range(3), 5).count() == 3
