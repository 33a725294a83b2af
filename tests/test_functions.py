"""Column functions on built rows: date layouts, strict parsing, numbers, bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions.dates import first_of, strict_parse, try_iso
from riskloom.functions.scoring import band, clamp, severity_rank, status_of_rank
from riskloom.functions.text import clean_number


def test_first_of_layout_order(spark):
    # Made-up dates: ambiguous day/month, bad calendar days, blanks, junk.
    rows = [("03/04/2024",), ("2024-04-03",), ("31/02/2024",), (" 03/04/2024",), ("",), (None,), ("3/4/24",)]
    df = spark.createDataFrame(rows, "d string")
    day_first = [r.t for r in df.select(first_of("d", "d/M/yyyy", "yyyy-M-d").alias("t")).collect()]
    assert day_first == [dt.datetime(2024, 4, 3), dt.datetime(2024, 4, 3), None, None, None, None, None]
    month_first = [r.t for r in df.select(first_of("d", "M/d/yyyy", "d/M/yyyy").alias("t")).collect()]
    assert month_first[0] == dt.datetime(2024, 3, 4)


def test_strict_parse_fails_on_bad_text_only(spark):
    ok = spark.createDataFrame([("1/2/2024",), (None,)], "d string")
    assert [r.t for r in ok.select(strict_parse("d", "d/M/yyyy").alias("t")).collect()] == [
        dt.datetime(2024, 2, 1), None,
    ]
    bad = spark.createDataFrame([("2024-02-01",)], "d string")
    with pytest.raises(Exception, match="unparseable date: '2024-02-01'"):
        bad.select(strict_parse("d", "d/M/yyyy")).collect()


def test_iso_timestamps(spark):
    rows = [("2024-07-10T23:52:48",), ("2024-07-10T23:52:48.090",), ("2024-07-10T23:52:48Z",), ("10/07/2024",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r.t for r in df.select(try_iso("d").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 7, 10, 23, 52, 48)
    assert got[1] == dt.datetime(2024, 7, 10, 23, 52, 48, 90000)
    assert got[2] == dt.datetime(2024, 7, 10, 23, 52, 48)
    assert got[3] is None


def test_clean_number(spark):
    df = spark.createDataFrame([("4,256.28",), ("12",), (None,), ("n/a",)], "v string")
    assert [r.x for r in df.select(clean_number("v").alias("x")).collect()] == [4256.28, 12.0, None, None]


def test_band_clamp_and_severity(spark):
    df = spark.createDataFrame([(-150.0,), (-40.0,), (5.0,), (None,)], "s double")
    s = F.col("s")
    out = df.select(
        band([(s.isNull(), None), (s <= -40, "Red Node"), (s < 0, "Yellow")], "Green").alias("b"),
        clamp(s, -100, 100).alias("c"),
    ).collect()
    assert [r.b for r in out] == ["Red Node", "Red Node", "Green", None]
    assert [r.c for r in out] == [-100.0, -40.0, 5.0, None]
    labels = spark.createDataFrame([("Red",), ("Green",), (None,), ("Blue",)], "x string")
    back = labels.select(status_of_rank(severity_rank(F.col("x"))).alias("y")).collect()
    assert [r.y for r in back] == ["Red", "Green", None, None]
