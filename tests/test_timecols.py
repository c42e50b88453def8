import datetime as dt

from pyspark.sql import functions as F

from lakefeed.functions.timecols import (
    logday,
    month_from_iso_utc,
    month_from_sql_time,
    ten_minute_floor,
    ten_minute_label,
)


def _months(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_iso_month_is_strict(spark):
    values = ["2022-08-01T00:00:00Z", "2026-02-30T00:00:00Z", "0000-00-00T00:00:00Z", "2026-09-01T00:00:00.5Z",
              "2026-09-01 00:00:00", "", None, " 2026-09-01T00:00:00Z", "2026-9-1T00:00:00Z"]
    assert _months(spark, month_from_iso_utc, values) == ["202208"] + [None] * 8


def test_sql_month_is_strict(spark):
    values = ["2021-06-30 23:59:59", "2026-02-30 00:00:00", "2026-09-01T00:00:00Z", "2026-09-01 00:00:00.1",
              "2026-09-01  00:00:00"]
    assert _months(spark, month_from_sql_time, values) == ["202106", None, None, None, None]


def test_month_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _months(spark, month_from_iso_utc, ["2022-08-01T00:00:00Z"]) == ["202208"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ten_minute_label_is_text(spark):
    clock = dt.datetime(2026, 9, 1, 1, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(clock,)], "c timestamp")
    row = df.select(logday(F.col("c")).alias("d"), ten_minute_label(F.col("c")).alias("hm"),
                    ten_minute_floor(F.col("c")).alias("f")).first()
    assert row["d"] == "20260901" and row["hm"] == "0150"
    assert row["f"] == dt.datetime(2026, 9, 1, 1, 50)
