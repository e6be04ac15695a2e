"""Column functions on hand-written values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quaystone.functions import (
    calendar_parts,
    epoch_millis_to_timestamp,
    full_name,
    round_to_whole_decimal,
    truncate_utf8_bytes,
)
from quaystone.functions.text import number_text


def test_epoch_millis_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = spark.range(1).select(epoch_millis_to_timestamp(F.lit(1541990258796)).alias("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert t == dt.datetime(2018, 11, 12, 2, 37, 38)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 11, 5, 0),), (dt.datetime(2018, 12, 31, 23, 0),)],
                               "t timestamp_ntz")
    rows = df.select(*calendar_parts("t")).collect()
    assert rows[0]["weekday"] == 0 and rows[0]["hour"] == 5
    assert rows[1]["week"] == 1 and rows[1]["year"] == 2018
    text = df.select(*calendar_parts("t", text_month_weekday=True)).collect()
    assert text[0]["month"] == "11" and text[0]["weekday"] == "0"


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(152.5,), (152.92036,), (-73.5,), (None,)], "v double")
    got = [r[0] for r in df.select(round_to_whole_decimal("v")).collect()]
    assert got == [Decimal(153), Decimal(153), Decimal(-74), None]


def test_truncate_utf8_bytes(spark):
    long_ascii = "a" * 255 + "é"
    mixed = "é" * 200
    df = spark.createDataFrame([(long_ascii,), (mixed,), ("short",), (None,), ("",)], "s string")
    got = [r[0] for r in df.select(truncate_utf8_bytes("s", 256)).collect()]
    assert got[0] == "a" * 255
    assert got[1] == "é" * 128
    assert got[2:] == ["short", None, ""]


def test_full_name_and_number_text(spark):
    df = spark.createDataFrame([("Ann", "Lee", 1707403622333.0), (None, None, 1.5), ("A", None, None)],
                               "f string, l string, r double")
    rows = df.select(full_name("f", "l"), number_text("r")).collect()
    assert [r[0] for r in rows] == ["Ann Lee", " ", "A "]
    assert [r[1] for r in rows] == ["1707403622333.0", "1.5", None]
