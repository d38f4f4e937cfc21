"""Edge cases of the column cleaning functions, on rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.functions import cleaning as C
from skyledger.functions.json import FLAT_OBJECT, is_complete_json


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


def test_flight_key_is_md5_of_code_and_day(spark):
    df = spark.createDataFrame([(" ly-001 ", "2026-03-05"), (None, "2026-03-05"), ("LY001", None)], "c string, d string")
    keys = [r[0] for r in df.select(C.flight_key("c", "d")).collect()]
    assert keys == ["17ab56d9315cef19a760fb90613e437e", None, None]


def test_ids(spark):
    assert one(spark, C.int_from_digits("v"), "BK-007") == 7
    assert one(spark, C.int_from_digits("v"), " BK-000000123 ") == 123
    assert one(spark, C.int_from_digits("v"), "abc") is None
    assert one(spark, C.int_from_suffix("v"), "PAY100123") == 123
    assert one(spark, C.int_from_suffix("v"), "123") is None


def test_labels(spark):
    assert one(spark, C.upper_label("v", "UNKNOWN"), None) == "UNKNOWN"
    assert one(spark, C.upper_label("v", "UNKNOWN"), "   ") == ""
    assert one(spark, C.upper_label("v"), " tlv\t") == "TLV"


def test_numbers(spark):
    assert one(spark, C.strict_int("v"), "3.0") is None
    assert one(spark, C.strict_int("v"), " 3 ") == 3
    assert one(spark, C.strict_int("v"), "n/a") is None
    assert one(spark, C.lenient_decimal("v", 10, 2), "12.345") == Decimal("12.35")
    assert one(spark, C.lenient_decimal("v", 10, 2), "1,200") is None
    assert one(spark, C.lenient_decimal("v", 10, 2), "123456789") is None
    assert one(spark, C.lenient_decimal("v", 10, 4), "3,25") is None


def test_iso_timestamp_rounds_half_up_to_millis(spark):
    assert one(spark, C.iso_timestamp("v"), "2026-03-05T10:00:00.9996") == dt.datetime(2026, 3, 5, 10, 0, 1)
    assert one(spark, C.iso_timestamp("v"), "2026-03-05 10:00:00.9994") == dt.datetime(2026, 3, 5, 10, 0, 0, 999000)
    assert one(spark, C.iso_timestamp("v"), "2026-03-05 10:00:00.0005") == dt.datetime(2026, 3, 5, 10, 0, 0, 1000)
    assert one(spark, C.iso_timestamp("v"), "junk") is None


def test_clock_timestamp(spark):
    rows = [("2026-03-05", "12:10 AM"), ("2026-03-05", "02:10 PM"), ("2026-03-05", "13:10 PM"), ("2026-03-05", "7:5"),
            ("2026-02-31", "10:00"), ("2026-03-05", "24:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(C.clock_timestamp("d", "t")).collect()]
    assert got == [dt.datetime(2026, 3, 5, 0, 10), dt.datetime(2026, 3, 5, 14, 10), None, dt.datetime(2026, 3, 5, 7, 5), None, None]


def test_schedule_departure(spark):
    rows = [("05/03/2026", "7:05"), ("05/03/2026", "07:05:09"), ("2026-03-05", "24:00"), ("2026-03-05 14:30", None),
            ("2026-03-05", "02:10 PM"), ("2026-03-05", "TBD")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(C.schedule_departure("d", "t")).collect()]
    midnight = dt.datetime(2026, 3, 5)
    assert got == [dt.datetime(2026, 3, 5, 7, 5), midnight, midnight, midnight, midnight, midnight]


def test_booking_day_shapes(spark):
    rows = ["2026-03-05", "05-03-2026", "2026/03/05", "05/03/2026", "NA", " 2026-13-45 ", "31-02-2026"]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    got = df.select(C.booking_day_shape_ok("v"), C.booking_day_text("v"), C.booking_day_text("v", legacy_key=True)).collect()
    assert [tuple(r) for r in got] == [
        (True, "2026-03-05", "2026-03-05"),
        (True, "2026-03-05", "2026-03-05 00:00:00.000"),
        (True, "2026-03-05", "2026-03-05"),
        (False, None, None),
        (False, None, None),
        (True, "2026-13-45", "2026-13-45"),
        (True, None, None),
    ]


def test_rates_and_conversion(spark):
    df = spark.createDataFrame([(0.0,), (0.000001,), (0.27,)], "r double")
    assert [r[0] for r in df.select(C.invert_rate("r")).collect()] == [Decimal("0.00000"), None, Decimal("3.70370")]
    df = spark.createDataFrame([(Decimal("100.10"), Decimal("3.70370")), (Decimal("500.00"), None)], "a decimal(10,2), r decimal(10,5)")
    assert [r[0] for r in df.select(C.convert_amount("a", "r")).collect()] == [Decimal("370.74"), Decimal("500.00")]


def test_whole_units_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 10, 59), dt.datetime(2026, 1, 1, 11, 1)), (dt.datetime(2026, 1, 1, 12, 30), dt.datetime(2026, 1, 1, 11, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(C.whole_units_between("HOUR", "a", "b")).collect()] == [0, -1]


def test_complete_json(spark):
    # Payloads made up for the test: valid, truncated, trailing text, single quotes, arrays.
    texts = ['{"a":1}', '{}', ' {"a": "}"} ', '{"a":1} x', '{"a":1}}', '{"a":1}, "q": 5', "{'a':1}", "{bad", "[1]", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(F.coalesce(is_complete_json("v"), F.lit(False))).collect()]
    assert got == [True, True, True, False, False, False, False, False, True, False]


def test_flat_objects_are_told_from_other_json(spark):
    """The quick test for flat objects never accepts what the parser refuses. All texts are made up."""
    flat = ['{"a": "x", "b c": -1.50,\n"d": null}', '{"a":"é {}[],:"}', '{"a":0,"a":true}']
    complete = [*flat, "{}", '{"a": {"b": [1]}}', '{"a": "\\n"}', "[1, 2]", '{"a": 1e5}', '{"a": 1}\n']
    broken = [
        '{"a": 1} x', '{"a": 01}', '{"a": 1,}', "{'a': 1}", '{"a": "\n"}', '{"a": "\\x"}', '{"a" 1}', '{"a": 1.}', '{"a": +1}',
        '{"a": "b"c"}', '{"a": 1}, "z": 2', '{"a": NaN}', '{a: 1}', "",
    ]
    texts = spark.createDataFrame([(t,) for t in complete + broken], "text string")
    got = {r.text: (r.flat, r.complete) for r in texts.select("text", F.col("text").rlike(FLAT_OBJECT).alias("flat"), is_complete_json("text").alias("complete")).collect()}
    assert got == {t: (t in flat, t in complete) for t in complete + broken}


def test_flight_codes_keep_ascii_letters_and_digits_only(spark):
    codes = spark.createDataFrame([(" él-1٣0_ß\n",), ("hbn-1 04",), ("ſ𝟏K",), ("",), (None,)], "code string")
    assert [r[0] for r in codes.select(C.normalize_code("code")).collect()] == ["L10", "HBN104", "K", "", None]
