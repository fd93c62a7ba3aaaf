"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from quarry import functions as Q


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_surrogate_keys(spark):
    rows = [(1, 2), (1, None)]
    keys = one(spark, Q.surrogate_key(["a", "b"]), rows, "a bigint, b bigint")
    strict = one(spark, Q.strict_surrogate_key(["a", "b"]), rows, "a bigint, b bigint")
    assert keys[0] == "98c6f2c2287f4c73cea3d40ae7ec3ff2"
    assert strict[0] == "729188b9d5ba230834bfe4b537111c28"
    assert keys[1] is not None and len(keys[1]) == 32
    assert strict[1] is None


def test_surrogate_key_text_forms(spark):
    rows = [(decimal.Decimal("1.5"), dt.datetime(2024, 1, 1, 10, 0, 0, 500000)),
            (decimal.Decimal("0"), dt.datetime(2024, 1, 1, 10, 0, 0))]
    df = spark.createDataFrame(rows, "d decimal(38,9), t timestamp_ntz")
    texts = [tuple(r) for r in df.select(F.col("d").cast("string"), F.col("t").cast("string")).collect()]
    assert texts == [("1.500000000", "2024-01-01 10:00:00.5"), ("0E-9", "2024-01-01 10:00:00")] or \
        texts == [("1.500000000", "2024-01-01 10:00:00.5"), ("0.000000000", "2024-01-01 10:00:00")]


def test_base_id(spark):
    # Made-up dispatching base numbers, including malformed ones.
    rows = [("B00021",), ("B02682",), ("B00001",), ("B04096",), (None,), ("BX03K",),
            ("B02682 ",), ("b02682",)]
    got = one(spark, Q.base_id("n"), rows, "n string")
    assert got == ["s/015", "a/a7a", "e/001", "e/100", None, None, "a/a7a", "a/a7a"]


def test_week_and_month_starts(spark):
    rows = [(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)]
    assert one(spark, Q.week_start("d"), rows, "d date") == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    ts = [(dt.datetime(2024, 5, 28, 13, 1),)]
    assert one(spark, Q.month_start("t"), ts, "t timestamp_ntz") == [dt.datetime(2024, 5, 1)]
    assert one(spark, Q.month_start_date("t"), ts, "t timestamp_ntz") == [dt.date(2024, 5, 1)]


def test_epoch_millis_truncates_toward_earlier_instant(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, 1500),), (dt.datetime(1969, 12, 31, 23, 59, 59, 999500),),
            (None,)]
    got = one(spark, Q.epoch_millis("t"), rows, "t timestamp_ntz")
    assert got == [1704067200001, -1, None]


def test_cents_and_safe_divide(spark):
    rows = [(1999, 4.0, 2.0), (None, 1.0, 0.0), (5, None, 1.0)]
    schema = "c bigint, n double, d double"
    assert one(spark, Q.cents_to_dollars("c"), rows, schema) == [decimal.Decimal("19.99"), None,
                                                                 decimal.Decimal("0.05")]
    assert one(spark, Q.safe_divide("n", "d"), rows, schema) == [2.0, 0.0, 0.0]
    assert one(spark, Q.safe_divide("n", "d", default=None), rows, schema) == [2.0, None, None]


def test_labels(spark):
    rows = [(1,), (2,), (3,), (4,), (5,), (6,), (0,), (None,)]
    got = one(spark, Q.payment_description("p"), rows, "p bigint")
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   "Unknown", "Unknown"]
    vendors = one(spark, Q.vendor_name("v"), [(1,), (2,), (3,), (None,)], "v bigint")
    assert vendors == ["Creative Mobile Technologies, LLC", "VeriFone Inc.", "Unknown", "Unknown"]


def test_clean_text_and_dates(spark):
    rows = [("  Jo Smith ",), ("   ",), (None,)]
    assert one(spark, Q.clean_text("s", blank_to_null=True), rows, "s string") == ["Jo Smith", None, None]
    assert one(spark, Q.clean_text("s", upper=True), [(" kc ",)], "s string") == ["KC"]
    dates = [("2021-09-12",), ("2021-02-30",), ("09/12/2021",), ("2020-13-01",), ("NA",), ("",), (None,)]
    got = one(spark, Q.safe_parse_date("s", "yyyy-MM-dd"), dates, "s string")
    assert got == [dt.date(2021, 9, 12), None, None, None, None, None, None]


def test_json_round_trip(spark):
    from quarry.schemas import RIDE_EVENT

    rows = [(1, None, 1.5, 10.25, 1704067200001)]
    df = spark.createDataFrame(rows, RIDE_EVENT)
    text = df.select(Q.encode_json(df.columns).alias("v")).first()["v"]
    assert '"DOLocationID":null' in text
    back = spark.createDataFrame([(text,)], "v string").select(Q.decode_json("v", RIDE_EVENT).alias("r"))
    assert tuple(back.first()["r"]) == rows[0]


def test_white_space_is_trimmed_and_blank_text_is_null(spark):
    rows = [("\t KC\n",), (" \r\n",), (None,)]
    out = spark.createDataFrame(rows, "t string").select(Q.clean_text("t", blank_to_null=True)).collect()
    assert [r[0] for r in out] == ["KC", None, None]


def test_only_decimal_text_becomes_a_number(spark):
    from quarry.plans.football import plays_typed

    rows = [(t, "2021-01-03") for t in ("NaN", "Infinity", "1.5d", "-1.5", ".5", "2e1")]
    out = plays_typed(spark.createDataFrame(rows, "epa string, game_date string"), [], ["epa"]).collect()
    assert [r["epa"] for r in out] == [None, None, None, -1.5, 0.5, 20.0]
