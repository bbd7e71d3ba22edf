"""Column helpers: lenient reading, strict ids, display text, labels."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillbook.functions import (
    balance_status,
    date_text,
    deposit_type,
    lenient_amount,
    lenient_id,
    stored_length,
    strict_id,
    time_text,
)

AMOUNTS = {
    "78.25": Decimal("78.25"),
    " 12abc": Decimal("12.00"),
    "1,200.50": Decimal("1.00"),
    "$5": Decimal("0.00"),
    "0e99999999999": Decimal("0.00"),
    "1e-99999999999": Decimal("0.00"),
    "1e99999999999": None,
    "": Decimal("0.00"),
    None: Decimal("0.00"),
    "1_000.5": Decimal("1000.50"),
    "1e3": Decimal("1000.00"),
    ".5": Decimal("0.50"),
    "-0.005": Decimal("-0.01"),
    "0.004": Decimal("0.00"),
    "1e12": None,
    "9999999999.995": None,
    "١٢": Decimal("0.00"),
    "\t-40": Decimal("-40.00"),
    "12.": Decimal("12.00"),
    "1e": Decimal("1.00"),
    "1__0": Decimal("1.00"),
}

IDS = {
    "7": 7, " 12abc": 12, "3.9": 3, "x": 0, None: 0, "": 0, "1_0": 10, "+5": 5, "-7": -7,
    "99999999999999999999": None,
}

STRICT = {"7": 7, " 12 ": 12, "+5": 5, "-7": -7, "12.9": None, "123abc": None, "abc": None,
          "1_0": None, None: None, "": None}


def test_lenient_amounts(spark):
    df = spark.createDataFrame([(k,) for k in AMOUNTS], "t string")
    got = {r.t: r.a for r in df.select("t", lenient_amount("t").alias("a")).collect()}
    assert got == AMOUNTS


def test_lenient_and_strict_ids(spark):
    df = spark.createDataFrame([(k,) for k in set(IDS) | set(STRICT)], "t string")
    rows = df.select("t", lenient_id("t").alias("i"), strict_id("t").alias("s")).collect()
    for r in rows:
        if r.t in IDS:
            assert r.i == IDS[r.t], r
        if r.t in STRICT:
            assert r.s == STRICT[r.t], r


def test_date_and_time_text_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2023, 12, 31, 23, 59, 59, 900000),), (dt.datetime(2024, 3, 10, 2, 30),), (None,)],
            "ts timestamp_ntz",
        )
        got = [tuple(r) for r in df.select(date_text("ts"), time_text("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("12/31/2023", "23:59:59"), ("03/10/2024", "02:30:00"), (None, None)]


def test_labels_and_status(spark):
    df = spark.createDataFrame([(Decimal("5.00"),), (Decimal("0.00"),), (Decimal("-1.00"),)], "a decimal(12,2)")
    got = df.select(
        deposit_type("a").alias("t"), deposit_type("a", corrected=True).alias("c"), balance_status("a").alias("s")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Deposit", "Deposit", "surplus"),
        ("Withrawl", "Withdrawal", "even"),
        ("Withrawl", "Withdrawal", "deficit"),
    ]


def test_stored_length_trims_only_trailing_spaces(spark):
    # Made-up names for the test: trailing spaces, a tab, a decomposed accent.
    df = spark.createDataFrame([("abc   ",), ("abc\t",), ("é",), (" a",)], "t string")
    assert [r[0] for r in df.select(stored_length("t")).collect()] == [3, 4, 2, 2]


def test_lenient_amount_matches_python_reference(spark):
    import re
    from decimal import ROUND_HALF_UP

    pattern = re.compile(
        r"^[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+(?:_[0-9]+)*(?:\.[0-9]+(?:_[0-9]+)*)?|\.[0-9]+(?:_[0-9]+)*)(?:[eE][+-]?[0-9]+)?)"
    )

    def expected(text):
        m = pattern.match(text or "")
        if not m:
            return Decimal("0.00")
        value = Decimal(m.group(1).replace("_", "")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return None if abs(value) >= Decimal(10) ** 10 else value

    texts = ["0.015", "-2.5e-1", "  +3_3.4_4x", "1e-3", "7e9", "9.999999999e9", "-.", "+", "1e+2", "00012.3400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.a for r in df.select("t", lenient_amount("t").alias("a")).collect()}
    assert got == {t: expected(t) for t in texts}
    assert df.select(F.count("*")).first()[0] == len(texts)
