from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from shoplens.functions.instants import instant_to_utc_reading, truncate_to_hour, utc_reading_to_instant
from shoplens.functions.money import cents_to_money, line_cents, price_cents


def test_prices_round_half_up_to_cents(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (0.125,), (-1.005,), (10.0,), (None,), (0.0,)], "p double")
    got = [r[0] for r in df.select(price_cents("p")).collect()]
    assert got == [268, 101, 13, -101, 1000, None, 0]


def test_line_values_and_exact_sums(spark):
    df = spark.createDataFrame([(3, 2.55), (-2, 2.55), (7, None), (1000000, 123456.78)], "q int, p double")
    got = [r[0] for r in df.select(line_cents("q", "p")).collect()]
    assert got == [765, -510, None, 12345678000000]
    total = df.agg(cents_to_money(F.sum(line_cents("q", "p")))).first()[0]
    assert total == decimal.Decimal("123456780002.55")


def test_cents_keep_two_places(spark):
    df = spark.createDataFrame([(123456789012345678,), (-5,), (None,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_money("c")).collect()]
    assert got == [decimal.Decimal("1234567890123456.78"), decimal.Decimal("-0.05"), None]


def test_instant_round_trip_and_hour_truncation(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2011, 3, 13, 2, 30, 15),), (dt.datetime(2011, 11, 6, 1, 59, 59),)], "t timestamp_ntz")
    back = [r[0] for r in df.select(instant_to_utc_reading(utc_reading_to_instant("t"))).collect()]
    assert back == [dt.datetime(2011, 3, 13, 2, 30, 15), dt.datetime(2011, 11, 6, 1, 59, 59)]
    hours = [r[0] for r in df.select(truncate_to_hour("t")).collect()]
    assert hours == [dt.datetime(2011, 3, 13, 2, 0), dt.datetime(2011, 11, 6, 1, 0)]


def test_text_that_only_looks_right_is_not_parsed(spark):
    from shoplens.functions.dates import parse_date, read_int
    from shoplens.functions.gender import GENDER_RULES, gender_label, make_classifier

    rows = ["06-09-2009 9.26", "06-09-2009 009.26", "06-09-+12009 9.26", "5\n", "f\n", "f\nm"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = df.select(parse_date("s").isNotNull(), read_int("s").isNotNull(), gender_label("s")).collect()
    assert [r[0] for r in got] == [True, False, False, False, False, False]
    assert not any(r[1] for r in got)
    assert [r[2] for r in got[4:]] == ["Unknown", "Female"]
    classify = make_classifier(GENDER_RULES)
    assert [classify(r) for r in rows[4:]] == ["Unknown", "Female"]


def test_invoice_times_are_read_once_and_as_written(spark):
    import datetime as dt

    from shoplens.functions.dates import parse_timestamp

    # The first time falls in a daylight-saving gap of New York.
    read = {"14-03-2010 2.30": dt.datetime(2010, 3, 14, 2, 30), "29-02-2012 09.05": dt.datetime(2012, 2, 29, 9, 5), "31-12-9999 23.59": dt.datetime(9999, 12, 31, 23, 59)}
    wrong = ["29-02-2011 9.05", "00-01-2011 9.05", "01-13-2011 9.05", "01-01-2011 24.00", "01-01-2011 9.60", "1-1-2011 9.05",
             "01-01-2011 9.05 ", "01-01-2011 9.05\n", "01-01-2011 9:05", "01-01-2011", "", None]
    df = spark.createDataFrame([(s,) for s in [*read, *wrong]], "s string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        parsed = df.select("s", parse_timestamp("s").alias("at"))
        assert {r.s: r["at"] for r in parsed.collect()} == read | dict.fromkeys(wrong)
        assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
