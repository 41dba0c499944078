"""Looking back in time for the right earlier event."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from oracle import assert_matches_sql
from pyspark.sql import functions as F

from shoplens.operators.asof import last_known
from shoplens.plans import returns


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(returns.cancellation_matches(spark, data_dir), returns.CANCELLATION_MATCHES_SQL, data_dir)


def test_latest_sale_with_enough_units(spark):
    def line(number, code, units, day, customer=1):
        return number, code, None, units, day and f"{day:02d}-03-2010 9.00", 1.0, customer, "Peru"

    rows = [
        line("1", "a", 9, 1), line("2", "A ", 3, 2), line("3", "a", 2, 4), line("30", "a", 2, 4), line("4", "a", 50, 20),
        line("C1", "a", -2, 3), line("C2", "a", -3, 5), line("C3", "a", -4, 5), line("C4", "a", -10, 5), line("C5", "a", -1, 4),
        line("C6", "a", -1, 5, None), line("C7", "a", -1, None), line("C8", None, -1, 5), line("C9", "a", 5, 5), line("C2", "a", -3, 5),
    ]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
                                        "UnitPrice double, CustomerID bigint, Country string")
    got = {r.InvoiceNo: r.sale_invoice for r in returns.cancellation_matches_of(lines).collect()}
    assert got == {"C1": "2", "C2": "2", "C3": "1", "C4": None, "C5": "30", "C6": None, "C7": None, "C8": None}


def test_a_sale_of_an_earlier_month_is_found(spark):
    rows = [("1", "x", None, 5, "30-11-2009 8.00", 1.0, 1, "Peru"), ("2", "x", None, 1, "03-02-2010 8.00", 1.0, 1, "Peru"),
            ("C", "x", None, -4, "04-02-2010 8.00", 1.0, 1, "Peru")]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
                                        "UnitPrice double, CustomerID bigint, Country string")
    assert [(r.sale_invoice, r.sold_at) for r in returns.cancellation_matches_of(lines).collect()] == [("1", dt.datetime(2009, 11, 30, 8))]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
                                       "UnitPrice double, CustomerID bigint, Country string")


def test_repeated_lines_and_missing_values(spark):
    # Made-up lines: exact repeats count once, lines that differ in any column do not.
    sale, back = ("1", "x", "box", 5, "01-03-2010 8.00", 1.0, 1, "Peru"), ("C1", "X ", "box", -5, "02-03-2010 8.00", 0.0, 1, "Peru")
    rows = [sale, sale, back, back, (*back[:5], -0.0, *back[6:]), (*back[:2], None, *back[3:]), (*back[:2], None, *back[3:]),
            (None, *back[1:]), (None, *sale[1:]), ("2", *sale[1:4], "1-3-2010", *sale[5:]), ("C2", *back[1:3], None, *back[4:])]
    got = [(r.InvoiceNo, r.StockCode, r.sale_invoice) for r in returns.cancellation_matches_of(_lines(spark, rows)).collect()]
    assert got == [("C1", "X ", "1")] * 2


def test_sales_are_read_without_the_columns_that_no_match_needs(spark, small_dir):
    # Whole lines are compared among cancellations only; sales go straight from the table to the match.
    plan = returns.cancellation_matches(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    read = {tuple(re.findall(r"(\w+)#", columns)) for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)}
    assert read == {("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "CustomerID")}


def test_last_known_value_across_periods(spark):
    rows = [("a", 1, "p"), ("a", 2, None), ("a", 11, None), ("a", 12, "q"), ("a", 35, None), ("b", 3, None), ("b", 4, "r"), ("b", 29, None)]
    events = spark.createDataFrame(rows, "who string, at int, value string")
    got = last_known(events, "who", "at", "value", F.floor(F.col("at") / 10)).collect()
    assert {(r.who, r["at"]): (r.known, r.known_at) for r in got} == {
        ("a", 1): ("p", 1), ("a", 2): ("p", 1), ("a", 11): ("p", 1), ("a", 12): ("q", 12), ("a", 35): ("q", 12),
        ("b", 3): (None, None), ("b", 4): ("r", 4), ("b", 29): ("r", 4),
    }
