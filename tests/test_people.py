from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_matches_sql
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoplens.functions.dates import date_from_parts, expand_two_digit_year, parse_month_day_year, read_int
from shoplens.plans import people

CASES = [
    (people.expand_person_years, people.EXPAND_TWO_DIGIT_YEAR_SQL),
    (people.person_birth_dates, people.DATE_FROM_PARTS_SQL),
    (people.clean_people, people.CLEAN_PEOPLE_SQL),
    (people.person_dob_rejects, people.PERSON_DOB_REJECTS_SQL),
    (people.event_date_parse, people.EVENT_DATE_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_year_boundaries(spark):
    rows = [("20",), ("21",), ("99",), ("6",), ("06",), ("100",), ("2002",), ("",), ("NA",), ("1981.0",), (None,), (" 81 ",)]
    df = spark.createDataFrame(rows, "year string")
    got = [r[0] for r in df.select(expand_two_digit_year(read_int("year"))).collect()]
    assert got == [2020, 1921, 1999, 2006, 2006, 100, 2002, None, None, None, None, 1981]


def test_date_from_parts_examples(spark):
    rows = [("30", "11", "1958"), ("01", "02", "97"), ("9", "10", "0"), ("31", "4", "1990"),
            ("1", "13", "1990"), ("29", "2", "2001"), ("29", "2", "2000"), (None, "1", "1990")]
    df = spark.createDataFrame(rows, "day string, month string, year string")
    col = date_from_parts(read_int("day"), read_int("month"), expand_two_digit_year(read_int("year")))
    got = [r[0] for r in df.select(col).collect()]
    assert got == [dt.date(1958, 11, 30), dt.date(1997, 2, 1), dt.date(2000, 10, 9),
                   None, None, None, dt.date(2000, 2, 29), None]


def test_month_day_year_padding(spark):
    dates = {
        "1/9/2017": dt.date(2017, 1, 9), "01/09/2017": dt.date(2017, 1, 9), "11/3/2021": dt.date(2021, 11, 3), "7/31/16": dt.date(16, 7, 31),
        "2/29/2016": dt.date(2016, 2, 29), "2/29/2017": None, "6/31/2018": None, "13/1/2018": None, "0/4/2018": None, "012/4/2018": None,
        "12/004/2018": None, "12/4/2018 ": None, "2018-12-04": None, "12/4": None, "": None,
    }
    df = spark.createDataFrame([(d,) for d in dates], "d string").repartition(2)
    assert {r.d: r.date for r in df.select("d", parse_month_day_year("d").alias("date")).collect()} == dates


def test_clean_people_sorted_and_unique(spark, mid_dir):
    rows = people.clean_people(spark, mid_dir).collect()
    keys = [(r.name, r.dob) for r in rows]
    assert len(keys) == len(set(keys))
    dobs = [r.dob for r in rows]
    dated = [d for d in dobs if d is not None]
    assert dated == sorted(dated, reverse=True)
    assert all(d is None for d in dobs[len(dated):])


def test_row_ids_unique(spark, mid_dir):
    df = people.people_with_row_id(spark, mid_dir)
    n = df.count()
    assert n == people.read_people(spark, mid_dir).count()
    assert df.select("id").distinct().count() == n
    assert df.where("id IS NULL").count() == 0


def test_strict_parsing_fails_on_bad_text(spark):
    from shoplens.functions.dates import parse_date

    good = spark.createDataFrame([("06-09-2009 9.26",), (None,)], "d string")
    assert good.select(parse_date("d", strict=True)).count() == 2
    assert [r[0] for r in good.select(read_int(F.lit(" 7 "), strict=True)).collect()] == [7, 7]
    bad = spark.createDataFrame([("30-02-2010 9.26",)], "d string")
    with pytest.raises(PySparkException):
        bad.select(parse_date("d", strict=True)).collect()
    with pytest.raises(PySparkException):
        bad.select(read_int("d", strict=True)).collect()


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_master_records_match_duckdb(spark, request, which, scratch_dir):
    data_dir = request.getfixturevalue(which)
    masters = people.person_master_records(spark, data_dir, scratch_dir)
    assert assert_matches_sql(masters.drop("id"), people.PERSON_MASTER_RECORDS_SQL, data_dir)
    records, links, unmatched = (spark.read.parquet(f"{scratch_dir}/{n}") for n in ("records", "links", "unmatched"))
    assert links.count() + unmatched.count() == records.count() == people.read_people(spark, data_dir).count()
    assert links.select("id").distinct().count() == links.count()
    sizes = links.groupBy(links["master_id"].alias("id")).agg(F.count("*").alias("n"))
    assert sizes.join(masters, "id").where("n = records").count() == masters.count() == sizes.count()


def test_the_best_written_record_leads(spark, scratch_dir):
    rows = [
        ("ADA", "1", "2", "1980"), (" Ada", "1", "2", "1980"), ("Ada", "1", "2", "80"), ("ada", "01", "2", "1980"), ("ada", "1", "02", "1980"),
        ("Bo", "1", "2", "1980"), ("Bo", "1", "3", "1980"), (None, "1", "2", "1980"), (" ", "1", "2", "1980"), ("Cy", "31", "2", "1980"),
    ]
    df = spark.createDataFrame(rows, "name string, day string, month string, year string").repartition(3)
    got = {(r.name, r.day, r.month, r.year, r.records) for r in people.merge_people(df, scratch_dir).collect()}
    assert got == {("ada", "01", "2", "1980", 5), ("Bo", "1", "2", "1980", 1), ("Bo", "1", "3", "1980", 1)}
    assert spark.read.parquet(f"{scratch_dir}/unmatched").count() == 3
