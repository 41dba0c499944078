"""Small hand-made inputs with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions.weblog import referrer_site
from shoplens.plans import people, survey, weblogs


def test_only_known_ages_under_the_limit_count(spark):
    rows = [("Peru", 39), ("Peru", 40), ("Peru", None), ("Peru", -3), ("peru", 18), ("Oman", 41), ("Oman", None)]
    df = spark.createDataFrame(rows, "Country string, Age bigint").repartition(2)
    got = {r.Country: r["count"] for r in survey.country_counts_of(df).collect()}
    assert got == {"Peru": 2, "peru": 1}


def test_people_repeats_go_and_namesakes_stay(spark):
    # Both spellings of 1974 are one date; the pivot year 21 is in the last century.
    rows = [("Ines", "3", "11", "74"), ("Ines", "03", "11", "1974"), ("Ines", "3", "11", "20"), (None, "3", "11", "21")]
    df = spark.createDataFrame(rows, "name string, day string, month string, year string").repartition(3)
    got = [(r.name, r.dob) for r in people.clean_people_of(df).collect()]
    assert got == [("Ines", dt.date(2020, 11, 3)), ("Ines", dt.date(1974, 11, 3)), (None, dt.date(1921, 11, 3))]


def test_people_with_bad_parts_sort_last(spark):
    rows = [("A", "31", "4", "1990"), ("B", "1", "1", "NA"), ("C", "5", "5", "05"), ("C ", "5", "5", "05")]
    df = spark.createDataFrame(rows, "name string, day string, month string, year string")
    got = [(r.name, r.dob) for r in people.clean_people_of(df).collect()]
    assert got[:2] in ([("C", dt.date(2005, 5, 5)), ("C ", dt.date(2005, 5, 5))],
                       [("C ", dt.date(2005, 5, 5)), ("C", dt.date(2005, 5, 5))])
    assert sorted(got[2:]) == [("A", None), ("B", None)]


# Log lines made up for the test: a referred hit, a direct hit and a broken line.
LINE_A = ('192.0.2.1 - - [05/Jan/2024:09:30:00 +0000] "GET /a?x=1 HTTP/1.1" 200 512 "https://news.example.com/p/7" '
          '"Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0"')
LINE_B = ('192.0.2.2 - - [05/Jan/2024:09:31:00 +0000] "GET /b HTTP/1.1" 304 - "-" '
          '"Mozilla/5.0 (Windows NT 10.0; Win64; rv:121.0) Gecko/20100101 Firefox/121.0"')
LINE_C = "truncated line"


def _log(spark):
    return spark.createDataFrame([(LINE_A,), (LINE_B,), (LINE_C,)], "value string")


def test_log_fields_of_example_lines(spark):
    got = [tuple(r) for r in weblogs.parse_access_log(_log(spark)).collect()]
    assert got == [
        ("192.0.2.1", "05/Jan/2024:09:30:00 +0000", "/a?x=1", "https://news.example.com/p/7"),
        ("192.0.2.2", "05/Jan/2024:09:31:00 +0000", "/b", "-"),
        ("", "", "", ""),
    ]
    sites = [r[0] for r in weblogs.parse_access_log(_log(spark)).select(referrer_site("referrer")).collect()]
    assert sites == ["https://news.example.com", "-", ""]
    kept = weblogs.parse_access_log(_log(spark)).where(F.trim("referrer") != "-").count()
    assert kept == 2


def test_user_agent_fragments_of_example_lines(spark):
    got = [tuple(r) for r in weblogs.parse_user_agent(_log(spark)).collect()]
    assert got == [
        ("X11", "Linux x86_64", "AppleWebKit/537.36 (KHTML, like Gecko"),
        ("Windows NT 10.0", "Win64; rv:121.0", 'Gecko/20100101 Firefox/121.0"'),
        ("", "", ""),
    ]


def test_curated_hits_of_example_lines(spark):
    offset = LINE_A.replace("+0000", "-0130")
    df = spark.createDataFrame([(LINE_A,), (LINE_B,), (LINE_C,), (offset,), ("",)], "value string")
    hits, rejects = weblogs.curate_hits(df)
    got = sorted((r.ip, r.ts, r.status, r.bytes, r.referrer, r.day) for r in hits.collect())
    assert got == [
        ("192.0.2.1", dt.datetime(2024, 1, 5, 9, 30), 200, 512, "https://news.example.com/p/7", dt.date(2024, 1, 5)),
        ("192.0.2.1", dt.datetime(2024, 1, 5, 11, 0), 200, 512, "https://news.example.com/p/7", dt.date(2024, 1, 5)),
        ("192.0.2.2", dt.datetime(2024, 1, 5, 9, 31), 304, None, None, dt.date(2024, 1, 5)),
    ]
    assert sorted(r.value for r in rejects.collect()) == ["", LINE_C]


def test_log_parse_extra_fields_and_validity(spark):
    got = [tuple(r) for r in weblogs.parse_access_log(_log(spark), ("method", "status", "bytes"), with_valid=True).collect()]
    assert got == [("GET", "200", "512", True), ("GET", "304", "-", True), ("", "", "", False)]
