"""Cleaning hand-entered person records and typed event dates.

Person records hold day, month and year as separate texts, typed by hand:
years may have two digits, texts may be padded, empty or ``NA``. Parsing is
a chain of built-in column expressions (``shoplens.functions.dates``), so a
whole table is cleaned in one pass with no Python per row, and bad values
become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import date_from_parts, expand_two_digit_year, parse_month_day_year, read_int
from shoplens.sources.storage import run_folder
from shoplens.sources.tables import EVENT_DATES, PERSON_RECORDS, read_table

DEFAULT_PIVOT = 21

# DuckDB forms of the shared expressions, used by the statements below.
def _int_duckdb(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END)"


YEAR_FULL_DUCKDB = (
    f"(CASE WHEN {_int_duckdb('year')} < 21 THEN {_int_duckdb('year')} + 2000 "
    f"WHEN {_int_duckdb('year')} < 100 THEN {_int_duckdb('year')} + 1900 ELSE {_int_duckdb('year')} END)"
)
DOB_DUCKDB = f"try(make_date({YEAR_FULL_DUCKDB}, {_int_duckdb('month')}, {_int_duckdb('day')}))"


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw hand-entered person records."""
    return read_table(spark, data_dir, PERSON_RECORDS)


def with_dob(people: DataFrame, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Add ``dob`` built from the day, month and (expanded) year texts."""
    return people.withColumn(
        "dob",
        date_from_parts(
            read_int("day"),
            read_int("month"),
            expand_two_digit_year(read_int("year"), pivot),
        ),
    )


def expand_person_years(spark: SparkSession, data_dir: str, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Each record's year text next to its four-digit reading."""
    people = read_people(spark, data_dir)
    return people.select("name", "year", expand_two_digit_year(read_int("year"), pivot).alias("year_full"))


EXPAND_TWO_DIGIT_YEAR_SQL = f"""
SELECT name, year, CAST({YEAR_FULL_DUCKDB} AS INTEGER) AS year_full FROM person_records
"""


def person_birth_dates(spark: SparkSession, data_dir: str, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Each record as stored, with its birth date (NULL if it cannot be built)."""
    return with_dob(read_people(spark, data_dir), pivot).select("name", "day", "month", "year", "dob")


DATE_FROM_PARTS_SQL = f"""
SELECT name, day, month, year, {DOB_DUCKDB} AS dob FROM person_records
"""


def people_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with a unique 64-bit id.

    ``monotonically_increasing_id`` puts the partition number in the high
    bits and the row's position in the low bits, so ids are unique without
    any shuffle or coordination, but not consecutive.
    """
    people = read_people(spark, data_dir)
    return people.select(F.monotonically_increasing_id().alias("id"), "name", "day", "month", "year")


def clean_people_of(people: DataFrame, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """One row per distinct (name, birth date) of ``people``, newest first, NULL dates last.

    Records get a row id first, so a caller that keeps it can tell which
    record survived; the id is not part of the result. Names are compared
    exactly (case and spaces count).
    """
    with_id = people.withColumn("id", F.monotonically_increasing_id())
    dated = with_dob(with_id, pivot).drop("day", "month", "year")
    unique = dated.dropDuplicates(["name", "dob"])
    return unique.select("name", "dob").orderBy(F.col("dob").desc_nulls_last(), F.col("name").asc_nulls_last())


def clean_people(spark: SparkSession, data_dir: str, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """The person records cleaned to one row per person and birth date, newest first."""
    return clean_people_of(read_people(spark, data_dir), pivot)


CLEAN_PEOPLE_SQL = f"""
SELECT DISTINCT name, {DOB_DUCKDB} AS dob FROM person_records
"""


def person_dob_rejects(spark: SparkSession, data_dir: str, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Records whose birth date cannot be built, with the reason."""
    people = read_people(spark, data_dir)
    parts_missing = read_int("day").isNull() | read_int("month").isNull() | read_int("year").isNull()
    return (
        with_dob(people, pivot)
        .where(F.col("dob").isNull())
        .select(
            "name",
            "day",
            "month",
            "year",
            F.when(parts_missing, "missing_part").otherwise("impossible_date").alias("reason"),
        )
    )


PERSON_DOB_REJECTS_SQL = f"""
SELECT name, day, month, year,
       CASE WHEN {_int_duckdb('day')} IS NULL OR {_int_duckdb('month')} IS NULL OR {_int_duckdb('year')} IS NULL
            THEN 'missing_part' ELSE 'impossible_date' END AS reason
FROM person_records WHERE {DOB_DUCKDB} IS NULL
"""


def event_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event dates typed as month/day/year, with or without zero padding, as dates."""
    events = read_table(spark, data_dir, EVENT_DATES)
    return events.select("ID", parse_month_day_year("EventDate").alias("EventDate"))


EVENT_DATE_PARSE_SQL = """
SELECT ID, CASE WHEN regexp_matches(EventDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]+$')
  THEN try(make_date(CAST(split_part(EventDate, '/', 3) AS BIGINT), CAST(split_part(EventDate, '/', 1) AS BIGINT),
                     CAST(split_part(EventDate, '/', 2) AS BIGINT))) END AS EventDate
FROM event_dates
"""


# --- master records ---------------------------------------------------------------------

MASTERS, LINKS, UNMATCHED = "masters", "links", "unmatched"


def merge_people(people: DataFrame, path: str, pivot: int = DEFAULT_PIVOT) -> DataFrame:
    """Merge records of the same person and choose the best-written one of them as its master.

    Records belong together if their birth dates are equal, and their names
    are too without case and surrounding spaces. The best has a year of four
    digits, then a name without surrounding spaces, then a name not all in
    capitals; what is left is decided by the texts themselves. The choice is
    an aggregate, so a person may have any number of records.

    Writes three tables under ``path``: the masters, which are returned, the
    links from each record's ``id`` to its ``master_id``, and the records
    without a date or name, which cannot be matched.
    """
    spark = people.sparkSession
    numbered = with_dob(people.select(F.monotonically_increasing_id().alias("id"), "name", "day", "month", "year"), pivot)
    numbered.write.mode("overwrite").parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records").withColumn("person", F.lower(F.trim("name")))
    matched = F.col("dob").isNotNull() & (F.coalesce("person", F.lit("")) != "")
    records.where(~matched).drop("person").write.mode("overwrite").parquet(f"{path}/{UNMATCHED}")

    quality = F.struct(
        (~F.col("year").rlike(r"^[0-9]{4}\z")).alias("short_year"),
        (F.col("name") != F.trim("name")).alias("padded"),
        (F.col("name") == F.upper("name")).alias("capitals"),
        "name",
        "day",
        "month",
        "year",
        "id",
    )
    best = records.where(matched).groupBy("person", "dob").agg(F.min(quality).alias("best"), F.count(F.lit(1)).alias("records"))
    fields = [F.col(f"best.{c}").alias(c) for c in ("id", "name", "day", "month", "year")]
    best.select("person", *fields, "dob", "records").write.mode("overwrite").parquet(f"{path}/{MASTERS}")
    masters = spark.read.parquet(f"{path}/{MASTERS}")
    links = records.where(matched).join(masters.select("person", "dob", F.col("id").alias("master_id")), ["person", "dob"])
    links.select("id", "master_id").write.mode("overwrite").parquet(f"{path}/{LINKS}")
    return masters.drop("person")


def person_master_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One best-written record per person."""
    return merge_people(read_people(spark, data_dir), path or run_folder(spark, "person_master_records"))


# Which id a record has is open, so the statement leaves it out.
PERSON_MASTER_RECORDS_SQL = f"""
WITH r AS (SELECT *, {DOB_DUCKDB} AS dob, lower(trim(name)) AS person FROM person_records),
m AS (SELECT *, count(*) OVER (PARTITION BY person, dob) AS records FROM r WHERE dob IS NOT NULL AND person <> '')
SELECT name, day, month, year, dob, records FROM m
QUALIFY row_number() OVER (PARTITION BY person, dob ORDER BY regexp_matches(year, '^[0-9]{{4}}$') DESC, name <> trim(name),
                           name = upper(name), name, day, month, year) = 1
"""
