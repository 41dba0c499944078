"""The staff wellbeing survey: counts, answer tallies and gender labels.

Free-text gender answers are labelled by ordered pattern rules
(``shoplens.functions.gender``). The built-in form compiles the rules to one
``CASE WHEN`` of ``rlike`` tests that Spark runs in generated code; the UDF
and SQL-function forms run a user's own Python function, Arrow-batched, for
teams that keep the classifier as Python code.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.gender import GENDER_RULES, LEGACY_GENDER_RULES, gender_label, legacy_gender
from shoplens.functions.udfs import column_udf, register_sql_function
from shoplens.sources.files import read_csv_declared
from shoplens.sources.storage import checkpointed, run_folder
from shoplens.sources.tables import SURVEY_QUESTIONS, SURVEY_RESPONSES, SURVEY_SCHEMA, read_table

DEFAULT_MAX_AGE = 40
SQL_FUNCTION_NAME = "parse_gender_sqludf"


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey answer sheets."""
    return read_table(spark, data_dir, SURVEY_RESPONSES)


def country_counts_of(survey: DataFrame, max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Respondents younger than ``max_age`` per country (NULL ages are not counted)."""
    return survey.where(F.col("Age") < max_age).groupBy("Country").agg(F.count(F.lit(1)).alias("count"))


def survey_country_counts(spark: SparkSession, data_dir: str, max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Respondents younger than ``max_age`` in each country, as the country was typed.

    The age filter is pushed into the Parquet scan.
    """
    return country_counts_of(read_survey(spark, data_dir), max_age)


SURVEY_COUNTRY_COUNTS_SQL = """
SELECT Country, CAST(count(*) AS BIGINT) AS count FROM survey_responses WHERE Age < 40 GROUP BY Country
"""


def _labelled(survey: DataFrame, label) -> DataFrame:
    return survey.select(
        "Timestamp", "Age", "Country", F.col("Gender").alias("gender_text"), label.alias("Gender")
    )


def gender_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer sheet with its gender text labelled Female, Male or Unknown."""
    return _labelled(read_survey(spark, data_dir), gender_label("Gender", GENDER_RULES))


def gender_normalize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet labelled with the original, label-swapped rules, for comparing old reports."""
    return _labelled(read_survey(spark, data_dir), gender_label("Gender", LEGACY_GENDER_RULES))


def _gender_case_duckdb(rules) -> str:
    whens = " ".join(f"WHEN regexp_matches(lower(Gender), '{p}') THEN '{label}'" for p, label in rules)
    return f"CASE {whens} ELSE 'Unknown' END"


GENDER_NORMALIZE_SQL = f"""
SELECT Timestamp, Age, Country, Gender AS gender_text, {_gender_case_duckdb(GENDER_RULES)} AS Gender
FROM survey_responses
"""

GENDER_NORMALIZE_LEGACY_SQL = f"""
SELECT Timestamp, Age, Country, Gender AS gender_text, {_gender_case_duckdb(LEGACY_GENDER_RULES)} AS Gender
FROM survey_responses
"""


def gender_unknown_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets whose gender text no rule classifies, for review (NULL and empty included)."""
    labelled = gender_normalize(spark, data_dir)
    return labelled.where(F.col("Gender") == "Unknown").select("Timestamp", "Age", "Country", "gender_text")


GENDER_UNKNOWN_AUDIT_SQL = f"""
SELECT Timestamp, Age, Country, Gender AS gender_text FROM survey_responses
WHERE {_gender_case_duckdb(GENDER_RULES)} = 'Unknown'
"""


def gender_udf_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's own Python classifier applied to the Gender column as a UDF."""
    classify = column_udf(legacy_gender, "string")
    return _labelled(read_survey(spark, data_dir), classify(F.col("Gender")))


def gender_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user's classifier registered by name and called from SQL text."""
    register_sql_function(spark, SQL_FUNCTION_NAME, legacy_gender, "string")
    survey = read_survey(spark, data_dir)
    return survey.selectExpr(
        "Timestamp", "Age", "Country", "Gender AS gender_text", f"{SQL_FUNCTION_NAME}(Gender) AS Gender"
    )


def survey_distinct_country_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (country, state) pairs as typed; NULL is a value of its own."""
    return read_survey(spark, data_dir).select("Country", "state").distinct()


SURVEY_DISTINCT_COUNTRY_STATE_SQL = "SELECT DISTINCT Country, state FROM survey_responses"


def survey_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets per answer for each of the fixed-choice questions.

    The questions are unpivoted into (question, answer) rows inside each
    task, and the counts are partially aggregated before the shuffle, so
    at most one row per question and answer leaves each task.
    """
    survey = read_survey(spark, data_dir).select(*SURVEY_QUESTIONS)
    long = survey.unpivot([], list(SURVEY_QUESTIONS), "question", "answer")
    return long.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("responses"))


SURVEY_ANSWER_COUNTS_SQL = (
    "SELECT question, answer, CAST(count(*) AS BIGINT) AS responses FROM (\n"
    + "\nUNION ALL\n".join(f"  SELECT '{q}' AS question, {q} AS answer FROM survey_responses" for q in SURVEY_QUESTIONS)
    + "\n) GROUP BY question, answer\n"
)


def survey_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct answer sheets: a sheet submitted twice is kept once, all columns unchanged."""
    return read_survey(spark, data_dir).distinct()


SURVEY_DEDUP_SQL = "SELECT DISTINCT * FROM survey_responses"


def treatment_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents who sought treatment, per country and gender label."""
    survey = read_survey(spark, data_dir).select(
        "Country", gender_label("Gender", GENDER_RULES).alias("Gender"), "treatment"
    )
    counted = survey.groupBy("Country", "Gender").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count(F.when(F.col("treatment") == "Yes", F.lit(1))).alias("treated"),
    )
    return counted.withColumn("treated_share", (F.col("treated") / F.col("respondents")).cast("double"))


TREATMENT_RATE_BY_GENDER_SQL = f"""
SELECT Country, {_gender_case_duckdb(GENDER_RULES)} AS Gender, CAST(count(*) AS BIGINT) AS respondents,
       CAST(count(*) FILTER (WHERE treatment = 'Yes') AS BIGINT) AS treated,
       CAST(count(*) FILTER (WHERE treatment = 'Yes') AS DOUBLE) / count(*) AS treated_share
FROM survey_responses GROUP BY 1, 2
"""


def ingest_survey_csv(
    spark: SparkSession, csv_path: str, table_path: str, expected_rows: int | None = None
) -> DataFrame:
    """Load a survey CSV export with its declared columns and types and store it as Parquet.

    Only an empty unquoted field is NULL, so the text ``NA`` stays text.
    Quoted fields may span lines. The export is loaded into a folder of its
    own first. A value of the wrong type, or a row count other than
    ``expected_rows`` (if given), fails the load and leaves the table at
    ``table_path`` as it was. Returns the stored table.
    """
    loaded = f"{run_folder(spark, 'survey_ingest')}/loaded"
    read_csv_declared(spark, csv_path, SURVEY_SCHEMA, multi_line=True, strict=True).write.parquet(loaded)
    sheets = spark.read.parquet(loaded)
    if expected_rows is not None and (got := sheets.count()) != expected_rows:
        raise ValueError(f"survey export has {got} rows, expected {expected_rows}")
    sheets.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


# --- treatment: regions and drivers -----------------------------------------------------

# The census regions of the United States by state code.
STATES_BY_REGION = {
    "Northeast": "CT ME MA NH RI VT NJ NY PA",
    "Midwest": "IL IN MI OH WI IA KS MN MO NE ND SD",
    "South": "DE FL GA MD NC SC VA DC WV AL KY MS TN AR LA OK TX",
    "West": "AZ CO ID MT NV NM UT WY AK CA HI OR WA",
}


def region_table(spark: SparkSession, states_by_region: dict[str, str] = STATES_BY_REGION) -> DataFrame:
    """A small declared table of states and their regions."""
    rows = [(state, region) for region, states in states_by_region.items() for state in states.split()]
    return spark.createDataFrame(rows, "state string, region string")


def treatment_by_region_of(survey: DataFrame, regions: DataFrame) -> DataFrame:
    """Sheets and treated respondents of the United States per region; an unlisted state has region NULL."""
    sheets = survey.where(F.col("Country") == "United States").groupBy("state").agg(
        F.count(F.lit(1)).alias("respondents"), F.count_if(F.col("treatment") == "Yes").alias("treated")
    )
    return (
        sheets.join(regions, "state", "left")
        .groupBy("region")
        .agg(F.sum("respondents").alias("respondents"), F.sum("treated").alias("treated"))
        .withColumn("treated_share", F.col("treated") / F.col("respondents"))
    )


def survey_treatment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents in each region of the United States who sought treatment."""
    return treatment_by_region_of(read_survey(spark, data_dir), region_table(spark))


SURVEY_TREATMENT_BY_REGION_SQL = f"""
WITH s AS (SELECT treatment, CASE {" ".join(f"WHEN state IN ({', '.join(repr(s) for s in states.split())}) THEN '{region}'" for region, states in STATES_BY_REGION.items())} END AS region
           FROM survey_responses WHERE Country = 'United States')
SELECT region, CAST(count(*) AS BIGINT) AS respondents, CAST(count(*) FILTER (treatment = 'Yes') AS BIGINT) AS treated,
       count(*) FILTER (treatment = 'Yes') / count(*) AS treated_share
FROM s GROUP BY region
"""

# What a weight costs, per squared weight, next to the mean log loss of a sheet.
WEIGHT_COST = 0.005


def treatment_drivers_of(survey: DataFrame, weight_cost: float = WEIGHT_COST) -> DataFrame:
    """How the odds of having sought treatment change with each answer to the other questions.

    A logistic regression over one yes/no feature per question and answer,
    fitted to all different sheets until it stands still. Spark sums the
    gradients over the sheets, so their number does not matter. The questions
    have fixed lists of answers, and only these go through the driver.
    Returns ``question``, ``answer``, ``sheets`` and ``odds_ratio``.
    """
    questions = [q for q in SURVEY_QUESTIONS if q != "treatment"]
    sheets = checkpointed(survey.distinct().where(F.col("treatment").isin("Yes", "No")).select("treatment", *questions))
    asked = F.inline(F.array(*(F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in questions)))
    answers = sheets.select(asked).where("answer IS NOT NULL").groupBy("question", "answer").agg(F.count(F.lit(1)).alias("sheets"))
    features = answers.orderBy("question", "answer").collect()
    schema = "question string, answer string, sheets bigint, odds_ratio double"
    if not features:
        return survey.sparkSession.createDataFrame([], schema)
    given = F.array(*(F.coalesce(F.col(f.question) == f.answer, F.lit(False)).cast("double") for f in features))
    rows = checkpointed(sheets.select((F.col("treatment") == "Yes").cast("double").alias("label"), given.alias("given")))
    # The solver charges half of regParam for each squared weight.
    model = LogisticRegression(regParam=2 * weight_cost, elasticNetParam=0.0, standardization=False, tol=1e-10, maxIter=1000).fit(
        rows.select("label", array_to_vector("given").alias("features"))
    )
    found = [(f.question, f.answer, f.sheets, math.exp(w)) for f, w in zip(features, model.coefficients.toArray().tolist(), strict=True)]
    return survey.sparkSession.createDataFrame(found, schema)


def survey_treatment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which answers of the survey go along with having sought treatment."""
    return treatment_drivers_of(read_survey(spark, data_dir))
