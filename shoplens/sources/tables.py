"""The shop's raw tables: where they live and what they hold.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading goes
through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters
into the scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
WEB_LOG_LINES = "web_log_lines"
SURVEY_RESPONSES = "survey_responses"
PERSON_RECORDS = "person_records"
EVENT_DATES = "event_dates"
PURCHASE_LINES = "purchase_lines"
PRODUCT_CATALOG = "product_catalog"

# Column names and types as DDL, usable by readers without a session.
INVOICE_LINES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, "
    "InvoiceDate string, UnitPrice double, CustomerID bigint, Country string"
)

# The 21 fixed-choice questions of the survey, in sheet order.
SURVEY_QUESTIONS = (
    "self_employed",
    "family_history",
    "treatment",
    "work_interfere",
    "no_employees",
    "remote_work",
    "tech_company",
    "benefits",
    "care_options",
    "wellness_program",
    "seek_help",
    "anonymity",
    "leave",
    "mental_health_consequence",
    "phys_health_consequence",
    "coworkers",
    "supervisor",
    "mental_health_interview",
    "phys_health_interview",
    "mental_vs_physical",
    "obs_consequence",
)

SURVEY_SCHEMA = (
    "Timestamp timestamp_ntz, Age bigint, Gender string, Country string, state string, "
    + ", ".join(f"{q} string" for q in SURVEY_QUESTIONS)
    + ", comments string"
)

WEB_LOG_SCHEMA = "value string"


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))
