"""Survey answer sheets arriving over time: under-40 counts per country kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.survey import DEFAULT_MAX_AGE, country_counts_of
from shoplens.sources.tables import SURVEY_SCHEMA
from shoplens.streaming.tables import replace_table, start_query


def start_survey_country_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    max_age: int = DEFAULT_MAX_AGE,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep respondents under ``max_age`` per country in ``table_path`` as sheet files land.

    The counts are a streaming aggregation whose state (one row per
    country) is saved with the stream's progress. Each micro-batch writes
    the complete current counts, so a replayed batch rewrites the same
    table and a restart neither loses nor double-counts a sheet.
    """
    reader = spark.readStream.schema(SURVEY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = country_counts_of(reader.parquet(source_dir), max_age)

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start_query(writer, checkpoint_path, available_now, interval)


def read_country_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The under-age-limit counts per country kept by ``start_survey_country_counts_stream``."""
    return spark.read.parquet(table_path).select("Country", "count")
