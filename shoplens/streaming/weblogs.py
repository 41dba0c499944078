"""Access-log lines arriving over time: site counts, curated hits and hourly windows.

The source is a folder of text files read as a stream, one row per line.
Hits and rejects are written with Spark's Parquet file sink, whose commit
log makes each micro-batch's files visible exactly once, so a restart
neither repeats nor drops a line. Readers of those folders should read them
with ``spark.read.parquet``, which follows the commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.instants import instant_to_utc_reading, utc_reading_to_instant
from shoplens.functions.weblog import log_field
from shoplens.plans.weblogs import HIT_COLUMNS, curate_hits, site_counts_of
from shoplens.streaming.tables import replace_table, start_query

WINDOW_COUNTS_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, hits bigint"


def _lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_site_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep hits per referring site in ``table_path`` current as log files land.

    Each micro-batch writes the complete current counts, so replaying a
    batch after a restart rewrites the same table.
    """
    lines = _lines(spark, source_dir, max_files_per_trigger)
    counts = site_counts_of(lines.select(log_field("value", "referrer").alias("referrer")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start_query(writer, checkpoint_path, available_now, interval)


def read_site_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The hits per referring site kept by ``start_site_counts_stream``."""
    return spark.read.parquet(table_path).select("referrer", "count")


def start_curate_stream(
    spark: SparkSession,
    source_dir: str,
    hits_path: str,
    rejects_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Continuously curate log lines: hits appended by day, unparsed lines to a reject folder.

    Two queries share the source, each with its own progress under
    ``checkpoint_path``; both write through the exactly-once file sink.
    """
    lines = _lines(spark, source_dir, max_files_per_trigger)
    hits, rejects = curate_hits(lines)
    hits_writer = hits.writeStream.format("parquet").partitionBy("day").option("path", hits_path)
    rejects_writer = rejects.writeStream.format("parquet").option("path", rejects_path)
    return (
        start_query(hits_writer, f"{checkpoint_path}/hits", available_now, interval),
        start_query(rejects_writer, f"{checkpoint_path}/rejects", available_now, interval),
    )


def read_hits(spark: SparkSession, hits_path: str) -> DataFrame:
    """The curated hits written by ``start_curate_stream``; empty until a line is a hit."""
    hits, _ = curate_hits(spark.createDataFrame([], "value string"))
    return spark.read.schema(hits.schema).parquet(hits_path).select(*HIT_COLUMNS)


def start_window_counts_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    window: str = "1 hour",
    allowed_lateness: str = "1 hour",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hits per event-time window (UTC), finalised once the watermark passes the window's end.

    The watermark trails the latest hit time seen by ``allowed_lateness``.
    A window is written once, in append mode, in the first micro-batch whose
    watermark is past its end, and its state is then dropped. A hit that
    arrives after its window could already have been closed (the window
    ended before the previous micro-batch's watermark) is dropped. State is
    kept only for windows still open.
    """
    lines = _lines(spark, source_dir, max_files_per_trigger)
    hits, _ = curate_hits(lines)
    timed = hits.select(utc_reading_to_instant("ts").alias("event_time"))
    counts = (
        timed.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", window))
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            instant_to_utc_reading("window.start").alias("window_start"),
            instant_to_utc_reading("window.end").alias("window_end"),
            "hits",
        )
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return start_query(writer, checkpoint_path, available_now, interval)


def read_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The closed hour windows written by ``start_window_counts_stream``; empty until one is closed."""
    return spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(out_path)
