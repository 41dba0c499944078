"""Invoice lines arriving over time: running totals and file-by-file ingestion.

Both jobs read a folder of Parquet files as a stream. Spark records which
files each micro-batch took, and its offsets, in the checkpoint folder; a
stopped job restarted with the same checkpoint resumes after the last
committed batch, so no file is skipped or taken twice. With
``available_now`` the job processes everything present and then stops,
which suits scheduled incremental runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.money import cents_to_money, line_cents
from shoplens.plans.curation import ingest_invoice_batch, read_curated
from shoplens.sources.tables import INVOICE_LINES_SCHEMA
from shoplens.streaming.tables import newest_rows, refuse_foreign_table, save_batch, start_query

TOTALS_KEYS = ("Country", "InvoiceNo")
TOTALS_SCHEMA = "Country string, InvoiceNo string, TotalQuantity bigint, InvoiceValue decimal(38,2), batch bigint"


def start_invoice_totals_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-invoice totals in ``table_path`` current as line files land in ``source_dir``.

    Exact cent sums per (Country, InvoiceNo) live in Spark's state store;
    each micro-batch emits the invoices it changed with their full totals,
    which are stored beside earlier ones (see ``save_batch``). A table goes
    with one checkpoint; a new checkpoint needs a new table.
    """
    refuse_foreign_table(spark, table_path, checkpoint_path)
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    totals = lines.groupBy(*TOTALS_KEYS).agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.sum(line_cents("Quantity", "UnitPrice")).alias("cents"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *TOTALS_KEYS,
            "TotalQuantity",
            cents_to_money("cents").alias("InvoiceValue"),
        )
        save_batch(rows, table_path, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return start_query(writer, checkpoint_path, available_now, interval)


def read_invoice_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-invoice totals table kept by ``start_invoice_totals_stream``."""
    return newest_rows(spark, table_path, TOTALS_KEYS, TOTALS_SCHEMA)


def start_invoice_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    curated_path: str,
    rejects_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Curate invoice-line files as they land, each file once, into the curated and reject tables.

    Each micro-batch is validated like the batch curation job and only lines
    not already stored are appended (``ingest_invoice_batch``), so exact
    repeats are kept once across files and a replayed batch adds nothing.
    """
    reader = spark.readStream.schema(INVOICE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_invoice_batch(batch, curated_path, rejects_path)

    writer = lines.writeStream.foreachBatch(ingest)
    return start_query(writer, checkpoint_path, available_now, interval)


INGESTED_COLUMNS = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "Country", "is_cancellation")


def read_ingested(spark: SparkSession, curated_path: str) -> DataFrame:
    """The curated table written by ``start_invoice_file_ingest``, main columns only."""
    return read_curated(spark, curated_path).select(*INGESTED_COLUMNS)
