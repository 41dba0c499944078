"""Keeping Parquet tables current from a stream's micro-batches.

Parquet has no row-level update, and replacing files in place can lose rows
when a job dies half-way. So each batch's rows go to a folder of their own,
named by the batch's number, and nothing stored before is touched. A batch
carries full current values for its keys; readers take the newest row of
each key. When a restarted stream repeats its last batch, only that batch's
folder is written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoplens.sources.files import read_parquet_if_exists

BATCH = "batch"


def save_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's current rows in its own folder of the table at ``path``."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def refuse_foreign_table(spark: SparkSession, path: str, checkpoint_path: str) -> None:
    """Raise if a stream without saved progress is about to write to a table that has batches.

    Such a stream numbers its batches from 0 again. They would overwrite
    stored ones, and look older than the rest.
    """
    try:
        spark.read.text(f"{checkpoint_path.rstrip('/')}/metadata")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        if read_parquet_if_exists(spark, path) is not None:
            raise ValueError(
                f"{path} holds batches of a stream whose progress is not at {checkpoint_path}: "
                "go on with that stream's checkpoint, or begin a new table"
            ) from None


def newest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str) -> DataFrame:
    """The table of ``save_batch``: for each key, the row of the latest batch that has it.

    ``schema`` names the stored columns. To compact a table with many
    batches, write this result to a new path as the first batch of a new table.
    """
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    columns = [c for c in stored.columns if c != BATCH]
    values = [c for c in columns if c not in keys]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("row"))
    return newest.select(*keys, "row.*").select(*columns)


def replace_table(result: DataFrame, path: str) -> None:
    """Overwrite a small table with a stream's complete current result."""
    result.write.mode("overwrite").parquet(path)


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, available_now: bool, interval: str
) -> StreamingQuery:
    """Start a stream with its progress saved at ``checkpoint_path``.

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise a micro-batch runs every ``interval``.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
