"""Shared pieces of the corpus jobs: table names, the word rule and saved steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import run_folder

DOCUMENTS = "documents"
PAGES = "pages"
LABELS = "labels"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Tells the rows of a table apart while a stage chooses among them.
ROW_ID = "_row_id"

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_array(text: Column) -> Column:
    """The words of ``text`` (runs without ASCII white space) in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Save ``df`` as a new Parquet table in the shared folder and read it back.

    This ends the lineage: a lost executor's part is read again, not computed
    again. The shuffle files of the step are released once it is written, so
    a job of several steps never holds the shuffles of all of them on disk.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW_ID``, which is unique, never NULL and in the order of ``doc_id``.

    It is ``doc_id`` itself where that serves. A table in which ids are
    missing or repeated is numbered and saved, so that every later read sees
    the same numbers.
    """
    ident = F.col("doc_id").cast("long")
    unfit = docs.groupBy(ident.alias("id")).agg(F.count(F.lit(1)).alias("n")).where("id IS NULL OR n > 1")
    if unfit.isEmpty():
        return docs.withColumn(ROW_ID, ident)
    # The hash spreads rows that share an id, or have none, over the tasks.
    ordered = docs.orderBy(ident.asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn(ROW_ID, F.monotonically_increasing_id()), "row-ids")
