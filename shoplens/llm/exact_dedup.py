"""Exact duplicates: texts that are the same apart from the amount of white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import DOCUMENTS, ROW_ID, WHITE_SPACE, with_row_ids
from shoplens.sources.tables import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find each document's group of equal texts and the one document that stays.

    A text is normalised by turning every run of white space into one space.
    Texts are grouped by a 128-bit hash; the normalised text is part of the
    grouping key, so texts inside a hash group are also compared byte by byte
    and a hash collision makes two groups. Copies are combined before the
    shuffle, so a group of any size costs each task one row, and the way back
    to the documents joins on digests only.

    A NULL text counts as empty. Rows with the same id and text are copies of
    each other and all carry the kept id. A NULL id is kept only if its whole
    group has none. Other columns are ignored. Returns ``<id_col>``,
    ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` for every row.
    """
    normal = docs.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ").alias("normal"),
    )
    key = F.unhex(F.md5("normal")).alias("key")
    groups = (
        normal.groupBy(key, "normal")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("normal", 256)).alias("digest"), "keep_id", "group_size")
    )
    members = normal.select("id", key, F.unhex(F.sha2("normal", 256)).alias("digest"))
    return members.join(groups, ["key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    rows = with_row_ids(docs)
    kept = exact_duplicates(rows, ROW_ID).where("kept").select(ROW_ID)
    return rows.join(kept, ROW_ID, "left_semi").drop(ROW_ID)


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, DOCUMENTS))


DOCUMENT_EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents
)
SELECT doc_id,
       min(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept,
       sha256(normal) AS text_sha256
FROM t WINDOW w AS (PARTITION BY normal)
"""
