"""Validating raw invoice lines into a clean, partitioned table.

Raw lines are de-duplicated exactly, checked, typed and written as Parquet
partitioned by year and month; lines that fail a check go to a reject table
with the reason. Both tables keep ``row_key``, a SHA-256 fingerprint of the
raw line, so that later loads (``ingest_invoice_batch``) can skip lines that
are already stored: a repeated load, or a line that arrives again in another
file, is written once.

Before the partitioned write the rows are rebalanced on (year, month):
adaptive execution then splits busy months and merges quiet ones into
tasks of the advisory size, so each month gets a few well-sized files
instead of one file per task and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_timestamp
from shoplens.sources.files import read_parquet_if_exists
from shoplens.sources.storage import run_folder, saved
from shoplens.sources.tables import INVOICE_LINES, INVOICE_LINES_SCHEMA, read_table

RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

CURATED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "is_cancellation",
    "year",
    "month",
)

# Reasons a raw line is rejected, in the order they are checked.
REJECT_REASONS = (
    "bad_date",
    "missing_stock_code",
    "missing_price",
    "negative_price",
    "price_out_of_range",
    "zero_quantity",
)


def row_key(cols=RAW_COLUMNS) -> Column:
    """SHA-256 of the raw line's values (NULLs and text kept exactly)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _checked(lines: DataFrame) -> DataFrame:
    """Raw lines with their parsed time and the reason to reject them, if any."""
    reason = (
        F.when(F.col("_ts").isNull(), REJECT_REASONS[0])
        .when(F.col("StockCode").isNull(), REJECT_REASONS[1])
        .when(F.col("UnitPrice").isNull(), REJECT_REASONS[2])
        .when(F.col("UnitPrice") < 0, REJECT_REASONS[3])
        .when(_price().isNull(), REJECT_REASONS[4])
        .when(F.col("Quantity") == 0, REJECT_REASONS[5])
    )
    return lines.withColumn("_ts", parse_timestamp("InvoiceDate")).withColumn("reason", reason)


def _price() -> Column:
    return F.col("UnitPrice").try_cast("decimal(12,2)")


def curate_invoice_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """De-duplicate, check and type raw invoice lines; returns ``(good, rejects)``.

    Good rows have the curated columns plus ``row_key``; rejects keep the
    raw columns, ``row_key`` and ``reason``.
    """
    checked = _checked(lines.select(*RAW_COLUMNS).distinct())
    return _typed(checked.where(F.col("reason").isNull())), _rejects(checked)


def _typed(good: DataFrame) -> DataFrame:
    return good.select(
        "InvoiceNo",
        F.upper(F.trim("StockCode")).alias("StockCode"),
        "Description",
        "Quantity",
        F.col("_ts").alias("InvoiceDate"),
        _price().alias("UnitPrice"),
        "CustomerID",
        F.trim("Country").alias("Country"),
        F.col("InvoiceNo").startswith("C").alias("is_cancellation"),
        F.year("_ts").alias("year"),
        F.month("_ts").alias("month"),
        row_key().alias("row_key"),
    )


def _rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, row_key().alias("row_key"), "reason")


def _staged(lines: DataFrame, line_hash: Column) -> DataFrame:
    """The checked lines, saved with a 64-bit hash of each.

    A price of minus zero becomes zero, as it equals it.
    """
    raw = lines.select(*RAW_COLUMNS).withColumn("UnitPrice", F.col("UnitPrice") + F.lit(0.0))
    return saved(_checked(raw).withColumn("_hash", line_hash), "checked_invoice_lines")


def _each_once(staged: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One copy of each staged line, good ones and rejects apart, without those whose ``row_key`` is in ``known``.

    Only the hashes of all lines are shuffled. Lines that share theirs with
    another line are compared in full; the rest, usually nearly all, have no
    copy anywhere. One pass picks the lines to compare and the rejects, and
    saves them for both results; a second one reads the other good lines.
    """
    hashes = staged.select("_hash")
    if known is not None:
        known = known.withColumn("_hash", F.xxhash64("row_key"))
        hashes = hashes.unionAll(known.select("_hash"))
    shared = saved(hashes.groupBy("_hash").count().where("count > 1").select("_hash"), "shared_hashes")
    picked = staged.join(shared.withColumn("_shared", F.lit(True)), "_hash", "left")
    picked = picked.where("_shared OR reason IS NOT NULL").drop("_hash", "_shared").distinct()
    if known is not None:
        stored = known.join(shared, "_hash", "left_semi").select("row_key")
        picked = picked.withColumn("row_key", row_key()).join(stored, "row_key", "left_anti").drop("row_key")
    picked = saved(picked, "picked_invoice_lines")
    single = staged.where("reason IS NULL").join(shared, "_hash", "left_anti").drop("_hash")
    return single.unionByName(picked.where("reason IS NULL")), picked.where("reason IS NOT NULL")


def write_curated(checked: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Type the good ones of some checked lines and write them partitioned by year and month.

    With ``overwrite`` only the months present among them are replaced
    (dynamic partition overwrite), so a rerun never duplicates a month and
    leaves the others as they are. Lines are moved to their month before
    ``row_key`` is added, which is as long as the rest of a line.
    """
    good = checked.where(F.col("reason").isNull()).drop("reason")
    balanced = good.withColumns({"year": F.year("_ts"), "month": F.month("_ts")}).hint("rebalance", "year", "month")
    (
        _typed(balanced)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("year", "month")
        .parquet(path)
    )


def invoice_lines_curate(
    spark: SparkSession,
    data_dir: str,
    curated_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Curate the raw invoice lines into a partitioned table and a reject table; return the good rows.

    Without paths, both tables go to a new folder under the session's
    shared folder. The checked lines are saved first, so that the raw lines
    are read and de-duplicated once for both tables.
    """
    base = run_folder(spark, "invoice_lines_curate")
    curated_path = curated_path or f"{base}/curated"
    rejects_path = rejects_path or f"{base}/rejects"
    good, rejects = _each_once(_staged(read_table(spark, data_dir, INVOICE_LINES), F.xxhash64(*RAW_COLUMNS)))
    write_curated(good, curated_path)
    _rejects(rejects).write.mode("overwrite").parquet(rejects_path)
    return spark.read.schema(_typed(good).schema).parquet(curated_path).select(*CURATED_COLUMNS)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated lines table, in its documented column order; empty until a good line is stored."""
    stored = read_parquet_if_exists(spark, path)
    if stored is None:
        stored, _ = curate_invoice_lines(spark.createDataFrame([], INVOICE_LINES_SCHEMA))
    return stored.select(*CURATED_COLUMNS)


INVOICE_LINES_CURATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT *, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}[.][0-9]{2}$')
                     THEN try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') END AS ts FROM d)
SELECT InvoiceNo, upper(trim(StockCode)) AS StockCode, Description, Quantity, CAST(ts AS TIMESTAMP) AS InvoiceDate,
       CAST(UnitPrice AS DECIMAL(12,2)) AS UnitPrice, CustomerID, trim(Country) AS Country,
       starts_with(InvoiceNo, 'C') AS is_cancellation, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month
FROM t
WHERE ts IS NOT NULL AND StockCode IS NOT NULL AND UnitPrice IS NOT NULL AND UnitPrice >= 0 AND Quantity <> 0
"""


def ingest_invoice_batch(
    batch: DataFrame,
    curated_path: str,
    rejects_path: str,
) -> None:
    """Add one batch of raw lines to the curated and reject tables, each line once.

    Lines already stored (same ``row_key``) are skipped: the batch is
    compared only with the months it touches (partition pruning on the
    curated table) and with the rejects. Running the same batch twice,
    as a restarted stream may, therefore changes nothing.
    """
    spark = batch.sparkSession
    staged = _staged(batch, F.xxhash64(row_key()))
    good = staged.where(F.col("reason").isNull())
    months = [tuple(r) for r in good.select(F.year("_ts"), F.month("_ts")).distinct().collect()]
    known = spark.createDataFrame([], "row_key string")
    stored = read_parquet_if_exists(spark, curated_path)
    if stored is not None:
        touched = F.lit(False)
        for y, m in months:
            touched = touched | ((F.col("year") == y) & (F.col("month") == m))
        known = known.unionAll(stored.where(touched).select("row_key"))
    stored_rejects = read_parquet_if_exists(spark, rejects_path)
    if stored_rejects is not None:
        known = known.unionAll(stored_rejects.select("row_key"))
    good, rejects = _each_once(staged, known)
    if months:
        write_curated(good, curated_path, mode="append")
    _rejects(rejects).write.mode("append").parquet(rejects_path)
