"""Sales analytics over the shop's invoice lines.

Invoice lines arrive raw: the date is text (``dd-MM-yyyy H.mm``), the price a
double, countries and codes as typed. Every job here reads the lines with
only the columns it needs, parses dates with built-in expressions and sums
money exactly in cents (see ``shoplens.functions.money``).

Aggregations that count distinct invoices are written as two explicit
stages: first one row per invoice within the group, then one row per group.
The first shuffle is keyed on the invoice, so a country holding a quarter of
all lines does not land in one task, and the second shuffle carries only
partial aggregates.

Each job has a DuckDB statement over the raw tables (``*_SQL``) stating the
same result, which the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_date
from shoplens.functions.money import MONEY, cents_to_money, line_cents, price_cents
from shoplens.operators.ranking import top_counts_with_total
from shoplens.operators.sampling import sample_by_key, split_by_key
from shoplens.operators.windows import running_total, top_n, top_n_per_group, trailing_total, with_previous
from shoplens.sources.files import read_parquet_glob
from shoplens.sources.storage import checkpointed, run_folder
from shoplens.sources.tables import INVOICE_LINES, read_table

DEFAULT_YEAR = 2010

# DuckDB forms of the shared expressions, used by the statements below.
INVOICE_DATE_DUCKDB = (
    "CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}[.][0-9]{2}$') "
    "THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS DATE) END"
)
LINE_VALUE_DUCKDB = "Quantity * CAST(UnitPrice AS DECIMAL(18,2))"
MONEY_SUM_DUCKDB = f"CAST(round(sum({LINE_VALUE_DUCKDB}), 2) AS DECIMAL(38,2))"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines table."""
    return read_table(spark, data_dir, INVOICE_LINES)


def _dated(lines: DataFrame, *cols: str) -> DataFrame:
    return lines.select(*cols, parse_date("InvoiceDate").alias("date"))


# --- per-invoice totals -----------------------------------------------------


def invoice_totals_of(lines: DataFrame) -> DataFrame:
    """Total quantity and exact value per (Country, InvoiceNo)."""
    return lines.groupBy("Country", "InvoiceNo").agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        cents_to_money(F.sum(line_cents("Quantity", "UnitPrice"))).alias("InvoiceValue"),
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and value of every invoice, per country text and invoice number."""
    return invoice_totals_of(read_invoice_lines(spark, data_dir))


INVOICE_TOTALS_SQL = f"""
SELECT Country, InvoiceNo,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       {MONEY_SUM_DUCKDB} AS InvoiceValue
FROM invoice_lines
GROUP BY Country, InvoiceNo
"""

# Spark SQL text of the per-invoice totals over a view named ``invoice_lines``.
INVOICE_TOTALS_SPARK_SQL = """
SELECT Country, InvoiceNo,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       CAST(CAST(sum(CAST(Quantity AS BIGINT) * CAST(CAST(UnitPrice AS DECIMAL(16,2)) * 100 AS BIGINT))
                 AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS InvoiceValue
FROM invoice_lines
GROUP BY Country, InvoiceNo
"""


def invoice_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-invoice totals computed by SQL text over a session view of the lines."""
    read_invoice_lines(spark, data_dir).createOrReplaceTempView("invoice_lines")
    return spark.sql(INVOICE_TOTALS_SPARK_SQL)


def invoice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the invoice lines: lines, stock codes present, units, mean price, invoices.

    The mean price is the exact sum of cent-rounded prices over the lines
    that have a price, divided by their count, so it does not depend on the
    order in which partitions are summed. All five measures come from one
    aggregation; the distinct invoice count is partially aggregated per
    invoice before the single final row is formed.
    """
    lines = read_invoice_lines(spark, data_dir)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("StockCode").alias("stock_codes"),
        F.sum("Quantity").cast("bigint").alias("total_quantity"),
        (F.sum(price_cents("UnitPrice")).cast("double") / 100.0 / F.count("UnitPrice")).alias("mean_unit_price"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


INVOICE_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(count(StockCode) AS BIGINT) AS stock_codes,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(CAST(UnitPrice AS DECIMAL(18,2)) * 100 AS BIGINT)) AS DOUBLE) / 100.0 / count(UnitPrice)
         AS mean_unit_price,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices
FROM invoice_lines
"""


# --- weekly summary and the jobs built on it -----------------------------------


def weekly_summary_of(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Invoices, quantity and value per country and ISO week of one calendar year.

    Lines whose date does not parse are left out. The week is the ISO-8601
    week of the date while the year is the calendar year, so the first days
    of January can fall in week 52 or 53 of the same calendar year.
    """
    dated = _dated(lines, "Country", "InvoiceNo", "Quantity", "UnitPrice")
    kept = dated.where(F.year("date") == year)
    per_invoice = kept.groupBy(
        "Country", F.weekofyear("date").cast("int").alias("WeekNumber"), "InvoiceNo"
    ).agg(
        F.sum("Quantity").alias("quantity"),
        F.sum(line_cents("Quantity", "UnitPrice")).alias("cents"),
    )
    return per_invoice.groupBy("Country", "WeekNumber").agg(
        F.count(F.lit(1)).alias("NumInvoices"),
        F.sum("quantity").cast("bigint").alias("TotalQuantity"),
        cents_to_money(F.sum("cents")).alias("InvoiceValue"),
    )


def write_weekly_summary(summary: DataFrame, path: str) -> None:
    """Save a weekly summary as a Parquet table, replacing any earlier run."""
    summary.write.mode("overwrite").parquet(path)


def weekly_sales_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    path: str | None = None,
) -> DataFrame:
    """Build the weekly summary for ``year``, save it to ``path`` and return the saved rows.

    The table is what later jobs (running totals, trends) read. Without a
    path it goes to a new folder under the session's shared folder.
    """
    path = path or run_folder(spark, "weekly_sales_summary")
    write_weekly_summary(weekly_summary_of(read_invoice_lines(spark, data_dir), year), path)
    return spark.read.parquet(path).orderBy("Country", "WeekNumber")


def merge_weekly_summary(
    spark: SparkSession,
    summary_path: str,
    late_lines: DataFrame,
    all_lines: DataFrame,
    year: int = DEFAULT_YEAR,
    merged_path: str | None = None,
) -> DataFrame:
    """Merge a late batch of lines into a saved weekly summary, save it anew and return it.

    The merged summary goes to ``merged_path``, or a new folder under the
    session's shared folder; the one at ``summary_path`` stays as it is, so a
    crash half-way loses nothing.

    Every (Country, WeekNumber) the batch touches is recomputed from
    ``all_lines`` (the lines including the batch) and replaces or adds its
    row; other rows stay. Recomputing instead of adding makes the merge
    idempotent: merging the same batch twice changes nothing. Only lines of
    touched groups are aggregated, selected by a semi join with the touched
    keys, of which there are at most one per country and week.
    """
    dated_late = _dated(late_lines, "Country")
    touched = (
        dated_late.where(F.year("date") == year)
        .select("Country", F.weekofyear("date").cast("int").alias("WeekNumber"))
        .distinct()
    )
    touched = checkpointed(touched)
    dated_all = _dated(all_lines, "Country", "InvoiceNo", "Quantity", "UnitPrice", "InvoiceDate").withColumn(
        "WeekNumber", F.weekofyear("date").cast("int")
    )
    affected = dated_all.join(touched, on=["Country", "WeekNumber"], how="left_semi")
    recomputed = weekly_summary_of(affected.drop("WeekNumber", "date"), year)
    stored = spark.read.parquet(summary_path)
    kept = stored.join(touched, on=["Country", "WeekNumber"], how="left_anti")
    merged_path = merged_path or run_folder(spark, "weekly_sales_summary")
    write_weekly_summary(kept.unionByName(recomputed), merged_path)
    return spark.read.parquet(merged_path).orderBy("Country", "WeekNumber")


WEEKLY_SALES_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT Country, InvoiceNo, Quantity, UnitPrice, {INVOICE_DATE_DUCKDB} AS d
  FROM invoice_lines)
SELECT Country, CAST(week(d) AS INTEGER) AS WeekNumber,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS NumInvoices,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       {MONEY_SUM_DUCKDB} AS InvoiceValue
FROM lines
WHERE year(d) = {DEFAULT_YEAR}
GROUP BY 1, 2
ORDER BY 1, 2
"""


def running_total_of(summary: DataFrame) -> DataFrame:
    """Add each country's cumulative invoice value in week order."""
    return running_total(summary, "Country", "WeekNumber", "InvoiceValue", "RunningTotal")


def weekly_running_total(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    summary_path: str | None = None,
) -> DataFrame:
    """Cumulative weekly invoice value per country, read from the saved weekly summary.

    With ``summary_path`` the saved table there is used as it is; otherwise
    the summary job runs first and saves one.
    """
    if summary_path is None:
        summary_path = run_folder(spark, "weekly_sales_summary")
        write_weekly_summary(weekly_summary_of(read_invoice_lines(spark, data_dir), year), summary_path)
    return running_total_of(spark.read.parquet(summary_path))


WEEKLY_RUNNING_TOTAL_SQL = f"""
WITH summary AS ({WEEKLY_SALES_SUMMARY_SQL.replace("ORDER BY 1, 2", "")})
SELECT *, CAST(sum(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS RunningTotal
FROM summary
"""


def weekly_trailing_total(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, rows: int = 3) -> DataFrame:
    """Sum of weekly value over each summary row and the two rows before it, per country."""
    summary = weekly_summary_of(read_invoice_lines(spark, data_dir), year)
    return trailing_total(summary, "Country", "WeekNumber", "InvoiceValue", rows - 1, "TrailingTotal")


WEEKLY_TRAILING_TOTAL_SQL = f"""
WITH summary AS ({WEEKLY_SALES_SUMMARY_SQL.replace("ORDER BY 1, 2", "")})
SELECT *, CAST(sum(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber
               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS TrailingTotal
FROM summary
"""


def country_week_over_week(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Weekly value against the previous summary week of the same country."""
    summary = weekly_summary_of(read_invoice_lines(spark, data_dir), year)
    with_prev = with_previous(summary, "Country", "WeekNumber", "InvoiceValue", "prev_value")
    return with_prev.select(
        "Country",
        "WeekNumber",
        "InvoiceValue",
        "prev_value",
        (F.col("InvoiceValue") - F.col("prev_value")).cast(MONEY).alias("change"),
    )


COUNTRY_WEEK_OVER_WEEK_SQL = f"""
WITH summary AS ({WEEKLY_SALES_SUMMARY_SQL.replace("ORDER BY 1, 2", "")}),
prev AS (
  SELECT Country, WeekNumber, InvoiceValue,
         lag(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber) AS prev_value
  FROM summary)
SELECT Country, WeekNumber, InvoiceValue, CAST(prev_value AS DECIMAL(38,2)) AS prev_value,
       CAST(InvoiceValue - prev_value AS DECIMAL(38,2)) AS change
FROM prev
"""


def weekly_value_forecast(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, min_weeks: int = 3) -> DataFrame:
    """Least-squares line of weekly value per country, and its value one week past the last.

    The fit uses only sums over each country's rows (n, sum x, sum y,
    sum xy, sum xx), so it is one ordinary aggregation with partial
    aggregation, however many weeks a country has.
    """
    summary = weekly_summary_of(read_invoice_lines(spark, data_dir), year)
    pts = summary.where(F.col("InvoiceValue").isNotNull()).select(
        "Country",
        F.col("WeekNumber").cast("double").alias("x"),
        F.col("InvoiceValue").cast("double").alias("y"),
    )
    sums = pts.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_week"),
    )
    n = F.col("n_weeks").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    fitted = sums.where(F.col("n_weeks") >= min_weeks).withColumn("slope", slope)
    fitted = fitted.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    return fitted.select(
        "Country",
        "n_weeks",
        "intercept",
        "slope",
        (F.col("intercept") + F.col("slope") * (F.col("last_week") + 1)).alias("forecast"),
    )


WEEKLY_VALUE_FORECAST_SQL = f"""
WITH summary AS ({WEEKLY_SALES_SUMMARY_SQL.replace("ORDER BY 1, 2", "")}),
pts AS (SELECT Country, CAST(WeekNumber AS DOUBLE) AS x, CAST(InvoiceValue AS DOUBLE) AS y
        FROM summary WHERE InvoiceValue IS NOT NULL),
fit AS (
  SELECT Country, count(*) AS n_weeks, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         max(x) AS last_week
  FROM pts GROUP BY Country HAVING count(*) >= 3)
SELECT Country, CAST(n_weeks AS BIGINT) AS n_weeks, intercept, slope,
       intercept + slope * (last_week + 1) AS forecast
FROM fit
"""


# --- other invoice reports ----------------------------------------------------


def invoice_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and value by country and year, with a subtotal per country and a grand total.

    ``level`` is 0 for (country, year) rows, 1 for country subtotals and 2
    for the grand total, so a NULL year from an unparsable date stays
    distinguishable from a subtotal.
    """
    dated = _dated(read_invoice_lines(spark, data_dir), "Country", "Quantity", "UnitPrice")
    dated = dated.withColumn("year", F.year("date").cast("int"))
    rolled = dated.rollup("Country", "year").agg(
        (F.grouping("Country") + F.grouping("year")).cast("int").alias("level"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        cents_to_money(F.sum(line_cents("Quantity", "UnitPrice"))).alias("InvoiceValue"),
    )
    return rolled.select("Country", "year", "level", "TotalQuantity", "InvoiceValue")


INVOICE_VALUE_ROLLUP_SQL = f"""
WITH lines AS (
  SELECT Country, Quantity, UnitPrice, CAST(year({INVOICE_DATE_DUCKDB}) AS INTEGER) AS year
  FROM invoice_lines)
SELECT Country, year, CAST(grouping(Country) + grouping(year) AS INTEGER) AS level,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
       {MONEY_SUM_DUCKDB} AS InvoiceValue
FROM lines
GROUP BY ROLLUP (Country, year)
"""


def top_invoices_by_value(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` invoices of highest value, whatever their country text, ranked from 1."""
    lines = read_invoice_lines(spark, data_dir)
    per_invoice = lines.groupBy("InvoiceNo").agg(
        cents_to_money(F.sum(line_cents("Quantity", "UnitPrice"))).alias("InvoiceValue")
    )
    order = [F.col("InvoiceValue").desc_nulls_last(), F.col("InvoiceNo").asc()]
    ranked = top_n(per_invoice, order, n)
    return ranked.select(F.col("rank").cast("int"), "InvoiceNo", "InvoiceValue")


TOP_INVOICES_BY_VALUE_SQL = f"""
WITH inv AS (SELECT InvoiceNo, {MONEY_SUM_DUCKDB} AS InvoiceValue FROM invoice_lines GROUP BY InvoiceNo)
SELECT CAST(row_number() OVER (ORDER BY InvoiceValue DESC NULLS LAST, InvoiceNo) AS INTEGER) AS rank,
       InvoiceNo, InvoiceValue
FROM inv
ORDER BY InvoiceValue DESC NULLS LAST, InvoiceNo
LIMIT 10
"""


def invoice_column_projection(spark: SparkSession, data_dir: str, country: str = "Australia") -> DataFrame:
    """Quantity, country and parsed date of the lines of one country (exact text match).

    The equality filter is pushed into the Parquet scan, and only the three
    columns used are read.
    """
    lines = read_invoice_lines(spark, data_dir)
    return lines.where(F.col("Country") == country).select(
        "Quantity", "Country", parse_date("InvoiceDate").alias("InvoiceDate")
    )


INVOICE_COLUMN_PROJECTION_SQL = f"""
SELECT Quantity, Country, {INVOICE_DATE_DUCKDB} AS InvoiceDate
FROM invoice_lines WHERE Country = 'Australia'
"""


def _is_cancellation(invoice_no: str = "InvoiceNo"):
    return F.col(invoice_no).startswith("C")


def cancellations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices, lines, units and value per country and month.

    Lines whose date does not parse form a NULL month.
    """
    lines = read_invoice_lines(spark, data_dir).where(_is_cancellation())
    dated = _dated(lines, "Country", "InvoiceNo", "Quantity", "UnitPrice")
    per_invoice = dated.groupBy(
        "Country", F.trunc("date", "month").alias("month"), "InvoiceNo"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum(line_cents("Quantity", "UnitPrice")).alias("cents"),
    )
    return per_invoice.groupBy("Country", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        cents_to_money(F.sum("cents")).alias("value"),
    )


CANCELLATIONS_BY_MONTH_SQL = f"""
WITH lines AS (
  SELECT Country, InvoiceNo, Quantity, UnitPrice, date_trunc('month', {INVOICE_DATE_DUCKDB}) AS month
  FROM invoice_lines WHERE starts_with(InvoiceNo, 'C'))
SELECT Country, CAST(month AS DATE) AS month, CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       {MONEY_SUM_DUCKDB} AS value
FROM lines GROUP BY 1, 2
"""


def customer_invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: purchases, cancellations, first and last date, and spend."""
    lines = read_invoice_lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    dated = _dated(lines, "CustomerID", "InvoiceNo", "Quantity", "UnitPrice")
    per_invoice = dated.groupBy("CustomerID", "InvoiceNo").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(line_cents("Quantity", "UnitPrice")).alias("cents"),
    )
    cancel = _is_cancellation()
    return per_invoice.groupBy("CustomerID").agg(
        F.count(F.when(~cancel, F.lit(1))).alias("invoices"),
        F.count(F.when(cancel, F.lit(1))).alias("cancellations"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        cents_to_money(F.sum("cents")).alias("value"),
    )


CUSTOMER_INVOICE_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT CustomerID, InvoiceNo, Quantity, UnitPrice, {INVOICE_DATE_DUCKDB} AS d
  FROM invoice_lines WHERE CustomerID IS NOT NULL)
SELECT CustomerID,
       CAST(count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS BIGINT) AS invoices,
       CAST(count(DISTINCT CASE WHEN starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS BIGINT) AS cancellations,
       min(d) AS first_date, max(d) AS last_date,
       {MONEY_SUM_DUCKDB} AS value
FROM lines GROUP BY CustomerID
"""


def product_sales_rank(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` stock codes of highest value in each country.

    Values are summed per (country, code) first, so the ranking window sees
    one row per code, and Spark limits each group to ``n`` rows before the
    window's shuffle.
    """
    lines = read_invoice_lines(spark, data_dir).where(F.col("StockCode").isNotNull())
    per_code = lines.groupBy("Country", "StockCode").agg(
        cents_to_money(F.sum(line_cents("Quantity", "UnitPrice"))).alias("value")
    )
    order = [F.col("value").desc_nulls_last(), F.col("StockCode").asc()]
    ranked = top_n_per_group(per_code, "Country", order, n)
    return ranked.select("Country", F.col("rank").cast("int"), "StockCode", "value")


PRODUCT_SALES_RANK_SQL = f"""
WITH per_code AS (
  SELECT Country, StockCode, {MONEY_SUM_DUCKDB} AS value
  FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY Country, StockCode),
ranked AS (
  SELECT Country, CAST(row_number() OVER (PARTITION BY Country ORDER BY value DESC NULLS LAST, StockCode) AS INTEGER) AS rank,
         StockCode, value
  FROM per_code)
SELECT * FROM ranked WHERE rank <= 5
"""

MONTH_COLUMNS = tuple(f"m{m:02d}" for m in range(1, 13))


def monthly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice value per country and year, one column per calendar month.

    The pivot values are listed up front, so Spark needs no extra pass to
    find them and computes all twelve in the one aggregation.
    """
    dated = _dated(read_invoice_lines(spark, data_dir), "Country", "Quantity", "UnitPrice")
    dated = dated.where(F.col("date").isNotNull()).select(
        "Country",
        F.year("date").cast("int").alias("year"),
        F.month("date").alias("month"),
        line_cents("Quantity", "UnitPrice").alias("cents"),
    )
    pivoted = dated.groupBy("Country", "year").pivot("month", list(range(1, 13))).agg(F.sum("cents"))
    return pivoted.select(
        "Country",
        "year",
        *[cents_to_money(F.col(str(m))).alias(name) for m, name in zip(range(1, 13), MONTH_COLUMNS)],
    )


MONTHLY_SALES_PIVOT_SQL = f"""
WITH lines AS (
  SELECT Country, Quantity, UnitPrice, {INVOICE_DATE_DUCKDB} AS d FROM invoice_lines)
SELECT Country, CAST(year(d) AS INTEGER) AS year,
""" + ",\n".join(
    f"       CAST(round(sum(CASE WHEN month(d) = {m} THEN {LINE_VALUE_DUCKDB} END), 2) AS DECIMAL(38,2)) AS m{m:02d}"
    for m in range(1, 13)
) + """
FROM lines WHERE d IS NOT NULL GROUP BY 1, 2
"""


def stock_code_skew_profile(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest stock codes with their share of all lines (NULL code is a group)."""
    lines = read_invoice_lines(spark, data_dir).select("StockCode")
    top = top_counts_with_total(lines, "StockCode", n, count_name="lines")
    return top.select(
        F.col("rank").cast("int"),
        "StockCode",
        "lines",
        (F.col("lines") / F.col("total")).cast("double").alias("share"),
    )


STOCK_CODE_SKEW_PROFILE_SQL = """
WITH c AS (SELECT StockCode, count(*) AS lines FROM invoice_lines GROUP BY StockCode),
t AS (SELECT count(*) AS total FROM invoice_lines)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, StockCode NULLS FIRST) AS INTEGER) AS rank,
       StockCode, CAST(lines AS BIGINT) AS lines, CAST(lines AS DOUBLE) / total AS share
FROM c, t
ORDER BY lines DESC, StockCode NULLS FIRST
LIMIT 20
"""


def approx_top_stock_codes(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Stock codes on at least ``min_share`` of all lines, with their line counts.

    At most ``1 / min_share`` codes can reach the share, so only that many
    of the busiest codes (plus the NULL group) are looked at after one
    aggregation; the counts are exact.
    """
    lines = read_invoice_lines(spark, data_dir).select("StockCode")
    candidates = int(1 / min_share) + 1
    top = top_counts_with_total(lines, "StockCode", candidates, count_name="approx_lines")
    return top.where(
        F.col("StockCode").isNotNull() & (F.col("approx_lines") >= F.col("total") * F.lit(min_share))
    ).select("StockCode", "approx_lines")


APPROX_TOP_STOCK_CODES_SQL = """
WITH c AS (SELECT StockCode, count(*) AS n FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY StockCode),
t AS (SELECT count(*) AS total FROM invoice_lines)
SELECT StockCode, CAST(n AS BIGINT) AS approx_lines FROM c, t WHERE n >= 0.01 * total
"""


def approx_distinct_customers_per_country(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per country, from mergeable HLL sketches.

    Each task keeps one fixed-size sketch per country, so memory does not
    grow with the number of customers. Small counts are held exactly by the
    sketch's list mode; large ones have about 1.6% standard error at
    ``lg_k = 12``.
    """
    lines = read_invoice_lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    return lines.groupBy("Country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k)).cast("bigint").alias("approx_customers")
    )


APPROX_DISTINCT_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT Country, CAST(count(DISTINCT CustomerID) AS BIGINT) AS approx_customers
FROM invoice_lines WHERE CustomerID IS NOT NULL GROUP BY Country
"""


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of invoice value per country.

    ``percentile_approx`` keeps a mergeable quantile summary per country, so
    the invoices of a large country are never gathered in one place; its
    rank error is at most 1/``accuracy`` of the group size.
    """
    totals = invoice_totals(spark, data_dir).where(F.col("InvoiceValue").isNotNull())
    q = F.percentile_approx("InvoiceValue", [0.5, 0.9], accuracy)
    return totals.groupBy("Country").agg(q.alias("q")).select(
        "Country",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
    )


def invoice_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines present more than once, with their number of copies.

    Grouping compares NULLs as equal, so rows that differ only in where
    they have NULLs are told apart correctly.
    """
    lines = read_invoice_lines(spark, data_dir)
    cols = lines.columns
    return (
        lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


INVOICE_DUPLICATE_REPORT_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines
GROUP BY ALL
HAVING count(*) >= 2
"""


# --- sampling, splitting and layout -------------------------------------------------

def invoice_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """About ``fraction`` of the invoices, every line of each chosen invoice.

    The choice hashes the invoice number, so it is the same on every rerun
    and layout, and needs no shuffle.
    """
    return sample_by_key(read_invoice_lines(spark, data_dir), "InvoiceNo", fraction)


def invoice_split(spark: SparkSession, data_dir: str, weights: tuple[float, ...] = (0.8, 0.2)) -> DataFrame:
    """Every line with a ``part`` number; all lines of an invoice share a part."""
    return split_by_key(read_invoice_lines(spark, data_dir), "InvoiceNo", list(weights)).withColumn("part", F.col("part").cast("int"))


def invoice_parquet_glob_scan(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """All invoice-line Parquet files matching ``pattern`` as one table.

    By default the pattern takes every ``invoice_lines*.parquet`` in the
    data folder; other files there are not read.
    """
    return read_parquet_glob(spark, pattern or f"{data_dir.rstrip('/')}/invoice_lines*.parquet")


INVOICE_PARQUET_GLOB_SCAN_SQL = "SELECT * FROM invoice_lines"


def partition_row_counts(
    spark: SparkSession, data_dir: str, by: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Rows per Spark partition, to expose skew.

    Without ``by`` the partitions are those of the scan; with ``by`` the
    lines are first hash-partitioned on that column (into ``partitions``
    parts), which shows how a shuffle on that key would be balanced.
    """
    lines = read_invoice_lines(spark, data_dir)
    if by is not None:
        lines = lines.repartition(partitions, by) if partitions else lines.repartition(by)
    return lines.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


# --- customer segments -----------------------------------------------------------------

RFM_SEGMENTS = ("champions", "loyal", "new", "at_risk", "hibernating", "needs_attention")


def _score(col: str, cuts: list[float], higher_is_better: bool = True) -> F.Column:
    """1 to 5 by the quintile cut points of ``col``; 5 is best."""
    c = F.col(col)
    expr = None
    for i, cut in enumerate(cuts, start=1):
        cond = c <= F.lit(cut)
        value = F.lit(i if higher_is_better else 6 - i)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    top = F.lit(5 if higher_is_better else 1)
    return F.when(c.isNull(), F.lit(1)).otherwise(top if expr is None else expr.otherwise(top))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers scored 1 to 5 on recency, frequency and spend, and named segments.

    Recency is days from the customer's last purchase (not cancelled) to the
    day after the latest date in the data; frequency is distinct purchase
    invoices; spend is the exact value of all the customer's lines,
    cancellations included. Scores cut each measure at its approximate
    quintiles over all customers: the twelve cut points come from one
    ``percentile_approx`` aggregation, so no customer table is gathered.
    """
    lines = read_invoice_lines(spark, data_dir)
    dated = _dated(lines.where(F.col("CustomerID").isNotNull()), "CustomerID", "InvoiceNo", "Quantity", "UnitPrice")
    purchase = ~F.col("InvoiceNo").startswith("C")
    per_invoice = dated.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("date").alias("last_date"), F.sum(line_cents("Quantity", "UnitPrice")).alias("cents")
    )
    per_customer = checkpointed(
        per_invoice.groupBy("CustomerID").agg(
            F.max(F.when(purchase, F.col("last_date"))).alias("last_purchase"),
            F.count(F.when(purchase, F.lit(1))).alias("frequency"),
            cents_to_money(F.sum("cents")).alias("monetary"),
        )
    )
    as_of = _dated(lines, "InvoiceNo").agg(F.max("date")).first()[0]
    measured = per_customer.withColumn(
        "recency_days",
        F.datediff(F.date_add(F.lit(as_of), 1), F.col("last_purchase")) if as_of else F.lit(None).cast("int"),
    )
    q = [0.2, 0.4, 0.6, 0.8]
    cuts = measured.agg(
        F.percentile_approx("recency_days", q).alias("r"),
        F.percentile_approx("frequency", q).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), q).alias("m"),
    ).first()
    scored = measured.select(
        "CustomerID",
        "recency_days",
        "frequency",
        "monetary",
        _score("recency_days", [float(x) for x in (cuts["r"] or [])], higher_is_better=False).alias("r_score"),
        _score("frequency", [float(x) for x in (cuts["f"] or [])]).alias("f_score"),
        _score("monetary", [float(x) for x in (cuts["m"] or [])]).alias("m_score"),
    )
    r, f = F.col("r_score"), F.col("f_score")
    segment = (
        F.when((r >= 4) & (f >= 4), RFM_SEGMENTS[0])
        .when(f >= 4, RFM_SEGMENTS[1])
        .when((r >= 4) & (f <= 2), RFM_SEGMENTS[2])
        .when((r <= 2) & (f >= 3), RFM_SEGMENTS[3])
        .when((r <= 2) & (f <= 2), RFM_SEGMENTS[4])
        .otherwise(RFM_SEGMENTS[5])
    )
    return scored.withColumn("segment", segment)


RFM_MEASURES_SQL = f"""
WITH l AS (SELECT CustomerID, InvoiceNo, Quantity, UnitPrice, {INVOICE_DATE_DUCKDB} AS d FROM invoice_lines),
ref AS (SELECT max(d) + 1 AS ref FROM l)
SELECT CustomerID,
       CAST(date_diff('day', max(CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN d END), any_value(ref)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT CASE WHEN NOT starts_with(InvoiceNo, 'C') THEN InvoiceNo END) AS BIGINT) AS frequency,
       {MONEY_SUM_DUCKDB} AS monetary
FROM l, ref WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""
