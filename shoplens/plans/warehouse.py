"""Reporting tables for sales: products, customers, and lines that point to both by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.curation import curate_invoice_lines
from shoplens.plans.orders import read_catalog
from shoplens.plans.sales import read_invoice_lines
from shoplens.sources.storage import checkpointed, run_folder

PRODUCTS, CUSTOMERS, LINES = "products", "customers", "lines"
# Sales without an account belong to one customer row with this key. All other keys are positive.
GUEST_KEY = 0


def most_frequent(lines: DataFrame, key: str, value: str) -> DataFrame:
    """The value on most of each key's rows, the least text on ties. NULL values do not count."""
    counted = lines.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(key).agg(F.min(F.struct((-F.col("n")).alias("n"), value))[value].alias(value))


def product_table(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per stock code on the lines, named by the catalog or else by most of its lines."""
    return (
        lines.select("StockCode").distinct()
        .join(catalog.select(F.col("prod_id").alias("StockCode"), "prod_name"), "StockCode", "left")
        .join(most_frequent(lines, "StockCode", "Description"), "StockCode", "left")
        .select((F.monotonically_increasing_id() + 1).alias("product_key"), "StockCode", F.coalesce("prod_name", "Description").alias("product_name"))
    )


def customer_table(lines: DataFrame) -> DataFrame:
    """One row per account with the country on most of its lines, and one for guests."""
    known = most_frequent(lines.where("CustomerID IS NOT NULL"), "CustomerID", "Country")
    keyed = known.select((F.monotonically_increasing_id() + 1).alias("customer_key"), "CustomerID", F.col("Country").alias("home_country"))
    guest = lines.sparkSession.createDataFrame([(GUEST_KEY, None, None)], keyed.schema)
    return keyed.union(guest)


def _required(key: str, what: Column) -> Column:
    """The key, or a failed job where it is missing."""
    return F.when(F.col(key).isNull(), F.raise_error(F.concat(F.lit(f"no {key} for "), what.cast("string")))).otherwise(F.col(key)).alias(key)


def load_lines(lines: DataFrame, products: DataFrame, customers: DataFrame, path: str) -> None:
    """Write the lines with the keys of their product and customer, without names. Fails if a key is missing.

    Guests' lines, a large share, get their key without a join.
    """
    guests = lines.where("CustomerID IS NULL").withColumn("customer_key", F.lit(GUEST_KEY).cast("long"))
    bought = lines.where("CustomerID IS NOT NULL").join(customers.select("CustomerID", "customer_key"), "CustomerID", "left")
    keyed = bought.unionByName(guests).join(products.select("StockCode", "product_key"), "StockCode", "left")
    keyed.select(
        "InvoiceNo",
        _required("product_key", F.col("StockCode")),
        _required("customer_key", F.col("CustomerID")),
        "InvoiceDate",
        "Quantity",
        "UnitPrice",
    ).write.mode("overwrite").parquet(path)


def build_star_schema(lines: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write the three reporting tables of clean invoice lines under ``path``."""
    spark = lines.sparkSession
    lines = checkpointed(lines)
    for name, table in ((PRODUCTS, product_table(lines, catalog)), (CUSTOMERS, customer_table(lines))):
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    load_lines(lines, spark.read.parquet(f"{path}/{PRODUCTS}"), spark.read.parquet(f"{path}/{CUSTOMERS}"), f"{path}/{LINES}")


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The lines with the names their keys stand for."""
    products, customers, lines = (spark.read.parquet(f"{path}/{name}") for name in (PRODUCTS, CUSTOMERS, LINES))
    guests = lines.where(F.col("customer_key") == GUEST_KEY).withColumns(
        {"CustomerID": F.lit(None).cast("bigint"), "home_country": F.lit(None).cast("string")}
    )
    named = lines.where(F.col("customer_key") != GUEST_KEY).join(customers, "customer_key").unionByName(guests)
    return named.join(products, "product_key").select(
        "InvoiceNo", "StockCode", "product_name", "CustomerID", "home_country", "InvoiceDate", "Quantity", "UnitPrice"
    )


def sales_star_schema(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the reporting tables from the shop's good invoice lines and read them back joined."""
    path = path or run_folder(spark, "sales_star_schema")
    good, _ = curate_invoice_lines(read_invoice_lines(spark, data_dir))
    build_star_schema(good.drop("row_key"), read_catalog(spark, data_dir), path)
    return read_sales(spark, path)


SALES_STAR_SCHEMA_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT *, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}[.][0-9]{2}$')
                     THEN try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') END AS ts FROM d),
g AS (SELECT InvoiceNo, upper(trim(StockCode)) AS code, Description, trim(Country) AS country, CustomerID, ts, Quantity,
             CAST(UnitPrice AS DECIMAL(12,2)) AS price
      FROM t WHERE ts IS NOT NULL AND StockCode IS NOT NULL AND UnitPrice >= 0 AND Quantity <> 0),
n AS (SELECT code, Description AS name FROM g WHERE Description IS NOT NULL GROUP BY code, Description
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, Description) = 1),
h AS (SELECT CustomerID, country AS home FROM g WHERE CustomerID IS NOT NULL GROUP BY CustomerID, country
      QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, country) = 1)
SELECT InvoiceNo, code AS StockCode, coalesce(prod_name, name) AS product_name, g.CustomerID, home AS home_country,
       CAST(ts AS TIMESTAMP) AS InvoiceDate, Quantity, price AS UnitPrice
FROM g LEFT JOIN product_catalog ON prod_id = code LEFT JOIN n USING (code) LEFT JOIN h ON h.CustomerID = g.CustomerID
"""
