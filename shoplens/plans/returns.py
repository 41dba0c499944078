"""Finding the sale that a cancelled invoice line takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_start, parse_timestamp
from shoplens.operators.asof import latest_sufficient
from shoplens.operators.rows import select_where
from shoplens.plans.sales import read_invoice_lines
from shoplens.sources.storage import checkpointed

KEYS = ["CustomerID", "code"]


def cancellation_matches_of(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the latest earlier sale of at least as many units to the same customer.

    Repeated lines count once. Only cancelled lines are compared in full for that, as a repeated sale
    changes no match. Product codes are compared without case and surrounding spaces. Sales of customers
    and products without a cancellation are dropped before their times are read, and never sorted by them.
    A line without customer, product or time matches nothing.
    """
    lines = lines.select("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
    cancelled = F.col("InvoiceNo").startswith("C")
    code = F.upper(F.trim("StockCode")).alias("code")
    at = parse_timestamp("InvoiceDate").alias("at")
    amount = F.abs(F.col("Quantity").cast("long")).alias("amount")
    name = F.col("InvoiceNo").alias("name")

    requests = lines.where(cancelled & (F.col("Quantity") < 0)).distinct()
    requests = checkpointed(
        requests.select("InvoiceNo", "StockCode", "Quantity", "CustomerID", code, at, amount, name, F.lit(True).alias("is_request"))
    )
    complete = F.col("CustomerID").isNotNull() & F.col("code").isNotNull() & F.col("at").isNotNull()
    wanted = requests.where(complete).select(*KEYS).distinct()

    sales = lines.where(~cancelled & (F.col("Quantity") > 0)).select("InvoiceNo", "Quantity", "InvoiceDate", "CustomerID", code)
    sales = sales.join(wanted, KEYS, "left_semi").select(*KEYS, at, amount, name, F.lit(False).alias("is_request"))
    offers = select_where(sales, F.col("at").isNotNull(), *map(F.col, sales.columns))

    matched = latest_sufficient(requests.where(complete).unionByName(offers, allowMissingColumns=True), KEYS, month_start("at"))
    alone = requests.where(~complete)
    return matched.unionByName(alone.drop("is_request"), allowMissingColumns=True).select(
        "InvoiceNo",
        "StockCode",
        "Quantity",
        "CustomerID",
        F.col("at").alias("cancelled_at"),
        F.col("found").alias("sale_invoice"),
        F.col("found_at").alias("sold_at"),
    )


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled line of the shop with the sale it takes back, if there is one."""
    return cancellation_matches_of(read_invoice_lines(spark, data_dir))


CANCELLATION_MATCHES_SQL = """
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
t AS (SELECT *, upper(trim(StockCode)) AS code, row_number() OVER () AS id,
             CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{1,2}[.][0-9]{2}$')
                  THEN CAST(try_strptime(InvoiceDate, '%d-%m-%Y %H.%M') AS TIMESTAMP) END AS ts FROM l),
c AS (SELECT * FROM t WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0),
m AS (SELECT c.id, arg_max({'ts': s.ts, 'no': s.InvoiceNo}, {'ts': s.ts, 'no': s.InvoiceNo}) AS sale
      FROM c JOIN t s ON NOT starts_with(s.InvoiceNo, 'C') AND s.CustomerID = c.CustomerID AND s.code = c.code
                     AND s.ts <= c.ts AND s.Quantity >= -c.Quantity GROUP BY c.id)
SELECT InvoiceNo, StockCode, Quantity, CustomerID, ts AS cancelled_at, sale.no AS sale_invoice, sale.ts AS sold_at
FROM c LEFT JOIN m USING (id)
"""
