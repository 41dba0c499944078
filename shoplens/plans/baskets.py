"""Products that are bought together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.orders import read_catalog
from shoplens.plans.sales import read_invoice_lines
from shoplens.sources.storage import checkpointed

MIN_SUPPORT = "0.01"


def basket_items(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each invoice's different catalog products. Cancellations are no baskets."""
    sold = lines.where(~F.col("InvoiceNo").startswith("C")).select("InvoiceNo", F.upper(F.trim("StockCode")).alias("item"))
    return sold.distinct().join(catalog.select(F.col("prod_id").alias("item")), "item", "left_semi")


def pair_rules(items: DataFrame, min_support: str = MIN_SUPPORT) -> DataFrame:
    """Rules "who buys one also buys the other" for pairs in at least ``min_support`` of all baskets.

    A pair cannot be more frequent than its rarer item, so rare items go
    before any pair is formed. What is left of a basket has at most as many
    items as can be frequent, whatever the number of baskets. ``min_support``
    is a decimal text, so that the limit is exact.
    """
    items = checkpointed(items)
    baskets = items.select("InvoiceNo").distinct().count()
    least = Fraction(min_support) * baskets
    least = -(-least.numerator // least.denominator)
    frequent = checkpointed(items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))
    kept = items.join(frequent.select("item"), "item", "left_semi").groupBy("InvoiceNo").agg(F.sort_array(F.collect_set("item")).alias("items"))
    later = F.transform("items", lambda one, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda two: F.struct(one.alias("one"), two.alias("two"))))
    pairs = kept.select(F.inline(F.flatten(later))).groupBy("one", "two").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= least)
    both = F.array(
        F.struct(F.col("one").alias("if_code"), F.col("two").alias("then_code")),
        F.struct(F.col("two").alias("if_code"), F.col("one").alias("then_code")),
    )
    total = F.lit(baskets)
    return (
        pairs.select(F.inline(both), "baskets")
        .join(frequent.select(F.col("item").alias("if_code"), F.col("n").alias("if_n")), "if_code")
        .join(frequent.select(F.col("item").alias("then_code"), F.col("n").alias("then_n")), "then_code")
        .withColumn("confidence", F.col("baskets") / F.col("if_n"))
        .select(
            "if_code",
            "then_code",
            "baskets",
            (F.col("baskets") / total).alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("then_n") / total)).alias("lift"),
        )
    )


def product_pair_rules(spark: SparkSession, data_dir: str, min_support: str = MIN_SUPPORT) -> DataFrame:
    """Cross-selling rules from all invoices."""
    return pair_rules(basket_items(read_invoice_lines(spark, data_dir), read_catalog(spark, data_dir)), min_support)


PRODUCT_PAIR_RULES_SQL = """
WITH i AS (SELECT DISTINCT InvoiceNo, upper(trim(StockCode)) AS item FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND upper(trim(StockCode)) IN (SELECT prod_id FROM product_catalog)),
t AS (SELECT count(DISTINCT InvoiceNo) AS n FROM i),
c AS (SELECT item, count(*) AS n FROM i GROUP BY item),
p AS (SELECT a.item AS if_code, b.item AS then_code, CAST(count(*) AS BIGINT) AS baskets
      FROM i a JOIN i b ON a.InvoiceNo = b.InvoiceNo AND a.item <> b.item GROUP BY ALL)
SELECT if_code, then_code, baskets, baskets / t.n AS support, baskets / x.n AS confidence, baskets / x.n / (y.n / t.n) AS lift
FROM p, t, c x, c y WHERE x.item = if_code AND y.item = then_code AND 100 * baskets >= t.n
"""
