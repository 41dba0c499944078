"""Reporting tables and cross-selling rules."""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from shoplens.plans import baskets, sales, warehouse


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_star_schema_matches_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_matches_sql(warehouse.sales_star_schema(spark, data_dir), warehouse.SALES_STAR_SCHEMA_SQL, data_dir)


def test_stored_tables_hold_keys_and_a_missing_key_fails(spark, mid_dir, scratch_dir):
    warehouse.sales_star_schema(spark, mid_dir, scratch_dir)
    lines, products, customers = (spark.read.parquet(f"{scratch_dir}/{n}") for n in ("lines", "products", "customers"))
    assert set(lines.columns) == {"InvoiceNo", "product_key", "customer_key", "InvoiceDate", "Quantity", "UnitPrice"}
    for table, key in ((products, "product_key"), (customers, "customer_key")):
        assert table.select(key).distinct().count() == table.count()
    good = warehouse.curate_invoice_lines(sales.read_invoice_lines(spark, mid_dir))[0]
    code = products.first()["StockCode"]
    with pytest.raises(Exception, match="no product_key"):
        warehouse.load_lines(good, products.where(products["StockCode"] != code), customers, f"{scratch_dir}/bad")
    someone = customers.where("CustomerID IS NOT NULL").first()["CustomerID"]
    with pytest.raises(Exception, match="no customer_key"):
        warehouse.load_lines(good, products, customers.where(f"CustomerID <> {someone}"), f"{scratch_dir}/bad")


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_pair_rules_match_duckdb(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(baskets.product_pair_rules(spark, data_dir), baskets.PRODUCT_PAIR_RULES_SQL, data_dir)


def test_rules_of_a_few_baskets(spark):
    rows = [("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "a"), ("4", "c"), ("5", "d")]
    items = spark.createDataFrame(rows, "InvoiceNo string, item string")
    got = {(r.if_code, r.then_code): (r.baskets, r.support, r.confidence, round(r.lift, 9)) for r in baskets.pair_rules(items, "0.4").collect()}
    assert got == {("a", "b"): (2, 0.4, 2 / 3, round(5 / 3, 9)), ("b", "a"): (2, 0.4, 1.0, round(5 / 3, 9))}
    assert len(baskets.pair_rules(items, "0.2").collect()) == 6
