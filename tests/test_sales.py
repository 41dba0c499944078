from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from shoplens.plans import sales

CASES = [
    (sales.invoice_totals, sales.INVOICE_TOTALS_SQL),
    (sales.invoice_totals_sql, sales.INVOICE_TOTALS_SQL),
    (sales.weekly_trailing_total, sales.WEEKLY_TRAILING_TOTAL_SQL),
    (sales.country_week_over_week, sales.COUNTRY_WEEK_OVER_WEEK_SQL),
    (sales.invoice_value_rollup, sales.INVOICE_VALUE_ROLLUP_SQL),
    (sales.top_invoices_by_value, sales.TOP_INVOICES_BY_VALUE_SQL),
    (sales.invoice_column_projection, sales.INVOICE_COLUMN_PROJECTION_SQL),
    (sales.cancellations_by_month, sales.CANCELLATIONS_BY_MONTH_SQL),
    (sales.customer_invoice_summary, sales.CUSTOMER_INVOICE_SUMMARY_SQL),
    (sales.product_sales_rank, sales.PRODUCT_SALES_RANK_SQL),
    (sales.monthly_sales_pivot, sales.MONTHLY_SALES_PIVOT_SQL),
    (sales.stock_code_skew_profile, sales.STOCK_CODE_SKEW_PROFILE_SQL),
    (sales.approx_top_stock_codes, sales.APPROX_TOP_STOCK_CODES_SQL),
    (sales.invoice_duplicate_report, sales.INVOICE_DUPLICATE_REPORT_SQL),
    (sales.weekly_value_forecast, sales.WEEKLY_VALUE_FORECAST_SQL),
    (sales.invoice_profile, sales.INVOICE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_weekly_summary_saved_and_running_total(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    path = f"{scratch_dir}/summary"
    summary = sales.weekly_sales_summary(spark, data_dir, path=path)
    n = assert_matches_sql(summary, sales.WEEKLY_SALES_SUMMARY_SQL, data_dir)
    assert n > 0
    rows = summary.collect()
    assert [(r.Country, r.WeekNumber) for r in rows] == sorted((r.Country, r.WeekNumber) for r in rows)
    # A rerun replaces the table instead of adding to it.
    again = sales.weekly_sales_summary(spark, data_dir, path=path)
    assert again.count() == n
    running = sales.weekly_running_total(spark, data_dir, summary_path=path)
    assert_matches_sql(running, sales.WEEKLY_RUNNING_TOTAL_SQL, data_dir)
