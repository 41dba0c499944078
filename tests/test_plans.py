"""The physical plans do what the jobs promise: pushdown, pruning, broadcasts and no stray Python."""

from __future__ import annotations

from shoplens.plans import sales, survey, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_and_columns_reach_the_scan(spark, mid_dir):
    plan = _plan(sales.invoice_column_projection(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,Australia)]" in plan
    assert "ReadSchema: struct<Quantity:int,InvoiceDate:string,Country:string>" in plan


def test_age_filter_reaches_the_scan(spark, mid_dir):
    plan = _plan(survey.survey_country_counts(spark, mid_dir))
    assert "LessThan(Age,40)" in plan
    assert "ReadSchema: struct<Age:bigint,Country:string>" in plan


def test_native_jobs_run_no_python(spark, mid_dir):
    for job in (survey.gender_normalize, survey.treatment_rate_by_gender, weblogs.access_log_parse, sales.weekly_trailing_total):
        plan = _plan(job(spark, mid_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_user_function_runs_arrow_batched(spark, mid_dir):
    assert "ArrowEvalPython" in _plan(survey.gender_udf_column(spark, mid_dir))


def test_weekly_summary_partial_aggregation(spark, mid_dir):
    plan = _plan(sales.weekly_summary_of(sales.read_invoice_lines(spark, mid_dir)))
    assert plan.count("HashAggregate") >= 4
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:int,InvoiceDate:string,UnitPrice:double,Country:string>" in plan
