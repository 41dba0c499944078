from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql, duckdb_rows
from pyspark.sql import functions as F

from shoplens.plans import curation, sales, weblogs
from shoplens.sources.storage import shared_root
from shoplens.sources.tables import INVOICE_LINES_SCHEMA


def test_sample_keeps_whole_invoices(spark, mid_dir):
    lines = sales.read_invoice_lines(spark, mid_dir)
    sample = sales.invoice_sample(spark, mid_dir)
    chosen = sample.select("InvoiceNo").distinct()
    assert sample.count() == lines.join(chosen, "InvoiceNo", "left_semi").count()
    total = lines.select("InvoiceNo").distinct().count()
    assert abs(chosen.count() - 0.1 * total) <= 0.1 * (0.1 * total) + 30
    assert sorted(r[0] for r in chosen.collect()) == sorted(
        r[0] for r in sales.invoice_sample(spark, mid_dir).select("InvoiceNo").distinct().collect()
    )


def test_sample_ignores_layout(spark, mid_dir):
    from shoplens.operators.sampling import sample_by_key

    lines = sales.read_invoice_lines(spark, mid_dir)
    a = {tuple(r) for r in sample_by_key(lines, "InvoiceNo", 0.1).collect()}
    b = {tuple(r) for r in sample_by_key(lines.repartition(7), "InvoiceNo", 0.1).collect()}
    assert a == b


def test_split_is_disjoint_and_invoice_whole(spark, mid_dir):
    split = sales.invoice_split(spark, mid_dir)
    assert split.count() == sales.read_invoice_lines(spark, mid_dir).count()
    per_invoice = split.groupBy("InvoiceNo").agg(F.countDistinct("part").alias("parts"))
    assert per_invoice.where("parts > 1").count() == 0
    shares = {r.part: r.n for r in per_invoice.join(split.select("InvoiceNo", "part").distinct(), "InvoiceNo")
              .groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    assert abs(shares[0] / total - 0.8) <= 0.02 and abs(shares[1] / total - 0.2) <= 0.02


def test_glob_scan_reads_only_matching_files(spark, mid_dir, scratch_dir):
    lines = sales.read_invoice_lines(spark, mid_dir)
    for i in range(3):
        lines.write.parquet(f"{scratch_dir}/day{i}/invoice_lines.parquet")
        lines.limit(5).write.parquet(f"{scratch_dir}/day{i}/other.parquet")
    got = sales.invoice_parquet_glob_scan(spark, mid_dir, f"{scratch_dir}/*/invoice_lines.parquet")
    assert got.count() == 3 * lines.count()
    assert got.dtypes == lines.dtypes
    assert_matches_sql(sales.invoice_parquet_glob_scan(spark, mid_dir), sales.INVOICE_PARQUET_GLOB_SCAN_SQL, mid_dir)


def test_partition_counts_add_up(spark, mid_dir):
    n = sales.read_invoice_lines(spark, mid_dir).count()
    for by in (None, "Country"):
        rows = sales.partition_row_counts(spark, mid_dir, by=by, partitions=16).collect()
        assert sum(r.rows for r in rows) == n


def _exact(sql, data_dir):
    return {r[0]: r[1] for r in duckdb_rows(sql, data_dir)[1]}


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_estimates_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cases = [
        (sales.approx_distinct_customers_per_country, sales.APPROX_DISTINCT_CUSTOMERS_PER_COUNTRY_SQL),
        (weblogs.approx_distinct_ips_per_site, weblogs.APPROX_DISTINCT_IPS_PER_SITE_SQL),
    ]
    for job, sql in cases:
        exact = _exact(sql, data_dir)
        got = {r[0]: r[1] for r in job(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for k, v in exact.items():
            if v < 100:
                assert got[k] == v, (k, got[k], v)
            else:
                assert abs(got[k] - v) <= 0.1 * v


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    exact_rank = q * n
    ranks = [i for i, v in enumerate(values, start=1) if v == reported]
    return any(abs(r - exact_rank) <= 0.01 * n + 1 for r in ranks)


def test_quantile_estimates_within_bounds(spark, mid_dir):
    totals = [r for r in sales.invoice_totals(spark, mid_dir).collect() if r.InvoiceValue is not None]
    by_country = {}
    for r in totals:
        by_country.setdefault(r.Country, []).append(r.InvoiceValue)
    values = sales.approx_invoice_value_quantiles(spark, mid_dir).collect()
    assert {r.Country for r in values} == set(by_country)
    for r in values:
        assert _rank_ok(by_country[r.Country], r.p50, 0.5)
        assert _rank_ok(by_country[r.Country], r.p90, 0.9)
    hits = weblogs.good_hits(spark, mid_dir).where("bytes IS NOT NULL").collect()
    by_status = {}
    for h in hits:
        by_status.setdefault(h.status, []).append(h.bytes)
    got = sales_rows = weblogs.approx_bytes_quantiles(spark, mid_dir).collect()
    assert {r.status for r in got} == set(by_status)
    for r in sales_rows:
        assert _rank_ok(by_status[r.status], r.p50, 0.5)
        assert _rank_ok(by_status[r.status], r.p95, 0.95)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_curation_matches_and_reruns_cleanly(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    curated, rejects = f"{scratch_dir}/curated", f"{scratch_dir}/rejects"
    got = curation.invoice_lines_curate(spark, data_dir, curated, rejects)
    assert_matches_sql(got, curation.INVOICE_LINES_CURATE_SQL, data_dir)
    distinct = sales.read_invoice_lines(spark, data_dir).distinct().count()
    n = got.count()
    assert n + spark.read.parquet(rejects).count() == distinct
    # A rerun replaces the months it writes; a DataFrame read before it is stale.
    again = curation.invoice_lines_curate(spark, data_dir, curated, rejects)
    assert again.count() == n
    # Loading the same lines again through the incremental path adds nothing.
    curation.ingest_invoice_batch(sales.read_invoice_lines(spark, data_dir), curated, rejects)
    assert curation.read_curated(spark, curated).count() == n
    assert spark.read.parquet(rejects).count() == distinct - n
    assert {p.split("=")[0] for p in os.listdir(curated) if "=" in p} == {"year"}


def test_log_curation_reruns_cleanly(spark, mid_dir, scratch_dir):
    hits_path, rejects_path = f"{scratch_dir}/hits", f"{scratch_dir}/rejects"
    got = weblogs.access_log_curate(spark, mid_dir, hits_path, rejects_path)
    n = got.count()
    lines = weblogs.read_log(spark, mid_dir).count()
    assert n + spark.read.parquet(rejects_path).count() == lines
    assert weblogs.access_log_curate(spark, mid_dir, hits_path, rejects_path).count() == n


def test_rfm_measures_and_segments(spark, mid_dir):
    got = sales.customer_rfm_segments(spark, mid_dir)
    assert_matches_sql(got.select("CustomerID", "recency_days", "frequency", "monetary"), sales.RFM_MEASURES_SQL, mid_dir)
    rows = got.collect()

    def score(measure, value):
        """1 plus the quintile cuts below the value."""
        known = sorted(v for v in (getattr(r, measure) for r in rows) if v is not None)
        cuts = [known[-(-k * len(known) // 5) - 1] for k in range(1, 5)]
        return 1 + sum(cut < value for cut in cuts)

    # By recency score (rows, 1 to 5) and frequency score (columns, 1 to 5).
    names = {"H": "hibernating", "R": "at_risk", "L": "loyal", "A": "needs_attention", "N": "new", "C": "champions"}
    grid = ["HHRLL", "HHRLL", "AAALL", "NNACC", "NNACC"]
    for r in rows:
        assert r.r_score == (1 if r.recency_days is None else 6 - score("recency_days", r.recency_days))
        assert (r.f_score, r.m_score) == (score("frequency", r.frequency), score("monetary", r.monetary))
        assert r.segment == names[grid[r.r_score - 1][r.f_score - 1]]
    assert len({r.segment for r in rows}) > 3


def test_curation_writes_little_beside_its_tables(spark, mid_dir):
    def written():
        root = shared_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)

    before = written()
    curation.invoice_lines_curate(spark, mid_dir)
    assert written() - before < 120 * sales.read_invoice_lines(spark, mid_dir).count()


def test_lines_that_differ_only_in_the_sign_of_a_zero_price_are_stored_once(spark, scratch_dir):
    # Made-up invoice lines; the last has no stock code.
    line = ("1", "7", None, 2, "01-02-2011 9.05", 0.0, None, "Peru")
    lines = [line, (*line[:5], -0.0, *line[6:]), line, ("2", *line[1:]), ("3", None, *line[2:])]
    curated, rejects = f"{scratch_dir}/curated", f"{scratch_dir}/rejects"
    for batch in (lines[:3], lines[1:], lines):
        df = spark.createDataFrame(batch, INVOICE_LINES_SCHEMA)
        curation.ingest_invoice_batch(df, curated, rejects)
    assert sorted(r.InvoiceNo for r in curation.read_curated(spark, curated).collect()) == ["1", "2"]
    assert [r.InvoiceNo for r in spark.read.parquet(rejects).collect()] == ["3"]


def test_rejects_are_found_without_reading_all_lines_again(spark):
    # Made-up invoice lines: good ones and rejects, one of each kind repeated, with missing values.
    good, bad = ("1", "7", None, 2, "01-02-2011 9.05", 1.5, None, "Peru"), ("2", None, "", 2, "01-02-2011 9.05", 1.5, None, None)
    lines = [good, good, ("3", *good[1:]), bad, bad, ("4", *bad[1:]), (None, *bad[1:]), (None, *good[1:])]
    staged = curation._staged(spark.createDataFrame(lines, INVOICE_LINES_SCHEMA), F.xxhash64(*curation.RAW_COLUMNS))
    once, rejects = curation._each_once(staged)
    assert sorted(str(r.InvoiceNo) for r in once.collect()) == ["1", "3", "None"]
    assert sorted(str(r.InvoiceNo) for r in rejects.collect()) == ["2", "4", "None"]
    assert not set(staged.inputFiles()) & set(rejects.inputFiles())
