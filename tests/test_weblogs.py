from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from oracle import assert_matches_sql, duckdb_rows

from shoplens.plans import weblogs

CASES = [
    (weblogs.access_log_parse, weblogs.ACCESS_LOG_PARSE_SQL),
    (weblogs.referrer_counts, weblogs.REFERRER_COUNTS_SQL),
    (weblogs.referrer_site_counts, weblogs.REFERRER_SITE_COUNTS_SQL),
    (weblogs.referred_site_counts, weblogs.REFERRED_SITE_COUNTS_SQL),
    (weblogs.referrer_host_counts, weblogs.REFERRER_HOST_COUNTS_SQL),
    (weblogs.user_agent_parse, weblogs.USER_AGENT_PARSE_SQL),
    (weblogs.platform_counts, weblogs.PLATFORM_COUNTS_SQL),
    (weblogs.good_hits, weblogs.ACCESS_LOG_CURATE_SQL),
    (weblogs.status_code_counts, weblogs.STATUS_CODE_COUNTS_SQL),
    (weblogs.hourly_hits, weblogs.HOURLY_HITS_SQL),
    (weblogs.bytes_by_site, weblogs.BYTES_BY_SITE_SQL),
    (weblogs.top_request_paths, weblogs.TOP_REQUEST_PATHS_SQL),
    (weblogs.top_client_ips, weblogs.TOP_CLIENT_IPS_SQL),
    (weblogs.ip_sessions, weblogs.IP_SESSIONS_SQL),
    (weblogs.checkout_site_credit, weblogs.CHECKOUT_SITE_CREDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_duckdb(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_page_transitions(spark, request, which):
    data_dir = request.getfixturevalue(which)
    edges = weblogs.page_transitions(weblogs.good_hits(spark, data_dir))
    assert_matches_sql(edges, weblogs.PAGE_TRANSITIONS_SQL, data_dir)


def test_page_rank_solves_the_linear_system(spark, mid_dir):
    got = {r.path: r.rank for r in weblogs.page_transition_rank(spark, mid_dir).collect()}
    _, edges = duckdb_rows(weblogs.PAGE_TRANSITIONS_SQL, mid_dir)
    _, nodes = duckdb_rows(
        f"SELECT DISTINCT split_part(path, '?', 1) FROM ({weblogs.GOOD_HITS_DUCKDB})", mid_dir
    )
    names = sorted(n[0] for n in nodes)
    idx = {p: i for i, p in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, weight in edges:
        w[idx[s], idx[d]] += weight
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = 0.15/N + 0.85 * M^T r, solved directly.
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p, i in idx.items():
        assert got[p] == pytest.approx(r[i], rel=1e-6, abs=1e-12)


def test_a_checkout_belongs_to_the_last_site_within_the_lookback(spark):
    # Hits made up for the test.
    def hit(ip, day, hour, path, referrer=None):
        return ip, dt.datetime(2011, 3, 1, hour) + dt.timedelta(days=day), path, referrer

    rows = [
        hit("a", 0, 9, "/", "https://one.example/x"), hit("a", 30, 9, "/shop/checkout?id=1"), hit("a", 30, 10, "/shop/checkout"),
        hit("b", 2, 1, "/shop/checkout", "https://two.example/"), hit("b", 2, 1, "/shop/checkout", "https://three.example/"),
        hit("c", 2, 1, "/shop/checkout/help", "https://two.example/"), hit("d", 1, 1, "/shop/checkout"),
        hit("d", 1, 2, "/", "https://two.example/"),
    ]
    hits = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, path string, referrer string")
    got = {r.site: (r.checkouts, r.clients) for r in weblogs.site_credit_of(hits).collect()}
    assert got == {"https://one.example": (1, 1), "https://three.example": (2, 1), "-": (2, 2)}
