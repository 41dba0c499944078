"""Results do not depend on the session's ANSI mode, time zone or shuffle partition count."""

from __future__ import annotations

import pytest
from oracle import bag

from shoplens.plans import people, sales, weblogs

JOBS = [
    sales.weekly_running_total,
    sales.invoice_value_rollup,
    sales.customer_invoice_summary,
    people.person_birth_dates,
    people.event_date_parse,
    weblogs.good_hits,
    weblogs.ip_sessions,
    weblogs.hourly_hits,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_under_other_settings(spark, odd_dir, job):
    expected = bag(job(spark, odd_dir).collect())
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert bag(job(spark, odd_dir).collect()) == expected
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
