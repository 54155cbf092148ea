"""Stuck-invoice reports against SQL stated independently and run on DuckDB."""

from __future__ import annotations

import os

import pytest

from sendwatch.plans import hygiene, stuck
from tests.oracle import assert_same

CASES = [
    (stuck.stuck_recent, stuck.STUCK_RECENT_SQL),
    (stuck.stuck_catchup, stuck.STUCK_CATCHUP_SQL),
    (stuck.stuck_backlog, stuck.STUCK_BACKLOG_SQL),
    (stuck.stuck_signed_before, stuck.STUCK_SIGNED_BEFORE_SQL),
    (stuck.stuck_signed_within, stuck.STUCK_SIGNED_WITHIN_SQL),
    (stuck.stuck_for_tenant, stuck.STUCK_FOR_TENANT_SQL),
    (stuck.stuck_per_source, stuck.STUCK_PER_SOURCE_SQL),
    (stuck.stuck_age_buckets, stuck.STUCK_AGE_BUCKETS_SQL),
    (stuck.top_stuck_sellers, stuck.TOP_STUCK_SELLERS_SQL),
    (stuck.unsigned_sending, stuck.UNSIGNED_SENDING_SQL),
    (stuck.branch_rollup, stuck.BRANCH_ROLLUP_SQL),
    (hygiene.cross_source_invoices, hygiene.CROSS_SOURCE_INVOICES_SQL),
    (hygiene.sellers_multi_tenant, hygiene.SELLERS_MULTI_TENANT_SQL),
    (hygiene.seller_canonical_names, hygiene.SELLER_CANONICAL_NAMES_SQL),
    (hygiene.sign_before_creation, hygiene.SIGN_BEFORE_CREATION_SQL),
    (hygiene.dedupe_invoices, hygiene.DEDUPE_INVOICES_SQL),
    (hygiene.tax_code_validation, hygiene.TAX_CODE_VALIDATION_SQL),
    (hygiene.seller_name_variants, hygiene.SELLER_NAME_VARIANTS_SQL),
    (hygiene.tenant_activity_daily, hygiene.TENANT_ACTIVITY_DAILY_SQL),
    (hygiene.hourly_stuck_profile, hygiene.HOURLY_STUCK_PROFILE_SQL),
    (hygiene.seller_daily_stuck, hygiene.SELLER_DAILY_STUCK_SQL),
    (hygiene.future_dated_invoices, hygiene.FUTURE_DATED_INVOICES_SQL),
    (hygiene.sign_latency_stats, hygiene.SIGN_LATENCY_STATS_SQL),
    (hygiene.source_freshness, hygiene.SOURCE_FRESHNESS_SQL),
    (hygiene.tenant_stuck_share_alerts, hygiene.TENANT_STUCK_SHARE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_approx_distinct_sellers_daily_within_five_percent(spark):
    import duckdb

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = dict(
        (day, (n, rows))
        for day, n, rows in duckdb.sql(
            "SELECT CAST(creation_time AS DATE), count(DISTINCT seller_tax_code), count(*) "
            f"FROM '{d}/invoices.parquet' WHERE send_tax_status = 3 AND seller_tax_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day: (r.sellers_approx, r.n_rows) for r in stuck.approx_distinct_sellers_daily(spark, d).collect()}
    assert set(got) == set(exact)
    for day, (n, rows) in exact.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - n) <= 0.05 * n
