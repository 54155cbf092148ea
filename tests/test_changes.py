"""Change-feed jobs against SQL that states each rule by brute force, on DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from sendwatch.plans import changes
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (changes.stuck_episodes, changes.STUCK_EPISODES_SQL),
    (changes.stuck_duration_stats, changes.STUCK_DURATION_STATS_SQL),
    (changes.resend_loops, changes.RESEND_LOOPS_SQL),
    (changes.late_change_audit, changes.LATE_CHANGE_AUDIT_SQL),
    (changes.status_transition_counts, changes.STATUS_TRANSITION_COUNTS_SQL),
    (changes.hourly_stuck_snapshots, changes.HOURLY_STUCK_SNAPSHOTS_SQL),
    (changes.replay_scans_from_changes, changes.REPLAY_SCANS_FROM_CHANGES_SQL),
    (changes.stuck_sla_breaches, changes.STUCK_SLA_BREACHES_SQL),
    (changes.invoice_snapshot, changes.INVOICE_SNAPSHOT_SQL),
    (changes.stuck_spike_alerts, changes.STUCK_SPIKE_ALERTS_SQL),
    (changes.stuck_reopen_rate, changes.STUCK_REOPEN_RATE_SQL),
]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, _dir(folder)), _dir(folder), sql)


def _first_deliveries(folder):
    return duckdb.sql(
        "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY received_at) rn "
        f"FROM '{_dir(folder)}/invoice_changes.parquet') WHERE rn = 1"
    ).df()


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_sellers_meet_bounds(spark, folder):
    feed = _first_deliveries(folder)
    stuck = feed[(feed.send_tax_status == 3) & feed.seller_tax_code.notna()]
    n = len(stuck)
    f = Counter(stuck.seller_tax_code)
    got = {r.seller_tax_code: r.est_changes for r in changes.approx_heavy_sellers(spark, _dir(folder)).collect()}
    assert all(code in got for code, c in f.items() if c >= 0.01 * n)
    assert all(f[code] >= 0.009 * n for code in got)
    assert all(abs(got[code] - f[code]) <= 0.001 * n for code in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles_meet_rank_bounds(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    from tests.oracle import duck

    eps = duck(_dir(folder)).execute(changes.STUCK_EPISODES_SQL).df()
    eps = eps[eps.end_at.notna()]
    by_source = defaultdict(list)
    for _, r in eps.iterrows():
        by_source[r.source_id].append((r.end_at - r.start_at).total_seconds() / 3600)
    got = {r.source_id: r for r in changes.approx_stuck_duration_quantiles(spark, _dir(folder)).collect()}
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        values.sort()
        n = len(values)
        row = got[source]
        assert row.n_closed == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
