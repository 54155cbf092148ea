"""The monitoring cycle: windows, checkpoints, run history, replay, reports and alerts."""

from __future__ import annotations

import json
import os
import re

import pytest

from sendwatch.plans import cycle
from tests import archive_brute_force as ref
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


CASES = [
    (cycle.scan_windows_job, cycle.SCAN_WINDOWS_SQL),
    (cycle.checkpoint_health, cycle.CHECKPOINT_HEALTH_SQL),
    (cycle.advance_checkpoints, cycle.ADVANCE_CHECKPOINTS_SQL),
    (cycle.source_reliability, cycle.SOURCE_RELIABILITY_SQL),
    (cycle.scan_run_gaps, cycle.SCAN_RUN_GAPS_SQL),
    (cycle.replay_scans, cycle.REPLAY_SCANS_SQL),
    (cycle.scan_with_overrides, cycle.SCAN_WITH_OVERRIDES_SQL),
    (cycle.scheduled_scan, cycle.SCHEDULED_SCAN_SQL),
    (cycle.write_report_archive, cycle.WRITE_REPORT_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, _dir(folder)), _dir(folder), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_summary_masks_passwords(spark, folder):
    import duckdb

    rows = duckdb.sql(f"SELECT run_id, run_ts, source_id, error FROM '{_dir(folder)}/scan_outcomes.parquet'").fetchall()
    want = {}
    for run_id, run_ts, source, error in rows:
        msgs = want.setdefault(run_id, [run_ts, []])[1]
        if error is not None:
            msgs.append(f"{source}: " + re.sub(r"(?i)(password=)[^;]*", r"\1***", error))
    got = {r.run_id: (r.run_ts, r.failed_sources, r.messages) for r in cycle.failure_summary(spark, _dir(folder)).collect()}
    assert got == {k: (v[0], len(v[1]), "\n".join(sorted(v[1]))) for k, v in want.items()}
    secrets = {m.group(1) for _, _, _, e in rows if e for m in re.finditer(r"(?i)password=([^;]+)", e)}
    text = " ".join(r.messages for r in cycle.failure_summary(spark, _dir(folder)).collect())
    assert not [s for s in secrets if s in text]


def test_write_report_archive_round_trip(spark, tmp_path):
    d = _dir("sf0.01")
    out = str(tmp_path / "archive")
    written = {r.report_name: r for r in cycle.write_report_archive(spark, d, out_dir=out).collect()}
    replay = cycle.replay_scans(spark, d).collect()
    best = {}
    for r in replay:
        name = r.run_ts.strftime("%Y%m%d_%H-%M-%S.json")
        best[name] = max(best.get(name, r.run_id), r.run_id)
    want = {}
    for r in replay:
        name = r.run_ts.strftime("%Y%m%d_%H-%M-%S.json")
        if r.run_id == best[name]:
            n, total = want.get(name, (0, 0))
            want[name] = (n + 1, total + r.SendingInvoice)
    assert {k: (v.n_entries, v.total_sending) for k, v in written.items()} == want
    # Bodies are JSON arrays of report objects and read back unchanged.
    bodies = spark.read.text(out + "/reports", wholetext=True).collect()
    for row in bodies[:20]:
        items = json.loads(row.value)
        assert all(set(e) == {"TaxCode", "SellerLegalName", "SendingInvoice"} for e in items)
    # Rewriting replaces, never duplicates.
    again = cycle.write_report_archive(spark, d, out_dir=out).collect()
    assert len(again) == len(written)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_alert_outbox_is_idempotent(spark, folder, tmp_path):
    out = str(tmp_path / "alerts")
    first = sorted(tuple(r) for r in cycle.alert_outbox(spark, _dir(folder), out_dir=out).collect())
    second = sorted(tuple(r) for r in cycle.alert_outbox(spark, _dir(folder), out_dir=out).collect())
    assert first == second
    want = sorted(
        (p, v[0], len(v[2]), v[4]) for p, v in ref.classify(_dir(folder)).items() if v[2]
    )
    assert first == want


def test_scheduled_scan_artefacts(spark, tmp_path):
    d = _dir("sf0.01")
    out = str(tmp_path / "cycle")
    rows = cycle.scheduled_scan(spark, d, out_dir=out).collect()
    assert rows
    reports = spark.read.text(out + "/reports", wholetext=True).collect()
    assert len(reports) == 1 and len(json.loads(reports[0].value)) == len(rows)
    outbox = spark.read.parquet(out + "/outbox").collect()
    assert len(outbox) == 1 and outbox[0].report_name == "20241001_00-00-00.json"
    cycle.scheduled_scan(spark, d, out_dir=out).collect()
    assert len(spark.read.text(out + "/reports", wholetext=True).collect()) == 1
    assert len(spark.read.parquet(out + "/outbox").collect()) == 1
    state = spark.read.parquet(out + "/state").collect()
    assert state
    text = " ".join(str(r) for r in spark.read.parquet(out + "/failures").collect())
    assert "Password=" not in text or "Password=***" in text


def test_empty_run_writes_nothing(spark, tmp_path):
    from sendwatch.sources.tables import SCHEMAS

    d = _dir("sf0.01")
    data = str(tmp_path / "data")
    for name in SCHEMAS:
        table = spark.read.parquet(f"{d}/{name}.parquet")
        if name == "invoices":
            table = table.where("send_tax_status IS NULL OR send_tax_status <> 3")
        table.write.parquet(f"{data}/{name}.parquet")
    out = str(tmp_path / "quiet")
    rows = cycle.scheduled_scan(spark, data, out_dir=out).collect()
    assert rows == []
    assert not any(f.endswith(".txt") for _, _, fs in os.walk(out + "/reports") for f in fs)
    assert spark.read.parquet(out + "/outbox").count() == 0
    assert spark.read.parquet(out + "/state").count() > 0


def test_advance_checkpoints_rerun_gives_same_version(spark, tmp_path):
    d = _dir("sf0.01")
    out = str(tmp_path / "advance")
    first = sorted(tuple(r) for r in cycle.advance_checkpoints(spark, d, out_dir=out).collect())
    second = sorted(tuple(r) for r in cycle.advance_checkpoints(spark, d, out_dir=out).collect())
    assert first == second
    versions = [p for p in os.listdir(out + "/state") if p.startswith("run_id=")]
    assert len(versions) == 1


def test_configured_scan_follows_the_override_file(spark, tmp_path):
    import json

    from tests.oracle import spark_rows

    d = _dir("sf0.01")
    empty = tmp_path / "empty.json"
    empty.write_text("")
    by_file = cycle.configured_scan(spark, d, str(empty), out_dir=str(tmp_path / "a"))
    discovery = cycle.scheduled_scan(spark, d, out_dir=str(tmp_path / "b"))
    assert spark_rows(by_file) == spark_rows(discovery)

    listed = {r.tenant_id: dict(r.props) for r in spark.read.parquet(f"{d}/overrides.parquet").collect()}
    full = tmp_path / "overrides.json"
    full.write_text(json.dumps(listed))
    from_file = cycle.configured_scan(spark, d, str(full), out_dir=str(tmp_path / "c"))
    from_table = cycle.scan_with_overrides(spark, d, out_dir=str(tmp_path / "d"))
    assert spark_rows(from_file) == spark_rows(from_table)
