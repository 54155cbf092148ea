"""Cycles that continue from each other: stored state, reports under their own names, failures."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from sendwatch.plans import cycle
from sendwatch.plans.continued import CONTINUED_SCANS_SQL, continued_scans
from sendwatch.sources.tables import SCHEMAS
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stopping_between_cycles_changes_nothing(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    once = continued_scans(spark, data_dir, out_dir=str(tmp_path / "once"))
    assert_same(once, data_dir, CONTINUED_SCANS_SQL)
    parts = str(tmp_path / "parts")
    for until in ("2024-09-11 07:30:00", "2024-09-11 07:30:00", "2024-09-20 00:00:00", None):
        continued = continued_scans(spark, data_dir, until, out_dir=parts)
    assert spark_rows(continued) == spark_rows(once)

    files = {p.name: json.loads(p.read_text()) for p in (tmp_path / "parts/reports").glob("report_date=*/*.json")}
    expected: dict = {}
    for row in continued.collect():
        reports = expected.setdefault(f"{row.run_ts:%Y%m%d_%H-%M-%S}.json", {})
        reports.setdefault(row.run_id, []).append((row.TaxCode, row.SellerLegalName, row.SendingInvoice))
    assert files.keys() == expected.keys()
    for name, reports in expected.items():
        found = [(e["TaxCode"], e["SellerLegalName"], e["SendingInvoice"]) for e in files[name]]
        assert sorted(found, key=repr) == sorted(reports[max(reports)], key=repr)
    assert sorted(r.report_name for r in spark.read.parquet(f"{parts}/outbox").collect()) == sorted(files)
    errors = [r.error for r in spark.read.parquet(f"{parts}/failures").collect()]
    assert errors and all("assword=" not in e or "assword=***" in e for e in errors)


def test_the_next_scan_continues_from_the_last(spark, tmp_path):
    """Made-up tables: one shared tenant, whose database fails in the first cycle."""
    data = str(tmp_path / "data")
    early, late = dt.datetime(2024, 9, 30, 1), dt.datetime(2024, 10, 1, 1)
    invoices = [("a", "central", "t", "01", "A", 3, early, None), ("b", "central", "t", "01", "A", 3, late, None)]
    runs = [(1, dt.datetime(2024, 9, 30, 12)), (2, dt.datetime(2024, 9, 30, 13))]
    tables = {
        "invoices": invoices,
        "tenant_companies": [("t", None)],
        "scan_runs": runs,
        "scan_state": [("t", "central", dt.datetime(2024, 9, 30, 0, 30), False)],
        "scan_outcomes": [(2, runs[1][1], "central", "connection refused")],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{data}/{name}.parquet")
    out = str(tmp_path / "out")

    def scan(as_of: str) -> list[int]:
        return [r.SendingInvoice for r in cycle.scheduled_scan(spark, data, as_of, out_dir=out).collect()]

    assert scan("2024-09-30 12:00:00") == [1]
    assert scan("2024-09-30 13:00:00") == []
    # The failed read left its checkpoint at 12:00, so this one catches up from there, not from 0:30.
    assert scan("2024-10-01 02:00:00") == [1]
    # A rerun starts from the same state, and a later cycle has no run recorded either.
    assert scan("2024-09-30 12:00:00") == [1]
    assert scan("2024-10-01 14:30:00") == []
    assert len(os.listdir(f"{out}/state")) == 4
    assert len(list((tmp_path / "out/reports").glob("report_date=*/*.json"))) == 2
