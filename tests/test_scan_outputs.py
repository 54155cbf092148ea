"""What a scan lands and writes, and reading its reports back."""

from __future__ import annotations

import os

import pytest

from sendwatch.plans import cycle
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_windows_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(cycle.land_scan_windows(spark, data_dir), data_dir, cycle.LAND_SCAN_WINDOWS_SQL)


def test_landed_windows_hold_no_password(spark, sf001, tmp_path):
    cycle.land_scan_windows(spark, sf001, out_dir=str(tmp_path)).count()
    errors = [r.error for r in spark.read.parquet(str(tmp_path / "failures")).collect()]
    assert all("Password=" not in e or "Password=***" in e for e in errors)
