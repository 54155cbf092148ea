"""The monitor's past: windows of each read, detection delays and errors from late changes."""

from __future__ import annotations

import os

import pytest

from sendwatch.plans import history
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.replay_monitoring_history, history.REPLAY_MONITORING_HISTORY_SQL),
        (history.stuck_detection_delay, history.STUCK_DETECTION_DELAY_SQL),
        (history.late_data_report_errors, history.LATE_DATA_REPORT_ERRORS_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_reports_add_up(spark, sf001):
    per_read = history.replay_monitoring_history(spark, sf001).selectExpr("sum(stuck_invoices)").first()[0]
    per_invoice = history.stuck_detection_delay(spark, sf001).selectExpr("sum(n_reports)").first()[0]
    assert per_read == per_invoice > 0


def test_late_changes_balance(spark, sf001):
    errors = history.late_data_report_errors(spark, sf001)
    assert errors.where("stuck_true - missed != stuck_known - false_alarms").count() == 0
    assert errors.where("missed > 0").count() > 0
