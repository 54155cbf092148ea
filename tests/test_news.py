"""News between reports, and the table of all invoices."""

from __future__ import annotations

import os

import pytest

from sendwatch.plans.news import REPORT_NEWS_SQL, changes_between_reports, report_news
from sendwatch.streaming.state import CURRENT_INVOICES_SQL, current_invoices
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_news(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = report_news(spark, data_dir, out_dir=str(tmp_path))
    assert_same(found, data_dir, REPORT_NEWS_SQL)
    found = report_news(spark, data_dir, out_dir=str(tmp_path))
    alerts = [r.path for r in spark.read.parquet(str(tmp_path / "outbox")).collect()]
    assert sorted(alerts) == sorted({r.path for r in found.collect()})


def test_kinds_of_news(spark):
    # Made-up reports of one node; the second file is cut off.
    bodies = [
        ("a/20240901_00-00-00.json", '[{"TaxCode":"1","SendingInvoice":2},{"TaxCode":null,"SendingInvoice":1},{"TaxCode":"3","SendingInvoice":4}]'),
        ("a/20240901_01-00-00.json", '[{"TaxCode":"1"'),
        ("a/20240901_02-00-00.json", '[{"TaxCode":"1","SendingInvoice":1},{"TaxCode":"1","SendingInvoice":2},{"TaxCode":"3","SendingInvoice":4}]'),
        ("a/20240901_03-00-00.json", "[]"),
    ]
    rows = changes_between_reports(spark.createDataFrame(bodies, "path string, body string")).collect()
    assert sorted((r.path[11:13], r.TaxCode or "", r.change, r.sending, r.previous_sending) for r in rows) == [
        ("00", "", "new", 1, None),
        ("00", "1", "new", 2, None),
        ("00", "3", "new", 4, None),
        ("02", "", "cleared", None, 1),
        ("02", "1", "worse", 3, 2),
        ("03", "1", "cleared", None, 3),
        ("03", "3", "cleared", None, 4),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_invoices(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(current_invoices(spark, data_dir, out_dir=str(tmp_path)), data_dir, CURRENT_INVOICES_SQL)
    assert spark.read.parquet(str(tmp_path / "without_id")).where("invoice_id IS NOT NULL").count() == 0
