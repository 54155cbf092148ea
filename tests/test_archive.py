"""Report-archive jobs against a brute-force Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

FOLDERS = ["sf0.01", "sf0.1", "odd"]
START, END = dt.date(2024, 9, 10), dt.date(2024, 9, 20)


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_report_folder_round_trip(spark, tmp_path):
    from sendwatch.sources.report_archive import classify_files, explode_entries, read_report_folder

    folder = tmp_path / "error_invoice" / "node-1"
    folder.mkdir(parents=True)
    # Made-up reports, one corrupt and one stray file.
    (folder / "20240915_10-03-42.json").write_text('[\n    {"TaxCode": "0100000001", "SellerLegalName": "CỬA HÀNG A", "SendingInvoice": 2}\n]')
    (folder / "20240916_10-03-42.json").write_text('[{"TaxCode": "0100000001"')
    (folder / "Thumbs.db").write_text("x")
    classified = {r.report_name: r.problem for r in classify_files(read_report_folder(spark, str(tmp_path))).collect()}
    assert classified == {"20240915_10-03-42.json": None, "20240916_10-03-42.json": "corrupt", "Thumbs.db": "stray_name"}
    (row,) = explode_entries(classify_files(read_report_folder(spark, str(tmp_path)))).collect()
    assert (row.TaxCode, row.SellerLegalName, row.SendingInvoice) == ("0100000001", "CỬA HÀNG A", 2)
