"""The command-line entry point."""

from __future__ import annotations

import os

from sendwatch.__main__ import main


def test_cli_writes_a_result(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "recent")
    main(["stuck_recent", "--data-dir", data, "--out", out, "--param", "as_of=2024-10-01 00:00:00"])
    written = spark.read.parquet(out)
    assert written.columns == ["TaxCode", "SellerLegalName", "SendingInvoice"]
