"""The live monitor against the definition of its reports, for any size of batches."""

from __future__ import annotations

import os

import pytest

from sendwatch.operators.changes import INVOICE, latest_state
from sendwatch.streaming.buckets import BucketTable
from sendwatch.streaming.live import LIVE_MONITOR_SQL, live_monitor, mark_changes
from sendwatch.streaming.state import STATE_COLUMNS, STATE_SCHEMA
from tests.oracle import assert_same, spark_rows
from tests.test_plans import _plan
from tests.test_streaming import _arrival_ordered_copy, _made_up_feed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_sql(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(live_monitor(spark, data_dir, out_dir=str(tmp_path)), data_dir, LIVE_MONITOR_SQL)


def test_batches_and_restarts_change_nothing(spark, tiny, tmp_path):
    data = _arrival_ordered_copy(spark, tiny, str(tmp_path / "arrivals"), parts=5)
    out = str(tmp_path / "out")
    found = live_monitor(spark, data, out_dir=out, max_files_per_trigger=1)
    assert_same(found, tiny, LIVE_MONITOR_SQL)
    rows = spark_rows(found)
    assert spark_rows(live_monitor(spark, data, out_dir=out, max_files_per_trigger=1)) == rows
    assert len(os.listdir(f"{out}/reports")) == 5


def test_newer_and_older_changes(spark, tmp_path):
    files = [
        [(1, "a", 3, 0, 0.5), (2, "b", 3, 0, 0.5)],
        [(4, "b", 4, 3, 3.5), (3, "b", 3, 2, 3.6), (1, "a", 3, 0, 3.7)],
        [(5, "c", 1, 30, 30.5)],
    ]
    data = _made_up_feed(spark, tmp_path / "data", files)
    found = live_monitor(spark, data, out_dir=str(tmp_path / "out"), max_files_per_trigger=1)
    # "a" is stuck from hour 1 until it is 12 hours old, "b" until its newer status is known at hour 4.
    assert sorted((r.report_ts.hour, r.SendingInvoice) for r in found.collect()) == [(h, 2 if h < 4 else 1) for h in range(1, 13)]


def test_a_batch_moves_its_changes_once(spark, tiny, tmp_path):
    table = BucketTable(spark, str(tmp_path / "state"), STATE_SCHEMA)
    feed = spark.read.parquet(f"{tiny}/invoice_changes.parquet")
    arriving = feed.selectExpr(*STATE_COLUMNS, "received_at AS visible")
    marked = mark_changes(table, spark.createDataFrame([], arriving.schema), arriving).where("place = 1")
    latest = latest_state(table.spread(feed), ("slice", *INVOICE))
    for rows in (marked, latest):
        assert _plan(rows).split("\n\n")[0].count("Exchange") == 1
