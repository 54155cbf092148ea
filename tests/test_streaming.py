"""Streaming jobs against their batch definitions, and restart safety."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sendwatch.operators.changes import first_deliveries
from sendwatch.plans import changes
from sendwatch.streaming import state, windows
from tests.oracle import assert_same, spark_rows


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_dedupe_change_feed(spark, tmp_path):
    d = _dir("sf0.01")
    got = state.dedupe_change_feed(spark, d, out_dir=str(tmp_path / "dedupe"))
    assert_same(got, d, changes.DEDUPE_CHANGE_FEED_SQL)


def test_snapshot_upsert_matches_batch(spark, tmp_path):
    d = _dir("odd")
    got = state.invoice_snapshot_upsert(spark, d, out_dir=str(tmp_path / "snap"))
    assert_same(got, d, changes.INVOICE_SNAPSHOT_SQL)


def test_snapshot_merge_is_order_independent(spark):
    feed = spark.read.parquet(f"{_dir('sf0.01')}/invoice_changes.parquet")
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    one_go = state.merge_latest(None, feed)
    late_first = state.merge_latest(state.merge_latest(None, halves[1]), halves[0])
    twice = state.merge_latest(one_go, feed)
    assert spark_rows(one_go) == spark_rows(late_first) == spark_rows(twice)


def test_monitor_changes_matches_polling(spark, tmp_path):
    d = _dir("sf0.01")
    got = state.monitor_changes(spark, d, out_dir=str(tmp_path / "monitor"))
    assert_same(got, d, state.MONITOR_CHANGES_SQL)


def test_sliding_counts_match_sql(spark, tmp_path):
    d = _dir("sf0.001")
    assert_same(windows.sliding_stuck_counts(spark, d, out_dir=str(tmp_path / "s")), d, windows.SLIDING_STUCK_COUNTS_SQL)


def test_sliding_counts_equal_batch(spark, tmp_path):
    d = _dir("sf0.01")
    got = windows.sliding_stuck_counts(spark, d, out_dir=str(tmp_path / "sliding"))
    feed = first_deliveries(spark.read.parquet(f"{d}/invoice_changes.parquet"))
    batch = windows.windowed(feed, "12 hours", "5 minutes", windows.SELLER_GROUP, F.count(F.lit(1)))
    want = batch.select(
        "window_start", "window_end", "source_id", "tenant_id",
        F.col("seller_tax_code").alias("TaxCode"), F.col("seller_legal_name").alias("SellerLegalName"),
        F.col("value").cast("bigint").alias("SendingInvoice"),
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Every window holds at least one change; each change lies in 144 windows.
    assert got.where("SendingInvoice < 1").count() == 0


def test_hourly_approx_within_bounds(spark, tmp_path):
    d = _dir("sf0.01")
    got = {(r.window_start, r.source_id): r.invoices_approx for r in windows.approx_hourly_stuck_invoices(spark, d, out_dir=str(tmp_path / "hourly")).collect()}
    feed = first_deliveries(spark.read.parquet(f"{d}/invoice_changes.parquet")).where("send_tax_status = 3")
    exact = feed.groupBy(F.window("changed_at", "1 hour").start.alias("w"), "source_id").agg(F.count_distinct("invoice_id").alias("n"))
    want = {(r.w, r.source_id): r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_restart_from_checkpoint_adds_nothing(spark, tmp_path):
    d = _dir("sf0.01")
    out = str(tmp_path / "restart")
    first = state.dedupe_change_feed(spark, d, out_dir=out).count()
    again = state.dedupe_change_feed(spark, d, out_dir=out).count()
    assert first == again


def test_sliding_counts_survive_a_restart(spark, tmp_path):
    d = _dir("sf0.001")
    out = str(tmp_path / "sliding-restart")
    first = windows.sliding_stuck_counts(spark, d, out_dir=out)
    rows_first = spark_rows(first)
    again = windows.sliding_stuck_counts(spark, d, out_dir=out)
    assert spark_rows(again) == rows_first


def _arrival_ordered_copy(spark, src, dst, parts=5):
    """The feed split into ``parts`` files by arrival time, to replay it as several batches."""
    from sendwatch.sources.tables import SCHEMAS

    import time

    from pyspark.sql import Window

    feed = spark.read.parquet(f"{src}/invoice_changes.parquet")
    ranked = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "change_seq")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{dst}/invoice_changes.parquet"
        )
        time.sleep(1.1)  # distinct modification times keep the arrival order
    for name in SCHEMAS:
        if name != "invoice_changes":
            spark.read.parquet(f"{src}/{name}.parquet").write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
    return dst


def test_streams_over_many_batches_match_batch_results(spark, tmp_path):
    src = _dir("sf0.01")
    data = _arrival_ordered_copy(spark, src, str(tmp_path / "arrivals"))
    snap = state.invoice_snapshot_upsert(spark, data, out_dir=str(tmp_path / "snap"), max_files_per_trigger=1)
    assert spark.read.parquet(str(tmp_path / "snap" / "snapshot-latest")).first().batch_id == 4
    assert_same(snap, src, changes.INVOICE_SNAPSHOT_SQL)
    landed = state.dedupe_change_feed(spark, data, out_dir=str(tmp_path / "dedupe"), max_files_per_trigger=1)
    assert_same(landed, src, changes.DEDUPE_CHANGE_FEED_SQL)
    live = state.monitor_changes(spark, data, out_dir=str(tmp_path / "monitor"), max_files_per_trigger=1)
    single = state.monitor_changes(spark, src, out_dir=str(tmp_path / "monitor-one"))
    assert spark_rows(live) == spark_rows(single)


def test_sliding_counts_over_many_batches(spark, tmp_path):
    src = _dir("sf0.001")
    data = _arrival_ordered_copy(spark, src, str(tmp_path / "arrivals"), parts=4)
    many = windows.sliding_stuck_counts(spark, data, out_dir=str(tmp_path / "many"), max_files_per_trigger=1)
    one = windows.sliding_stuck_counts(spark, src, out_dir=str(tmp_path / "one"))
    # Nothing in these tables arrives more than 48 hours late, so no change may be missing.
    assert spark_rows(many) == spark_rows(one)


def _made_up_feed(spark, folder, files):
    """Made-up changes, one file per list: (seq, invoice, status, changed_at, received_at), times in
    hours after 2024-09-10."""
    import datetime as dt
    import time

    from sendwatch.sources.tables import SCHEMAS

    start = dt.datetime(2024, 9, 10, tzinfo=dt.timezone.utc)

    def at(hour):
        return start + dt.timedelta(hours=hour)

    for rows in files:
        full = [
            (seq, "db", invoice, "t", "c", "n", status, at(changed).replace(tzinfo=None), None, at(changed), at(received))
            for seq, invoice, status, changed, received in rows
        ]
        frame = spark.createDataFrame(full, SCHEMAS["invoice_changes"]).coalesce(1)
        frame.write.mode("append").parquet(f"{folder}/invoice_changes.parquet")
        time.sleep(1.1)  # distinct modification times keep the arrival order
    return str(folder)


def test_changes_stamped_ahead_or_very_late_are_counted(spark, tmp_path):
    files = [
        [(1, "a", 3, 0, 1), (2, "b", 3, 400, 1)],  # the second is stamped 399 hours ahead
        [(3, "c", 3, 2, 3)],
        [(4, "d", 3, 5, 6), (5, "e", 3, 500, 7)],
        [(6, "f", 3, 6, 8), (7, "g", 3, 0.5, 90)],  # the second arrives 89.5 hours late
        [(2, "b", 3, 400, 401)],  # delivered again, now on time
    ]
    data = _made_up_feed(spark, tmp_path / "data", files)
    got = windows.sliding_stuck_counts(spark, data, out_dir=str(tmp_path / "s"), max_files_per_trigger=1)
    assert got.selectExpr("sum(SendingInvoice)").first()[0] == 7 * 144
    assert got.count() == got.select("window_start").distinct().count()
    hourly = windows.approx_hourly_stuck_invoices(spark, data, out_dir=str(tmp_path / "h"), max_files_per_trigger=1)
    assert hourly.selectExpr("sum(invoices_approx)").first()[0] == 7


def test_closed_windows_are_written_once_and_in_few_rows(spark, tmp_path):
    files = [[(1, "a", 3, 0, 1), (2, "b", 3, 5, 6)], [(3, "c", 3, 50, 51)], [(1, "a", 3, 0, 30), (4, "d", 3, 80, 100)]]
    data, out = _made_up_feed(spark, tmp_path / "data", files), str(tmp_path / "out")
    windows.sliding_stuck_counts(spark, data, out_dir=out, max_files_per_trigger=1)
    closed = windows.closed_windows(spark, out).collect()
    # By hour 100, all windows that end by hour 52 are closed: 204 hold a change up to hour 5 and 24 that of hour 50.
    # The first count rises to 2 and falls to 1 again. The second file closed the windows until hour 3, so one row more.
    step = windows.timedelta(minutes=5)
    assert sum((r.last - r.first) // step + 1 for r in closed) == 204 + 24
    assert sorted(r.n for r in closed) == [1, 1, 1, 1, 2]
    starts = [r.first + i * step for r in closed for i in range((r.last - r.first) // step + 1)]
    assert len(starts) == len(set(starts))


def test_earlier_delivery_in_a_later_file_wins(spark, tmp_path):
    data = _made_up_feed(spark, tmp_path / "data", [[(1, "a", 3, 0, 5), (2, "b", 3, 0, 1)], [(1, "a", 3, 0, 2), (2, "b", 3, 0, 4)]])
    rows = state.dedupe_change_feed(spark, data, out_dir=str(tmp_path / "out"), max_files_per_trigger=1).collect()
    assert sorted((r.change_seq, r.received_at.hour, r.n_deliveries) for r in rows) == [(1, 2, 2), (2, 1, 2)]


def test_a_feed_without_changes_gives_no_rows(spark, tmp_path):
    data = _made_up_feed(spark, tmp_path / "data", [[]])
    assert state.dedupe_change_feed(spark, data, out_dir=str(tmp_path / "a")).collect() == []
    assert state.invoice_snapshot_upsert(spark, data, out_dir=str(tmp_path / "b")).collect() == []


def test_snapshot_has_one_row_per_invoice_after_every_batch(spark, tmp_path):
    data = _made_up_feed(spark, tmp_path / "data", [[(1, "a", 3, 0, 1)], [(2, "a", 4, 2, 3), (3, "b", 3, 1, 3)], [(4, "a", 1, 1, 4)]])
    out = str(tmp_path / "out")
    table = state.invoice_snapshot_upsert(spark, data, out_dir=out, max_files_per_trigger=1)
    want = [("a", 4), ("b", 3)]
    assert sorted((r.invoice_id, r.send_tax_status) for r in table.collect()) == want
    # The last batch rewrote the bucket of "a" alone, and a restart changes nothing.
    kept = spark.read.parquet(f"{out}/snapshot").groupBy("invoice_id").count().collect()
    assert {r.invoice_id: r["count"] for r in kept} == {"a": 2, "b": 1}
    again = state.invoice_snapshot_upsert(spark, data, out_dir=out)
    assert sorted((r.invoice_id, r.send_tax_status) for r in again.collect()) == want


def test_entries_are_counted_before_they_are_copied_into_windows(spark, tiny):
    feed = first_deliveries(spark.read.parquet(f"{tiny}/invoice_changes.parquet"))
    counts = windows.windowed(feed, "12 hours", "5 minutes", windows.SELLER_GROUP, F.count(F.lit(1)))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    # The copying node lies between two aggregations: one over it, one below it.
    above, below = plan.split("Expand", 1) if "Expand" in plan else plan.split("Generate", 1)
    assert "Aggregate" in above and "Aggregate" in below
