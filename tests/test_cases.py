"""Hand-written boundary cases on small made-up tables."""

from __future__ import annotations

import datetime as dt

from sendwatch.operators import changes as ch
from sendwatch.operators.stuck import created_recently, created_since, signed_before, signed_within, stuck_report
from sendwatch.plans import cycle, registry
from sendwatch.sources.report_archive import classify_files, explode_entries
from sendwatch.sources.tables import SCHEMAS
from sendwatch.streaming.state import merge_latest

AS_OF = dt.datetime(2024, 10, 1)
H = dt.timedelta(hours=1)


def _invoices(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["invoices"])


def _write_tables(spark, folder, **tables):
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def test_counts_split_by_tenant_and_count_null_ids_as_zero(spark):
    t = AS_OF - H
    rows = [(f"a{i}", "db", "t1", "0100000001", "A", 3, t, None) for i in range(2)]
    rows += [(f"b{i}", "db", "t2", "0100000001", "A", 3, t, None) for i in range(3)]
    rows += [(None, "db", "t3", "0100000009", "Z", 3, t, None)]
    rows += [("a0", "db", "t1", "0100000001", "A", 3, t, None)]  # an exact repeat
    got = sorted(tuple(r) for r in stuck_report(_invoices(spark, rows)).collect())
    assert got == [("0100000001", "A", 2), ("0100000001", "A", 3), ("0100000009", "Z", 0)]


def test_window_edges(spark):
    stamps = [AS_OF - 12 * H - dt.timedelta(microseconds=1), AS_OF - 12 * H, AS_OF, AS_OF + H]
    df = _invoices(spark, [(str(i), "db", "t", "c", "n", 3, ts, None) for i, ts in enumerate(stamps)])
    recent = sorted(r.invoice_id for r in created_recently(df, AS_OF).collect())
    since = sorted(r.invoice_id for r in created_since(df, AS_OF - 12 * H, AS_OF).collect())
    assert recent == ["1", "2", "3"] and since == ["1", "2"]


def test_replay_window_is_half_open(spark, tmp_path):
    stamps = [AS_OF - 12 * H - dt.timedelta(microseconds=1), AS_OF - 12 * H, AS_OF, AS_OF + H]
    folder = _write_tables(
        spark,
        str(tmp_path / "data"),
        invoices=[(str(i), "db", "t", "c", "n", 3, ts, None) for i, ts in enumerate(stamps)],
        scan_runs=[(1, AS_OF)],
    )
    rows = cycle.replay_scans(spark, folder).collect()
    assert [(r.run_id, r.SendingInvoice) for r in rows] == [(1, 1)]


def test_signing_rules(spark):
    signed = [AS_OF - 7 * H, AS_OF - 6 * H, AS_OF - 5 * H, None]
    df = _invoices(spark, [(str(i), "db", "t", "c", "n", 3, AS_OF - 24 * H, s) for i, s in enumerate(signed)])
    assert sorted(r.invoice_id for r in signed_before(df, AS_OF).collect()) == ["0", "1"]
    assert sorted(r.invoice_id for r in signed_within(df, AS_OF).collect()) == ["1", "2"]


def test_late_older_change_never_overwrites(spark):
    utc = dt.timezone.utc
    base = dt.datetime(2024, 9, 30, 10, tzinfo=utc)
    rows = [
        (1, "db", "i", "t", "c", "n", 3, AS_OF - 20 * H, None, base, base),
        (2, "db", "i", "t", "c", "n", 4, AS_OF - 20 * H, None, base + H, base + H),
        (3, "db", "i", "t", "c", "n", 3, AS_OF - 20 * H, None, base + dt.timedelta(minutes=30), base + 5 * H),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["invoice_changes"])
    (state,) = ch.latest_state(feed).collect()
    assert state.send_tax_status == 4 and state.change_seq == 2
    early, late = feed.where("change_seq < 3"), feed.where("change_seq = 3")
    (merged,) = merge_latest(merge_latest(None, early), late).collect()
    assert merged.change_seq == 2
    episodes = sorted((r.start_seq, r.end_status) for r in ch.episodes(feed).collect())
    # Ordered by changed_at: 3 (seq 1), 3 (seq 3), 4 (seq 2): one episode ending in status 4.
    assert episodes == [(1, 4)]


def test_routing_edges(spark, tmp_path):
    # Made-up registry rows.
    routes = [(1, "pg-a.example", "ro-a.example"), (2, "pg-b.example", "ro-b.example")]
    connections = [
        ("t1", "conn0", "Host=pg-b.example;Port=1;Database=d;User ID=u;Password=pa.pg-a.example;"),
        ("t2", "conn0", "Host=pg-x.example;Port=1;Database=d;User ID=u;Password=p;"),
        ("t3", "conn0", "Host=pg-a.example2;Port=1;Database=d;User ID=u;Password=p;"),
        ("t4", "conn0", "Host=pg-a.example;Port=1;Database=d;User ID=u;Password=p;"),
        ("t4", "conn1", "Host=nowhere;Port=1;Database=d;User ID=u;Password=p;"),
        ("t5", "conn0", "Host=pg-a.example;Port=1;Database=d;User ID=u;Password=p;"),
        ("t5", "conn1", "Database=d;User ID=u;Host=pg-b.example;Port=1;Password=p;"),
        ("t6", "conn0", "Host=pg-a.example;Port=1;Database=d;User ID=u;Password=p;"),
        ("t6", "conn1", "Host=pg-a.example;Port=1;Port=2;Database=d=x;User ID=u;Password=p;"),
        ("ghost", "conn0", "Host=pg-a.example;Port=1;Database=d;User ID=u;Password=p;"),
    ]
    tenants = [(t, t, True, False, AS_OF) for t in ("t1", "t2", "t3", "t4", "t5", "t6")]
    folder = _write_tables(spark, str(tmp_path / "data"), routes=routes, tenant_connections=connections, tenants=tenants)
    got = {r.tenant_id: (r.connection_name, r.props.get("Host")) for r in registry.routing_table(spark, folder).collect()}
    assert got == {
        "t1": ("conn0", "ro-a.example"),
        "t3": ("conn0", "ro-a.example"),
        "t4": ("conn0", "ro-a.example"),
        "t5": ("conn1", "ro-b.example"),
        "t6": ("conn0", "ro-a.example"),
    }
    assert all("Password" not in r.props for r in registry.routing_table(spark, folder).collect())
    groups = {(r.host, r.database_name): r.tenant_ids for r in registry.endpoint_groups(spark, folder).collect()}
    assert groups == {("ro-a.example", "d"): ["t1", "t3", "t4", "t6"], ("ro-b.example", "d"): ["t5"]}
    orphans = {(r.source_table, r.tenant_id) for r in registry.orphan_references(spark, folder).collect()}
    assert orphans == {("tenant_connections", "ghost")}


def test_entries_keep_text_exactly(spark):
    files = spark.createDataFrame(
        [("x/20240901_00-00-00.json", '[{"TaxCode": " 0100000001", "SellerLegalName": "C\\u00d4NG  TY "}]')],
        SCHEMAS["report_files"],
    )
    (row,) = explode_entries(classify_files(files)).collect()
    assert row.TaxCode == " 0100000001" and row.SellerLegalName == "CÔNG  TY " and row.SendingInvoice is None
    assert row.run_ts == dt.datetime(2024, 9, 1) and row.entry_index == 0


def test_cycle_isolates_a_failed_database(spark, tmp_path):
    # Made-up fleet: t1 and t2 share the central database, t3 has a dedicated one.
    before = AS_OF - 30 * H
    folder = _write_tables(
        spark,
        str(tmp_path / "data"),
        invoices=[
            ("a", "central", "t1", "0100000001", "A", 3, AS_OF - H, None),
            ("b", "db3", "t3", "0100000003", "C", 3, AS_OF - H, None),
        ],
        tenants=[(t, t, True, False, before) for t in ("t1", "t2", "t3")],
        tenant_connections=[("t3", "Default", "Host=pg-a.example;Port=5432;Database=db3;User ID=u;Password=made-up;")],
        routes=[(1, "pg-a.example", "ro-a.example")],
        tenant_companies=[("t1", before), ("t2", before)],
        scan_runs=[(7, AS_OF)],
        scan_outcomes=[(7, AS_OF, "central", "connection refused Password=made-up-2;"), (7, AS_OF, "db3", None)],
        scan_state=[("t1", "central", AS_OF - 3 * H, False), ("t3", "db3", AS_OF - H, False)],
    )
    out = str(tmp_path / "cycle")
    rows = [tuple(r) for r in cycle.scheduled_scan(spark, folder, out_dir=out).collect()]
    assert rows == [("0100000003", "C", 1)]
    state = {(r.tenant_id, r.source_id): (r.checkpoint_ts, r.failed) for r in spark.read.parquet(out + "/state").collect()}
    assert state[("t1", "central")] == (AS_OF - 3 * H, True)
    assert state[("t2", "central")] == (None, True)
    assert state[("t3", "db3")] == (AS_OF, False)
    (failure,) = spark.read.parquet(out + "/failures").collect()
    assert failure.error == "connection refused Password=***;"
