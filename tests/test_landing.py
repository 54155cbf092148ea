"""JDBC landing against embedded in-memory Derby databases (no server, no port)."""

from __future__ import annotations

import datetime as dt
import os

from sendwatch.plans.landing import land_source_invoices
from sendwatch.sources.jdbc import Endpoint, scan_fleet, source_predicates
from sendwatch.sources.tables import SCHEMAS

# Made-up invoices for two tenant databases.
ROWS = [
    ("i1", "t1", "0100000001", "CÔNG TY A", 3, dt.datetime(2024, 9, 30, 20), None),
    ("i2", "t1", "0100000001", "CÔNG TY A", 4, dt.datetime(2024, 9, 30, 21), dt.datetime(2024, 9, 30, 22)),
    ("i3", "t2", "0100000002-001", "CÔNG TY B", 3, dt.datetime(2024, 9, 30, 22), None),
    ("i4", "t9", "0100000009", "CÔNG TY C", 3, dt.datetime(2024, 9, 30, 22), None),
]
SCHEMA = "Id string, TenantId string, SellerTaxCode string, SellerLegalName string, SendTaxStatus int, CreationTime timestamp, DateSign timestamp"


def _derby(spark, name, rows):
    url = f"jdbc:derby:memory:{name};create=true"
    types = "Id VARCHAR(64), TenantId VARCHAR(64), SellerTaxCode VARCHAR(32), SellerLegalName VARCHAR(400)"
    (
        spark.createDataFrame(rows, SCHEMA)
        .write.mode("overwrite")
        .option("createTableColumnTypes", types)
        .jdbc(url, "invoices")
    )
    return f"jdbc:derby:memory:{name}"


def test_fleet_isolates_a_dead_source(spark, tmp_path):
    url_a = _derby(spark, "tenant_db_a", ROWS[:3])
    url_b = _derby(spark, "tenant_db_b", ROWS[3:])
    secret = "made-up-secret-1"
    endpoints = [
        Endpoint("db_a", url_a, None, None, ["t1", "t2"], "a"),
        Endpoint("db_b", url_b, None, None, ["t9", "t-missing"], "b"),
        Endpoint("db_dead", "jdbc:derby:memory:no_such_db", "u", secret, ["t5"], "dead"),
    ]
    out = str(tmp_path / "landed")
    outcomes = {r.source_id: r for r in scan_fleet(spark, endpoints, out).collect()}
    assert outcomes["db_a"].rows_landed == 3 and outcomes["db_a"].error is None
    assert outcomes["db_b"].rows_landed == 1 and outcomes["db_b"].error is None
    assert outcomes["db_dead"].rows_landed == 0 and outcomes["db_dead"].error
    assert secret not in outcomes["db_dead"].error
    landed = spark.read.parquet(out)
    assert sorted(r.invoice_id for r in landed.collect()) == ["i1", "i2", "i3", "i4"]
    assert set(landed.columns) >= {"source_id", "invoice_id", "creation_time"}
    assert dict(landed.dtypes)["creation_time"] == "timestamp_ntz"


def test_land_source_invoices_records_unreachable_sources(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    outcomes = land_source_invoices(spark, d, out_dir=str(tmp_path / "fleet")).collect()
    assert outcomes
    secrets = [v for r in spark.read.parquet(f"{d}/overrides.parquet").collect() for k, v in r.props.items() if k == "Password"]
    text = " ".join(str(r) for r in outcomes)
    assert not [s for s in secrets if s in text]
    assert all(r.error for r in outcomes)  # no tenant database is reachable from the tests


def test_shared_database_is_restricted_by_a_join(spark, tmp_path):
    url = _derby(spark, "shared_db", ROWS)
    tenants = spark.createDataFrame([("t1",), ("t9",)], "tenant_id string")
    shared = Endpoint("central", url, None, None, None, "shared", tenants)
    outcomes = scan_fleet(spark, [shared], str(tmp_path / "landed")).collect()
    assert [(r.source_id, r.n_tenants, r.rows_landed, r.error) for r in outcomes] == [("central", 2, 3, None)]


def test_source_queries_ask_only_for_the_window(spark, tmp_path):
    url = _derby(spark, "windowed_db", ROWS)
    since, until = dt.datetime(2024, 9, 30, 20), dt.datetime(2024, 9, 30, 21)
    endpoint = Endpoint("db", url, None, None, ["t1", "t2"], windows={"t1": (since, None), "t2": (since, until)})
    assert source_predicates(endpoint)[1] == (
        "\"TenantId\" = 't2' AND \"SendTaxStatus\" = 3 AND \"CreationTime\" >= {ts '2024-09-30 20:00:00'} "
        "AND \"CreationTime\" <= {ts '2024-09-30 21:00:00'}"
    )
    scan_fleet(spark, [endpoint], str(tmp_path))
    assert [r.invoice_id for r in spark.read.parquet(str(tmp_path)).collect()] == ["i1"]


def test_endpoints_naming_one_database_keep_their_rows(spark, tmp_path):
    endpoints = [
        Endpoint("db", _derby(spark, "same_name_1", ROWS[:2]), None, None, ["t1"]),
        Endpoint("db", _derby(spark, "same_name_2", ROWS[2:]), None, None, ["t2", "t9"]),
    ]
    scan_fleet(spark, endpoints, str(tmp_path))
    assert sorted(r.invoice_id for r in spark.read.parquet(str(tmp_path)).collect()) == ["i1", "i2", "i3", "i4"]


def test_shared_database_is_named_by_settings_and_read_in_slices(spark, tmp_path):
    data = str(tmp_path / "data")
    tables = {
        "tenant_companies": [("t1", None), ("t2", None), ("t9", None)],
        "scan_state": [("t2", "central", dt.datetime(2024, 9, 30, 21), True), ("t9", "central", dt.datetime(2024, 9, 30, 23), True)],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{data}/{name}.parquet")
    spark.conf.set("spark.sendwatch.shared.url", _derby(spark, "shared_by_setting", ROWS))
    try:
        (outcome,) = land_source_invoices(spark, data, out_dir=str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sendwatch.shared.url")
    # t1 looks back 12 hours, t2 catches up from 21:00, and t9 from 23:00, after its only invoice.
    assert (outcome.source_id, outcome.n_tenants, outcome.rows_landed, outcome.error) == ("central", 3, 2, None)
    assert sorted(r.invoice_id for r in spark.read.parquet(str(tmp_path / "out" / "landed")).collect()) == ["i1", "i3"]
