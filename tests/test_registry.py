"""Registry jobs: connection grammar, routing, audit and secret hygiene."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sendwatch.functions.connections import has_bad_piece, mask_connection_string, parse_properties
from sendwatch.plans import registry
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_routing_table_matches_sql(spark, folder):
    assert_same(registry.routing_table(spark, _dir(folder)), _dir(folder), registry.ROUTING_TABLE_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans_and_redaction_match_sql(spark, folder):
    assert_same(registry.orphan_references(spark, _dir(folder)), _dir(folder), registry.ORPHAN_REFERENCES_SQL)
    assert_same(registry.redacted_connections(spark, _dir(folder)), _dir(folder), registry.REDACTED_CONNECTIONS_SQL)


def test_grammar_cases(spark):
    # Made-up connection strings covering the grammar's edge cases.
    rows = [
        ("a=1;b=2;",),
        ("a=1;b=2",),
        ("a=1;a=3;",),
        ("a=x=y;",),
        ("a=1;;",),
        ("",),
        ("Host=h;Password=p=q;",),
    ]
    df = spark.createDataFrame(rows, "value string").select(
        "value", parse_properties(F.col("value")).alias("props"), has_bad_piece(F.col("value")).alias("bad")
    )
    got = {r.value: (r.props, r.bad) for r in df.collect()}
    assert got["a=1;b=2;"] == ({"a": "1", "b": "2"}, False)
    assert got["a=1;b=2"] == ({"a": "1"}, False)
    assert got["a=1;a=3;"] == ({"a": "3"}, False)
    assert got["a=x=y;"] == (None, True)
    assert got["a=1;;"] == (None, True)
    assert got[""] == ({}, False)
    assert got["Host=h;Password=p=q;"] == (None, True)


def test_masking_removes_every_password(spark):
    # Made-up secrets for the test.
    rows = [("Host=h;Password=s3cret;",), (" password=abc;Host=h",), ("Host=h;PASSWORD=zz",), ("Password=",)]
    masked = [r[0] for r in spark.createDataFrame(rows, "value string").select(mask_connection_string(F.col("value"))).collect()]
    assert masked == ["Host=h;Password=***;", " password=***;Host=h", "Host=h;PASSWORD=***", "Password=***"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_no_secret_leaves_registry_jobs(spark, folder):
    d = _dir(folder)
    secrets = [
        piece.split("=", 1)[1]
        for r in spark.read.parquet(f"{d}/tenant_connections.parquet").collect()
        for piece in r.value.split(";")
        if piece.strip().lower().startswith("password=") and len(piece.split("=", 1)[1]) > 3
    ]
    assert secrets
    for job in (
        registry.parse_connections,
        registry.routing_table,
        registry.endpoint_groups,
        registry.connection_audit,
        registry.redacted_connections,
        registry.route_ambiguity,
        registry.unscanned_tenants,
    ):
        text = " ".join(str(r) for r in job(spark, d).collect())
        leaked = [s for s in secrets if s in text]
        assert not leaked, job.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_agrees_with_routing_table(spark, folder):
    d = _dir(folder)
    chosen = registry.connection_audit(spark, d).where("chosen").select("tenant_id", "name")
    routed = registry.routing_table(spark, d).select("tenant_id", F.col("connection_name").alias("name"))
    assert sorted(chosen.collect()) == sorted(routed.collect())
    per_tenant = registry.connection_audit(spark, d).where("chosen").groupBy("tenant_id").count()
    assert per_tenant.where("count > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_is_complete(spark, folder):
    d = _dir(folder)
    tenants = {r.id for r in spark.read.parquet(f"{d}/tenants.parquet").collect()}
    unscanned = registry.unscanned_tenants(spark, d).collect()
    assert all(r.reason in {"no_connection", "unroutable", "malformed", "missing_key"} for r in unscanned)
    grouped = {t for r in registry.endpoint_groups(spark, d).collect() for t in r.tenant_ids}
    shared = {r.id for r in spark.read.parquet(f"{d}/tenant_companies.parquet").collect()}
    assert {r.tenant_id for r in unscanned} == tenants - grouped - shared


SQL_CASES = [
    (registry.parse_connections, "PARSE_CONNECTIONS_SQL"),
    (registry.endpoint_groups, "ENDPOINT_GROUPS_SQL"),
    (registry.double_scanned_tenants, "DOUBLE_SCANNED_TENANTS_SQL"),
    (registry.connection_audit, "CONNECTION_AUDIT_SQL"),
    (registry.override_validation, "OVERRIDE_VALIDATION_SQL"),
    (registry.route_ambiguity, "ROUTE_AMBIGUITY_SQL"),
    (registry.unscanned_tenants, "UNSCANNED_TENANTS_SQL"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[1] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_jobs_match_sql(spark, job, sql, folder):
    assert_same(job(spark, _dir(folder)), _dir(folder), getattr(registry, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_plan_matches_sql(spark, folder):
    from sendwatch.plans import cycle

    assert_same(cycle.scan_plan(spark, _dir(folder)), _dir(folder), cycle.SCAN_PLAN_SQL)


@pytest.mark.parametrize("n_others", [0, 1000])
def test_substring_join(spark, n_others):
    from sendwatch.operators.joins import substring_join

    # Made-up connection strings and host names.
    texts = ["Host=pg-a.example;Password=pg-b.example;", "Host=pg-a.example2;", "Host=x;", "Host=x;", "", None, "pg-a.example" * 3]
    hosts = ["pg-a.example", "pg-b.example", "pg-b.example", "nowhere", "x", "", None] + [f"pg-{i}.example" for i in range(n_others)]
    left = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    right = spark.createDataFrame(list(enumerate(hosts)), "priority int, primary_host string")
    found = substring_join(left.drop("id"), "value", right.drop("priority"), "primary_host")
    assert found.columns == ["value", "primary_host"]
    expected = [(t, h) for t in texts for h in hosts if t is not None and h is not None and h in t]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_only_small_tables_are_broadcast(spark):
    from sendwatch.operators.joins import bounded_broadcast

    rows = spark.range(100).selectExpr("id", "repeat('x', 1000) AS wide", "map('k', id) AS m")
    plans = [bounded_broadcast(rows, *bounds)._jdf.queryExecution().logical().toString() for bounds in ((100, 10**6), (99, 10**6), (100, 10**5))]
    assert ["broadcast" in plan for plan in plans] == [True, False, False]
