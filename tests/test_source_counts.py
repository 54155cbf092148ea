"""Counts from tenant databases: query texts, failures midway, restarts. The endpoints are made up and
the tests stand in for their databases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sendwatch.plans.landing import LAST_GOOD_COUNTS_SQL, last_good_counts
from sendwatch.sources.jdbc import COUNT_SCHEMA, Endpoint, count_queries, last_landed, read_counts, scan_fleet
from tests.oracle import assert_same, spark_rows

SINCE, UNTIL = dt.datetime(2024, 9, 30, 20), dt.datetime(2024, 9, 30, 21)


def test_the_database_counts_each_window_once():
    windows = {"t1": (SINCE, None), "t2": (SINCE, UNTIL), "o'3": (SINCE, None)}
    endpoint = Endpoint("db", "url", None, None, list(windows), windows=windows)
    keys = '"TenantId", "SellerTaxCode", "SellerLegalName"'
    start = f'SELECT {keys}, COUNT(DISTINCT "Id") AS "SendingInvoice" FROM invoices WHERE "SendTaxStatus" = 3'
    since, until = "\"CreationTime\" >= {ts '2024-09-30 20:00:00'}", "\"CreationTime\" <= {ts '2024-09-30 21:00:00'}"
    assert sorted(query for _, _, query in count_queries(endpoint)) == [
        f"{start} AND {since} AND {until} AND \"TenantId\" IN ('t2') GROUP BY {keys}",
        f"{start} AND {since} AND \"TenantId\" IN ('t1', 'o''3') GROUP BY {keys}",
    ]


def test_shared_database_counts_are_restricted_to_its_tenants(spark):
    tenants = spark.createDataFrame([("t1", SINCE, None), ("t2", UNTIL, None)], "tenant_id string, lo timestamp_ntz, hi timestamp_ntz")
    endpoint = Endpoint("central", "url", None, None, None, tenants=tenants)

    def run(spark, endpoint, query):
        n = 1 if "20:00:00" in query else 2
        return spark.createDataFrame([("t1", "01", "A", n), ("t2", "01", "A", n), ("t3", "01", "A", n)], "a string, b string, c string, d int")

    assert sorted(map(tuple, read_counts(spark, endpoint, run).collect())) == [("t1", "01", "A", 1), ("t2", "01", "A", 2)]


def test_a_failure_midway_keeps_earlier_counts_and_a_restart_reads_the_rest(spark, tmp_path):
    endpoints = [Endpoint(name, f"url-{name}", None, None, ["t"]) for name in ("steady", "flaky")]
    asked = []

    def reader(n, failing=()):
        def read(spark, endpoint):
            asked.append(endpoint.source_id)
            rows = spark.createDataFrame([("t", "01", "A", n)], COUNT_SCHEMA)
            if endpoint.source_id in failing:
                return rows.selectExpr("*", "raise_error('connection lost') AS lost").drop("tenant_id").withColumnRenamed("lost", "tenant_id")
            return rows

        return read

    def scan(name, n, failing=()):
        asked.clear()
        outcomes = scan_fleet(spark, endpoints, str(tmp_path), 1, reader(n, failing), name).collect()
        found = {r.source_id: r.SendingInvoice for r in last_landed(spark, str(tmp_path), COUNT_SCHEMA).collect()}
        return [r.source_id for r in outcomes if r.error], found

    assert scan("1", 10) == ([], {"steady": 10, "flaky": 10})
    assert scan("2", 20, failing=("flaky",)) == (["flaky"], {"steady": 20, "flaky": 10})
    assert scan("2", 21) == ([], {"steady": 20, "flaky": 21})
    assert asked == ["flaky"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_good_counts(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = last_good_counts(spark, data_dir, out_dir=str(tmp_path))
    assert_same(found, data_dir, LAST_GOOD_COUNTS_SQL)
    again = last_good_counts(spark, data_dir, out_dir=str(tmp_path))
    assert spark_rows(again) == spark_rows(found)
    assert len(os.listdir(tmp_path / "counts")) == 1
