"""Incidents of sellers and the daily balance of stuck invoices."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sendwatch.plans.backlog import (
    BACKLOG_LEDGER_DAILY_SQL,
    SELLER_INCIDENTS_SQL,
    backlog_ledger_daily,
    daily_balance,
    incidents,
    seller_incidents,
    stuck_intervals,
)
from tests.oracle import assert_same

CHANGE = (
    "change_seq bigint, source_id string, invoice_id string, tenant_id string, seller_tax_code string, "
    "seller_legal_name string, send_tax_status int, changed_at timestamp"
)


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _changes(spark, rows):
    """Made-up changes ``(invoice, status, time)`` of one seller, numbered in order."""
    filled = [(i, "db", invoice, "t", "s", None, status, dt.datetime.fromisoformat(at)) for i, (invoice, status, at) in enumerate(rows)]
    return spark.createDataFrame(filled, CHANGE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_match_sql(spark, folder):
    assert_same(seller_incidents(spark, _folder(folder)), _folder(folder), SELLER_INCIDENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_balance_matches_sql(spark, folder):
    assert_same(backlog_ledger_daily(spark, _folder(folder)), _folder(folder), BACKLOG_LEDGER_DAILY_SQL)


def test_incident_edges(spark):
    changes = _changes(
        spark,
        [
            ("a", 3, "2024-09-01 00:30:00"),
            ("b", 3, "2024-09-01 05:00:00"),  # enters as a leaves: one incident over several hours
            ("a", 4, "2024-09-01 05:00:00"),
            ("b", 5, "2024-09-01 07:00:00"),
            ("c", 3, "2024-09-01 07:00:00.000001"),  # a microsecond later: a new incident in the same hour
            ("d", 3, "2024-09-01 07:10:00"),
            ("c", 3, "2024-09-01 07:20:00"),  # still sending
            ("d", 4, "2024-09-01 07:30:00"),
            ("d", 3, "2024-09-01 09:00:00"),  # back again, counted once
            ("e", 3, "2024-09-01 09:00:00"),
            ("e", 4, "2024-09-01 09:00:00"),  # no time in sending status
        ],
    )
    twice = changes.unionByName(changes)
    found = incidents(stuck_intervals(twice)).orderBy("started_at").collect()
    text = [(str(r.started_at), r.ended_at and str(r.ended_at), r.n_invoices, r.peak) for r in found]
    assert text == [("2024-09-01 00:30:00", "2024-09-01 07:00:00", 2, 1), ("2024-09-01 07:00:00.000001", None, 2, 2)]


def test_balance_at_midnight(spark):
    changes = _changes(
        spark,
        [
            ("a", 3, "2024-09-01 00:00:00"),  # stuck as the first day begins
            ("b", 3, "2024-09-01 10:00:00"),
            ("b", 4, "2024-09-01 11:00:00"),  # passes through
            ("a", 4, "2024-09-03 00:00:00"),  # leaves as the third day begins
            ("c", 3, "2024-09-04 01:00:00"),
            ("c", 4, "2024-09-05 02:00:00"),
            ("c", 3, "2024-09-05 03:00:00"),  # away for an hour: neither cleared nor added
            ("a", 0, "2024-09-06 12:00:00"),
        ],
    )
    number = (dt.date(2024, 9, 1) - dt.date(1970, 1, 1)).days
    days = spark.range(1).select(F.lit(number).alias("first"), F.lit(number + 5).alias("last"))
    rows = daily_balance(stuck_intervals(changes), days).orderBy("day").collect()
    assert [(r.day.day, r.opening, r.added, r.cleared, r.passed, r.closing) for r in rows] == [
        (1, 1, 0, 0, 1, 1),
        (2, 1, 0, 1, 0, 0),
        (4, 0, 1, 0, 0, 1),
        (5, 1, 0, 0, 0, 1),
        (6, 1, 0, 0, 0, 1),
    ]


def test_empty_feed(spark):
    none = stuck_intervals(_changes(spark, []))
    days = spark.range(1).select(F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
    assert incidents(none).count() == 0
    assert daily_balance(none, days).count() == 0
