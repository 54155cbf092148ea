"""Exact patterns, secrets, landing folders, late newest changes and typed arguments. All values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sendwatch.__main__ import typed
from sendwatch.functions.connections import without_secret
from sendwatch.functions.text import is_valid_tax_code
from sendwatch.plans import changes, stuck
from sendwatch.runtime import new_run_dir
from sendwatch.sources.jdbc import Endpoint, scan_fleet
from sendwatch.sources.report_archive import name_time


def test_a_final_line_break_is_not_valid(spark):
    rows = spark.createDataFrame([("0100000001", "20240915_10-03-42.json"), ("0100000001\n", "20240915_10-03-42.json\n")], "code STRING, name STRING")
    found = rows.select(is_valid_tax_code(F.col("code")).alias("ok"), name_time(F.col("name")).isNotNull().alias("dated")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_passwords_go_however_the_key_is_written(spark):
    props = F.create_map(*(F.lit(x) for x in ("Password", "a", " password\t", "b", "PASSWORD", "c", "Host", "h", "Passwords", "d")))
    assert spark.range(1).select(without_secret(props).alias("p")).first().p == {"Host": "h", "Passwords": "d"}


def test_endpoints_of_one_database_name_keep_their_rows(spark):
    endpoints = [Endpoint("db", f"jdbc:test://{host}/db", "u", "hidden", [host]) for host in ("a", "b")]
    out = new_run_dir(spark, "landing-test")
    reader = lambda session, endpoint: session.createDataFrame([(endpoint.tenant_ids[0],)], "tenant_id STRING")
    assert [r.source_id for r in scan_fleet(spark, endpoints, out, reader=reader).collect()] == ["db", "db"]
    assert sorted(r.tenant_id for r in spark.read.parquet(out).where("source_id = 'db'").collect()) == ["a", "b"]


def test_a_whole_error_message_is_kept_without_the_password(spark):
    def fails(session, endpoint):
        raise RuntimeError("first line\nlogin hidden refused")

    outcome = scan_fleet(spark, [Endpoint("db", "jdbc:test://a/db", "u", "hidden", ["t"])], "unused", reader=fails).first()
    assert "first line\nlogin" in outcome.error and "hidden" not in outcome.error


def test_transition_counts_read_only_their_columns(spark, tiny):
    plan = changes.status_transition_counts(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "seller_legal_name" not in plan and "date_sign" not in plan


def test_typed_arguments():
    assert typed(stuck.top_stuck_sellers, {"top": "5"}) == {"top": 5}
    assert typed(stuck.stuck_recent, {"as_of": "2024-10-01 00:00:00"}) == {"as_of": "2024-10-01 00:00:00"}
