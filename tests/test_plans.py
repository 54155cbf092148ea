"""Physical plans: filters reach the scan, columns are pruned, range joins stay equi-joins."""

from __future__ import annotations

import contextlib
import io
import os

from sendwatch.plans import changes, cycle, stuck


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def _dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_flagship_pushes_filters_and_prunes_columns(spark):
    plan = _plan(stuck.stuck_recent(spark, _dir()))
    assert "GreaterThanOrEqual(creation_time" in plan and "EqualTo(send_tax_status,3)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("date_sign" not in line for line in read_schema)
    assert "Expand" not in plan


def test_replay_is_an_equi_join_on_hour_buckets(spark):
    plan = _plan(cycle.replay_scans(spark, _dir()))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_state_replay_is_an_equi_join(spark):
    plan = _plan(changes.replay_scans_from_changes(spark, _dir()))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_time_filter_reaches_the_change_feed_scan(spark):
    plan = _plan(changes.stuck_sla_breaches(spark, _dir()))
    assert "LessThanOrEqual(changed_at" in plan
