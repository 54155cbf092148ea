"""The override file reader: missing, empty, '{}', malformed and valid files."""

from __future__ import annotations

import json

import pytest
from sendwatch.sources.overrides import read_overrides


def test_missing_empty_and_blank_mean_no_overrides(spark, tmp_path):
    (tmp_path / "zero.json").write_text("")
    (tmp_path / "blank.json").write_text("{}")
    for name in ("missing.json", "zero.json", "blank.json"):
        assert read_overrides(spark, str(tmp_path / name)).count() == 0


def test_malformed_file_fails(spark, tmp_path):
    (tmp_path / "bad.json").write_text('{"t1": {"Host": ')
    with pytest.raises(Exception):
        read_overrides(spark, str(tmp_path / "bad.json")).collect()


def test_scan_plan_from_a_file(spark, tmp_path):
    import os

    from sendwatch.plans import cycle

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    (tmp_path / "none.json").write_text("{}")
    discovered = cycle.scan_plan(spark, d, str(tmp_path / "none.json")).collect()
    assert discovered and {r.kind for r in discovered} == {"dedicated", "shared"}
    # Made-up override entry.
    (tmp_path / "one.json").write_text('{"t-x": {"Database": "db9", "Host": "h"}}')
    listed = [tuple(r) for r in cycle.scan_plan(spark, d, str(tmp_path / "one.json")).collect()]
    assert listed == [("db9", "t-x", "h", "override")]
