"""Learned estimates, checked on held-out data: later episodes and later days."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sendwatch.operators.changes import INVOICE, episodes, first_deliveries
from sendwatch.plans import models


def _dir(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_resolution_model_beats_base_rate_on_later_episodes(spark):
    changes = spark.read.parquet(f"{_dir('sf0.1')}/invoice_changes.parquet")
    train = models.labelled_episodes(changes, "2024-09-22 00:00:00")
    rates = models.fit_resolution_rates(train)
    later = models.labelled_episodes(changes, "2024-10-01 00:00:00").where(
        (F.col("start_at") >= F.lit("2024-09-22 00:00:00").cast("timestamp")) & F.col("label").isNotNull()
    )
    scored = models.score_episodes(rates, later)
    base = rates["overall"].first().p_global
    eps = 1e-6
    p = F.least(F.greatest(F.col("p_resolve"), F.lit(eps)), F.lit(1 - eps))
    model_loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base_loss = -(F.col("label") * F.log(F.lit(base)) + (1 - F.col("label")) * F.log(F.lit(1 - base)))
    row = scored.agg(F.avg(model_loss).alias("m"), F.avg(base_loss).alias("b"), F.count("*").alias("n")).first()
    assert row.n > 1000
    assert row.m < row.b


def test_every_open_episode_has_one_score_that_falls_with_its_age(spark):
    changes = spark.read.parquet(f"{_dir('sf0.01')}/invoice_changes.parquet")
    known = changes.where(F.col("changed_at") <= F.lit(models.AS_OF).cast("timestamp"))
    still_open = episodes(first_deliveries(known)).where("end_at IS NULL").select(*INVOICE).collect()
    got = models.stuck_resolution_model(spark, _dir("sf0.01")).collect()
    assert sorted((r.source_id, r.invoice_id) for r in got) == sorted(map(tuple, still_open))
    assert all(0.0 <= r.p_resolve_6h <= 1.0 and r.hours_open >= 0.0 for r in got)
    young = [r.p_resolve_6h for r in got if r.hours_open < 1]
    old = [r.p_resolve_6h for r in got if r.hours_open > 48]
    assert young and old and min(young) > max(old)


def test_episodes_are_labelled_at_each_age_they_were_followed_from(spark):
    day = "2024-09-30"
    rows = [
        (1, "ended", 3, f"{day} 00:00:00"), (2, "ended", 4, f"{day} 07:00:00"),
        (3, "open", 3, f"{day} 14:00:00"),
        (4, "recent", 3, f"{day} 20:00:00"), (5, "recent", 4, f"{day} 21:00:00"),
    ]
    changes = spark.createDataFrame(rows, "change_seq LONG, invoice_id STRING, send_tax_status INT, at STRING").select(
        "*", F.col("at").cast("timestamp").alias("changed_at"), F.col("at").cast("timestamp").alias("received_at"),
        *[F.lit("x").alias(c) for c in ("source_id", "tenant_id", "seller_tax_code", "seller_legal_name")],
        F.lit(None).cast("timestamp_ntz").alias("creation_time"), F.lit(None).cast("timestamp_ntz").alias("date_sign"),
    )
    got = {}
    for r in models.labelled_episodes(changes, "2024-10-01 00:00:00").collect():
        got.setdefault(r.invoice_id, []).append((r.open_for, r.label))
    assert sorted(got["ended"]) == [(0, 0), (0.25, 0), (0.5, 0), (1, 1), (2, 1), (3, 1), (4, 1), (6, 1)]
    assert [x for x in got["open"] if x[1] is None] == [(8, None)]
    assert sorted(x for x in got["open"] if x[1] is not None) == [(b, 0) for b in (0, 0.25, 0.5, 1, 2, 3, 4)]
    assert "recent" not in got


def test_volume_forecast_beats_yesterday_on_held_out_days(spark):
    row = models.backtest_volume(spark, _dir("sf0.1"), "2024-09-15", "2024-09-27").first()
    assert row.tenant_days > 1000
    assert row.forecast_mae < row.naive_mae


def test_volume_forecast_has_one_row_per_tenant(spark):
    rows = models.stuck_volume_forecast(spark, _dir("sf0.01")).collect()
    assert rows and len({r.tenant_id for r in rows}) == len(rows)
    assert all(r.expected >= 0 and r.alert_threshold >= 1 for r in rows)
