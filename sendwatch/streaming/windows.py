"""Windowed stuck counts over the change feed, as Structured Streaming jobs.

Hourly estimates (``replay_windows``) declare their aggregation once (``windowed``) and run it two ways on the same rows:

* as a stream with a watermark, in append mode, so each window is written to the sink exactly
  once, when the watermark closes it; the checkpoint lets a stopped job resume without losing or
  double counting anything;
* at the end of a bounded replay, as a batch over the tail of the feed, for the windows the
  watermark has not closed yet (those ending after it).

The watermark follows the newest change time, so one change stamped ahead of its arrival would close
windows early and lose later changes. The stream therefore takes only changes that arrive on time, 0
to 48 hours after they happened; the final step counts all others and merges them into their windows.

Sliding windows (``sliding_stuck_counts``) overlap, so each change lies in many. Windows are never kept or
shuffled one by one: a seller's count stays the same over many windows in a row, and such a *stretch* is
one row, from its first window to its last. Stretches become single windows only in the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import instant
from sendwatch.operators.changes import first_deliveries, is_sending
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.runtime import new_run_dir
from sendwatch.sources.tables import read_table
from sendwatch.streaming.feed import change_stream, final_watermark, run_to_end, table_stream_path

LATENESS = "48 hours"
HLL_LG_K = 14
SELLER_GROUP = ("source_id", "tenant_id", "seller_tax_code", "seller_legal_name")
SELLER = "source_id string, tenant_id string, seller_tax_code string, seller_legal_name string"
ENTRY = f"change_seq bigint, received_at timestamp, changed_at timestamp, {SELLER}"
ENTRY_COLUMNS = ("change_seq", "received_at", "changed_at", *SELLER_GROUP)
STRETCH = f"{SELLER}, first timestamp, last timestamp, n bigint"


def on_time(changed_at: Column, received_at: Column) -> Column:
    return (changed_at <= received_at) & (received_at <= changed_at + F.expr(f"INTERVAL {LATENESS}"))


def set_aside(changes: DataFrame) -> DataFrame:
    """Deliveries of the changes that never arrived on time (the stream leaves them out)."""
    timely = on_time(F.col("changed_at"), F.col("received_at"))
    untimely = changes.where(~timely)
    # Only change numbers with an untimely delivery are looked up among the timely ones.
    numbers = bounded_broadcast(untimely.select("change_seq").distinct())
    counted = changes.where(timely).select("change_seq").join(numbers, "change_seq", "left_semi").distinct()
    return untimely.join(counted, "change_seq", "left_anti")


def windowed(
    rows: DataFrame, size: str, slide: str | None, groups: tuple[str, ...], agg: Column, merge: Column | None = None
) -> DataFrame:
    """``agg`` over entries into sending status per time window and group.

    Sliding windows overlap, so each entry lies in many. Entries are first aggregated per ``slide``,
    and only these partial values (``value``) are copied into the windows and combined by ``merge``.
    """
    rows = rows.where(is_sending(F.col("send_tax_status")))
    if slide:
        steps = rows.groupBy(F.window("changed_at", slide).alias("step"), *groups).agg(agg.alias("value"))
        window, agg = F.window("step", size, slide), F.sum("value") if merge is None else merge
        rows = steps
    else:
        window = F.window("changed_at", size)
    grouped = rows.groupBy(window.alias("w"), *groups).agg(agg.alias("value"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *groups, "value")


def remember_watermark(spark: SparkSession, path: str, mark: str | None) -> str | None:
    """Store the watermark a run reached next to its checkpoint; a resumed run that found no new
    input (and so reports none) reuses the stored one."""
    if mark is not None:
        spark.createDataFrame([(mark,)], "watermark string").write.mode("overwrite").parquet(path)
        return mark
    try:
        row = spark.read.parquet(path).first()
    except AnalysisException:
        return None
    return row.watermark if row else None


def replay_windows(
    spark: SparkSession,
    data_dir: str,
    out: str,
    size: str,
    groups: tuple[str, ...],
    agg: Column,
    merge: Column,
    size_hours: float,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the windowed aggregation over the whole feed. ``agg`` gives a window's ``value`` from its
    changes; ``merge`` combines the values of one window."""
    stream = change_stream(spark, table_stream_path(data_dir, "invoice_changes"), max_files_per_trigger)
    timely = on_time(F.col("changed_at"), F.col("received_at"))
    needed = list(dict.fromkeys(["change_seq", "changed_at", "send_tax_status", "invoice_id", *groups]))
    entries = stream.where(timely & is_sending(F.col("send_tax_status"))).select(*needed)
    deduped = entries.withWatermark("changed_at", LATENESS).dropDuplicates(["change_seq", "changed_at"])
    query = run_to_end(
        lambda: windowed(deduped, size, None, groups, agg)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/closed")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    closed = spark.read.schema(windowed(deduped, size, None, groups, agg).schema).parquet(f"{out}/closed")
    mark = remember_watermark(spark, f"{out}/watermark", final_watermark(query))
    raw = read_table(spark, data_dir, "invoice_changes")
    aside = windowed(first_deliveries(set_aside(raw), columns=tuple(needed)), size, None, groups, agg)
    recent = raw.where(timely)
    if mark is not None:
        watermark = F.to_timestamp(F.lit(mark))
        # Only rows late enough to fall in a window ending after the watermark are read again. The
        # filter goes below the de-duplication (copies share changed_at), so Parquet can skip the rest.
        recent = recent.where(F.col("changed_at") > watermark - F.expr(f"INTERVAL {int(size_hours * 3600)} SECONDS"))
    still_open = windowed(first_deliveries(recent, columns=tuple(needed)), size, None, groups, agg)
    if mark is not None:
        still_open = still_open.where(F.col("window_end") > watermark)
    parts = closed.unionByName(still_open).unionByName(aside)
    return parts.groupBy("window_start", "window_end", *groups).agg(merge.alias("value"))


def turns(steps: DataFrame, copies: int, slide: timedelta, start: str | None = None, end: str | None = None) -> DataFrame:
    """Where sellers' counts change along the windows: ``+n`` ``at`` the first of the ``copies`` windows that
    hold a step, ``-n`` after the last. Only windows from ``start`` to before ``end`` count, if given."""

    def turn(at: Column, change: Column) -> Column:
        inside = F.greatest(at, instant(start)) if start else at
        return F.struct((F.least(inside, instant(end)) if end else inside).alias("at"), change.alias("change"))

    up = turn(F.col("step") - F.lit((copies - 1) * slide), F.col("n"))
    down = turn(F.col("step") + F.lit(slide), -F.col("n"))
    both = steps.select(*SELLER_GROUP, up.alias("up"), down.alias("down")).where("up.at < down.at")
    return both.select(*SELLER_GROUP, F.inline(F.array("up", "down")))


def stretches(changes: DataFrame, slide: timedelta) -> DataFrame:
    """Runs of windows in which a seller's count stays the same. A seller has at most two turns per step,
    however many changes it has."""
    in_order = Window.partitionBy(*SELLER_GROUP).orderBy("at")
    until = F.lead("at").over(in_order) - F.lit(slide)
    found = changes.select(*SELLER_GROUP, F.col("at").alias("first"), until.alias("last"), F.sum("change").over(in_order).alias("n"))
    return found.where("n > 0 AND first <= last")


def entries_per_step(changes: DataFrame, slide: str) -> DataFrame:
    """Changes per seller and ``slide``, each counted once."""
    firsts = first_deliveries(changes, columns=ENTRY_COLUMNS)
    counted = firsts.groupBy(F.window("changed_at", slide).alias("w"), *SELLER_GROUP).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*SELLER_GROUP, F.col("w.start").alias("step"), "n")


def held_after(spark: SparkSession, out: str, batch_id: int | None = None) -> tuple[str | None, DataFrame]:
    """The first window still open after a batch (the last one unless given), and the changes that open
    windows may hold."""
    try:
        clock = {row.batch_id: row.open_from for row in spark.read.parquet(f"{out}/clock").collect()}
    except AnalysisException:  # before the first batch
        return None, spark.createDataFrame([], ENTRY)
    last = max(clock) if batch_id is None else batch_id
    return clock[last], spark.read.schema(ENTRY).parquet(f"{out}/held/turn={last % 2}")


def close_windows(batch: DataFrame, batch_id: int, out: str, size: str, slide: str, copies: int, step: timedelta) -> None:
    """One micro-batch: write the windows that no change on time can reach any more, and keep the changes
    that later windows need. What it keeps takes the place of what the batch before the last one kept."""
    spark = batch.sparkSession
    open_from, held = held_after(spark, out, batch_id - 1) if batch_id else (None, spark.createDataFrame([], ENTRY))
    timely = on_time(F.col("changed_at"), F.col("received_at")) & is_sending(F.col("send_tax_status"))
    changes = held.unionByName(batch.where(timely).select(*ENTRY_COLUMNS))
    closed = F.col("newest") - F.expr(f"INTERVAL {LATENESS}") - F.expr(f"INTERVAL {size}")
    newest = batch.agg(F.max("received_at").alias("newest")).where("newest IS NOT NULL")
    row = newest.select(F.window(closed, slide).alias("w")).select(F.col("w.end").cast("string")).first()
    next_open = max(filter(None, [open_from, row and row[0]]), default=None)
    if next_open != open_from:
        done = turns(entries_per_step(changes, slide), copies, step, open_from, next_open)
        stretches(done, step).write.mode("overwrite").parquet(f"{out}/closed/batch_id={batch_id}")
    # Copies of a change share changed_at, so the filter may go below the de-duplication.
    needed = changes.where(F.col("changed_at") >= instant(next_open)) if next_open else changes
    first_deliveries(needed, columns=ENTRY_COLUMNS).write.mode("overwrite").parquet(f"{out}/held/turn={batch_id % 2}")
    clock = spark.createDataFrame([(batch_id, next_open)], "batch_id bigint, open_from string")
    clock.write.mode("overwrite").parquet(f"{out}/clock/turn={batch_id % 2}")


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """The stretches of all windows closed so far; every window of a seller lies in one of them."""
    try:
        return spark.read.schema(STRETCH).parquet(f"{out}/closed").select(*SELLER_GROUP, "first", "last", "n")
    except AnalysisException:  # none yet
        return spark.createDataFrame([], STRETCH)


def sliding_stuck_counts(
    spark: SparkSession,
    data_dir: str,
    size: str = "12 hours",
    slide: str = "5 minutes",
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per seller: changes into sending status in each ``size`` window sliding every ``slide``.

    Windows are written below ``<out>/closed`` once they are closed: 48 hours of arrivals after their end.
    The result also has the windows still open, and changes stamped ahead or arriving later than that.
    """
    out = out_dir or new_run_dir(spark, "sliding_stuck_counts")
    stream = change_stream(spark, table_stream_path(data_dir, "invoice_changes"), max_files_per_trigger)
    length, step = spark.range(1).select(F.expr(f"INTERVAL {size}"), F.expr(f"INTERVAL {slide}")).first()
    copies = length // step
    run_to_end(
        lambda: stream.writeStream.foreachBatch(lambda df, n: close_windows(df, n, out, size, slide, copies, step))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    open_from, held = held_after(spark, out)
    closed = closed_windows(spark, out)
    up = F.struct(F.col("first").alias("at"), F.col("n").alias("change"))
    down = F.struct((F.col("last") + F.lit(step)).alias("at"), (-F.col("n")).alias("change"))
    still_open = turns(entries_per_step(held, slide), copies, step, open_from)
    sending = read_table(spark, data_dir, "invoice_changes").where(is_sending(F.col("send_tax_status")))
    aside = turns(entries_per_step(set_aside(sending), slide), copies, step)
    parts = closed.select(*SELLER_GROUP, F.inline(F.array(up, down))).unionByName(still_open).unionByName(aside)
    return stretches(parts, step).select(
        F.explode(F.sequence("first", "last", F.lit(step))).alias("window_start"),
        "source_id",
        "tenant_id",
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        F.col("n").alias("SendingInvoice"),
    ).select(
        "window_start",
        (F.col("window_start") + F.lit(length)).alias("window_end"),
        "source_id",
        "tenant_id",
        "TaxCode",
        "SellerLegalName",
        "SendingInvoice",
    )


def approx_hourly_stuck_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per UTC hour and database: approximate distinct invoices entering sending status.

    Uses a DataSketches HLL sketch (lgK 14, about 0.8% relative standard error) kept in the
    streaming state and merged across batches. Small sets are held as exact coupon lists inside
    the sketch, so quiet hours are counted exactly.
    """
    out = out_dir or new_run_dir(spark, "approx_hourly_stuck_invoices")
    sketch = F.hll_sketch_agg("invoice_id", HLL_LG_K)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("value"))
    result = replay_windows(spark, data_dir, out, "1 hour", ("source_id",), sketch, estimate, 1, max_files_per_trigger)
    return result.select("window_start", "source_id", F.col("value").cast("double").alias("invoices_approx"))


SLIDING_STUCK_COUNTS_SQL = """
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY received_at) AS rn FROM invoice_changes
  ) WHERE rn = 1
), w AS (
  SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, changed_at) - INTERVAL 715 MINUTE,
                                   time_bucket(INTERVAL 5 MINUTE, changed_at), INTERVAL 5 MINUTE)) AS window_start
  FROM f WHERE send_tax_status = 3
)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_start + INTERVAL 12 HOUR AS TIMESTAMP) AS window_end,
       source_id, tenant_id,
       seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName, count(*) AS SendingInvoice
FROM w GROUP BY window_start, source_id, tenant_id, seller_tax_code, seller_legal_name
"""
