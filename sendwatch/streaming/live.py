"""The live monitor: every hour, which sellers have stuck invoices, by what is known at that hour.

Its clock is the arrival time of the changes, so it moves with the feed. A batch looks only at the
invoices it changes. For each, it works out from which hour to which the invoice is stuck: from the
first whole hour after the change arrived until a newer change arrives, or until the invoice leaves the
12-hour lookback. Both ends become entries of a ledger per seller, ``+1`` and ``-1``. The report of an
hour is the balance of all entries up to it, and entries of past hours are merged into one balance. So
neither the ledger nor a batch's work grows with the number of invoices ever seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import hour_ceil, hour_floor, hours, instant
from sendwatch.operators.changes import INVOICE
from sendwatch.operators.stuck import LOOKBACK_HOURS, SELLER_KEYS, SENDING
from sendwatch.plans.history import STATE_ORDER
from sendwatch.runtime import new_run_dir
from sendwatch.streaming.buckets import BucketTable
from sendwatch.streaming.feed import change_stream, run_to_end, table_stream_path
from sendwatch.streaming.state import STATE_COLUMNS, STATE_SCHEMA

GROUP = ("source_id", "tenant_id", *SELLER_KEYS)
LEDGER = "source_id string, tenant_id string, seller_tax_code string, seller_legal_name string, hour timestamp, change bigint"
REPORT = "report_ts timestamp, TaxCode string, SellerLegalName string, SendingInvoice bigint"


def left_lookback(lookback_hours: int) -> Column:
    """The first whole hour at which an invoice is too old to be reported."""
    created = F.col("creation_time").cast("timestamp")
    return hour_floor(created) + hours(lookback_hours + 1)


def mark_changes(table: BucketTable, known: DataFrame, arriving: DataFrame) -> DataFrame:
    """All states of the touched invoices: which is the newest (``place`` 1), when a newer one ``replaced`` each
    and whether it is ``old``.

    ``known`` has the invoices' states so far and ``arriving`` the new changes, both with ``visible``, the
    first hour whose report knows them. Repeated deliveries are known from the first on.
    """
    both = arriving.withColumn("old", F.lit(False)).unionByName(known.withColumn("old", F.lit(True)))
    changes = table.spread(both).groupBy("slice", *STATE_COLUMNS).agg(F.min("visible").alias("visible"), F.max("old").alias("old"))
    newest_first = Window.partitionBy("slice", *INVOICE).orderBy(*[F.desc_nulls_last(c) for c in STATE_ORDER])
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumns({"replaced": F.min("visible").over(newer), "place": F.row_number().over(newest_first)})


def ledger_entries(marked: DataFrame, lookback_hours: int) -> DataFrame:
    """What the changes of a batch change in the ledger."""
    out_of_range = left_lookback(lookback_hours)
    stuck = marked.where((F.col("send_tax_status") == SENDING) & (F.col("visible") < out_of_range))
    # A state replaced within the hour in which it came was never reported: its span is empty.
    end = F.greatest(F.least(F.coalesce("replaced", out_of_range), out_of_range), "visible")
    spans = stuck.select(*GROUP, "old", "visible", end.alias("end"), out_of_range.alias("planned_end"))
    spans = spans.where("NOT old OR end < planned_end")

    def entry(hour: str, change: int) -> Column:
        return F.struct(F.col(hour).alias("hour"), F.lit(change).cast("bigint").alias("change"))

    # What was known stays in the ledger; only its end moves forward.
    added = F.array(entry("visible", 1), entry("end", -1))
    moved = F.array(entry("planned_end", 1), entry("end", -1))
    return spans.select(*GROUP, F.inline(F.when(F.col("old"), moved).otherwise(added)))


def settle(entries: DataFrame) -> DataFrame:
    """Entries added up per seller and hour; those that cancel out vanish."""
    return entries.groupBy(*GROUP, "hour").agg(F.sum("change").alias("change")).where("change <> 0")


def reports_until(ledger: DataFrame, last: str, after: str | None) -> DataFrame:
    """The reports of all hours up to ``last``, from the first after ``after``."""
    due = ledger.where(F.col("hour") <= instant(last))
    in_order = Window.partitionBy(*GROUP).orderBy("hour")
    balance = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("hour").over(in_order), instant(last) + hours(1)) - hours(1)
    since = F.col("hour") if after is None else F.greatest("hour", instant(after) + hours(1))
    steady = due.select(*SELLER_KEYS, balance.alias("n"), since.alias("since"), until.alias("until"))
    stuck = steady.where("n > 0 AND since <= until")
    return stuck.select(
        F.explode(F.sequence("since", "until", hours(1))).alias("report_ts"),
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        F.col("n").alias("SendingInvoice"),
    )


def live_batch(batch: DataFrame, batch_id: int, out: str, lookback_hours: int) -> None:
    """One micro-batch: update the touched invoices and the ledger, report the hours now passed."""
    spark = batch.sparkSession
    table = BucketTable(spark, f"{out}/state", f"{STATE_SCHEMA}, visible timestamp")
    reported, ledger = ledger_after(spark, out, batch_id - 1)
    # An hour has passed once something arrives after it. Times stay text on the driver, whatever its zone.
    passed = batch.agg((hour_ceil(F.max("received_at")) - hours(1)).cast("string")).first()[0]
    if passed is None:
        table.replace(batch.select(*STATE_COLUMNS, F.col("received_at").alias("visible")), [], table.slots(batch_id - 1), batch_id)
        return keep_ledger(ledger, reported, out, batch_id, table)
    visible = hour_ceil(F.col("received_at"))
    if reported is not None:
        passed = max(passed, reported)
        visible = F.greatest(visible, instant(reported) + hours(1))
    arriving = batch.select(*STATE_COLUMNS, visible.alias("visible"))
    slots = table.slots(batch_id - 1)
    touched = table.touched(arriving)
    stored = table.rows({b: s for b, s in slots.items() if b in touched})
    marked = mark_changes(table, stored, arriving).persist()
    table.replace(marked.where("place = 1").select("slice", *STATE_COLUMNS, "visible"), touched, slots, batch_id)
    settle(ledger.unionByName(ledger_entries(marked, lookback_hours))).write.mode("overwrite").parquet(f"{out}/working")
    marked.unpersist()
    ledger = spark.read.schema(LEDGER).parquet(f"{out}/working")
    reports_until(ledger, passed, reported).write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")
    past = F.when(F.col("hour") <= instant(passed), instant(passed)).otherwise(F.col("hour"))
    keep_ledger(settle(ledger.withColumn("hour", past)), passed, out, batch_id, table)


def keep_ledger(ledger: DataFrame, reported: str | None, out: str, batch_id: int, table: BucketTable) -> None:
    """Stores what the next batch starts from, in the place of the batch before the last one."""
    spark = ledger.sparkSession
    ledger.write.mode("overwrite").parquet(f"{out}/ledger/turn={batch_id % 2}")
    clock = spark.createDataFrame([(reported,)], "reported string")
    clock.write.mode("overwrite").parquet(f"{out}/clock/turn={batch_id % 2}")
    table.finish(batch_id)


def ledger_after(spark: SparkSession, out: str, batch_id: int) -> tuple[str | None, DataFrame]:
    """The last hour reported and the ledger as a batch left them."""
    if batch_id < 0:
        return None, spark.createDataFrame([], LEDGER)
    reported = spark.read.parquet(f"{out}/clock/turn={batch_id % 2}").first().reported
    return reported, spark.read.schema(LEDGER).parquet(f"{out}/ledger/turn={batch_id % 2}")


def live_monitor(
    spark: SparkSession,
    data_dir: str,
    lookback_hours: int = LOOKBACK_HOURS,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the change feed and report, for every whole hour, the sellers with stuck invoices.

    Each hour's report is written once, below ``<out>/reports``, when the feed has passed the hour. The
    result also has the hour now under way, as known so far. Changes are expected in the order in which
    they were received; one that comes after its hour was reported counts from the next hour on.
    """
    out = out_dir or new_run_dir(spark, "live_monitor")
    stream = change_stream(spark, table_stream_path(data_dir, "invoice_changes"), max_files_per_trigger)
    run_to_end(
        lambda: stream.writeStream.foreachBatch(lambda df, batch_id: live_batch(df, batch_id, out, lookback_hours))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    last = BucketTable(spark, f"{out}/state", STATE_SCHEMA).last_batch()
    reported, ledger = ledger_after(spark, out, last)
    if reported is None:
        return spark.createDataFrame([], REPORT)
    written = spark.read.schema(REPORT).parquet(f"{out}/reports").drop("batch_id")
    under_way = spark.range(1).select((instant(reported) + hours(1)).cast("string")).first()[0]
    return written.unionByName(reports_until(ledger, under_way, reported))


LIVE_MONITOR_SQL = """
WITH c AS (SELECT *, CASE WHEN date_trunc('hour', received_at) = received_at THEN received_at
                          ELSE date_trunc('hour', received_at) + INTERVAL 1 HOUR END AS visible FROM invoice_changes),
h AS (SELECT unnest(generate_series(min(visible), max(visible), INTERVAL 1 HOUR)) AS report_ts FROM c),
possible AS (SELECT DISTINCT source_id, invoice_id, report_ts FROM c JOIN h
             ON report_ts >= visible AND creation_time >= CAST(report_ts AS TIMESTAMP) - INTERVAL 12 HOUR WHERE send_tax_status = 3),
s AS (SELECT p.report_ts, c.*, row_number() OVER (PARTITION BY p.report_ts, c.source_id, c.invoice_id
        ORDER BY changed_at DESC, change_seq DESC, tenant_id DESC NULLS LAST, seller_tax_code DESC NULLS LAST,
                 seller_legal_name DESC NULLS LAST, send_tax_status DESC NULLS LAST, creation_time DESC, date_sign DESC NULLS LAST) AS place
      FROM possible p JOIN c ON c.source_id = p.source_id AND c.invoice_id = p.invoice_id AND c.received_at <= p.report_ts)
SELECT CAST(report_ts AS TIMESTAMP) AS report_ts, seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName, count(*) AS SendingInvoice
FROM s WHERE place = 1 AND send_tax_status = 3 AND creation_time >= CAST(report_ts AS TIMESTAMP) - INTERVAL 12 HOUR
GROUP BY report_ts, source_id, tenant_id, seller_tax_code, seller_legal_name
"""
