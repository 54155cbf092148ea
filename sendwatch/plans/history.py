"""What the monitor did in the past and what it could not see: windows of every database read,
how long stuck invoices went unreported, and how late changes distorted past reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import delta_seconds, epoch_hour, hours, whole_seconds
from sendwatch.operators.changes import INVOICE, is_sending
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.operators.scanning import CATCHUP, CATCHUP_AFTER_SECONDS, LOOKBACK
from sendwatch.operators.stuck import LOOKBACK_HOURS, with_status
from sendwatch.sources.tables import read_table


def read_windows(outcomes: DataFrame, lookback_hours: float = LOOKBACK_HOURS, state: DataFrame | None = None) -> DataFrame:
    """The creation-time window every database read had to cover, with ``read_failed``.

    A read catches up from the database's last successful read, ``[lo, hi]``, if the read before it
    failed or that success is over 2 hours old; otherwise it looks back 12 hours, ``[lo, hi)``.
    ``state`` (``source_id``, ``checkpoint_ts``, ``failed``) says how earlier reads left each database.
    """
    if state is None:
        before, failed_before = F.lit(None).cast("timestamp_ntz"), F.lit(False)
    else:
        outcomes = outcomes.join(bounded_broadcast(state), "source_id", "left")
        before, failed_before = F.col("checkpoint_ts"), F.coalesce(F.col("failed"), F.lit(False))
    history = Window.partitionBy("source_id").orderBy("run_ts", "run_id")
    failed = F.col("error").isNotNull()
    last_success = F.last(F.when(~failed, F.col("run_ts")), ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, -1)
    )
    reads = outcomes.select(
        "run_id",
        "source_id",
        "run_ts",
        failed.alias("read_failed"),
        F.coalesce(last_success, before, F.col("run_ts")).alias("checkpoint"),
        F.coalesce(F.lag(failed).over(history), failed_before).alias("after_failure"),
    )
    catchup = F.col("after_failure") | (delta_seconds(F.col("checkpoint"), F.col("run_ts")) > CATCHUP_AFTER_SECONDS)
    return reads.select(
        "run_id",
        "source_id",
        "run_ts",
        F.when(catchup, F.lit(CATCHUP)).otherwise(F.lit(LOOKBACK)).alias("mode"),
        F.when(catchup, F.col("checkpoint")).otherwise(F.col("run_ts") - hours(lookback_hours)).alias("lo"),
        F.col("run_ts").alias("hi"),
        "read_failed",
    )


def stuck_times(invoices: DataFrame) -> DataFrame:
    """Distinct creation times of each stuck invoice, with the next earlier one (``earlier``)."""
    times = with_status(invoices).where(F.col("invoice_id").isNotNull()).select(*INVOICE, "creation_time").distinct()
    return times.withColumn("earlier", F.lag("creation_time").over(Window.partitionBy(*INVOICE).orderBy("creation_time")))


def reported(times: DataFrame, windows: DataFrame, how: str) -> DataFrame:
    """``times`` joined to the successful reads that report them, each invoice once per read.

    The join is an equi-join on database and whole hour; each window is copied into the hours it
    touches. An invoice with several creation times in one window is matched by the earliest of
    them only, so no distinct count over the pairs is needed.
    """
    reads = windows.where(~F.col("read_failed")).select(
        F.col("source_id").alias("read_source"),
        "run_id",
        "run_ts",
        "mode",
        "lo",
        "hi",
        F.explode(F.sequence(epoch_hour(F.col("lo")), epoch_hour(F.col("hi")))).alias("read_hour"),
    )
    created = F.col("creation_time")
    inside = (created >= F.col("lo")) & ((created < F.col("hi")) | ((F.col("mode") == CATCHUP) & (created == F.col("hi"))))
    earliest = F.col("earlier").isNull() | (F.col("earlier") < F.col("lo"))
    same_hour = (F.col("source_id") == F.col("read_source")) & (epoch_hour(created) == F.col("read_hour"))
    return times.join(bounded_broadcast(reads), same_hour & inside & earliest, how)


def replay_monitoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every database read of the past: the window it had to cover and the stuck invoices in it
    (null if the read failed), with each invoice's status taken as final."""
    windows = read_windows(read_table(spark, data_dir, "scan_outcomes"))
    pairs = reported(stuck_times(read_table(spark, data_dir, "invoices")), windows, "inner")
    counts = pairs.groupBy("run_id", "source_id").agg(F.count(F.lit(1)).alias("n"))
    found = F.when(~F.col("read_failed"), F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
    return windows.join(counts, ["run_id", "source_id"], "left").select(
        "run_id", "source_id", "run_ts", "mode", "lo", "hi", found.alias("stuck_invoices")
    )


def stuck_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stuck invoice: how many reads reported it, the first of them and its delay after
    creation. Invoices that no read reported stay, with no first read."""
    windows = read_windows(read_table(spark, data_dir, "scan_outcomes"))
    pairs = reported(stuck_times(read_table(spark, data_dir, "invoices")), windows, "left")
    first = F.min(F.when(F.col("run_id").isNotNull(), F.struct("run_ts", "run_id")))
    per_invoice = pairs.groupBy(*INVOICE).agg(
        F.min("creation_time").alias("created_at"), F.count("run_id").alias("n_reports"), first.alias("first")
    )
    return per_invoice.select(
        *INVOICE,
        "created_at",
        "n_reports",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.run_ts").alias("first_run_ts"),
        whole_seconds(F.col("created_at"), F.col("first.run_ts")).alias("delay_seconds"),
    )


# Which of an invoice's changes is its newest: columns from most to least significant.
STATE_ORDER = (
    "changed_at",
    "change_seq",
    "tenant_id",
    "seller_tax_code",
    "seller_legal_name",
    "send_tax_status",
    "creation_time",
    "date_sign",
)


def replaced_at(visible_at: Column) -> Column:
    """When a newer change of the same invoice became visible; null if none did."""
    newest_first = Window.partitionBy(*INVOICE).orderBy(*[F.desc_nulls_last(c) for c in STATE_ORDER])
    return F.min(visible_at).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))


def late_data_report_errors(spark: SparkSession, data_dir: str, lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Per past run: invoices stuck in truth and as known from the changes received by then, those
    the run missed, and those it listed although they had left sending status.

    A change is its invoice's state from the moment it is visible until a newer one is. In truth a
    change is visible when it happens; the monitor sees it once it has also arrived.
    """
    feed = read_table(spark, data_dir, "invoice_changes")
    runs = read_table(spark, data_dir, "scan_runs").withColumn("at", F.col("run_ts").cast("timestamp"))
    bounds = runs.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    changes = feed.groupBy("source_id", "invoice_id", *STATE_ORDER).agg(F.min("received_at").alias("received_at"))
    seen_at = F.greatest("changed_at", "received_at")
    states = changes.select(
        *INVOICE,
        "send_tax_status",
        "changed_at",
        seen_at.alias("seen_at"),
        replaced_at(F.col("changed_at")).alias("true_until"),
        replaced_at(seen_at).alias("known_until"),
        (F.col("creation_time").cast("timestamp") + hours(lookback_hours)).alias("reach"),
    ).where(is_sending(F.col("send_tax_status")))
    # Only hours between the first and the last run can hold a run.
    start = F.greatest(F.col("changed_at"), F.lit(bounds["first"]))
    until = F.when(F.col("true_until").isNotNull() & F.col("known_until").isNotNull(), F.greatest("true_until", "known_until"))
    end = F.least(until, F.col("reach"), F.lit(bounds["last"]))
    spans = states.where(start <= end).withColumn("hour", F.explode(F.sequence(epoch_hour(start), epoch_hour(end))))
    at = F.col("at")
    met = spans.join(bounded_broadcast(runs.select("run_id", "at", epoch_hour(at).alias("hour"))), "hour")
    in_truth = (F.col("changed_at") <= at) & (F.col("true_until").isNull() | (at < F.col("true_until")))
    as_known = (F.col("seen_at") <= at) & (F.col("known_until").isNull() | (at < F.col("known_until")))
    per_invoice = (
        met.where((at <= F.col("reach")) & (in_truth | as_known))
        .groupBy(*INVOICE, "run_id")
        .agg(F.max(in_truth).alias("in_truth"), F.max(as_known).alias("as_known"))
    )
    per_run = per_invoice.groupBy("run_id").agg(
        F.count_if("in_truth").alias("stuck_true"),
        F.count_if("as_known").alias("stuck_known"),
        F.count_if(F.col("in_truth") & ~F.col("as_known")).alias("missed"),
        F.count_if(F.col("as_known") & ~F.col("in_truth")).alias("false_alarms"),
    )
    return runs.select("run_id", "run_ts").join(per_run, "run_id", "left").na.fill(0)


READ_WINDOWS_CTE = """
o AS (
  SELECT a.run_id, a.source_id, a.run_ts, a.error IS NOT NULL AS bad,
         coalesce((SELECT max(b.run_ts) FROM scan_outcomes b WHERE b.source_id = a.source_id AND b.error IS NULL
                   AND (b.run_ts, b.run_id) < (a.run_ts, a.run_id)), a.run_ts) AS checkpoint,
         coalesce(lag(a.error IS NOT NULL) OVER (PARTITION BY a.source_id ORDER BY a.run_ts, a.run_id), false) AS after_bad
  FROM scan_outcomes a
),
w AS (
  SELECT run_id, source_id, run_ts, bad,
         CASE WHEN c THEN 'catchup' ELSE 'lookback' END AS mode,
         CASE WHEN c THEN checkpoint ELSE run_ts - INTERVAL 12 HOUR END AS lo, run_ts AS hi
  FROM (SELECT *, after_bad OR epoch_us(run_ts) - epoch_us(checkpoint) > 7200000000 AS c FROM o)
),
hits AS (
  SELECT DISTINCT w.run_id, w.run_ts, i.source_id, i.invoice_id
  FROM invoices i JOIN w ON i.source_id = w.source_id AND NOT w.bad AND i.creation_time >= w.lo
   AND (i.creation_time < w.hi OR (w.mode = 'catchup' AND i.creation_time = w.hi))
  WHERE i.send_tax_status = 3 AND i.invoice_id IS NOT NULL
)"""

REPLAY_MONITORING_HISTORY_SQL = "WITH " + READ_WINDOWS_CTE + """
SELECT w.run_id, w.source_id, w.run_ts, w.mode, w.lo, w.hi, CASE WHEN NOT w.bad THEN coalesce(h.n, 0) END AS stuck_invoices
FROM w LEFT JOIN (SELECT run_id, source_id, count(*) AS n FROM hits GROUP BY 1, 2) h USING (run_id, source_id)
"""

STUCK_DETECTION_DELAY_SQL = "WITH " + READ_WINDOWS_CTE + """,
f AS (SELECT source_id, invoice_id, count(*) AS n, arg_min(run_id, (run_ts, run_id)) AS run_id, min(run_ts) AS run_ts
      FROM hits GROUP BY 1, 2),
s AS (SELECT source_id, invoice_id, min(creation_time) AS created_at FROM invoices
      WHERE send_tax_status = 3 AND invoice_id IS NOT NULL GROUP BY 1, 2)
SELECT s.source_id, s.invoice_id, s.created_at, coalesce(f.n, 0) AS n_reports, f.run_id AS first_run_id,
       f.run_ts AS first_run_ts, CAST(floor((epoch_us(f.run_ts) - epoch_us(s.created_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM s LEFT JOIN f USING (source_id, invoice_id)
"""

LATE_DATA_REPORT_ERRORS_SQL = """
WITH r AS (SELECT run_id, run_ts, CAST(run_ts AS TIMESTAMPTZ) AS at FROM scan_runs),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY changed_at, change_seq, tenant_id, seller_tax_code NULLS FIRST,
    seller_legal_name NULLS FIRST, send_tax_status NULLS FIRST, creation_time, date_sign NULLS FIRST) AS rank
  FROM invoice_changes
),
s AS (
  SELECT r.run_id, r.run_ts, f.source_id, f.invoice_id,
         arg_max(struct_pack(st := f.send_tax_status, ct := f.creation_time), f.rank) AS t,
         arg_max(struct_pack(st := f.send_tax_status, ct := f.creation_time), f.rank) FILTER (WHERE f.received_at <= r.at) AS k
  FROM r JOIN ranked f ON f.changed_at <= r.at GROUP BY 1, 2, 3, 4
),
j AS (
  SELECT run_id, coalesce(t.st = 3 AND t.ct >= run_ts - INTERVAL 12 HOUR, false) AS t,
         coalesce(k.st = 3 AND k.ct >= run_ts - INTERVAL 12 HOUR, false) AS k
  FROM s
)
SELECT r.run_id, r.run_ts, count(*) FILTER (WHERE t) AS stuck_true, count(*) FILTER (WHERE k) AS stuck_known,
       count(*) FILTER (WHERE t AND NOT k) AS missed, count(*) FILTER (WHERE k AND NOT t) AS false_alarms
FROM r LEFT JOIN j USING (run_id) GROUP BY r.run_id, r.run_ts
"""
