"""Past monitoring cycles run in order, each continuing from what the one before it left.

All cycles that are new since the last call run as one Spark job: a database's window depends only on
its own earlier reads, so the windows of many cycles follow from one pass over the read history. The
state behind the last cycle is stored, and the next call starts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.connections import mask_passwords
from sendwatch.functions.timecols import epoch_hour, ntz
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.operators.scanning import CATCHUP, discovery_plan
from sendwatch.operators.stuck import SELLER_KEYS, with_status
from sendwatch.plans.cycle import queue_alerts
from sendwatch.plans.history import read_windows
from sendwatch.plans.registry import CHOSEN_CONNECTIONS_CTE
from sendwatch.runtime import new_run_dir
from sendwatch.sources.report_archive import report_documents, report_name, write_reports
from sendwatch.sources.storage import read_versions, versions, write_version
from sendwatch.sources.tables import Tables

STATE = "source_id string, checkpoint_ts timestamp_ntz, failed boolean, run_ts timestamp_ntz, run_id bigint"
ROWS = "run_id bigint, run_ts timestamp_ntz, TaxCode string, SellerLegalName string, SendingInvoice bigint"
GROUP = ("source_id", "tenant_id", *SELLER_KEYS)


def counts_in_windows(invoices: DataFrame, plan: DataFrame, windows: DataFrame) -> DataFrame:
    """Per read and seller of a planned tenant: distinct stuck invoices created in the read's window.

    ``windows`` has one row per read (``source_id``, ``run_id``, ``run_ts``, ``mode``, ``lo``, ``hi``). An
    invoice found at several creation times counts at the earliest in the window. So invoices are plainly
    added up before anything is shuffled, although each lies in the windows of many reads.
    """
    planned = bounded_broadcast(plan.select("source_id", "tenant_id").distinct())
    rows = with_status(invoices).join(planned, ["source_id", "tenant_id"], "left_semi")
    times = rows.select(*GROUP, "invoice_id", "creation_time").distinct()
    same_invoice = Window.partitionBy(*GROUP, "invoice_id").orderBy("creation_time")
    # Rows without an id all count 0, so there is nothing to compare them with.
    known = times.where("invoice_id IS NOT NULL").withColumn("earlier", F.lag("creation_time").over(same_invoice))
    unknown = times.where("invoice_id IS NULL").withColumn("earlier", F.lit(None).cast("timestamp_ntz"))
    hours = F.explode(F.sequence(epoch_hour(F.col("lo")), epoch_hour(F.col("hi"))))
    reads = windows.withColumn("hour", hours)
    created = F.col("creation_time")
    inside = (created >= F.col("lo")) & ((created < F.col("hi")) | ((F.col("mode") == CATCHUP) & (created == F.col("hi"))))
    first = F.col("invoice_id").isNotNull() & (F.col("earlier").isNull() | (F.col("earlier") < F.col("lo")))
    found = known.unionByName(unknown).withColumn("hour", epoch_hour(created))
    pairs = found.join(bounded_broadcast(reads), ["source_id", "hour"]).where(inside)
    return pairs.groupBy("run_id", "run_ts", *GROUP).agg(F.sum(first.cast("bigint")).alias("SendingInvoice"))


def continued_scans(spark: SparkSession, data_dir: str, until: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The reports of all past cycles up to ``until`` (a time; all if not given), each database read in
    the window that its own last successful read left open.

    Below ``out_dir`` it writes one report file per cycle that found anything, an alert for each report,
    the failed databases (passwords masked), the rows, and the state reached. A later call with the same
    folder adds only newer cycles, and a call that stops half-way is repeated by the next one.
    """
    out = out_dir or new_run_dir(spark, "continued_scans")
    t = Tables(spark, data_dir)
    done = versions(spark, f"{out}/state")
    state = read_versions(spark, f"{out}/state", done[-1:], STATE)
    reached = state.agg(F.max(F.struct("run_ts", "run_id")).alias("r")).select("r.*").first()

    new = t.scan_outcomes
    if until is not None:
        new = new.where(F.col("run_ts") <= ntz(until))
    if reached.run_ts is not None:
        later = (F.col("run_ts") == ntz(reached.run_ts)) & (F.col("run_id") > reached.run_id)
        new = new.where((F.col("run_ts") > ntz(reached.run_ts)) | later)
    last = new.agg(F.max(F.struct("run_ts", "run_id")).alias("r")).select("r.*").first()
    if last.run_ts is not None:
        version = f"{last.run_ts:%Y%m%dT%H%M%S.%f}-{last.run_id:020d}"
        run_cycles(t, new, state, done, out, version)
        done.append(version)
    return read_versions(spark, f"{out}/rows", done, ROWS)


def run_cycles(t: Tables, outcomes: DataFrame, state: DataFrame, done: list[str], out: str, version: str) -> None:
    """Runs the cycles of ``outcomes`` after those in ``done``; the state is written last."""
    spark = outcomes.sparkSession
    windows = read_windows(outcomes, state=state.select("source_id", "checkpoint_ts", "failed"))
    plan = discovery_plan(t.tenant_connections, t.tenants, t.routes, t.tenant_companies)
    counts = counts_in_windows(t.invoices, plan, windows.where(~F.col("read_failed")).drop("read_failed"))
    renamed = {"seller_tax_code": "TaxCode", "seller_legal_name": "SellerLegalName"}
    write_version(counts.withColumnsRenamed(renamed).drop("source_id", "tenant_id"), f"{out}/rows", version)

    errors = outcomes.where(F.col("error").isNotNull())
    masked = errors.select("run_id", "run_ts", "source_id", mask_passwords(F.col("error")).alias("error"))
    write_version(masked, f"{out}/failures", version)

    write_cycle_reports(spark, out, [*done, version], version)

    success = F.when(F.col("error").isNull(), F.col("run_ts"))
    order = F.struct("run_ts", "run_id")
    read = outcomes.groupBy("source_id").agg(
        F.max(success).alias("new_checkpoint"),
        F.max_by(F.col("error").isNotNull(), order).alias("new_failed"),
        F.max(order).alias("last"),
    )
    advanced = state.join(read, "source_id", "full").select(
        "source_id",
        F.coalesce("new_checkpoint", "checkpoint_ts").alias("checkpoint_ts"),
        F.coalesce("new_failed", "failed").alias("failed"),
        F.coalesce("last.run_ts", "run_ts").alias("run_ts"),
        F.coalesce("last.run_id", "run_id").alias("run_id"),
    )
    write_version(advanced, f"{out}/state", version)


def write_cycle_reports(spark: SparkSession, out: str, done: list[str], version: str) -> None:
    """One report per cycle of ``version`` that found anything, and its alert. Of all cycles that share
    a file name, the one with the greatest run id keeps it."""
    named = read_versions(spark, f"{out}/rows", done, ROWS).select(report_name(F.col("run_ts")).alias("report_name"), "run_id")
    owners = named.groupBy("report_name").agg(F.max("run_id").alias("run_id"))
    rows = read_versions(spark, f"{out}/rows", [version], ROWS).withColumn("report_name", report_name(F.col("run_ts")))
    owned = rows.join(bounded_broadcast(owners), ["report_name", "run_id"], "left_semi")
    documents = report_documents(owned, "report_name", "run_ts").withColumn("report_date", F.to_date("run_ts"))
    write_version(documents, f"{out}/documents", version)
    written = spark.read.schema(documents.schema).parquet(f"{out}/documents/version={version}")
    write_reports(written, f"{out}/reports")
    path = F.concat_ws("/", F.lit(f"{out}/reports"), F.concat(F.lit("report_date="), F.col("report_date")), F.col("report_name"))
    n_entries = F.json_array_length("body").cast("bigint")
    queue_alerts(written.select(path.alias("path"), "report_name", n_entries.alias("n_entries"), "body"), f"{out}/outbox")


CONTINUED_SCANS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """,
plan AS (SELECT database_name AS source_id, tenant_id FROM endpoint WHERE complete
         UNION SELECT 'central', id FROM tenant_companies),
h AS (SELECT *, last_value(CASE WHEN error IS NULL THEN run_ts END IGNORE NULLS) OVER before AS good,
             coalesce(lag(error IS NOT NULL) OVER (PARTITION BY source_id ORDER BY run_ts, run_id), false) AS after_failure
      FROM scan_outcomes
      WINDOW before AS (PARTITION BY source_id ORDER BY run_ts, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
w AS (SELECT run_id, run_ts, source_id, coalesce(good, run_ts) AS lo,
             after_failure OR epoch_us(run_ts) - epoch_us(coalesce(good, run_ts)) > 7200000000 AS c
      FROM h WHERE error IS NULL)
SELECT w.run_id, w.run_ts, i.seller_tax_code AS TaxCode, i.seller_legal_name AS SellerLegalName,
       count(DISTINCT i.invoice_id) AS SendingInvoice
FROM invoices i JOIN plan USING (source_id, tenant_id) JOIN w ON w.source_id = i.source_id
 AND CASE WHEN w.c THEN i.creation_time BETWEEN w.lo AND w.run_ts
          ELSE i.creation_time >= w.run_ts - INTERVAL 12 HOUR AND i.creation_time < w.run_ts END
WHERE i.send_tax_status = 3
GROUP BY w.run_id, w.run_ts, i.source_id, i.tenant_id, i.seller_tax_code, i.seller_legal_name
"""
