"""The monitoring cycle and its history: plans, windows, checkpoints, runs, reports and alerts.

``scheduled_scan`` and ``scan_with_overrides`` run one whole cycle at ``as_of`` and write its
artefacts below a run folder in the shared work folder:

* ``reports/report_date=<d>/<yyyyMMdd_HH-mm-ss>.json`` - the report, only if rows exist;
* ``outbox/`` - one alert per new report (delivery is the caller's);
* ``failures/`` - databases that failed in the run, passwords masked;
* ``state/version=<as_of>/`` - the advanced scan state, a new version per cycle.

The next cycle with the same ``out_dir`` continues from there: what a failed database or an outage left
open is caught up. A cycle that stops half-way leaves no complete version, so the next one starts from
the state before it. A rerun with the same ``as_of`` starts from the same state as the first run,
rewrites the same report and state version and finds its alert already queued, so it adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.connections import REQUIRED_KEYS, mask_passwords, missing_keys
from sendwatch.functions.timecols import delta_seconds, hours, ntz, whole_seconds
from sendwatch.operators.joins import bounded_broadcast, hour_range_join
from sendwatch.operators.registry import chosen_connections
from sendwatch.operators.scanning import (
    CATCHUP,
    SHARED_SOURCE,
    advance_state,
    choose_windows,
    discovery_plan,
    latest_run,
    only_if_empty,
    override_plan,
    rows_in_windows,
    run_at,
    run_outcomes,
    scan_windows,
    shared_tenants,
    windows_for_plan,
)
from sendwatch.operators.stuck import LOOKBACK_HOURS, report_columns, with_status
from sendwatch.runtime import new_run_dir
from sendwatch.sources.report_archive import (
    classify_files,
    read_report_folder,
    read_written_reports,
    report_documents,
    report_name,
    write_reports,
)
from sendwatch.plans.archive import ARCHIVE_CTE, RANGE_END, RANGE_START, padded, summarise_files
from sendwatch.plans.registry import CHOSEN_CONNECTIONS_CTE, ROUTING_TABLE_SQL
from sendwatch.sources.overrides import read_overrides
from sendwatch.sources.storage import read_versions, versions, write_version
from sendwatch.sources.tables import SCHEMAS, Tables, read_table

AS_OF = "2024-10-01 00:00:00"
GAP_SECONDS = 7200


# --- state and windows -------------------------------------------------------------------------


def scan_windows_job(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per tenant and database: lookback or catch-up for the next scan, and its bounds."""
    return choose_windows(read_table(spark, data_dir, "scan_state"), as_of)


def advance_checkpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """After the latest run, move checkpoints of databases read successfully to the run time and
    flag the ones whose database failed. Writes the state as a new version keyed by run id (the
    old versions stay); a rerun for the same run rewrites the same version."""
    out = out_dir or new_run_dir(spark, "advance_checkpoints")
    state = read_table(spark, data_dir, "scan_state")
    run = latest_run(read_table(spark, data_dir, "scan_runs")).first()
    this_run = spark.createDataFrame([(run.run_id,)], "run_id bigint")
    outcomes = run_outcomes(read_table(spark, data_dir, "scan_outcomes"), this_run)
    return write_state_version(advance_state(state, outcomes, run.run_ts), f"{out}/state", run.run_id)


def write_state_version(state: DataFrame, folder: str, run_id: int) -> DataFrame:
    path = f"{folder}/run_id={run_id}"
    state.select("tenant_id", "source_id", "checkpoint_ts", "failed").write.mode("overwrite").parquet(path)
    return state.sparkSession.read.parquet(path)


def checkpoint_health(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per database: tenants current, due for catch-up, failed, never checkpointed, the oldest."""
    state = read_table(spark, data_dir, "scan_state")
    modes = choose_windows(state, as_of).select("tenant_id", "source_id", "mode")
    rows = state.join(modes, ["tenant_id", "source_id"])
    return rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_tenants"),
        F.count(F.when(F.col("failed"), 1)).alias("n_failed"),
        F.count(F.when(F.col("checkpoint_ts").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("mode") == CATCHUP, 1)).alias("n_catchup"),
        F.count(F.when(F.col("checkpoint_ts") > ntz(as_of), 1)).alias("n_future"),
        F.min("checkpoint_ts").alias("oldest"),
    )


CHECKPOINT_HEALTH_SQL = """
SELECT source_id, count(*) AS n_tenants, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE checkpoint_ts IS NULL) AS n_missing,
       count(*) FILTER (WHERE failed OR epoch(TIMESTAMP '2024-10-01 00:00:00')
                              - epoch(coalesce(checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00')) > 7200) AS n_catchup,
       count(*) FILTER (WHERE checkpoint_ts > TIMESTAMP '2024-10-01 00:00:00') AS n_future,
       min(checkpoint_ts) AS oldest
FROM scan_state GROUP BY source_id
"""

SCAN_WINDOWS_SQL = """
SELECT tenant_id, source_id,
       CASE WHEN c THEN 'catchup' ELSE 'lookback' END AS mode,
       CASE WHEN c THEN coalesce(checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00')
            ELSE TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR END AS lo,
       CASE WHEN c THEN TIMESTAMP '2024-10-01 00:00:00' END AS hi
FROM (SELECT *, failed OR epoch(TIMESTAMP '2024-10-01 00:00:00')
                          - epoch(coalesce(checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00')) > 7200 AS c
      FROM scan_state)
"""

ADVANCE_CHECKPOINTS_SQL = """
WITH run AS (SELECT run_id, run_ts FROM scan_runs ORDER BY run_ts DESC, run_id DESC LIMIT 1),
o AS (SELECT source_id, bool_or(error IS NOT NULL) AS bad FROM scan_outcomes
      WHERE run_id = (SELECT run_id FROM run) GROUP BY source_id)
SELECT s.tenant_id, s.source_id,
       CASE WHEN o.bad = false THEN (SELECT run_ts FROM run) ELSE s.checkpoint_ts END AS checkpoint_ts,
       CASE WHEN o.bad IS NULL THEN s.failed ELSE o.bad END AS failed
FROM scan_state s LEFT JOIN o USING (source_id)
"""


# --- run history -------------------------------------------------------------------------------


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: reads, failures, failure rate, longest failure streak, last failure."""
    outcomes = read_table(spark, data_dir, "scan_outcomes").withColumn("bad", F.col("error").isNotNull())
    # Gaps and islands over one database's reads, ordered by run: the window holds a database's
    # run history (one row per run), never the whole table.
    by_source = Window.partitionBy("source_id").orderBy("run_ts", "run_id")
    by_outcome = Window.partitionBy("source_id", "bad").orderBy("run_ts", "run_id")
    islands = outcomes.withColumn("island", F.row_number().over(by_source) - F.row_number().over(by_outcome))
    streaks = (
        islands.where("bad")
        .groupBy("source_id", "island")
        .agg(F.count(F.lit(1)).alias("streak"))
        .groupBy("source_id")
        .agg(F.max("streak").alias("longest_streak"))
    )
    stats = outcomes.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count(F.when(F.col("bad"), 1)).alias("n_failed"),
        F.max(F.when(F.col("bad"), F.col("run_ts"))).alias("last_failure"),
    )
    return stats.join(streaks, "source_id", "left").select(
        "source_id",
        "n_reads",
        "n_failed",
        (F.col("n_failed") / F.col("n_reads")).alias("fail_rate"),
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("bigint").alias("longest_streak"),
        "last_failure",
    )


SOURCE_RELIABILITY_SQL = """
WITH o AS (SELECT *, error IS NOT NULL AS bad,
                  row_number() OVER (PARTITION BY source_id ORDER BY run_ts, run_id)
                  - row_number() OVER (PARTITION BY source_id, error IS NOT NULL ORDER BY run_ts, run_id) AS island
           FROM scan_outcomes),
s AS (SELECT source_id, max(n) AS longest FROM (SELECT source_id, island, count(*) AS n FROM o WHERE bad GROUP BY 1, 2) GROUP BY 1)
SELECT source_id, count(*) AS n_reads, count(*) FILTER (WHERE bad) AS n_failed,
       count(*) FILTER (WHERE bad) / count(*) AS fail_rate,
       coalesce(any_value(s.longest), 0) AS longest_streak,
       max(run_ts) FILTER (WHERE bad) AS last_failure
FROM o LEFT JOIN s USING (source_id) GROUP BY source_id
"""


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: failed databases and their messages, passwords masked, sorted, newline-joined."""
    outcomes = read_table(spark, data_dir, "scan_outcomes")
    message = F.when(
        F.col("error").isNotNull(), F.concat(F.col("source_id"), F.lit(": "), mask_passwords(F.col("error")))
    )
    return outcomes.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.count("error").alias("failed_sources"),
        F.array_join(F.sort_array(F.collect_list(message)), "\n").alias("messages"),
    )


def scan_run_gaps(spark: SparkSession, data_dir: str, threshold_seconds: int = GAP_SECONDS) -> DataFrame:
    """Outages of the monitor: consecutive runs further apart than the catch-up threshold.

    The previous run of each run is found per day (windows partitioned by date); the first run of
    a day takes the last run of the closest earlier day from a per-day summary, so no step needs
    the whole run list in one task.
    """
    runs = read_table(spark, data_dir, "scan_runs")
    times = runs.groupBy("run_ts").agg(F.max("run_id").alias("next_run_id")).withColumn("day", F.to_date("run_ts"))
    within_day = times.withColumn("prev_run_ts", F.lag("run_ts").over(Window.partitionBy("day").orderBy("run_ts")))
    day_ends = times.groupBy("day").agg(F.max("run_ts").alias("day_last"))
    # One row per day with runs: small enough for an ordered window over all days.
    day_ends = day_ends.withColumn("prev_day_last", F.lag("day_last").over(Window.orderBy("day")))
    linked = within_day.join(day_ends.select("day", "prev_day_last"), "day").select(
        F.coalesce("prev_run_ts", "prev_day_last").alias("prev_run_ts"),
        F.col("run_ts").alias("next_run_ts"),
        "next_run_id",
    )
    gaps = linked.where(F.col("prev_run_ts").isNotNull()).withColumn(
        "gap_seconds", whole_seconds(F.col("prev_run_ts"), F.col("next_run_ts"))
    )
    over = delta_seconds(F.col("prev_run_ts"), F.col("next_run_ts")) > threshold_seconds
    return gaps.where(over).select("prev_run_ts", "next_run_ts", "gap_seconds", "next_run_id")


SCAN_RUN_GAPS_SQL = """
WITH t AS (SELECT run_ts, max(run_id) AS next_run_id FROM scan_runs GROUP BY run_ts),
l AS (SELECT lag(run_ts) OVER (ORDER BY run_ts) AS prev_run_ts, run_ts AS next_run_ts, next_run_id FROM t)
SELECT prev_run_ts, next_run_ts,
       CAST(floor((epoch_us(next_run_ts) - epoch_us(prev_run_ts)) / 1000000) AS BIGINT) AS gap_seconds, next_run_id
FROM l WHERE prev_run_ts IS NOT NULL AND epoch_us(next_run_ts) - epoch_us(prev_run_ts) > 7200000000
"""


# --- plans -------------------------------------------------------------------------------------


def scan_plan(spark: SparkSession, data_dir: str, overrides_path: str | None = None) -> DataFrame:
    """Which tenants are scanned in which database: the override list alone if it has entries,
    otherwise discovered dedicated tenants plus the shared database's tenants. The override list
    is the landed ``overrides`` table, or the override file at ``overrides_path`` when given."""
    t = Tables(spark, data_dir)
    overrides = read_overrides(spark, overrides_path) if overrides_path else t.overrides
    discovered = discovery_plan(t.tenant_connections, t.tenants, t.routes, t.tenant_companies)
    return override_plan(overrides).unionByName(only_if_empty(discovered, overrides))


# --- replay and reports ------------------------------------------------------------------------


def replay_scans(spark: SparkSession, data_dir: str, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The report every past run would have produced, in one pass over invoices and runs.

    Each run sees ``[run_ts - 12h, run_ts)`` and takes each row's status as final. The range join
    is an equi-join on whole-hour buckets: each run is copied into the 13 buckets its window
    touches and the invoices keep their own bucket, so no invoice meets runs outside its reach.
    """
    stuck = with_status(read_table(spark, data_dir, "invoices"))
    runs = read_table(spark, data_dir, "scan_runs")
    pairs = hour_range_join(stuck, "creation_time", runs, "run_ts", before_hours=lookback_hours)
    seen = pairs.where(
        (F.col("creation_time") >= F.col("run_ts") - hours(lookback_hours)) & (F.col("creation_time") < F.col("run_ts"))
    )
    counts = seen.groupBy("run_id", "run_ts", "source_id", "tenant_id", "seller_tax_code", "seller_legal_name").agg(
        F.count_distinct("invoice_id").alias("SendingInvoice")
    )
    return counts.select(
        "run_id",
        "run_ts",
        F.to_date("run_ts").alias("report_date"),
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        "SendingInvoice",
    )


REPLAY_SCANS_SQL = """
SELECT r.run_id, r.run_ts, CAST(r.run_ts AS DATE) AS report_date, i.seller_tax_code AS TaxCode,
       i.seller_legal_name AS SellerLegalName, count(DISTINCT i.invoice_id) AS SendingInvoice
FROM invoices i JOIN scan_runs r
  ON i.creation_time >= r.run_ts - INTERVAL 12 HOUR AND i.creation_time < r.run_ts
WHERE i.send_tax_status = 3
GROUP BY r.run_id, r.run_ts, i.source_id, i.tenant_id, i.seller_tax_code, i.seller_legal_name
"""


def _write_past_reports(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write one report file per past run with stuck invoices below ``folder``, named from the run
    time. Runs of the same second share a name: the one with the greatest run id is kept."""
    name = report_name(F.col("run_ts"))
    per_run = report_documents(replay_scans(spark, data_dir).withColumn("report_name", name), "run_id", "run_ts", "report_name")
    newest = per_run.groupBy("report_name").agg(F.max_by(F.struct("run_ts", "body"), "run_id").alias("r"))
    write_reports(newest.select(F.to_date("r.run_ts").alias("report_date"), "report_name", "r.body"), folder)


def write_report_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one report file per past run with stuck invoices, named from the run time, and
    return what was written (read back from the files)."""
    out = out_dir or new_run_dir(spark, "write_report_archive")
    _write_past_reports(spark, data_dir, f"{out}/reports")
    return summarize_written(read_written_reports(spark, f"{out}/reports"))


def summarise_scan_reports(
    spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END, out_dir: str | None = None
) -> DataFrame:
    """From scan to count endpoint: write the reports of all past runs, then summarise the files
    dated in ``[start, end]`` as written."""
    out = out_dir or new_run_dir(spark, "summarise_scan_reports")
    _write_past_reports(spark, data_dir, f"{out}/reports")
    return summarise_files(read_report_folder(spark, f"{out}/reports", *padded(start, end)), start, end)


def summarize_written(written: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("body"), "array<struct<SendingInvoice:bigint>>")
    return written.select(
        "report_name",
        "report_date",
        F.json_array_length("body").cast("bigint").alias("n_entries"),
        F.aggregate(parsed, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["SendingInvoice"], F.lit(0).cast("bigint")))
        .alias("total_sending"),
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


OUTBOX_SCHEMA = "path string, report_name string, n_entries bigint, body string"


def queue_alerts(alerts: DataFrame, outbox: str) -> DataFrame:
    """Append alerts whose ``path`` is not yet in the outbox table; return the whole outbox.

    Running it again with the same alerts appends nothing.
    """
    spark = alerts.sparkSession
    queued = _read_or_empty(spark, outbox, OUTBOX_SCHEMA)
    fresh = alerts.select("path", "report_name", "n_entries", "body").join(queued.select("path"), "path", "left_anti")
    fresh.write.mode("append").parquet(outbox)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox)


def alert_outbox(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Queue one alert per non-empty report in the archive, with the report attached."""
    out = out_dir or new_run_dir(spark, "alert_outbox")
    reports = classify_files(read_table(spark, data_dir, "report_files")).where(
        F.col("entries").isNotNull() & (F.size("entries") > 0)
    )
    alerts = reports.select("path", "report_name", F.size("entries").cast("bigint").alias("n_entries"), "body")
    return queue_alerts(alerts, f"{out}/outbox")


# --- one cycle ---------------------------------------------------------------------------------


def run_cycle(spark: SparkSession, data_dir: str, plan: DataFrame, as_of: str, out: str) -> DataFrame:
    """Scan ``plan`` at ``as_of``; write report, alert, failures and state below ``out``.

    The windows (one row per planned pair) are written first and read back, so the plan is
    computed once and its size, lower time bound and broadcast check all come from that small
    table.
    """
    t = Tables(spark, data_dir)
    version = version_name(as_of)
    # A pair without a database name cannot be read (and matches no landed invoice).
    plan = plan.where(F.col("source_id").isNotNull())
    run = run_at(t.scan_runs, as_of).first()
    run_id = run.run_id if run else None
    outcomes = t.scan_outcomes.where(F.col("run_id") == F.lit(run_id)) if run else t.scan_outcomes.limit(0)
    per_source = outcomes.groupBy("source_id").agg(F.max(F.col("error").isNotNull()).alias("read_failed"))
    state = state_before(spark, f"{out}/state", version, t.scan_state)

    windows_path = f"{out}/windows"
    planned_windows = windows_for_plan(plan, state, as_of).join(bounded_broadcast(per_source), "source_id", "left")
    planned_windows.write.mode("overwrite").parquet(windows_path)
    planned = spark.read.parquet(windows_path)
    # Pairs whose database failed in this run yield nothing; their state is flagged below.
    windows = planned.where(~F.coalesce(F.col("read_failed"), F.lit(False)))
    lower = windows.agg(F.min("lo")).first()[0]
    counts = scan_windows(t.invoices, windows, lower)

    staged = f"{out}/counts"
    counts.write.mode("overwrite").parquet(staged)
    report = report_columns(spark.read.parquet(staged))

    name = report_name(ntz(as_of))
    documents = report_documents(report.withColumn("report_name", name)).withColumn("report_date", F.to_date(ntz(as_of)))
    write_reports(documents, f"{out}/reports")
    written = read_written_reports(spark, f"{out}/reports").where(F.col("report_name") == name)
    alerts = written.select(
        F.concat(F.lit(f"{out}/reports/"), F.col("report_name")).alias("path"),
        "report_name",
        F.json_array_length("body").cast("bigint").alias("n_entries"),
        "body",
    )
    queue_alerts(alerts, f"{out}/outbox")

    errors = outcomes.where(F.col("error").isNotNull())
    errors.select("run_id", "source_id", mask_passwords(F.col("error")).alias("error")).write.mode("overwrite").parquet(
        f"{out}/failures"
    )

    planned = planned.select("source_id", "tenant_id")
    known = state.join(planned, ["source_id", "tenant_id"], "left_semi")
    new_pairs = planned.join(state, ["source_id", "tenant_id"], "left_anti").select(
        "tenant_id", "source_id", F.lit(None).cast("timestamp_ntz").alias("checkpoint_ts"), F.lit(False).alias("failed")
    )
    untouched = state.join(planned, ["source_id", "tenant_id"], "left_anti")
    read = outcomes_with_planned(per_source, planned)
    advanced = advance_state(known.unionByName(new_pairs), read, as_of)
    write_version(advanced.unionByName(untouched), f"{out}/state", version)
    return report


def version_name(as_of: str) -> str:
    """A time as the name of a state version; names sort as times do."""
    return datetime.fromisoformat(as_of).strftime("%Y%m%dT%H%M%S.%f")


def state_before(spark: SparkSession, table: str, version: str, first: DataFrame) -> DataFrame:
    """The scan state that the last complete cycle before ``version`` left, else ``first``."""
    earlier = [v for v in versions(spark, table) if v < version]
    return read_versions(spark, table, earlier[-1:], SCHEMAS["scan_state"]) if earlier else first


def land_scan_windows(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Land what one scan needs from the landed databases: the stuck invoices of every discovered
    tenant in its window, repeats removed. Databases that failed in the run at ``as_of`` give no
    rows and are recorded under ``failures/``, passwords masked. Returns the rows as written."""
    out = out_dir or new_run_dir(spark, "land_scan_windows")
    t = Tables(spark, data_dir)
    run = bounded_broadcast(run_at(t.scan_runs, as_of).select("run_id"))
    failures = t.scan_outcomes.where(F.col("error").isNotNull()).join(run, "run_id", "left_semi")
    masked = failures.select("run_id", "source_id", mask_passwords(F.col("error")).alias("error"))
    masked.write.mode("overwrite").parquet(f"{out}/failures")
    failed = spark.read.schema("source_id string").parquet(f"{out}/failures")

    plan = discovery_plan(t.tenant_connections, t.tenants, t.routes, t.tenant_companies)
    planned = windows_for_plan(plan, t.scan_state, as_of).join(failed, "source_id", "left_anti")
    planned.write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    # A scan state may repeat a pair; its rows are found once whichever of the windows holds them.
    rows = rows_in_windows(t.invoices, windows, windows.agg(F.min("lo")).first()[0]).distinct()
    rows.write.mode("overwrite").parquet(f"{out}/landed")
    return spark.read.schema(SCHEMAS["invoices"]).parquet(f"{out}/landed")


def outcomes_with_planned(outcomes: DataFrame, planned: DataFrame) -> DataFrame:
    """Every planned source was read in this cycle: those without a recorded failure succeeded."""
    sources = planned.select("source_id").distinct()
    return sources.join(outcomes, "source_id", "left").select(
        "source_id", F.coalesce(F.col("read_failed"), F.lit(False)).alias("read_failed")
    )


def scheduled_scan(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """One whole monitoring cycle at ``as_of`` with tenants planned by discovery: each routed
    tenant in its dedicated database plus every shared tenant in the central one."""
    out = out_dir or new_run_dir(spark, "scheduled_scan")
    return run_cycle(spark, data_dir, discovered_pairs(Tables(spark, data_dir)), as_of, out)


def discovered_pairs(t: Tables) -> DataFrame:
    """Discovery: each routed tenant at its own database (name trimmed), plus every shared
    tenant at the central database; a tenant in both lists is scanned in both."""
    chosen = chosen_connections(t.tenant_connections, t.tenants, t.routes)
    dedicated = chosen.select(F.trim(F.col("props")["Database"]).alias("source_id"), "tenant_id")
    shared = shared_tenants(t.tenant_companies).select(F.lit(SHARED_SOURCE).alias("source_id"), "tenant_id")
    return dedicated.unionByName(shared)


def configured_scan(
    spark: SparkSession,
    data_dir: str,
    overrides_path: str | None = None,
    as_of: str = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """One monitoring cycle configured by an override file: when the file lists tenants, only
    those are scanned, each at the database it names; when it is missing or empty, tenants are
    found by discovery. Without a file the landed ``overrides`` table plays its part.

    Incomplete entries (a required key missing) are reported under ``incomplete/`` and skipped.
    """
    out = out_dir or new_run_dir(spark, "configured_scan")
    t = Tables(spark, data_dir)
    overrides = read_overrides(spark, overrides_path) if overrides_path else t.overrides
    overrides = overrides.select("tenant_id", "props", missing_keys(F.col("props")).alias("missing_keys"))
    overrides.where(F.size("missing_keys") > 0).select("tenant_id", "missing_keys").write.mode("overwrite").parquet(
        f"{out}/incomplete"
    )
    listed = overrides.where(F.size("missing_keys") == 0).select(F.col("props")["Database"].alias("source_id"), "tenant_id")
    plan = listed.unionByName(only_if_empty(discovered_pairs(t), overrides))
    return run_cycle(spark, data_dir, plan, as_of, out)


def scan_with_overrides(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The monitoring cycle over the override list alone: each listed tenant at the database given.
    Entries lacking a required connection key are reported and not scanned."""
    out = out_dir or new_run_dir(spark, "scan_with_overrides")
    overrides = read_table(spark, data_dir, "overrides")
    incomplete = overrides.where(F.size(missing_keys(F.col("props"))) > 0)
    incomplete.select("tenant_id", missing_keys(F.col("props")).alias("missing_keys")).write.mode("overwrite").parquet(
        f"{out}/incomplete"
    )
    complete = overrides.where(F.size(missing_keys(F.col("props"))) == 0)
    plan = complete.select(F.col("props")["Database"].alias("source_id"), "tenant_id")
    return run_cycle(spark, data_dir, plan, as_of, out)


def _window_sql(plan_sql: str) -> str:
    return f"""
WITH run AS (SELECT max(run_id) AS run_id FROM scan_runs WHERE run_ts = TIMESTAMP '2024-10-01 00:00:00'),
bad AS (SELECT DISTINCT source_id FROM scan_outcomes WHERE run_id = (SELECT run_id FROM run) AND error IS NOT NULL),
plan AS ({plan_sql}),
w AS (
  SELECT p.source_id, p.tenant_id,
         coalesce(s.failed, false) OR epoch(TIMESTAMP '2024-10-01 00:00:00')
           - epoch(coalesce(s.checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00')) > 7200 AS c,
         s.checkpoint_ts
  FROM (SELECT DISTINCT * FROM plan) p LEFT JOIN scan_state s USING (source_id, tenant_id)
  WHERE p.source_id NOT IN (SELECT source_id FROM bad)
)
SELECT i.seller_tax_code AS TaxCode, i.seller_legal_name AS SellerLegalName, count(DISTINCT i.invoice_id) AS SendingInvoice
FROM invoices i JOIN w USING (source_id, tenant_id)
WHERE i.send_tax_status = 3 AND CASE WHEN w.c
  THEN i.creation_time BETWEEN coalesce(w.checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00') AND TIMESTAMP '2024-10-01 00:00:00'
  ELSE i.creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR END
GROUP BY i.source_id, i.tenant_id, i.seller_tax_code, i.seller_legal_name
"""


SCAN_WITH_OVERRIDES_SQL = _window_sql(
    "SELECT props['Database'] AS source_id, tenant_id FROM overrides "
    "WHERE " + " AND ".join(f"props['{k}'] IS NOT NULL" for k in REQUIRED_KEYS)
)


def _scheduled_scan_sql() -> str:
    plan = (
        f"SELECT trim(props['Database'], ' ') AS source_id, tenant_id FROM ({ROUTING_TABLE_SQL}) "
        "UNION ALL SELECT 'central', id FROM tenant_companies"
    )
    return _window_sql(plan)


SCHEDULED_SCAN_SQL = _scheduled_scan_sql()


SCAN_PLAN_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """
SELECT props['Database'] AS source_id, tenant_id, props['Host'] AS host, 'override' AS kind FROM overrides
UNION ALL
SELECT database_name, tenant_id, host, 'dedicated' FROM endpoint
WHERE complete AND NOT EXISTS (SELECT 1 FROM overrides)
UNION ALL
SELECT 'central', id, NULL, 'shared' FROM tenant_companies WHERE NOT EXISTS (SELECT 1 FROM overrides)
"""

ALERT_OUTBOX_SQL = (
    "WITH "
    + ARCHIVE_CTE
    + """
SELECT path, report_name, CAST(json_array_length(body) AS BIGINT) AS n_entries, body FROM judged WHERE problem IS NULL
"""
)

WRITE_REPORT_ARCHIVE_SQL = (
    "WITH r AS ("
    + REPLAY_SCANS_SQL
    + """), named AS (SELECT *, strftime(run_ts, '%Y%m%d_%H-%M-%S') || '.json' AS report_name FROM r),
owner AS (SELECT report_name, max(run_id) AS run_id FROM named GROUP BY 1)
SELECT report_name, any_value(report_date) AS report_date, count(*) AS n_entries, sum(SendingInvoice) AS total_sending
FROM named JOIN owner USING (report_name, run_id) GROUP BY report_name
"""
)

SUMMARISE_SCAN_REPORTS_SQL = (
    "WITH r AS ("
    + REPLAY_SCANS_SQL
    + """), named AS (SELECT *, strftime(run_ts, '%Y%m%d_%H-%M-%S') AS report_name FROM r),
owner AS (SELECT report_name, max(run_id) AS run_id FROM named GROUP BY 1),
e AS (SELECT * FROM named JOIN owner USING (report_name, run_id)
      WHERE report_date BETWEEN DATE '2024-09-10' AND DATE '2024-09-20'),
l AS (SELECT coalesce(TaxCode, 'None') || ' - ' || coalesce(SellerLegalName, 'None') AS label, count(*) AS n FROM e GROUP BY 1)
SELECT (SELECT count(DISTINCT TaxCode) + coalesce(max(CAST(TaxCode IS NULL AS INT)), 0) FROM e) AS so_luong_mst,
       coalesce((SELECT map(list(label), list(n)) FROM l), MAP {}) AS chi_tiet
"""
)

LAND_SCAN_WINDOWS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """,
plan AS (SELECT database_name AS source_id, tenant_id FROM endpoint WHERE complete
         UNION SELECT 'central', id FROM tenant_companies),
bad AS (SELECT source_id FROM scan_outcomes WHERE error IS NOT NULL AND run_id =
        (SELECT max(run_id) FROM scan_runs WHERE run_ts = TIMESTAMP '2024-10-01 00:00:00')),
w AS (
  SELECT p.source_id, p.tenant_id, s.checkpoint_ts,
         coalesce(s.failed, false) OR epoch(TIMESTAMP '2024-10-01 00:00:00')
           - epoch(coalesce(s.checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00')) > 7200 AS c
  FROM plan p LEFT JOIN scan_state s USING (source_id, tenant_id)
  WHERE p.source_id NOT IN (SELECT source_id FROM bad)
)
SELECT DISTINCT i.invoice_id, i.source_id, i.tenant_id, i.seller_tax_code, i.seller_legal_name, i.send_tax_status,
       i.creation_time, i.date_sign
FROM invoices i JOIN w USING (source_id, tenant_id)
WHERE i.send_tax_status = 3 AND CASE WHEN w.c
  THEN i.creation_time BETWEEN coalesce(w.checkpoint_ts, TIMESTAMP '2024-10-01 00:00:00') AND TIMESTAMP '2024-10-01 00:00:00'
  ELSE i.creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR END
"""
