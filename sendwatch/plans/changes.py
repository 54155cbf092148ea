"""Jobs over the invoice change feed: episodes in sending status, delays, transitions,
point-in-time snapshots and per-run replays with the status each invoice really had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import delta_hours, delta_seconds, epoch_hour, hour_ceil, hours, instant, whole_seconds
from sendwatch.operators.changes import (
    CHANGE_COLUMNS,
    EPISODE_COLUMNS,
    INVOICE,
    episodes,
    first_deliveries,
    is_sending,
    latest_state,
    state_intervals,
    transitions,
)
from sendwatch.operators.joins import bounded_broadcast, with_scalars
from sendwatch.sources.tables import read_table

AS_OF = "2024-10-01 00:00:00"
SNAPSHOT_FIRST = "2024-09-01 01:00:00"
SNAPSHOT_LAST = "2024-10-01 00:00:00"
SPIKE_FIRST = "2024-09-08 00:00:00"
SPIKE_LAST = "2024-09-30 23:00:00"


def feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The change feed with each change kept once (its first delivery); all columns, or those named."""
    return first_deliveries(read_table(spark, data_dir, "invoice_changes"), columns=columns or CHANGE_COLUMNS)


def stuck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interval an invoice spent in sending status, from entering status 3 to leaving it."""
    return episodes(feed(spark, data_dir, *EPISODE_COLUMNS))


def stuck_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: closed episodes, their mean and longest duration in hours, open episodes."""
    eps = episodes(feed(spark, data_dir, *EPISODE_COLUMNS)).withColumn("h", delta_hours(F.col("start_at"), F.col("end_at")))
    return eps.groupBy("seller_tax_code").agg(
        F.count("end_at").alias("n_closed"),
        F.avg("h").alias("mean_hours"),
        F.max("h").alias("max_hours"),
        F.count(F.when(F.col("end_at").isNull(), 1)).alias("n_open"),
    )


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and UTC day of arrival: changes, those over an hour late, the worst delay."""
    rows = feed(spark, data_dir, "source_id", "changed_at")
    delay = delta_seconds(F.col("changed_at"), F.col("received_at"))
    return rows.groupBy("source_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(delay > 3600, 1)).alias("n_late"),
        F.max(whole_seconds(F.col("changed_at"), F.col("received_at"))).alias("max_delay_seconds"),
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each (from, to) status pair of consecutive changes of an invoice."""
    rows = feed(spark, data_dir, *INVOICE, "changed_at", "send_tax_status")
    return transitions(rows).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


def resend_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that went back into sending status after leaving it."""
    eps = episodes(feed(spark, data_dir, *EPISODE_COLUMNS))
    per_invoice = eps.groupBy(*INVOICE).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.min("start_at").alias("first_start"),
        F.max("start_at").alias("last_start"),
        F.sort_array(F.collect_set("end_status")).alias("statuses_between"),
    )
    return per_invoice.where(F.col("n_episodes") >= 2)


def stuck_sla_breaches(spark: SparkSession, data_dir: str, as_of: str = AS_OF, sla_hours: float = 6) -> DataFrame:
    """Invoices in sending status at ``as_of`` for more than ``sla_hours``, with their wait."""
    now = instant(as_of)
    # Copies of a change share changed_at, so the time filter can run before de-duplication.
    visible = read_table(spark, data_dir, "invoice_changes").where(F.col("changed_at") <= now)
    eps = episodes(first_deliveries(visible, columns=EPISODE_COLUMNS))
    last = eps.groupBy(*INVOICE).agg(
        F.max(F.struct("start_at", "start_seq", "end_at", "tenant_id", "seller_tax_code")).alias("e")
    )
    open_ = last.where(F.col("e.end_at").isNull() & (F.col("e.start_at") < now - hours(sla_hours)))
    return open_.select(
        *INVOICE,
        F.col("e.tenant_id").alias("tenant_id"),
        F.col("e.seller_tax_code").alias("seller_tax_code"),
        F.col("e.start_at").alias("stuck_since"),
        delta_hours(F.col("e.start_at"), now).alias("hours_stuck"),
    )


def hourly_stuck_snapshots(
    spark: SparkSession, data_dir: str, first: str = SNAPSHOT_FIRST, last: str = SNAPSHOT_LAST
) -> DataFrame:
    """Per whole hour ``t`` in ``[first, last]`` and tenant: invoices whose state at ``t`` (the
    latest change at or before ``t``) is sending.

    Each sending state contributes +1 at the first instant it covers and -1 at the first instant
    after it; a running sum per tenant over those few delta rows gives the count, and only hours
    with a positive count are expanded. Work grows with changes and output rows, not with how
    long invoices stay stuck.
    """
    t0, t_end = instant(first), instant(last) + hours(1)
    rows = feed(spark, data_dir, *INVOICE, "changed_at", "send_tax_status", "tenant_id")
    states = state_intervals(rows).where(is_sending(F.col("send_tax_status")))
    spans = states.select(
        "tenant_id",
        F.greatest(hour_ceil(F.col("changed_at")), t0).alias("s"),
        F.least(F.coalesce(hour_ceil(F.col("valid_to")), t_end), t_end).alias("e"),
    ).where(F.col("s") < F.col("e"))
    deltas = spans.select("tenant_id", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("e") < t_end).select("tenant_id", F.col("e").alias("t"), F.lit(-1).alias("d"))
    )
    steps = deltas.groupBy("tenant_id", "t").agg(F.sum("d").alias("d"))
    by_tenant = Window.partitionBy("tenant_id").orderBy("t")
    levels = steps.select(
        "tenant_id",
        "t",
        F.sum("d").over(by_tenant.rowsBetween(Window.unboundedPreceding, 0)).alias("stuck"),
        F.coalesce(F.lead("t").over(by_tenant), t_end).alias("until"),
    ).where(F.col("stuck") > 0)
    expanded = levels.select(
        F.explode(F.sequence(F.col("t"), F.col("until") - hours(1), F.expr("INTERVAL 1 HOUR"))).alias("t"),
        "tenant_id",
        F.col("stuck").cast("bigint").alias("stuck"),
    )
    return expanded


def replay_scans_from_changes(spark: SparkSession, data_dir: str, lookback_hours: int = 12) -> DataFrame:
    """Past reports rebuilt with each invoice's status as of each run.

    A run counts an invoice when the invoice's state at ``run_ts`` is sending and it was created
    in the lookback, i.e. ``changed_at <= run_ts < valid_to`` and ``run_ts <= creation_time +
    12h``. Each sending state is expanded to the whole hours it can meet a run in (bounded by the
    lookback and by the first and last run) and equi-joined to the runs on that hour.
    """
    all_runs = read_table(spark, data_dir, "scan_runs")
    bounds = all_runs.select(F.col("run_ts").cast("timestamp").alias("at")).agg(F.min("at"), F.max("at")).first()
    states = state_intervals(feed(spark, data_dir)).where(is_sending(F.col("send_tax_status")))
    reach = F.col("creation_time").cast("timestamp") + hours(lookback_hours)
    lower = F.greatest(F.col("changed_at"), F.lit(bounds[0]))
    upper = F.least(F.col("valid_to"), reach, F.lit(bounds[1]))
    spans = states.where(lower <= upper).withColumn(
        "_hour", F.explode(F.sequence(epoch_hour(lower), epoch_hour(upper)))
    )
    runs = all_runs.select(
        "run_id", "run_ts", F.col("run_ts").cast("timestamp").alias("_at")
    )
    runs = bounded_broadcast(runs.withColumn("_hour", epoch_hour(F.col("_at"))))
    met = spans.join(runs, "_hour").where(
        (F.col("changed_at") <= F.col("_at"))
        & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
        & (F.col("creation_time") >= F.col("run_ts") - hours(lookback_hours))
    )
    counts = met.groupBy("run_id", "run_ts", "source_id", "tenant_id", "seller_tax_code", "seller_legal_name").agg(
        F.count(F.lit(1)).alias("SendingInvoice")
    )
    return counts.select(
        "run_id",
        "run_ts",
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        "SendingInvoice",
    )


def invoice_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per invoice: its change with the greatest (changed_at, change_seq)."""
    return latest_state(read_table(spark, data_dir, "invoice_changes"))


def approx_stuck_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per database: approximate median, 90th and 99th percentile of closed episode durations
    (hours), from a mergeable quantile sketch (rank error at most ``n / accuracy``)."""
    eps = episodes(feed(spark, data_dir, *EPISODE_COLUMNS)).where(F.col("end_at").isNotNull())
    eps = eps.withColumn("h", delta_hours(F.col("start_at"), F.col("end_at")))
    q = eps.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_closed"), F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("source_id", "n_closed", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_sellers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sellers whose share of all entries into sending status reaches ``share``.

    Counts per code are combined map-side, so one shuffle of (code, partial count) pairs gives
    exact frequencies; the total is a one-row aggregate attached to every code. Exact counts meet
    any approximation bound asked of this report.
    """
    rows = feed(spark, data_dir, "seller_tax_code", "send_tax_status", "changed_at").where(is_sending(F.col("send_tax_status")) & F.col("seller_tax_code").isNotNull())
    per_code = rows.groupBy("seller_tax_code").agg(F.count(F.lit(1)).alias("est_changes"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return with_scalars(per_code, total).where(F.col("est_changes") >= F.col("_n") * F.lit(share)).select(
        "seller_tax_code", "est_changes"
    )


def stuck_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    first: str = SPIKE_FIRST,
    last: str = SPIKE_LAST,
    week_hours: int = 168,
    sigmas: float = 3.0,
    min_changes: int = 5,
) -> DataFrame:
    """Hours in which a seller's entries into sending status exceed its previous week's mean by
    ``sigmas`` population standard deviations (and reach ``min_changes``).

    Hours without entries count as zero: the previous week's sum and sum of squares come from a
    range window over the sparse hourly counts, divided by the full 168 hours.
    """
    rows = feed(spark, data_dir, "seller_tax_code", "send_tax_status", "changed_at").where(is_sending(F.col("send_tax_status")) & F.col("seller_tax_code").isNotNull())
    hourly = rows.groupBy("seller_tax_code", epoch_hour(F.col("changed_at")).alias("h")).agg(
        F.count(F.lit(1)).alias("changes")
    )
    week = Window.partitionBy("seller_tax_code").orderBy("h").rangeBetween(-week_hours, -1)
    stats = hourly.select(
        "seller_tax_code",
        "h",
        "changes",
        (F.coalesce(F.sum("changes").over(week), F.lit(0)) / F.lit(float(week_hours))).alias("mean"),
        (F.coalesce(F.sum(F.col("changes") * F.col("changes")).over(week), F.lit(0)) / F.lit(float(week_hours))).alias("_sq"),
    )
    stats = stats.withColumn("std", F.sqrt(F.greatest(F.col("_sq") - F.col("mean") * F.col("mean"), F.lit(0.0))))
    hour_ts = F.timestamp_seconds(F.col("h") * 3600)
    picked = stats.where(
        (hour_ts >= instant(first))
        & (hour_ts <= instant(last))
        & (F.col("changes") >= min_changes)
        & (F.col("changes") > F.col("mean") + F.lit(sigmas) * F.col("std"))
    )
    return picked.select("seller_tax_code", hour_ts.alias("hour"), "changes", "mean", "std")


# SQL statements of the same results, for DuckDB over the raw tables. They state each rule
# directly (states by point-in-time lookup, episodes by searching the next change) rather than
# by the interval and delta methods above.

FIRST_DELIVERIES_CTE = """
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY received_at) AS rn FROM invoice_changes
  ) WHERE rn = 1
)"""

EPISODES_CTE = FIRST_DELIVERIES_CTE + """,
o AS (
  SELECT *, coalesce(send_tax_status = 3, false) AS s,
         lag(coalesce(send_tax_status = 3, false)) OVER (PARTITION BY source_id, invoice_id ORDER BY changed_at, change_seq) AS prev
  FROM f
),
starts AS (SELECT * FROM o WHERE s AND (prev IS NULL OR NOT prev)),
ends AS (
  SELECT st.source_id, st.invoice_id, st.change_seq AS start_seq,
         arg_min(struct_pack(at := x.changed_at, status := x.send_tax_status), (x.changed_at, x.change_seq)) AS e
  FROM starts st JOIN o x ON x.source_id = st.source_id AND x.invoice_id = st.invoice_id AND NOT x.s
   AND (x.changed_at > st.changed_at OR (x.changed_at = st.changed_at AND x.change_seq > st.change_seq))
  GROUP BY 1, 2, 3
),
episodes AS (
  SELECT st.source_id, st.invoice_id, st.change_seq AS start_seq, st.changed_at AS start_at,
         ends.e.at AS end_at, ends.e.status AS end_status, st.tenant_id, st.seller_tax_code
  FROM starts st LEFT JOIN ends ON ends.source_id = st.source_id AND ends.invoice_id = st.invoice_id
   AND ends.start_seq = st.change_seq
)"""

STUCK_EPISODES_SQL = "WITH " + EPISODES_CTE + """
SELECT source_id, invoice_id, start_seq, CAST(start_at AS TIMESTAMP) AS start_at, CAST(end_at AS TIMESTAMP) AS end_at,
       end_status, tenant_id, seller_tax_code
FROM episodes
"""

STUCK_DURATION_STATS_SQL = "WITH " + EPISODES_CTE + """
SELECT seller_tax_code, count(end_at) AS n_closed,
       avg((epoch_us(end_at) - epoch_us(start_at)) / 3600e6) AS mean_hours,
       max((epoch_us(end_at) - epoch_us(start_at)) / 3600e6) AS max_hours,
       count(*) FILTER (WHERE end_at IS NULL) AS n_open
FROM episodes GROUP BY seller_tax_code
"""

RESEND_LOOPS_SQL = "WITH " + EPISODES_CTE + """
SELECT source_id, invoice_id, count(*) AS n_episodes, CAST(min(start_at) AS TIMESTAMP) AS first_start,
       CAST(max(start_at) AS TIMESTAMP) AS last_start,
       coalesce(list_sort(list_distinct(list(end_status) FILTER (WHERE end_status IS NOT NULL))), []) AS statuses_between
FROM episodes GROUP BY source_id, invoice_id HAVING count(*) >= 2
"""

LATE_CHANGE_AUDIT_SQL = "WITH " + FIRST_DELIVERIES_CTE + """
SELECT source_id, CAST(received_at AS DATE) AS day, count(*) AS n_changes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM f GROUP BY 1, 2
"""

STATUS_TRANSITION_COUNTS_SQL = "WITH " + FIRST_DELIVERIES_CTE + """,
p AS (
  SELECT lag(send_tax_status) OVER w AS from_status, send_tax_status AS to_status, lag(change_seq) OVER w AS prev
  FROM f WINDOW w AS (PARTITION BY source_id, invoice_id ORDER BY changed_at, change_seq)
)
SELECT from_status, to_status, count(*) AS n FROM p WHERE prev IS NOT NULL GROUP BY 1, 2
"""

HOURLY_STUCK_SNAPSHOTS_SQL = "WITH " + FIRST_DELIVERIES_CTE + """,
t AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-09-01 01:00:00+00', TIMESTAMPTZ '2024-10-01 00:00:00+00', INTERVAL 1 HOUR)) AS t),
s AS (
  SELECT t.t, f.source_id, f.invoice_id,
         arg_max(struct_pack(st := f.send_tax_status, tenant := f.tenant_id), (f.changed_at, f.change_seq)) AS x
  FROM t JOIN f ON f.changed_at <= t.t GROUP BY 1, 2, 3
)
SELECT CAST(t AS TIMESTAMP) AS t, x.tenant AS tenant_id, count(*) AS stuck FROM s WHERE x.st = 3 GROUP BY s.t, x.tenant
"""

REPLAY_SCANS_FROM_CHANGES_SQL = "WITH " + FIRST_DELIVERIES_CTE + """,
r AS (SELECT run_id, run_ts, CAST(run_ts AS TIMESTAMPTZ) AS at FROM scan_runs),
s AS (
  SELECT r.run_id, r.run_ts, f.source_id, f.invoice_id,
         arg_max(struct_pack(st := f.send_tax_status, tenant := f.tenant_id, code := f.seller_tax_code,
                             name := f.seller_legal_name, ct := f.creation_time), (f.changed_at, f.change_seq)) AS x
  FROM r JOIN f ON f.changed_at <= r.at GROUP BY 1, 2, 3, 4
)
SELECT run_id, run_ts, x.code AS TaxCode, x.name AS SellerLegalName, count(*) AS SendingInvoice
FROM s WHERE x.st = 3 AND x.ct >= run_ts - INTERVAL 12 HOUR
GROUP BY run_id, run_ts, source_id, x.tenant, x.code, x.name
"""

STUCK_SLA_BREACHES_SQL = "WITH " + EPISODES_CTE.replace(
    "FROM invoice_changes", "FROM invoice_changes WHERE changed_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00'"
) + """,
last AS (
  SELECT source_id, invoice_id, arg_max(struct_pack(start_at, end_at, tenant_id, seller_tax_code), (start_at, start_seq)) AS e
  FROM episodes GROUP BY 1, 2
)
SELECT source_id, invoice_id, e.tenant_id, e.seller_tax_code, CAST(e.start_at AS TIMESTAMP) AS stuck_since,
       (epoch_us(TIMESTAMPTZ '2024-10-01 00:00:00+00') - epoch_us(e.start_at)) / 3600e6 AS hours_stuck
FROM last WHERE e.end_at IS NULL AND e.start_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' - INTERVAL 6 HOUR
"""

INVOICE_SNAPSHOT_SQL = """
SELECT source_id, invoice_id, x.tenant_id, x.seller_tax_code, x.seller_legal_name, x.send_tax_status,
       x.creation_time, x.date_sign, CAST(x.changed_at AS TIMESTAMP) AS changed_at, x.change_seq
FROM (
  SELECT source_id, invoice_id,
         arg_max(struct_pack(tenant_id, seller_tax_code, seller_legal_name, send_tax_status, creation_time,
                             date_sign, changed_at, change_seq),
                 (changed_at, change_seq, tenant_id, coalesce(seller_tax_code, ''), coalesce(seller_legal_name, ''),
                  coalesce(send_tax_status, -2147483647), creation_time, coalesce(epoch_us(date_sign), -9223372036854775807))) AS x
  FROM invoice_changes GROUP BY 1, 2
)
"""

DEDUPE_CHANGE_FEED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT change_seq, source_id, invoice_id, tenant_id, seller_tax_code, seller_legal_name, send_tax_status,
         creation_time, date_sign, CAST(changed_at AS TIMESTAMP) AS changed_at, CAST(received_at AS TIMESTAMP) AS received_at,
         count(*) OVER (PARTITION BY change_seq) AS n_deliveries,
         row_number() OVER (PARTITION BY change_seq ORDER BY received_at) AS rn
  FROM invoice_changes
) WHERE rn = 1
"""

STUCK_SPIKE_ALERTS_SQL = "WITH " + FIRST_DELIVERIES_CTE + """,
h AS (
  SELECT seller_tax_code, CAST(floor(epoch(changed_at) / 3600) AS BIGINT) AS h, count(*) AS changes
  FROM f WHERE send_tax_status = 3 AND seller_tax_code IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT *, coalesce(sum(changes) OVER w, 0) / 168.0 AS mean,
         coalesce(sum(changes * changes) OVER w, 0) / 168.0 AS sq
  FROM h WINDOW w AS (PARTITION BY seller_tax_code ORDER BY h RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT seller_tax_code, CAST(to_timestamp(h * 3600) AS TIMESTAMP) AS hour, changes, mean, sqrt(greatest(sq - mean * mean, 0)) AS std
FROM s
WHERE to_timestamp(h * 3600) BETWEEN TIMESTAMPTZ '2024-09-08 00:00:00+00' AND TIMESTAMPTZ '2024-09-30 23:00:00+00'
  AND changes >= 5 AND changes > mean + 3 * sqrt(greatest(sq - mean * mean, 0))
"""


def stuck_reopen_rate(spark: SparkSession, data_dir: str, reopen_hours: float = 24) -> DataFrame:
    """Per seller and ISO week of episode start: closed episodes, and how many of them were
    followed by the same invoice entering sending status again within ``reopen_hours`` of
    leaving it - a sign the tax authority keeps rejecting that seller's invoices."""
    eps = episodes(feed(spark, data_dir, *EPISODE_COLUMNS))
    order = Window.partitionBy(*INVOICE).orderBy("start_at", "start_seq")
    closed = eps.withColumn("next_start", F.lead("start_at").over(order)).where(F.col("end_at").isNotNull())
    reopened = F.col("next_start").isNotNull() & (delta_hours(F.col("end_at"), F.col("next_start")) <= reopen_hours)
    weekly = closed.groupBy("seller_tax_code", F.date_trunc("week", "start_at").alias("week")).agg(
        F.count(F.lit(1)).alias("closed_episodes"), F.count(F.when(reopened, 1)).alias("reopened")
    )
    return weekly.withColumn("reopen_rate", F.col("reopened") / F.col("closed_episodes"))


STUCK_REOPEN_RATE_SQL = "WITH " + EPISODES_CTE + """,
n AS (
  SELECT *, lead(start_at) OVER (PARTITION BY source_id, invoice_id ORDER BY start_at, start_seq) AS next_start
  FROM episodes
)
SELECT seller_tax_code, CAST(date_trunc('week', start_at) AS TIMESTAMP) AS week, count(*) AS closed_episodes,
       count(*) FILTER (WHERE next_start IS NOT NULL AND epoch_us(next_start) - epoch_us(end_at) <= 24 * 3600e6) AS reopened,
       count(*) FILTER (WHERE next_start IS NOT NULL AND epoch_us(next_start) - epoch_us(end_at) <= 24 * 3600e6) / count(*) AS reopen_rate
FROM n WHERE end_at IS NOT NULL GROUP BY 1, 2
"""
