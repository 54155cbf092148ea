"""How backlogs of stuck invoices build up and clear: incidents per seller and a daily balance per tenant.

Both follow from the intervals that invoices spend in sending status. Entries and exits are summed, so the
work grows with changes, not with how long invoices stay stuck or how many are stuck at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import MICROS_PER_SECOND, SECONDS_PER_HOUR, micros
from sendwatch.operators.changes import INVOICE, is_sending
from sendwatch.operators.joins import with_scalars
from sendwatch.sources.tables import read_table

MICROS_PER_HOUR = MICROS_PER_SECOND * SECONDS_PER_HOUR
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SELLER = ("tenant_id", "seller_tax_code")


def stuck_intervals(changes: DataFrame) -> DataFrame:
    """Each state of an invoice in sending status, with its first instant ``since`` and the instant ``until``
    at which the next state began (null for the latest), in microseconds.

    Of changes at one instant only the last in order counts; the others, repeated deliveries among them,
    last no time and drop out. So the feed needs no de-duplication first.
    """
    content = ("tenant_id", "seller_tax_code", "seller_legal_name", "send_tax_status")
    order = Window.partitionBy(*INVOICE).orderBy("changed_at", "change_seq", *content)
    states = changes.select(
        *INVOICE,
        *SELLER,
        "send_tax_status",
        micros(F.col("changed_at")).alias("since"),
        micros(F.lead("changed_at").over(order)).alias("until"),
    )
    lasting = F.col("until").isNull() | (F.col("until") > F.col("since"))
    return states.where(is_sending(F.col("send_tax_status")) & lasting).drop("send_tax_status")


def incidents(intervals: DataFrame) -> DataFrame:
    """The unbroken periods in which a seller of a tenant had stuck invoices, with their size and peak.

    Running sums of entries and exits are taken within each hour, so that a seller with a large share of all
    invoices is spread over many tasks. One row per seller and hour then carries two things from hour to hour:
    how many invoices are stuck, and since when any has been.
    """
    step = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))
    )
    steps = intervals.where(F.col("seller_tax_code").isNotNull()).select(*INVOICE, *SELLER, F.inline(step)).where("at IS NOT NULL")
    hour = (*SELLER, "hour")
    by_time = Window.partitionBy(*hour).orderBy("at")
    # Both sums are relative to the start of the hour; all steps of one instant count together.
    moved = steps.withColumn("hour", F.expr(f"at DIV {MICROS_PER_HOUR}")).select(
        "*",
        F.coalesce(F.sum("step").over(by_time.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("step").over(by_time.rangeBetween(Window.unboundedPreceding, 0)).alias("after"),
    )

    # Nothing was stuck before an instant only if the sum before it is the hour's lowest and cancels what the
    # hour began with. The last such instant is when the incident open at the end of the hour began.
    totals = moved.groupBy(*hour).agg(F.sum("step").alias("change"), F.max(F.struct((-F.col("before")).alias("fall"), "at")).alias("lowest"))
    earlier = Window.partitionBy(*SELLER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begun = totals.withColumn("held", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    begun = begun.withColumn("opened", F.when(F.col("held") == F.col("lowest.fall"), F.col("lowest.at")))
    begun = begun.select(*hour, "held", F.last("opened", ignorenulls=True).over(earlier).alias("carried"))

    placed = moved.join(begun, list(hour)).withColumn("stuck", F.col("held") + F.col("after"))
    rises = F.when(F.col("held") + F.col("before") == 0, F.col("at"))
    started = F.coalesce(F.max(rises).over(by_time.rangeBetween(Window.unboundedPreceding, 0)), F.col("carried"))
    ended = F.min(F.when(F.col("stuck") == 0, F.col("at")))
    # First one row per invoice, then one per incident: distinct invoices without a large set in one task.
    invoices = placed.withColumn("started", started).groupBy(*SELLER, "started", *INVOICE).agg(ended.alias("ended"), F.max("stuck").alias("peak"))
    found = invoices.groupBy(*SELLER, "started").agg(F.min("ended").alias("ended"), F.count(F.lit(1)).alias("n_invoices"), F.max("peak").alias("peak"))
    return found.select(
        *SELLER, F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "n_invoices", "peak"
    )


def daily_balance(intervals: DataFrame, days: DataFrame) -> DataFrame:
    """Per tenant and UTC day: invoices stuck when the day began and when it ended, and those added, cleared
    or only passing through in between. ``days`` holds one row with the ``first`` and ``last`` day number.

    An invoice can change the balance only on days on which one of its intervals begins or ends, so only
    these are looked at. Days are taken to run from just after midnight up to and including the next one.
    """

    def day_of(at: Column) -> Column:
        return F.floor((at - 1) / F.lit(MICROS_PER_DAY)).cast("int")

    touched = F.array_compact(F.array_distinct(F.array(day_of(F.col("since")), day_of(F.col("until")))))
    begins = F.col("day").cast("bigint") * MICROS_PER_DAY

    def lasts_past(at: Column) -> Column:
        return F.coalesce(F.col("until") > at, F.lit(True))

    per_invoice = intervals.withColumn("day", F.explode(touched)).groupBy(*INVOICE, "tenant_id", "day").agg(
        F.max((F.col("since") <= begins) & lasts_past(begins)).alias("at_start"),
        F.max(lasts_past(begins + MICROS_PER_DAY)).alias("at_end"),
    )
    moves = per_invoice.groupBy("tenant_id", "day").agg(
        F.count_if(~F.col("at_start") & F.col("at_end")).alias("added"),
        F.count_if(F.col("at_start") & ~F.col("at_end")).alias("cleared"),
        F.count_if(~F.col("at_start") & ~F.col("at_end")).alias("passed"),
    )
    by_day = Window.partitionBy("tenant_id").orderBy("day")
    balance = with_scalars(moves, days).select(
        "*",
        F.sum(F.col("added") - F.col("cleared")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("closing"),
        F.coalesce(F.lead("day").over(by_day), F.col("last") + 1).alias("next"),
    )
    # Days without moves follow from the last day that had any, as long as invoices stay stuck.
    until = F.when(F.col("closing") > 0, F.greatest(F.col("next") - 1, F.col("day"))).otherwise(F.col("day"))
    every = balance.withColumn("of", F.explode(F.sequence("day", until))).where(F.col("of").between(F.col("first"), F.col("last")))
    moved = F.col("of") == F.col("day")

    def on_day(name: str) -> Column:
        return F.when(moved, F.col(name)).otherwise(F.lit(0)).cast("bigint")

    rows = every.select(
        "tenant_id",
        F.date_from_unix_date("of").alias("day"),
        (F.col("closing") - on_day("added") + on_day("cleared")).alias("opening"),
        *[on_day(name).alias(name) for name in ("added", "cleared", "passed")],
        "closing",
    )
    return rows.where("opening + added + cleared + passed + closing > 0")


def seller_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of each seller: when its invoices began to be stuck, when the last one left sending status
    (null while any is still in it), how many invoices were involved and how many were stuck at the worst instant."""
    return incidents(stuck_intervals(read_table(spark, data_dir, "invoice_changes")))


def backlog_ledger_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balance of each tenant's stuck invoices, from the day of the first change to that of the last.

    ``opening + added - cleared = closing``, and a day's closing is the next day's opening. Days on which a
    tenant had no stuck invoice have no row.
    """
    changes = read_table(spark, data_dir, "invoice_changes")

    def day(at: Column) -> Column:
        return F.floor(micros(at) / F.lit(MICROS_PER_DAY)).cast("int")

    days = changes.agg(day(F.min("changed_at")).alias("first"), day(F.max("changed_at")).alias("last"))
    return daily_balance(stuck_intervals(changes), days)


# SQL statements of the same results. They state each rule directly: overlaps are counted instant by instant and
# day by day, not by sums of entries and exits.

STUCK_CTE = """
state AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY source_id, invoice_id ORDER BY changed_at) AS until
  FROM (
    SELECT * FROM invoice_changes
    QUALIFY row_number() OVER (
      PARTITION BY source_id, invoice_id, changed_at
      ORDER BY change_seq DESC, tenant_id DESC NULLS LAST, seller_tax_code DESC NULLS LAST,
               seller_legal_name DESC NULLS LAST, send_tax_status DESC NULLS LAST) = 1
  )
),
stuck AS (
  SELECT source_id, invoice_id, tenant_id, seller_tax_code, changed_at AS since, coalesce(until, 'infinity') AS until
  FROM state WHERE send_tax_status = 3
)"""

SELLER_INCIDENTS_SQL = "WITH " + STUCK_CTE + """,
reach AS (
  SELECT *, max(until) OVER (PARTITION BY tenant_id, seller_tax_code ORDER BY since
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS covered
  FROM stuck WHERE seller_tax_code IS NOT NULL
),
grouped AS (
  SELECT *, max(CASE WHEN covered IS NULL OR covered < since THEN since END)
              OVER (PARTITION BY tenant_id, seller_tax_code ORDER BY since) AS started_at
  FROM reach
),
level AS (
  SELECT a.tenant_id, a.seller_tax_code, a.since, count(*) AS n
  FROM (SELECT DISTINCT tenant_id, seller_tax_code, since FROM grouped) a
  JOIN grouped b ON a.tenant_id = b.tenant_id AND a.seller_tax_code = b.seller_tax_code
                AND b.since <= a.since AND a.since < b.until
  GROUP BY ALL
)
SELECT tenant_id, seller_tax_code, CAST(started_at AS TIMESTAMP) AS started_at,
       CAST(CASE WHEN max(until) < 'infinity' THEN max(until) END AS TIMESTAMP) AS ended_at,
       count(DISTINCT (source_id, invoice_id)) AS n_invoices, max(n) AS peak
FROM grouped JOIN level USING (tenant_id, seller_tax_code, since)
GROUP BY tenant_id, seller_tax_code, started_at
"""

BACKLOG_LEDGER_DAILY_SQL = "WITH " + STUCK_CTE + """,
days AS (
  SELECT unnest(generate_series(date_trunc('day', min(changed_at)), date_trunc('day', max(changed_at)), INTERVAL 1 DAY)) AS d
  FROM invoice_changes
),
per_invoice AS (
  SELECT tenant_id, d, source_id, invoice_id,
         bool_or(since <= d AND d < until) AS o,
         bool_or(since <= d + INTERVAL 1 DAY AND d + INTERVAL 1 DAY < until) AS c
  FROM days JOIN stuck ON since <= d + INTERVAL 1 DAY AND until > d
  GROUP BY ALL
)
SELECT tenant_id, CAST(d AS DATE) AS day, count(*) FILTER (o) AS opening, count(*) FILTER (c AND NOT o) AS added,
       count(*) FILTER (o AND NOT c) AS cleared, count(*) FILTER (NOT o AND NOT c) AS passed, count(*) FILTER (c) AS closing
FROM per_invoice GROUP BY ALL
"""
