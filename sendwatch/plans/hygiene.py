"""Data-quality and profile jobs over the landed ``invoices`` table.

The landed copy is dirty by nature: overlapping extracts repeat rows, tenants served by both the
shared and a dedicated database land twice, names drift, clocks disagree. These jobs measure that,
clean it where a clean copy is wanted, and profile stuck invoices for dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.text import normalize_name, tax_code_problem
from sendwatch.functions.timecols import delta_seconds, ntz, whole_seconds
from sendwatch.operators.stats import exact_lower_median
from sendwatch.operators.stuck import with_status
from sendwatch.runtime import new_run_dir
from sendwatch.sources.tables import read_table

AS_OF = "2024-10-01 00:00:00"
MONTH_START = "2024-09-01 00:00:00"
MONTH_END = "2024-10-01 00:00:00"


def distinct_rows(invoices: DataFrame) -> DataFrame:
    """Rows identical in all columns counted once (overlapping extracts)."""
    return invoices.dropDuplicates()


def sign_before_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database and tenant, invoices signed before they were created (clock or entry fault)."""
    rows = read_table(spark, data_dir, "invoices").where(F.col("date_sign") < F.col("creation_time"))
    return (
        distinct_rows(rows)
        .groupBy("source_id", "tenant_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(whole_seconds(F.col("date_sign"), F.col("creation_time"))).alias("worst_gap_seconds"),
        )
    )


SIGN_BEFORE_CREATION_SQL = """
SELECT source_id, tenant_id, count(*) AS n_rows,
       max(CAST(floor(epoch(creation_time) - epoch(date_sign)) AS BIGINT)) AS worst_gap_seconds
FROM (SELECT DISTINCT * FROM invoices) WHERE date_sign < creation_time
GROUP BY source_id, tenant_id
"""


def dedupe_rows(invoices: DataFrame) -> DataFrame:
    """One row per (source_id, invoice_id) for rows with an id.

    The kept row has the greatest creation_time, then date_sign, then send_tax_status (nulls
    lowest); ``n_copies`` counts the input rows of the key. A single hash aggregation with a
    ``max`` over a struct, so copies of a key are combined map-side before the shuffle.
    """
    keyed = invoices.where(F.col("invoice_id").isNotNull())
    best = keyed.groupBy("source_id", "invoice_id").agg(
        F.max(
            F.struct(
                "creation_time",
                "date_sign",
                "send_tax_status",
                "tenant_id",
                "seller_tax_code",
                "seller_legal_name",
            )
        ).alias("row"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return best.select(
        "source_id",
        "invoice_id",
        "row.tenant_id",
        "row.seller_tax_code",
        "row.seller_legal_name",
        "row.send_tax_status",
        "row.creation_time",
        "row.date_sign",
        "n_copies",
    )


def dedupe_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean landed copy, one row per database and invoice id, written partitioned by source_id;
    rows without an id are set aside in a quarantine table. Returns the clean table as written."""
    out = out_dir or new_run_dir(spark, "dedupe_invoices")
    invoices = read_table(spark, data_dir, "invoices")
    invoices.where(F.col("invoice_id").isNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    # Range partitioning by (database, invoice) gives each task a contiguous slice: about one
    # file per task, and a database holding most rows is spread over many tasks.
    clean_rows = dedupe_rows(invoices).repartitionByRange("source_id", "invoice_id")
    clean_rows.write.mode("overwrite").partitionBy("source_id").parquet(f"{out}/clean")
    clean = spark.read.schema(clean_rows.schema).parquet(f"{out}/clean")
    return clean.select(
        "source_id",
        "invoice_id",
        "tenant_id",
        "seller_tax_code",
        "seller_legal_name",
        "send_tax_status",
        "creation_time",
        "date_sign",
        "n_copies",
    )


DEDUPE_INVOICES_SQL = """
SELECT source_id, invoice_id, r.tenant_id, r.seller_tax_code, r.seller_legal_name, r.send_tax_status,
       r.creation_time, r.date_sign, n_copies
FROM (
  SELECT source_id, invoice_id, count(*) AS n_copies,
         arg_max(struct_pack(tenant_id, seller_tax_code, seller_legal_name, send_tax_status,
                             creation_time, date_sign), k) AS r
  FROM (SELECT *, (creation_time, coalesce(epoch_us(date_sign), -9223372036854775807),
                   coalesce(send_tax_status, -2147483647), tenant_id,
                   coalesce(seller_tax_code, ''), coalesce(seller_legal_name, '')) AS k
        FROM invoices WHERE invoice_id IS NOT NULL)
  GROUP BY source_id, invoice_id
)
"""


def cross_source_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids landed from two or more databases (their sellers appear twice in reports)."""
    rows = read_table(spark, data_dir, "invoices").where(F.col("invoice_id").isNotNull())
    per_id = rows.groupBy("invoice_id").agg(
        F.sort_array(F.collect_set("source_id")).alias("sources"),
        F.sort_array(F.collect_set("tenant_id")).alias("tenants"),
        F.max(F.coalesce(F.col("send_tax_status") == 3, F.lit(False))).alias("stuck_anywhere"),
    )
    return per_id.where(F.size("sources") >= 2)


def tax_code_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seller tax codes that are not 10 digits with an optional 3-digit branch, with row counts.

    Rows carrying an invalid code are written to a quarantine table.
    """
    out = out_dir or new_run_dir(spark, "tax_code_validation")
    rows = read_table(spark, data_dir, "invoices").withColumn("problem", tax_code_problem(F.col("seller_tax_code")))
    invalid = rows.where(F.col("problem").isNotNull())
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    return invalid.groupBy("seller_tax_code", "problem").agg(F.count(F.lit(1)).alias("n_rows"))


TAX_CODE_VALIDATION_SQL = """
SELECT seller_tax_code,
       CASE WHEN seller_tax_code IS NULL THEN 'null'
            WHEN regexp_full_match(trim(seller_tax_code, ' '), '[0-9]{10}(-[0-9]{3})?') THEN 'padded'
            ELSE 'format' END AS problem,
       count(*) AS n_rows
FROM invoices
WHERE seller_tax_code IS NULL OR NOT regexp_full_match(seller_tax_code, '[0-9]{10}(-[0-9]{3})?')
GROUP BY 1, 2
"""


def seller_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax codes seen under two or more exact legal names, with each variant's rows and dates."""
    rows = read_table(spark, data_dir, "invoices").where(
        F.col("seller_tax_code").isNotNull() & F.col("seller_legal_name").isNotNull()
    )
    pairs = rows.groupBy("seller_tax_code", "seller_legal_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("creation_time").alias("first_seen"),
        F.max("creation_time").alias("last_seen"),
    )
    # After the aggregation a code has one row per spelling, so this window is small per code.
    names = pairs.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("seller_tax_code")))
    return names.where(F.col("n_names") >= 2)


SELLER_NAME_VARIANTS_SQL = """
WITH pairs AS (
  SELECT seller_tax_code, seller_legal_name, count(*) AS n_rows,
         min(creation_time) AS first_seen, max(creation_time) AS last_seen
  FROM invoices WHERE seller_tax_code IS NOT NULL AND seller_legal_name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY seller_tax_code) AS n_names FROM pairs) WHERE n_names >= 2
"""


def seller_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per tax code: the most used normalised spelling (NFC, upper case,
    single spaces), ties to the most recently used, then the smallest."""
    rows = read_table(spark, data_dir, "invoices").where(
        F.col("seller_tax_code").isNotNull() & F.col("seller_legal_name").isNotNull()
    )
    raw = rows.groupBy("seller_tax_code", "seller_legal_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("creation_time").alias("latest")
    )
    forms = (
        raw.withColumn("form", normalize_name(F.col("seller_legal_name")))
        .groupBy("seller_tax_code", "form")
        .agg(F.sum("n").alias("n"), F.max("latest").alias("latest"), F.count(F.lit(1)).alias("n_raw"))
    )
    order = Window.partitionBy("seller_tax_code").orderBy(F.desc("n"), F.desc("latest"), F.asc("form"))
    per_code = Window.partitionBy("seller_tax_code")
    ranked = forms.select(
        "seller_tax_code",
        "form",
        F.row_number().over(order).alias("rank"),
        F.count(F.lit(1)).over(per_code).alias("n_forms"),
        F.sum("n_raw").over(per_code).alias("n_raw"),
    )
    return ranked.where(F.col("rank") == 1).select(
        "seller_tax_code",
        F.col("form").alias("canonical_name"),
        F.col("n_forms").cast("bigint"),
        F.col("n_raw").cast("bigint"),
    )


def sellers_multi_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax codes invoicing under two or more tenants, with their tenants and row counts."""
    rows = read_table(spark, data_dir, "invoices").where(F.col("seller_tax_code").isNotNull())
    per_code = rows.groupBy("seller_tax_code").agg(
        F.sort_array(F.collect_set("tenant_id")).alias("tenants"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("send_tax_status") == 3, 1)).alias("stuck_rows"),
    )
    return per_code.where(F.size("tenants") >= 2)


def tenant_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and day: invoices created, stuck, unsigned, and the stuck share."""
    rows = distinct_rows(read_table(spark, data_dir, "invoices"))
    daily = rows.groupBy("tenant_id", F.to_date("creation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("send_tax_status") == 3, 1)).alias("n_stuck"),
        F.count(F.when(F.col("date_sign").isNull(), 1)).alias("n_unsigned"),
    )
    return daily.withColumn("stuck_share", F.col("n_stuck") / F.col("n_rows"))


TENANT_ACTIVITY_DAILY_SQL = """
SELECT tenant_id, CAST(creation_time AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE send_tax_status = 3) AS n_stuck,
       count(*) FILTER (WHERE date_sign IS NULL) AS n_unsigned,
       count(*) FILTER (WHERE send_tax_status = 3) / count(*) AS stuck_share
FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1, 2
"""


def hourly_stuck_profile(
    spark: SparkSession, data_dir: str, start: str = MONTH_START, end: str = MONTH_END
) -> DataFrame:
    """Per database and hour of day, rows created and rows stuck, over ``[start, end)``."""
    rows = read_table(spark, data_dir, "invoices").where(
        (F.col("creation_time") >= ntz(start)) & (F.col("creation_time") < ntz(end))
    )
    return (
        distinct_rows(rows)
        .groupBy("source_id", F.hour("creation_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("send_tax_status") == 3, 1)).alias("n_stuck"),
        )
    )


HOURLY_STUCK_PROFILE_SQL = """
SELECT source_id, CAST(hour(creation_time) AS INTEGER) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE send_tax_status = 3) AS n_stuck
FROM (SELECT DISTINCT * FROM invoices)
WHERE creation_time >= TIMESTAMP '2024-09-01 00:00:00' AND creation_time < TIMESTAMP '2024-10-01 00:00:00'
GROUP BY 1, 2
"""


def seller_daily_stuck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and day, stuck invoices created that day and the 7-day moving total."""
    stuck = with_status(read_table(spark, data_dir, "invoices")).where(F.col("invoice_id").isNotNull())
    first = stuck.groupBy("source_id", "invoice_id").agg(
        F.min(F.struct("creation_time", "seller_tax_code")).alias("first")
    )
    daily = first.groupBy(
        F.col("first.seller_tax_code").alias("seller_tax_code"),
        F.to_date("first.creation_time").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n_stuck"))
    # One row per code and day after the aggregation: the window holds a code's days only.
    week = (
        Window.partitionBy("seller_tax_code")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("total_7d", F.sum("n_stuck").over(week).cast("bigint"))


SELLER_DAILY_STUCK_SQL = """
WITH inv AS (
  SELECT source_id, invoice_id, arg_min(struct_pack(seller_tax_code), (creation_time, coalesce(seller_tax_code, ''))).seller_tax_code AS seller_tax_code,
         CAST(min(creation_time) AS DATE) AS day
  FROM invoices WHERE send_tax_status = 3 AND invoice_id IS NOT NULL GROUP BY 1, 2
), daily AS (SELECT seller_tax_code, day, count(*) AS n_stuck FROM inv GROUP BY 1, 2)
SELECT a.seller_tax_code, a.day, a.n_stuck,
       (SELECT sum(b.n_stuck) FROM daily b
        WHERE b.seller_tax_code IS NOT DISTINCT FROM a.seller_tax_code
          AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day) AS total_7d
FROM daily a
"""


def future_dated_invoices(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per database, rows created after the run time (a database clock ahead of the monitor)."""
    rows = read_table(spark, data_dir, "invoices").where(F.col("creation_time") > ntz(as_of))
    return (
        distinct_rows(rows)
        .groupBy("source_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("send_tax_status") == 3, 1)).alias("n_stuck"),
            F.max(whole_seconds(ntz(as_of), F.col("creation_time"))).alias("max_ahead_seconds"),
        )
    )


FUTURE_DATED_INVOICES_SQL = """
SELECT source_id, count(*) AS n_rows, count(*) FILTER (WHERE send_tax_status = 3) AS n_stuck,
       max(CAST(floor(epoch(creation_time) - epoch(TIMESTAMP '2024-10-01 00:00:00')) AS BIGINT)) AS max_ahead_seconds
FROM (SELECT DISTINCT * FROM invoices) WHERE creation_time > TIMESTAMP '2024-10-01 00:00:00'
GROUP BY source_id
"""


def sign_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, seconds from creation to signature: count, mean, lower median and worst."""
    rows = distinct_rows(read_table(spark, data_dir, "invoices").where(F.col("date_sign").isNotNull()))
    delays = rows.select("tenant_id", delta_seconds(F.col("creation_time"), F.col("date_sign")).alias("delay"))
    delays = delays.where(F.col("delay") >= 0)
    stats = delays.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_s"), F.max("delay").alias("max_s")
    )
    median = exact_lower_median(delays, "tenant_id", "delay").withColumnRenamed("median", "median_s")
    return stats.join(median, "tenant_id").select("tenant_id", "n", "mean_s", "median_s", "max_s")


SIGN_LATENCY_STATS_SQL = """
WITH d AS (
  SELECT tenant_id, (epoch_us(date_sign) - epoch_us(creation_time)) / 1e6 AS delay
  FROM (SELECT DISTINCT * FROM invoices) WHERE date_sign IS NOT NULL
)
SELECT tenant_id, count(*) AS n, avg(delay) AS mean_s,
       quantile_disc(delay, 0.5) AS median_s, max(delay) AS max_s
FROM d WHERE delay >= 0 GROUP BY tenant_id
"""


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per database: how fresh its landed invoices are at ``as_of`` - the latest creation time
    not after ``as_of``, its lag in hours, rows created in the last 24 hours and rows stamped in
    the future. A database whose extract stalled shows a growing lag and no recent rows."""
    rows = distinct_rows(read_table(spark, data_dir, "invoices"))
    now = ntz(as_of)
    past = F.when(F.col("creation_time") <= now, F.col("creation_time"))
    stats = rows.groupBy("source_id").agg(
        F.max(past).alias("last_created"),
        F.count(F.when((F.col("creation_time") > now - F.expr("INTERVAL 24 HOURS")) & (F.col("creation_time") <= now), 1)).alias("rows_last_24h"),
        F.count(F.when(F.col("creation_time") > now, 1)).alias("future_rows"),
    )
    return stats.select(
        "source_id",
        "last_created",
        (delta_seconds(F.col("last_created"), now) / 3600.0).alias("lag_hours"),
        "rows_last_24h",
        "future_rows",
    )


SOURCE_FRESHNESS_SQL = """
SELECT source_id,
       max(creation_time) FILTER (WHERE creation_time <= TIMESTAMP '2024-10-01 00:00:00') AS last_created,
       (epoch_us(TIMESTAMP '2024-10-01 00:00:00')
        - epoch_us(max(creation_time) FILTER (WHERE creation_time <= TIMESTAMP '2024-10-01 00:00:00'))) / 3600e6 AS lag_hours,
       count(*) FILTER (WHERE creation_time > TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 24 HOUR
                          AND creation_time <= TIMESTAMP '2024-10-01 00:00:00') AS rows_last_24h,
       count(*) FILTER (WHERE creation_time > TIMESTAMP '2024-10-01 00:00:00') AS future_rows
FROM (SELECT DISTINCT * FROM invoices) GROUP BY source_id
"""


CROSS_SOURCE_INVOICES_SQL = """
SELECT invoice_id, list_sort(list_distinct(list(source_id))) AS sources,
       list_sort(list_distinct(list(tenant_id))) AS tenants,
       bool_or(coalesce(send_tax_status = 3, false)) AS stuck_anywhere
FROM invoices WHERE invoice_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT source_id) >= 2
"""

SELLERS_MULTI_TENANT_SQL = """
SELECT seller_tax_code, list_sort(list_distinct(list(tenant_id))) AS tenants, count(*) AS n_rows,
       count(*) FILTER (WHERE send_tax_status = 3) AS stuck_rows
FROM invoices WHERE seller_tax_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT tenant_id) >= 2
"""

SELLER_CANONICAL_NAMES_SQL = r"""
WITH r AS (
  SELECT seller_tax_code, seller_legal_name, count(*) AS n, max(creation_time) AS latest
  FROM invoices WHERE seller_tax_code IS NOT NULL AND seller_legal_name IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT *, trim(regexp_replace(upper(nfc_normalize(seller_legal_name)), '\s+', ' ', 'g'), ' ') AS form FROM r
), g AS (
  SELECT seller_tax_code, form, sum(n) AS n, max(latest) AS latest, count(*) AS n_raw FROM f GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seller_tax_code ORDER BY n DESC, latest DESC, form) AS rk,
         count(*) OVER (PARTITION BY seller_tax_code) AS n_forms,
         sum(n_raw) OVER (PARTITION BY seller_tax_code) AS total_raw
  FROM g
)
SELECT seller_tax_code, form AS canonical_name, n_forms, CAST(total_raw AS BIGINT) AS n_raw FROM ranked WHERE rk = 1
"""


def tenant_stuck_share_alerts(
    spark: SparkSession, data_dir: str, margin: float = 0.2, min_rows: int = 20, trailing_days: int = 28
) -> DataFrame:
    """Tenant-days whose stuck share jumps above the tenant's own trailing share.

    Per tenant and creation day (rows identical in all columns counted once): ``stuck_share`` =
    stuck rows / rows; ``trailing_share`` = the same ratio over the ``trailing_days`` days before.
    A day is flagged when it has at least ``min_rows`` rows and its share exceeds the trailing
    share by ``margin`` or more. The range window holds one row per tenant and day.
    """
    daily = tenant_activity_daily(spark, data_dir)
    before = Window.partitionBy("tenant_id").orderBy(F.unix_date("day")).rangeBetween(-trailing_days, -1)
    trailing = daily.select(
        "tenant_id",
        "day",
        "n_rows",
        "n_stuck",
        "stuck_share",
        (F.sum("n_stuck").over(before) / F.sum("n_rows").over(before)).alias("trailing_share"),
    )
    return trailing.where(
        (F.col("n_rows") >= min_rows)
        & F.col("trailing_share").isNotNull()
        & (F.col("stuck_share") >= F.col("trailing_share") + F.lit(margin))
    )


TENANT_STUCK_SHARE_ALERTS_SQL = """
WITH d AS (
  SELECT tenant_id, CAST(creation_time AS DATE) AS day, count(*) AS n_rows,
         count(*) FILTER (WHERE send_tax_status = 3) AS n_stuck
  FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1, 2
), t AS (
  SELECT *, n_stuck / n_rows AS stuck_share,
         sum(n_stuck) OVER w / sum(n_rows) OVER w AS trailing_share
  FROM d WINDOW w AS (PARTITION BY tenant_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT tenant_id, day, n_rows, n_stuck, stuck_share, trailing_share FROM t
WHERE n_rows >= 20 AND trailing_share IS NOT NULL AND stuck_share >= trailing_share + 0.2
"""
