"""Stuck-invoice reports over the landed ``invoices`` table.

Each job takes ``(spark, data_dir)`` plus its time parameters and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables registered under their own
names; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.text import VALID_TAX_CODE
from sendwatch.functions.timecols import delta_seconds, ntz
from sendwatch.operators.joins import single_row, with_scalars
from sendwatch.operators.stuck import (
    created_recently,
    created_since,
    seller_counts,
    signed_before,
    signed_within,
    stuck_report,
    with_status,
)
from sendwatch.sources.tables import read_table

AS_OF = "2024-10-01 00:00:00"
CHECKPOINT = "2024-09-28 06:00:00"


def stuck_recent(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stuck invoices per seller created in the 12 hours before ``as_of`` (no upper bound)."""
    return stuck_report(created_recently(read_table(spark, data_dir, "invoices"), as_of))


STUCK_RECENT_SQL = """
SELECT seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3 AND creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR
GROUP BY source_id, tenant_id, seller_tax_code, seller_legal_name
"""


def stuck_catchup(
    spark: SparkSession, data_dir: str, checkpoint: str = CHECKPOINT, as_of: str = AS_OF
) -> DataFrame:
    """Stuck invoices per seller created between a checkpoint and ``as_of``, both inclusive."""
    return stuck_report(created_since(read_table(spark, data_dir, "invoices"), checkpoint, as_of))


STUCK_CATCHUP_SQL = """
SELECT seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3
  AND creation_time BETWEEN TIMESTAMP '2024-09-28 06:00:00' AND TIMESTAMP '2024-10-01 00:00:00'
GROUP BY source_id, tenant_id, seller_tax_code, seller_legal_name
"""


def stuck_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stuck invoices per seller over all time."""
    return stuck_report(read_table(spark, data_dir, "invoices"))


STUCK_BACKLOG_SQL = """
SELECT seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3
GROUP BY source_id, tenant_id, seller_tax_code, seller_legal_name
"""


def stuck_signed_before(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stuck invoices per seller signed at least 6 hours before ``as_of``."""
    return stuck_report(signed_before(read_table(spark, data_dir, "invoices"), as_of))


STUCK_SIGNED_BEFORE_SQL = """
SELECT seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3 AND date_sign <= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 6 HOUR
GROUP BY source_id, tenant_id, seller_tax_code, seller_legal_name
"""


def stuck_signed_within(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stuck invoices per seller signed within the 6 hours up to ``as_of`` (the hourly check)."""
    return stuck_report(signed_within(read_table(spark, data_dir, "invoices"), as_of))


STUCK_SIGNED_WITHIN_SQL = """
SELECT seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3
  AND date_sign BETWEEN TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 6 HOUR AND TIMESTAMP '2024-10-01 00:00:00'
GROUP BY source_id, tenant_id, seller_tax_code, seller_legal_name
"""


def busiest_tenant(invoices: DataFrame) -> DataFrame:
    """One row: the tenant with the most invoice rows, ties to the smallest id."""
    per_tenant = invoices.groupBy("tenant_id").count()
    return per_tenant.orderBy(F.desc("count"), F.asc("tenant_id")).limit(1).select("tenant_id")


def stuck_for_tenant(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The flagship count for one tenant (here the tenant with the most rows), keeping tenant and
    database in the output as the per-tenant scan does."""
    invoices = read_table(spark, data_dir, "invoices")
    tenant = single_row(busiest_tenant(invoices))
    scoped = created_recently(with_status(invoices), as_of).join(tenant, "tenant_id", "left_semi")
    counts = seller_counts(scoped)
    return counts.select(
        "tenant_id",
        "source_id",
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        F.col("SendingInvoice").cast("bigint"),
    )


STUCK_FOR_TENANT_SQL = """
WITH t AS (
  SELECT tenant_id FROM invoices GROUP BY tenant_id ORDER BY count(*) DESC, tenant_id LIMIT 1
)
SELECT tenant_id, source_id, seller_tax_code AS TaxCode, seller_legal_name AS SellerLegalName,
       count(DISTINCT invoice_id) AS SendingInvoice
FROM invoices
WHERE send_tax_status = 3 AND creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR
  AND tenant_id IN (SELECT tenant_id FROM t)
GROUP BY tenant_id, source_id, seller_tax_code, seller_legal_name
"""


def stuck_per_source(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per database: stuck invoices in the lookback, tenants and sellers affected, oldest one."""
    rows = created_recently(with_status(read_table(spark, data_dir, "invoices")), as_of)
    return rows.groupBy("source_id").agg(
        F.count_distinct("invoice_id").alias("stuck_invoices"),
        F.count_distinct("tenant_id").alias("tenants"),
        F.count_distinct("seller_tax_code").alias("sellers"),
        F.min("creation_time").alias("oldest"),
    )


STUCK_PER_SOURCE_SQL = """
SELECT source_id, count(DISTINCT invoice_id) AS stuck_invoices, count(DISTINCT tenant_id) AS tenants,
       count(DISTINCT seller_tax_code) AS sellers, min(creation_time) AS oldest
FROM invoices
WHERE send_tax_status = 3 AND creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR
GROUP BY source_id
"""

# Age bands for stuck invoices: (label, lower bound in hours, inclusive). 'future' is age < 0.
AGE_BANDS = (
    ("0-1h", 0),
    ("1-6h", 1),
    ("6-12h", 6),
    ("12-24h", 12),
    ("1-3d", 24),
    ("3-7d", 72),
    ("7d+", 168),
)


def age_band(age_seconds):
    band = F.when(age_seconds < 0, F.lit("future"))
    for (label, low), (_, high) in zip(AGE_BANDS, AGE_BANDS[1:]):
        band = band.when(age_seconds < high * 3600, F.lit(label))
    return band.otherwise(F.lit(AGE_BANDS[-1][0]))


def stuck_age_buckets(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per tenant, stuck invoices by how long they have waited at ``as_of``, in fixed bands."""
    rows = with_status(read_table(spark, data_dir, "invoices")).where(F.col("invoice_id").isNotNull())
    first = rows.groupBy("source_id", "invoice_id").agg(
        F.min(F.struct("creation_time", "tenant_id")).alias("first")
    )
    aged = first.select(
        F.col("first.tenant_id").alias("tenant_id"),
        age_band(delta_seconds(F.col("first.creation_time"), ntz(as_of))).alias("band"),
    )
    return aged.groupBy("tenant_id", "band").agg(F.count(F.lit(1)).alias("invoices"))


STUCK_AGE_BUCKETS_SQL = """
WITH inv AS (
  SELECT source_id, invoice_id, arg_min(tenant_id, creation_time) AS tenant_id,
         epoch(TIMESTAMP '2024-10-01 00:00:00') - epoch(min(creation_time)) AS age
  FROM invoices WHERE send_tax_status = 3 AND invoice_id IS NOT NULL
  GROUP BY source_id, invoice_id
)
SELECT tenant_id,
       CASE WHEN age < 0 THEN 'future' WHEN age < 3600 THEN '0-1h' WHEN age < 6*3600 THEN '1-6h'
            WHEN age < 12*3600 THEN '6-12h' WHEN age < 24*3600 THEN '12-24h'
            WHEN age < 72*3600 THEN '1-3d' WHEN age < 168*3600 THEN '3-7d' ELSE '7d+' END AS band,
       count(*) AS invoices
FROM inv GROUP BY 1, 2
"""


def unsigned_sending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices in sending status that were never signed, one row per database and invoice."""
    rows = with_status(read_table(spark, data_dir, "invoices")).where(F.col("date_sign").isNull())
    latest = rows.groupBy("source_id", "invoice_id").agg(
        F.max(F.struct("creation_time", "tenant_id", "seller_tax_code")).alias("row")
    )
    return latest.select(
        "source_id",
        "invoice_id",
        F.col("row.tenant_id").alias("tenant_id"),
        F.col("row.seller_tax_code").alias("seller_tax_code"),
        F.col("row.creation_time").alias("creation_time"),
    )


def branch_rollup(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stuck invoices in the lookback rolled up from branch codes to the main 10-digit code."""
    rows = created_recently(with_status(read_table(spark, data_dir, "invoices")), as_of).where(
        F.col("seller_tax_code").rlike(VALID_TAX_CODE)
    )
    return (
        rows.withColumn("main_code", F.substring("seller_tax_code", 1, 10))
        .groupBy("main_code")
        .agg(
            F.count_distinct("source_id", "invoice_id").alias("stuck_invoices"),
            F.sort_array(F.collect_set("seller_tax_code")).alias("branches"),
            F.count_distinct("tenant_id").alias("tenants"),
        )
    )


def top_stuck_sellers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` tax codes with the most stuck invoices, with their share of all stuck ones."""
    stuck = with_status(read_table(spark, data_dir, "invoices")).where(F.col("invoice_id").isNotNull())
    pairs = stuck.select("source_id", "invoice_id", "seller_tax_code").distinct()
    total = pairs.select("source_id", "invoice_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    per_code = (
        pairs.where(F.col("seller_tax_code").isNotNull())
        .groupBy("seller_tax_code")
        .agg(F.count_distinct("source_id", "invoice_id").alias("stuck_invoices"))
    )
    # A top-k report: Spark keeps the best ``top`` rows per partition and merges them.
    best = per_code.orderBy(F.desc("stuck_invoices"), F.asc("seller_tax_code")).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("stuck_invoices"), F.asc("seller_tax_code"))).cast("int"),
    )
    return with_scalars(ranked, total).select(
        "rank",
        "seller_tax_code",
        "stuck_invoices",
        (F.col("stuck_invoices") / F.col("total")).alias("share"),
    )


TOP_STUCK_SELLERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT source_id, invoice_id, seller_tax_code FROM invoices
  WHERE send_tax_status = 3 AND invoice_id IS NOT NULL
), total AS (SELECT count(*) AS n FROM (SELECT DISTINCT source_id, invoice_id FROM pairs)),
per_code AS (
  SELECT seller_tax_code, count(DISTINCT (source_id, invoice_id)) AS stuck_invoices
  FROM pairs WHERE seller_tax_code IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY stuck_invoices DESC, seller_tax_code) AS INTEGER) AS rank,
       seller_tax_code, stuck_invoices, stuck_invoices / (SELECT n FROM total) AS share
FROM per_code ORDER BY rank LIMIT 20
"""


# DataSketches HLL log2 of register count: about 0.8% relative standard error on large days, and
# small days stay exact inside the sketch's coupon list.
HLL_LG_K = 14


def approx_distinct_sellers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation day: approximate distinct sellers with stuck invoices (a mergeable HLL
    sketch, cheap at fleet scale) and the exact number of such rows."""
    rows = with_status(read_table(spark, data_dir, "invoices")).where(F.col("seller_tax_code").isNotNull())
    return rows.groupBy(F.to_date("creation_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seller_tax_code", HLL_LG_K)).cast("double").alias("sellers_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


UNSIGNED_SENDING_SQL = """
SELECT source_id, invoice_id, r.tenant_id, r.seller_tax_code, r.creation_time
FROM (
  SELECT source_id, invoice_id,
         arg_max(struct_pack(tenant_id, seller_tax_code, creation_time),
                 (creation_time, tenant_id, coalesce(seller_tax_code, ''))) AS r
  FROM invoices WHERE send_tax_status = 3 AND date_sign IS NULL GROUP BY 1, 2
)
"""

BRANCH_ROLLUP_SQL = """
SELECT substr(seller_tax_code, 1, 10) AS main_code,
       count(DISTINCT (source_id, invoice_id)) FILTER (WHERE invoice_id IS NOT NULL) AS stuck_invoices,
       list_sort(list_distinct(list(seller_tax_code))) AS branches,
       count(DISTINCT tenant_id) AS tenants
FROM invoices
WHERE send_tax_status = 3 AND creation_time >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR
  AND regexp_full_match(seller_tax_code, '[0-9]{10}(-[0-9]{3})?')
GROUP BY 1
"""
