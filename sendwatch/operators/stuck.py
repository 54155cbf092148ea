"""Stuck-invoice filters and the per-seller count behind every report.

An invoice is *stuck* while its ``send_tax_status`` is 3 ("sending to the tax authority"). A report
counts, per seller, the distinct invoice ids that are stuck in a time window. The count is taken
per database and tenant and those two keys are then dropped, so a seller served by two tenants or
two databases yields two report rows, one per database scan.

All filters are plain column predicates, so Parquet receives them as pushed filters and only the
columns a report needs are read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwatch.functions.timecols import hours, ntz

SENDING = 3
LOOKBACK_HOURS = 12
SIGNING_HOURS = 6

SELLER_KEYS = ("seller_tax_code", "seller_legal_name")
REPORT_COLUMNS = ("TaxCode", "SellerLegalName", "SendingInvoice")


def _ts(value: str | datetime | Column) -> Column:
    return value if isinstance(value, Column) else ntz(value)


def with_status(invoices: DataFrame, status: int = SENDING) -> DataFrame:
    """Rows whose send status equals ``status``; a null status never matches."""
    return invoices.where(F.col("send_tax_status") == F.lit(status))


def for_tenant(invoices: DataFrame, tenant_id: str) -> DataFrame:
    return invoices.where(F.col("tenant_id") == F.lit(tenant_id))


def created_recently(invoices: DataFrame, as_of, lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Created at or after ``as_of - lookback``. There is deliberately no upper bound: rows stamped
    after ``as_of`` by a database clock that runs ahead are still counted."""
    return invoices.where(F.col("creation_time") >= _ts(as_of) - hours(lookback_hours))


def created_since(invoices: DataFrame, checkpoint, as_of) -> DataFrame:
    """Created from ``checkpoint`` to ``as_of``, both inclusive (the catch-up window)."""
    return invoices.where(F.col("creation_time").between(_ts(checkpoint), _ts(as_of)))


def signed_before(invoices: DataFrame, as_of, signing_hours: float = SIGNING_HOURS) -> DataFrame:
    """Signed at least ``signing_hours`` before ``as_of``; unsigned rows drop out."""
    return invoices.where(F.col("date_sign") <= _ts(as_of) - hours(signing_hours))


def signed_within(invoices: DataFrame, as_of, signing_hours: float = SIGNING_HOURS) -> DataFrame:
    """Signed within the ``signing_hours`` up to ``as_of``, both ends inclusive."""
    end = _ts(as_of)
    return invoices.where(F.col("date_sign").between(end - hours(signing_hours), end))


def seller_counts(invoices: DataFrame, scope: tuple[str, ...] = ("source_id", "tenant_id")) -> DataFrame:
    """Distinct non-null invoice ids per seller within each ``scope`` group.

    Nulls in any key form their own group; a group whose ids are all null counts 0. Exact repeats
    of a row (overlapping extracts) cannot inflate a distinct count, so no de-duplication pass is
    needed. Spark plans the distinct count as two hash aggregations - first on the keys plus the
    invoice id, then on the keys - so a seller holding a large share of rows is spread over many
    tasks by invoice id before its count is combined.
    """
    keys = [*scope, *SELLER_KEYS]
    return invoices.groupBy(*keys).agg(F.count_distinct("invoice_id").alias("SendingInvoice"))


def report_columns(counts: DataFrame) -> DataFrame:
    """Project counts to the report shape; tenant and database are dropped."""
    return counts.select(
        F.col("seller_tax_code").alias("TaxCode"),
        F.col("seller_legal_name").alias("SellerLegalName"),
        F.col("SendingInvoice").cast("bigint").alias("SendingInvoice"),
    )


def union_results(*counts: DataFrame) -> DataFrame:
    """UNION ALL of report rows, with no de-duplication or re-aggregation."""
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def stuck_report(invoices: DataFrame) -> DataFrame:
    """Stuck invoices per seller, in report shape, over the rows given."""
    return report_columns(seller_counts(with_status(invoices)))
