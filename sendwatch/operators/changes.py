"""Operators over the invoice change feed.

The feed has one row per change of an invoice in its database. Deliveries repeat (the same
``change_seq`` with identical content arrives again later) and arrive out of order, so every
operator first keeps one delivery per change and then orders an invoice's changes by
``(changed_at, change_seq)``, never by arrival.

An invoice is ``(source_id, invoice_id)``. Its history is short (a handful of changes), so windows
partitioned by invoice stay small however skewed sellers or tenants are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INVOICE = ("source_id", "invoice_id")
CHANGE_COLUMNS = (
    "change_seq",
    "source_id",
    "invoice_id",
    "tenant_id",
    "seller_tax_code",
    "seller_legal_name",
    "send_tax_status",
    "creation_time",
    "date_sign",
    "changed_at",
    "received_at",
)
# What ``episodes`` needs of a change.
EPISODE_COLUMNS = (*INVOICE, "change_seq", "changed_at", "send_tax_status", "tenant_id", "seller_tax_code")


def first_deliveries(changes: DataFrame, with_count: bool = False, columns: tuple[str, ...] = CHANGE_COLUMNS) -> DataFrame:
    """One row per ``change_seq``: the copy with the least ``received_at`` (copies are otherwise
    equal), optionally with ``n_deliveries``. Copies are combined map-side before the shuffle, and
    only the given ``columns`` are read and shuffled (``change_seq`` and ``received_at`` always)."""
    others = [c for c in columns if c not in ("change_seq", "received_at")]
    aggs = [F.min(F.struct("received_at", *others)).alias("first")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_deliveries"))
    grouped = changes.groupBy("change_seq").agg(*aggs)
    columns = [F.col("change_seq")] + [F.col(f"first.{c}").alias(c) for c in ("received_at", *others)]
    if with_count:
        columns.append(F.col("n_deliveries"))
    return grouped.select(*columns)


def invoice_order() -> Window:
    return Window.partitionBy(*INVOICE).orderBy("changed_at", "change_seq")


def is_sending(status: Column) -> Column:
    """Status 3; a null status is 'another status'."""
    return F.coalesce(status == F.lit(3), F.lit(False))


def episodes(changes: DataFrame) -> DataFrame:
    """Every interval an invoice spent in sending status.

    An episode starts at a status-3 change whose previous change is absent or has another status,
    and ends at the next change with another status (``end_at``, ``end_status``; null while open).
    ``changes`` must already hold one delivery per change.
    """
    order = invoice_order()
    # The next change with another status is found in descending order as the nearest such row
    # before the current one: a running frame, evaluated incrementally however long the history.
    backwards = Window.partitionBy(*INVOICE).orderBy(F.desc("changed_at"), F.desc("change_seq"))
    sending = is_sending(F.col("send_tax_status"))
    marked = changes.select(
        *INVOICE,
        "change_seq",
        "changed_at",
        "tenant_id",
        "seller_tax_code",
        sending.alias("_s"),
        F.lag(sending).over(order).alias("_prev"),
        F.last(
            F.when(~sending, F.struct(F.col("changed_at").alias("at"), F.col("send_tax_status").alias("status"))),
            ignorenulls=True,
        )
        .over(backwards.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_end"),
    )
    starts = marked.where(F.col("_s") & (F.col("_prev").isNull() | ~F.col("_prev")))
    return starts.select(
        *INVOICE,
        F.col("change_seq").alias("start_seq"),
        F.col("changed_at").alias("start_at"),
        F.col("_end.at").alias("end_at"),
        F.col("_end.status").alias("end_status"),
        "tenant_id",
        "seller_tax_code",
    )


def state_intervals(changes: DataFrame) -> DataFrame:
    """Each change with ``valid_to``: the next change's ``changed_at`` (null for the latest).

    The change is the invoice's state for instants ``t`` with ``changed_at <= t < valid_to``; a
    change tied in ``changed_at`` with a later ``change_seq`` gets an empty interval.
    """
    return changes.withColumn("valid_to", F.lead("changed_at").over(invoice_order()))


def latest_state(changes: DataFrame, keys: tuple[str, ...] = INVOICE) -> DataFrame:
    """One row per invoice: its change with the greatest ``(changed_at, change_seq)``, whatever
    the arrival order. A max over a struct, so it is order-independent and combines map-side.
    ``keys`` may name columns beside the invoice's that follow from it."""
    others = [c for c in CHANGE_COLUMNS if c not in ("changed_at", "change_seq", "received_at", *INVOICE)]
    best = changes.groupBy(*keys).agg(F.max(F.struct("changed_at", "change_seq", *others)).alias("s"))
    return best.select(
        *keys,
        *[F.col(f"s.{c}").alias(c) for c in others],
        F.col("s.changed_at").alias("changed_at"),
        F.col("s.change_seq").alias("change_seq"),
    )


def transitions(changes: DataFrame) -> DataFrame:
    """Consecutive (from_status, to_status) pairs of each invoice, including equal statuses."""
    order = invoice_order()
    paired = changes.select(
        F.lag("send_tax_status").over(order).alias("from_status"),
        F.col("send_tax_status").alias("to_status"),
        F.lag("change_seq").over(order).alias("_prev"),
    )
    return paired.where(F.col("_prev").isNotNull()).drop("_prev")
