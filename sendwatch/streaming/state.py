"""Stateful streaming jobs over the change feed, built on ``foreachBatch``.

Every micro-batch writes its results to folders chosen by its batch id and overwrites them if
the batch is run again after a failure, so a restart from the checkpoint neither loses nor
duplicates anything (the engine re-runs an uncommitted batch with the same id and rows).

* ``dedupe_change_feed`` lands each change once, its first delivery, and counts deliveries.
* ``invoice_snapshot_upsert`` merges the feed into a current-state table, one row per invoice,
  where a late older change never overwrites a newer one.
* ``monitor_changes`` keeps the latest state of each invoice still inside the lookback and
  writes, per batch, the sellers whose invoices are stuck now.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.functions.timecols import hours, instant, ntz
from sendwatch.operators.changes import CHANGE_COLUMNS, INVOICE, first_deliveries, latest_state
from sendwatch.operators.stuck import LOOKBACK_HOURS, report_columns, seller_counts
from sendwatch.runtime import new_run_dir
from sendwatch.plans.changes import INVOICE_SNAPSHOT_SQL
from sendwatch.sources.tables import SCHEMAS, read_table
from sendwatch.streaming.buckets import BucketTable
from sendwatch.streaming.feed import change_stream, run_to_end, table_stream_path

AS_OF = "2024-10-01 00:00:00"
# Clean changes are stored in blocks of change_seq, so looking up a batch's sequence numbers
# touches only the blocks they fall in (dynamic partition pruning on the block column).
SEQ_BLOCK = 1_000_000
LANDED_SCHEMA = f"{SCHEMAS['invoice_changes']}, batch_id int, seq_block bigint"
STATE_COLUMNS = (
    "source_id",
    "invoice_id",
    "tenant_id",
    "seller_tax_code",
    "seller_legal_name",
    "send_tax_status",
    "creation_time",
    "date_sign",
    "changed_at",
    "change_seq",
)


STATE_SCHEMA = (
    "source_id string, invoice_id string, tenant_id string, seller_tax_code string, seller_legal_name string, "
    "send_tax_status int, creation_time timestamp_ntz, date_sign timestamp_ntz, changed_at timestamp, change_seq bigint"
)


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return change_stream(spark, table_stream_path(data_dir, "invoice_changes"), max_files_per_trigger)


# --- exactly-once landing ----------------------------------------------------------------------


def land_first_deliveries(batch: DataFrame, batch_id: int, out: str) -> None:
    """One micro-batch: append changes that no earlier batch landed from an equally early delivery;
    record delivery counts."""
    spark = batch.sparkSession
    firsts = first_deliveries(batch, with_count=True).withColumn("seq_block", F.floor(F.col("change_seq") / SEQ_BLOCK))
    firsts = firsts.persist()
    landed = _read_or_none(spark, f"{out}/clean", LANDED_SCHEMA)
    fresh = firsts
    if landed is not None:
        keys = firsts.select("seq_block", "change_seq")
        # A semi-join from the landed table to this batch's keys lets Spark prune the landed
        # table to the seq_block partitions the batch touches; the anti-join then runs on that.
        before = landed.where(F.col("batch_id") < batch_id).join(keys, ["seq_block", "change_seq"], "left_semi")
        seen = before.select("seq_block", "change_seq", F.col("received_at").alias("landed_at"))
        fresh = firsts.join(
            seen,
            (firsts["seq_block"] == seen["seq_block"])
            & (firsts["change_seq"] == seen["change_seq"])
            & (seen["landed_at"] <= firsts["received_at"]),
            "left_anti",
        )
    (
        fresh.drop("n_deliveries")
        .write.mode("overwrite")
        .partitionBy("seq_block")
        .parquet(f"{out}/clean/batch_id={batch_id}")
    )
    firsts.select("change_seq", "n_deliveries").write.mode("overwrite").parquet(f"{out}/deliveries/batch_id={batch_id}")
    firsts.unpersist()


def dedupe_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land the change feed exactly once (first delivery of each change_seq) and return it with
    the number of deliveries of each change."""
    out = out_dir or new_run_dir(spark, "dedupe_change_feed")
    run_to_end(
        lambda: _stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: land_first_deliveries(df, batch_id, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    # A change is landed again when an earlier delivery of it turns up in a later batch.
    landed = _read_or_none(spark, f"{out}/clean", LANDED_SCHEMA)
    if landed is None:  # no change has ever arrived
        return spark.createDataFrame([], f"{SCHEMAS['invoice_changes']}, n_deliveries bigint")
    clean = first_deliveries(landed)
    counts = spark.read.schema("change_seq bigint, n_deliveries bigint").parquet(f"{out}/deliveries")
    deliveries = counts.groupBy("change_seq").agg(
        F.sum("n_deliveries").cast("bigint").alias("n_deliveries")
    )
    return clean.join(deliveries, "change_seq").select(*CHANGE_COLUMNS, "n_deliveries")


# --- current-state table -----------------------------------------------------------------------


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` (changes) merged into ``current`` (state rows): per invoice the row
    with the greatest (changed_at, change_seq) wins, whichever side and order it came from."""
    candidates = latest_state(incoming).select(*STATE_COLUMNS)
    if current is not None:
        candidates = candidates.unionByName(current.select(*STATE_COLUMNS))
    return latest_state(candidates).select(*STATE_COLUMNS)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keep=None) -> DataFrame:
    """Merge this batch into the table at ``path``, one row per invoice, and return the whole table.

    Only hash buckets that the batch has invoices of are read and rewritten. ``keep`` optionally filters
    their merged rows (eviction).
    """
    table = BucketTable(batch.sparkSession, path, STATE_SCHEMA)
    slots = table.slots(batch_id - 1)
    touched = table.touched(batch)
    stored = table.rows({b: s for b, s in slots.items() if b in touched})
    merged = latest_state(table.spread(batch.select(*STATE_COLUMNS).unionByName(stored)), ("slice", *INVOICE))
    if keep is not None:
        merged = merged.where(keep)
    merged = merged.persist()
    now = table.replace(merged, touched, slots, batch_id)
    table.finish(batch_id)
    merged.unpersist()
    return table.rows(now)


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as the last batch left it."""
    return BucketTable(spark, path, STATE_SCHEMA).current()


def invoice_snapshot_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the change feed into a current-state table, one row per database and invoice;
    late older changes never overwrite newer ones. Returns the table after the feed is read.

    Each micro-batch rewrites only the hash buckets it has invoices of. No state is kept besides the
    table.
    """
    out = out_dir or new_run_dir(spark, "invoice_snapshot_upsert")
    table = f"{out}/snapshot"
    run_to_end(
        lambda: _stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, table))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return current_table(spark, table)


# How late a change may arrive and still find its invoice's newer state.
LATE_HOURS = 48


# --- live monitor ------------------------------------------------------------------------------


def monitor_batch(batch: DataFrame, batch_id: int, out: str, as_of: str, lookback_hours: float) -> None:
    """One micro-batch of the live monitor: merge into the latest-state table, evict invoices
    created before the lookback, and write this batch's report if anything is stuck.

    Every change is merged before anything is evicted, since an invoice's newest change may carry an
    older creation time. Eviction then keeps invoices created within the lookback and those changed
    so recently that an older change of theirs may still arrive, so the table stays bounded.
    """
    cutoff = ntz(as_of) - hours(lookback_hours)
    visible = batch.where(F.col("changed_at") <= instant(as_of))
    recent = F.col("changed_at") >= instant(as_of) - F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    state = upsert_batch(visible, batch_id, f"{out}/state", keep=(F.col("creation_time") >= cutoff) | recent)
    report = stuck_now(state.where(F.col("creation_time") >= cutoff))
    if report.limit(1).count() > 0:
        report.write.mode("overwrite").parquet(f"{out}/reports/batch_id={batch_id}")


def stuck_now(state: DataFrame) -> DataFrame:
    return report_columns(seller_counts(state.where(F.col("send_tax_status") == 3)))


def monitor_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    lookback_hours: float = LOOKBACK_HOURS,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each invoice's latest state from the feed and report the sellers whose invoices are
    stuck now, as a poll at ``as_of`` would: an invoice that left status 3 stops counting even if
    an older change arrives later."""
    out = out_dir or new_run_dir(spark, "monitor_changes")
    run_to_end(
        lambda: _stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: monitor_batch(df, batch_id, out, as_of, lookback_hours))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    cutoff = ntz(as_of) - hours(lookback_hours)
    return stuck_now(current_table(spark, f"{out}/state").where(F.col("creation_time") >= cutoff))


MONITOR_CHANGES_SQL = """
WITH s AS (
  SELECT source_id, invoice_id,
         arg_max(struct_pack(st := send_tax_status, tenant := tenant_id, code := seller_tax_code,
                             name := seller_legal_name, ct := creation_time), (changed_at, change_seq)) AS x
  FROM invoice_changes WHERE changed_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY 1, 2
)
SELECT x.code AS TaxCode, x.name AS SellerLegalName, count(*) AS SendingInvoice
FROM s WHERE x.st = 3 AND x.ct >= TIMESTAMP '2024-10-01 00:00:00' - INTERVAL 12 HOUR
GROUP BY source_id, x.tenant, x.code, x.name
"""


# --- snapshot and feed together ----------------------------------------------------------------

INVOICE_STATE = "tenant_id string, seller_tax_code string, seller_legal_name string, send_tax_status int, creation_time timestamp_ntz, date_sign timestamp_ntz"
CURRENT_SCHEMA = f"source_id string, invoice_id string, {INVOICE_STATE}, changed_at timestamp, origin string"


def current_invoices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table of all invoices, each once: as the change feed left it or, if the feed never had it, as
    the landed snapshot has it (``origin`` tells which).

    A later call with the same ``out_dir`` reads only the changes that are new. Snapshot rows without an
    invoice id are set aside below ``<out>/without_id``.
    """
    out = out_dir or new_run_dir(spark, "current_invoices")
    columns = [field.split()[0] for field in CURRENT_SCHEMA.split(", ")]
    feed = invoice_snapshot_upsert(spark, data_dir, f"{out}/feed", max_files_per_trigger)
    invoices = read_table(spark, data_dir, "invoices")
    invoices.where("invoice_id IS NULL").write.mode("overwrite").parquet(f"{out}/without_id")
    order = ("creation_time", "date_sign", "send_tax_status", "tenant_id", "seller_tax_code", "seller_legal_name")
    landed = invoices.where("invoice_id IS NOT NULL").groupBy("source_id", "invoice_id").agg(F.max(F.struct(*order)).alias("row"))
    missed = landed.select("source_id", "invoice_id", "row.*").join(feed, ["source_id", "invoice_id"], "left_anti")
    started = missed.withColumns({"changed_at": F.lit(None).cast("timestamp"), "origin": F.lit("snapshot")})
    both = feed.withColumn("origin", F.lit("feed")).select(*columns).unionByName(started)
    both.write.mode("overwrite").parquet(f"{out}/current")
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{out}/current")


CURRENT_INVOICES_SQL = f"""
WITH feed AS ({INVOICE_SNAPSHOT_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id, invoice_id ORDER BY creation_time DESC, date_sign DESC NULLS LAST,
             send_tax_status DESC NULLS LAST, tenant_id DESC, seller_tax_code DESC NULLS LAST, seller_legal_name DESC NULLS LAST) AS place
           FROM invoices WHERE invoice_id IS NOT NULL)
SELECT source_id, invoice_id, tenant_id, seller_tax_code, seller_legal_name, send_tax_status, creation_time, date_sign, changed_at,
       'feed' AS origin FROM feed
UNION ALL
SELECT source_id, invoice_id, tenant_id, seller_tax_code, seller_legal_name, send_tax_status, creation_time, date_sign, NULL, 'snapshot'
FROM ranked r WHERE place = 1 AND NOT EXISTS (SELECT 1 FROM feed f WHERE f.source_id = r.source_id AND f.invoice_id = r.invoice_id)
"""
