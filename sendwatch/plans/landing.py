"""Landing: what a scan needs of every planned tenant database, as invoices or as counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.functions.connections import missing_keys
from sendwatch.functions.timecols import hours
from sendwatch.operators.registry import chosen_connections
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.operators.scanning import SHARED_SOURCE, discovery_plan, shared_tenants, windows_for_plan
from sendwatch.operators.stuck import LOOKBACK_HOURS, seller_counts, with_status
from sendwatch.plans.cycle import version_name
from sendwatch.plans.registry import CHOSEN_CONNECTIONS_CTE
from sendwatch.runtime import new_run_dir
from sendwatch.sources.jdbc import COUNT_SCHEMA, OUTCOME_SCHEMA, Endpoint, last_landed, postgres_url, read_counts, scan_fleet
from sendwatch.sources.storage import read_versions, versions, write_version
from sendwatch.sources.tables import Tables

AS_OF = "2024-10-01 00:00:00"
# Session settings that name the shared database: <prefix>url, <prefix>user and <prefix>password.
SHARED_SETTINGS = "spark.sendwatch.shared."


def tenant_endpoints(connections: DataFrame, state: DataFrame, as_of: str) -> list[Endpoint]:
    """One endpoint per login of ``(tenant_id, props)`` connections, with its tenants' windows. Only
    this plan comes to the driver, because each database needs its own reader."""
    props = F.col("props")
    logins = connections.select(
        "tenant_id",
        props["Host"].alias("host"),
        props["Port"].alias("port"),
        props["Database"].alias("source_id"),
        props["User ID"].alias("user"),
        props["Password"].alias("secret"),
    )
    windows = windows_for_plan(logins, state, as_of).groupBy("source_id", "tenant_id").agg(
        F.min("lo").alias("lo"), F.when(F.count("hi") == F.count(F.lit(1)), F.max("hi")).alias("hi")
    )
    per_login = logins.join(windows, ["source_id", "tenant_id"]).groupBy("host", "port", "source_id", "user", "secret")
    return [
        Endpoint(
            row.source_id,
            postgres_url(row.host, row.port, row.source_id),
            row.user,
            row.secret,
            [t.tenant_id for t in row.tenants],
            row.host,
            windows={t.tenant_id: (t.lo, t.hi) for t in row.tenants},
        )
        for row in per_login.agg(F.sort_array(F.collect_set(F.struct("tenant_id", "lo", "hi"))).alias("tenants")).collect()
    ]


def shared_endpoint(spark: SparkSession, tenants: DataFrame, state: DataFrame, as_of: str) -> Endpoint | None:
    """The shared database as the session settings name it, with its tenants' windows; None if
    they do not."""
    url = spark.conf.get(f"{SHARED_SETTINGS}url", None)
    if not url:
        return None
    windows = windows_for_plan(tenants.withColumn("source_id", F.lit(SHARED_SOURCE)), state, as_of)
    first = windows.agg(F.min("lo")).first()[0]
    now = datetime.fromisoformat(as_of)
    return Endpoint(
        SHARED_SOURCE,
        url,
        spark.conf.get(f"{SHARED_SETTINGS}user", None),
        spark.conf.get(f"{SHARED_SETTINGS}password", None),
        None,
        tenants=windows.select("tenant_id", "lo", "hi"),
        span=(min(first, now), now) if first else (now, now),
    )


def planned_endpoints(spark: SparkSession, t: Tables, as_of: str) -> tuple[list[Endpoint], list[tuple]]:
    """The database logins that a scan at ``as_of`` reads, and outcome rows for those it cannot read.

    Tenants are those of the override list if it has entries, else those found by discovery and those
    of the shared database, whose connection the session settings ``spark.sendwatch.shared.url``,
    ``.user`` and ``.password`` give.
    """
    missing = missing_keys(F.col("props"))
    if t.overrides.limit(1).count() > 0:
        listed = t.overrides.select("tenant_id", "props", missing.alias("missing"))
        incomplete = listed.where(F.size("missing") > 0)
        named = incomplete.select(F.col("props")["Database"].alias("source_id"), F.col("props")["Host"].alias("host"), "missing")
        rejected = [(r.source_id, r.host, 1, 0, "missing keys: " + ",".join(r.missing)) for r in named.collect()]
        return tenant_endpoints(listed.where(F.size("missing") == 0), t.scan_state, as_of), rejected

    chosen = chosen_connections(t.tenant_connections, t.tenants, t.routes).where(F.size(missing) == 0)
    database = F.create_map(F.lit("Database"), F.trim(F.col("props")["Database"]))
    trimmed = F.map_concat(F.map_filter("props", lambda k, _: k != "Database"), database)
    endpoints = tenant_endpoints(chosen.select("tenant_id", trimmed.alias("props")), t.scan_state, as_of)
    tenants = shared_tenants(t.tenant_companies)
    n_shared = tenants.count()
    if not n_shared:
        return endpoints, []
    shared = shared_endpoint(spark, tenants, t.scan_state, as_of)
    if shared is None:
        return endpoints, [(SHARED_SOURCE, None, n_shared, 0, "no connection configured for the shared database")]
    return [*endpoints, shared], []


def land_source_invoices(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None, max_concurrent: int = 4
) -> DataFrame:
    """Read the stuck invoices of every planned tenant in its scan window at ``as_of`` and land them
    as Parquet tagged with ``source_id`` (``<out>/landed/source_id=<db>``). Returns one outcome row
    per database login: tenants planned, rows landed, and the error (passwords masked) if it failed.

    Running it again for the same ``as_of`` reads only the databases that failed. ``jdbc.last_landed``
    gives the newest complete rows of every database.
    """
    out = out_dir or new_run_dir(spark, "land_source_invoices")
    endpoints, rejected = planned_endpoints(spark, Tables(spark, data_dir), as_of)
    outcomes = scan_fleet(spark, endpoints, f"{out}/landed", max_concurrent, scan=version_name(as_of))
    return outcomes.unionByName(spark.createDataFrame(rejected, OUTCOME_SCHEMA))


def count_source_invoices(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None, max_concurrent: int = 4
) -> DataFrame:
    """Stuck invoices per database, tenant and seller at ``as_of``, counted by the databases themselves.

    A database that cannot be read keeps the counts of its last good scan in the same ``out_dir``. The
    outcome of every read is written below ``<out>/outcomes``, passwords masked.
    """
    out = out_dir or new_run_dir(spark, "count_source_invoices")
    scan = version_name(as_of)
    endpoints, rejected = planned_endpoints(spark, Tables(spark, data_dir), as_of)
    outcomes = scan_fleet(spark, endpoints, f"{out}/counts", max_concurrent, read_counts, scan)
    write_version(outcomes.unionByName(spark.createDataFrame(rejected, OUTCOME_SCHEMA)), f"{out}/outcomes", scan)
    return last_landed(spark, f"{out}/counts", COUNT_SCHEMA)


GOOD_READS = "source_id string, read_at timestamp_ntz"
GOOD_COUNTS = (
    "source_id string, tenant_id string, TaxCode string, SellerLegalName string, SendingInvoice bigint, read_at timestamp_ntz"
)


def last_good_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, lookback_hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Stuck invoices per seller from every landed database as of its last successful read, and whether
    a later read failed (``stale``), so that a failing database keeps its last known figures.

    Counts are stored below ``out_dir`` per database. A later call with the same folder counts only the
    databases read successfully since; the others keep what is stored.
    """
    out = out_dir or new_run_dir(spark, "last_good_counts")
    t = Tables(spark, data_dir)
    order = F.struct("run_ts", "run_id")
    reads = t.scan_outcomes.groupBy("source_id").agg(
        F.max(F.when(F.col("error").isNull(), order)).alias("good"), F.max(order).alias("last")
    )
    good = reads.where("good IS NOT NULL").select(
        "source_id", F.col("good.run_ts").alias("read_at"), (F.col("last") > F.col("good")).alias("stale")
    )
    done = versions(spark, f"{out}/reads")
    stored = read_versions(spark, f"{out}/reads", done, GOOD_READS)
    new = good.select("source_id", "read_at").join(stored, ["source_id", "read_at"], "left_anti")
    if new.limit(1).count():
        version = f"{len(done):08d}"
        plan = discovery_plan(t.tenant_connections, t.tenants, t.routes, t.tenant_companies)
        pairs = plan.select("source_id", "tenant_id").distinct().join(new, "source_id")
        windows = pairs.withColumns({"lo": F.col("read_at") - hours(lookback_hours), "hi": F.col("read_at")})
        # The window is open at its end: nothing created at the very moment of the read counts.
        rows = with_status(t.invoices).join(bounded_broadcast(windows), ["source_id", "tenant_id"])
        inside = rows.where((F.col("creation_time") >= F.col("lo")) & (F.col("creation_time") < F.col("hi")))
        counts = seller_counts(inside, ("source_id", "tenant_id", "read_at"))
        renamed = {"seller_tax_code": "TaxCode", "seller_legal_name": "SellerLegalName"}
        write_version(counts.withColumnsRenamed(renamed), f"{out}/counts", version)
        write_version(new, f"{out}/reads", version)
        done.append(version)
    counts = read_versions(spark, f"{out}/counts", done, GOOD_COUNTS)
    return counts.join(bounded_broadcast(good), ["source_id", "read_at"]).select(
        "source_id", "tenant_id", "TaxCode", "SellerLegalName", "SendingInvoice", "read_at", "stale"
    )


LAST_GOOD_COUNTS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """,
plan AS (SELECT database_name AS source_id, tenant_id FROM endpoint WHERE complete
         UNION SELECT 'central', id FROM tenant_companies),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY run_ts DESC, run_id DESC) AS place FROM scan_outcomes),
good AS (SELECT source_id, arg_min(run_ts, place) AS read_at, min(place) > 1 AS stale FROM ranked WHERE error IS NULL GROUP BY 1)
SELECT i.source_id, i.tenant_id, i.seller_tax_code AS TaxCode, i.seller_legal_name AS SellerLegalName,
       count(DISTINCT i.invoice_id) AS SendingInvoice, g.read_at, g.stale
FROM invoices i JOIN plan USING (source_id, tenant_id) JOIN good g ON g.source_id = i.source_id
WHERE i.send_tax_status = 3 AND i.creation_time >= g.read_at - INTERVAL 12 HOUR AND i.creation_time < g.read_at
GROUP BY i.source_id, i.tenant_id, i.seller_tax_code, i.seller_legal_name, g.read_at, g.stale
"""
