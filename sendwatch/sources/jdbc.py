"""Reading tenant databases over JDBC and landing their invoices as Parquet.

Each tenant database is a separate relational source, so the fleet scan keeps one reader per
endpoint (a host, port, database and user shared by several tenants) and runs a bounded number of
them at once to limit load on the sources. Every read is itself a distributed Spark job: the tenants'
windows and the status are conditions of the source queries, one query per tenant or, in a shared
database, per time slice.

A report needs only counts, so each database can also count its own stuck invoices: then one row per
seller crosses the network instead of every invoice.

A source that fails is recorded with its message (passwords masked) and the others continue. Each read
lands in a folder of its own, which counts once it is complete: a failure midway leaves earlier rows in
place, and a restarted scan reads only the endpoints not yet landed. Passwords travel only as JDBC
options, never in a URL, a path or an output row.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.functions.connections import MASK
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.sources.storage import COMPLETE, glob_paths, versions, write_version

# Invoice columns of a tenant database, keyed by the landed column name.
SOURCE_COLUMNS = {
    "invoice_id": "Id",
    "tenant_id": "TenantId",
    "seller_tax_code": "SellerTaxCode",
    "seller_legal_name": "SellerLegalName",
    "send_tax_status": "SendTaxStatus",
    "creation_time": "CreationTime",
    "date_sign": "DateSign",
}
LANDED_TYPES = {
    "invoice_id": "string",
    "tenant_id": "string",
    "seller_tax_code": "string",
    "seller_legal_name": "string",
    "send_tax_status": "int",
    "creation_time": "timestamp_ntz",
    "date_sign": "timestamp_ntz",
}
# Status of invoices being sent to the tax authority.
SENDING = 3
# Read partitions of a shared database.
SHARED_SLICES = 24
FIRST_SCAN = "0"
COUNT_KEYS = ("tenant_id", "seller_tax_code", "seller_legal_name")
COUNT_SCHEMA = "tenant_id string, seller_tax_code string, seller_legal_name string, SendingInvoice bigint"
OUTCOME_SCHEMA = "source_id string, host string, n_tenants bigint, rows_landed bigint, error string"


@dataclass
class Endpoint:
    """One database to read: where it is, who may read it, and which tenants it serves.

    ``tenant_ids`` lists the tenants when there are few (one read partition each). A shared
    database serving a large fleet instead sets ``tenant_ids`` to None and gives ``tenants``, a
    DataFrame of ``tenant_id``: the read is restricted to those tenants by a join in Spark, so the
    tenant list never passes through the driver.

    A scan needs only stuck invoices created in each tenant's window. ``windows`` gives the bounds
    per listed tenant (``hi`` None: open-ended); ``tenants`` may carry them as columns ``lo`` and
    ``hi``, with ``span`` from the earliest ``lo`` to the scan time, which the read is split by.
    """

    source_id: str
    url: str
    user: str | None
    password: str | None = field(repr=False)
    tenant_ids: list[str] | None
    host: str | None = None
    tenants: DataFrame | None = field(default=None, repr=False)
    windows: dict[str, tuple[datetime, datetime | None]] | None = field(default=None, repr=False)
    span: tuple[datetime, datetime] | None = None


def postgres_url(host: str, port: str | None, database: str, connect_timeout_s: int = 10) -> str:
    return f"jdbc:postgresql://{host}:{port or 5432}/{database}?connectTimeout={connect_timeout_s}"


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _created(column: str, lo: datetime | None, hi: datetime | None, closed: bool) -> list[str]:
    bounds = [(">=", lo), ("<=" if closed else "<", hi)]
    # The JDBC escape for a timestamp, which every driver turns into its database's own literal.
    return [f'"{column}" {sign} {{ts {_quote(t.isoformat(" "))}}}' for sign, t in bounds if t is not None]


def source_predicates(endpoint: Endpoint, columns: dict[str, str] = SOURCE_COLUMNS, slices: int = SHARED_SLICES) -> list[str]:
    """One condition per read partition, evaluated by the source database: a tenant with its window,
    or a time slice of a shared database."""
    tenant, created = columns["tenant_id"], columns["creation_time"]
    stuck = f'"{columns["send_tax_status"]}" = {SENDING}'
    if endpoint.tenant_ids is not None and endpoint.windows is None:
        return [f'"{tenant}" = {_quote(t)}' for t in endpoint.tenant_ids]
    if endpoint.tenant_ids is not None:
        return [
            " AND ".join([f'"{tenant}" = {_quote(t)}', stuck, *_created(created, *endpoint.windows[t], closed=True)])
            for t in endpoint.tenant_ids
        ]
    if endpoint.span is None:
        return ["1 = 1"]
    first, last = endpoint.span
    edges = [first + (last - first) * i / slices for i in range(slices)] + [None]
    return [" AND ".join([stuck, *_created(created, lo, hi, closed=False)]) for lo, hi in zip(edges, edges[1:])]


def read_source(
    spark: SparkSession,
    endpoint: Endpoint,
    table: str = "invoices",
    columns: dict[str, str] = SOURCE_COLUMNS,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The invoice rows that a scan needs of ``endpoint``, columns renamed and typed as landed; one
    Spark partition per condition of ``source_predicates``."""
    properties = {"fetchsize": str(fetch_size)}
    if endpoint.user is not None:
        properties["user"] = endpoint.user
    if endpoint.password is not None:
        properties["password"] = endpoint.password
    raw = spark.read.jdbc(endpoint.url, table, predicates=source_predicates(endpoint, columns), properties=properties)
    rows = raw.select(*[F.col(source).cast(LANDED_TYPES[name]).alias(name) for name, source in columns.items()])
    if endpoint.tenants is None:
        return rows
    tenants = bounded_broadcast(endpoint.tenants.distinct())
    if "lo" not in endpoint.tenants.columns:
        return rows.join(tenants, "tenant_id", "left_semi")
    inside = (F.col("creation_time") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("creation_time") <= F.col("hi")))
    return rows.join(tenants, "tenant_id").where(inside).select(*rows.columns)


def count_queries(endpoint: Endpoint, table: str = "invoices", columns: dict[str, str] = SOURCE_COLUMNS) -> list[tuple]:
    """``(lo, hi, query)``: for each distinct window of an endpoint's tenants, the query by which its
    database counts stuck invoices per tenant and seller."""
    keys = ", ".join(f'"{columns[c]}"' for c in COUNT_KEYS)
    if endpoint.windows is not None:
        bounds = [endpoint.windows[t] for t in endpoint.tenant_ids]
    elif endpoint.tenants is not None and "lo" in endpoint.tenants.columns:
        bounds = [tuple(r) for r in endpoint.tenants.select("lo", "hi").distinct().collect()]
    else:
        bounds = [(None, None)]
    queries = []
    for lo, hi in sorted(set(bounds), key=str):
        conditions = [f'"{columns["send_tax_status"]}" = {SENDING}', *_created(columns["creation_time"], lo, hi, closed=True)]
        if endpoint.tenant_ids is not None:
            served = [t for t in endpoint.tenant_ids if endpoint.windows is None or endpoint.windows[t] == (lo, hi)]
            conditions.append(f'"{columns["tenant_id"]}" IN ({", ".join(map(_quote, served))})')
        counted = f'COUNT(DISTINCT "{columns["invoice_id"]}") AS "SendingInvoice"'
        queries.append((lo, hi, f"SELECT {keys}, {counted} FROM {table} WHERE {' AND '.join(conditions)} GROUP BY {keys}"))
    return queries


def run_query(spark: SparkSession, endpoint: Endpoint, query: str) -> DataFrame:
    """The rows a query gives in the endpoint's database."""
    reader = spark.read.format("jdbc").option("url", endpoint.url).option("query", query)
    for name, value in (("user", endpoint.user), ("password", endpoint.password)):
        if value is not None:
            reader = reader.option(name, value)
    return reader.load()


def read_counts(spark: SparkSession, endpoint: Endpoint, run: Callable[..., DataFrame] = run_query) -> DataFrame:
    """Stuck invoices per tenant and seller in each tenant's window, as the endpoint's database counts
    them. Tenants scanned together share their window, so there are few queries."""
    names = (*COUNT_KEYS, "SendingInvoice")
    types = [*(LANDED_TYPES[c] for c in COUNT_KEYS), "bigint"]
    parts = []
    for lo, hi, query in count_queries(endpoint):
        counts = run(spark, endpoint, query).toDF(*names).select(*(F.col(n).cast(t) for n, t in zip(names, types)))
        if endpoint.tenants is not None:
            tenants = endpoint.tenants
            if "lo" in tenants.columns:
                tenants = tenants.where(F.col("lo").eqNullSafe(F.lit(lo)) & F.col("hi").eqNullSafe(F.lit(hi)))
            counts = counts.join(bounded_broadcast(tenants.select("tenant_id").distinct()), "tenant_id", "left_semi").select(*names)
        parts.append(counts)
    return reduce(DataFrame.unionByName, parts)


def mask_secret(message: str, secrets: Iterable[str | None]) -> str:
    for secret in secrets:
        if secret:
            message = message.replace(secret, MASK)
    return message


def endpoint_names(endpoints: list[Endpoint]) -> list[str]:
    """A short name for each endpoint, from its address and user (never its password), which stays the
    same when its tenants change. Only logins that differ in nothing else are told apart by tenants."""
    logins = Counter((e.url, e.user) for e in endpoints)
    parts = [[e.url, e.user or "", *(sorted(e.tenant_ids or []) if logins[e.url, e.user] > 1 else [])] for e in endpoints]
    return [hashlib.sha256("\n".join(p).encode()).hexdigest()[:16] for p in parts]


def land_endpoint(
    spark: SparkSession, endpoint: Endpoint, name: str, out: str, reader: Callable[..., DataFrame], scan: str
) -> tuple:
    """Read one endpoint for one scan and write its rows; returns an outcome row.

    They go below ``out/source_id=<id>/endpoint=<name>``, a folder of its own, since two endpoints may
    name the same database. An endpoint that this scan has landed already is not read again.
    """
    try:
        path = f"{out}/source_id={endpoint.source_id}/endpoint={name}"
        if scan not in versions(spark, path):
            write_version(reader(spark, endpoint), path, scan)
        landed = spark.read.parquet(f"{path}/version={scan}").count()
        return (endpoint.source_id, endpoint.host, tenant_count(endpoint), landed, None)
    except Exception as error:  # one dead source must not stop the fleet
        text = mask_secret(str(error) or type(error).__name__, [endpoint.password])
        return (endpoint.source_id, endpoint.host, tenant_count(endpoint), 0, text)


def last_landed(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What the last complete read of every endpoint landed, with its ``source_id``."""
    newest: dict[str, str] = {}
    for marker in glob_paths(spark, f"{out}/source_id=*/endpoint=*/version=*/{COMPLETE}"):
        path = marker.rsplit("/", 1)[0]
        newest[path.rsplit("/", 1)[0]] = path
    if not newest:
        return spark.createDataFrame([], f"{schema}, source_id string")
    rows = spark.read.schema(f"{schema}, source_id string").option("basePath", out).parquet(*newest.values())
    return rows.drop("endpoint", "version")


def tenant_count(endpoint: Endpoint) -> int:
    if endpoint.tenant_ids is not None:
        return len(endpoint.tenant_ids)
    return endpoint.tenants.select("tenant_id").distinct().count() if endpoint.tenants is not None else 0


def scan_fleet(
    spark: SparkSession,
    endpoints: list[Endpoint],
    out: str,
    max_concurrent: int = 4,
    reader: Callable[..., DataFrame] = read_source,
    scan: str = FIRST_SCAN,
) -> DataFrame:
    """Land what ``reader`` gives of every endpoint below ``out``; one outcome row per endpoint.

    ``scan`` names the scan, and names sort by time. Running the same scan again reads only the endpoints
    that it has not landed; ``last_landed`` gives the newest complete rows of each.
    """
    with ThreadPoolExecutor(max_workers=max(1, max_concurrent)) as pool:
        names = endpoint_names(endpoints)
        outcomes = list(pool.map(lambda e, name: land_endpoint(spark, e, name, out, reader, scan), endpoints, names))
    return spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
