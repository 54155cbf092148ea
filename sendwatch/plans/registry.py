"""Registry jobs: connection parsing, routing, endpoints, coverage and secret hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.functions.connections import (
    REQUIRED_KEYS,
    SECRET_KEY,
    has_bad_piece,
    mask_connection_string,
    missing_keys,
    parse_error,
    parse_properties,
    without_secret,
)
from sendwatch.operators.joins import bounded_broadcast
from sendwatch.operators.registry import (
    CONNECTION_KEY,
    best_routes,
    chosen_connections,
    endpoints,
    route_matches,
    routing_rows,
    tenants_by_endpoint,
)
from sendwatch.sources.tables import read_table


def _registry(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "tenant_connections"),
        read_table(spark, data_dir, "tenants"),
        read_table(spark, data_dir, "routes"),
    )


def parse_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection string as a property map (password removed), with malformed rows flagged
    instead of aborting the job."""
    conns = read_table(spark, data_dir, "tenant_connections")
    props = parse_properties(F.col("value"))
    return conns.select(
        "tenant_id",
        "name",
        without_secret(props).alias("props"),
        F.when(props.isNotNull(), F.array_contains(F.map_keys(props), SECRET_KEY)).alias("has_password"),
        parse_error(F.col("value")).alias("error"),
    )


def routing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection endpoint: per registered tenant, the replica connection properties of its
    last routable connection string, without secrets."""
    return routing_rows(chosen_connections(*_registry(spark, data_dir)))


def endpoint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed tenants grouped by the replica endpoint they share, so each is read once."""
    return tenants_by_endpoint(endpoints(chosen_connections(*_registry(spark, data_dir))))


def connection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection string: registered?, parse error, route taken, and whether it was chosen."""
    conns, tenants, routes = _registry(spark, data_dir)
    ids = bounded_broadcast(tenants.select(F.col("id").alias("_id")).distinct())
    routed = best_routes(conns, routes).select(*CONNECTION_KEY, F.col("route.priority").alias("route_priority"))
    kept = chosen_connections(conns, tenants, routes).select(*CONNECTION_KEY, F.lit(True).alias("_kept"))
    audit = (
        conns.join(ids, F.col("tenant_id") == F.col("_id"), "left")
        .join(routed, list(CONNECTION_KEY), "left")
        .join(kept, list(CONNECTION_KEY), "left")
    )
    return audit.select(
        "tenant_id",
        "name",
        F.col("_id").isNotNull().alias("registered"),
        parse_error(F.col("value")).alias("parse_error"),
        F.col("route_priority").cast("int"),
        F.coalesce(F.col("_kept"), F.lit(False)).alias("chosen"),
    )


def unscanned_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered tenants that discovery never scans, with the first reason that holds."""
    conns, tenants, routes = _registry(spark, data_dir)
    companies = read_table(spark, data_dir, "tenant_companies").select(F.col("id").alias("tenant_id"))
    chosen = chosen_connections(conns, tenants, routes)
    grouped = endpoints(chosen).select("tenant_id")
    scanned = companies.unionByName(grouped).distinct()

    per_tenant = conns.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_conn"))
    routed = best_routes(conns, routes)
    routed_stats = routed.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n_routed"),
        F.count(F.when(~has_bad_piece(F.col("value")), 1)).alias("n_routed_ok"),
    )
    kept = chosen.select("tenant_id", F.size(missing_keys(F.col("props"))).alias("n_missing"))

    candidates = tenants.select(F.col("id").alias("tenant_id"), "is_active", "is_deleted").join(
        scanned, "tenant_id", "left_anti"
    )
    facts = (
        candidates.join(per_tenant, "tenant_id", "left")
        .join(routed_stats, "tenant_id", "left")
        .join(kept, "tenant_id", "left")
    )
    reason = (
        F.when(F.col("n_conn").isNull(), F.lit("no_connection"))
        .when(F.col("n_routed").isNull(), F.lit("unroutable"))
        .when(F.col("n_routed_ok") == 0, F.lit("malformed"))
        .when(F.col("n_missing") > 0, F.lit("missing_key"))
    )
    return facts.select("tenant_id", reason.alias("reason"), "is_active", "is_deleted")


def double_scanned_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants scanned in the shared database and also in a dedicated one."""
    conns, tenants, routes = _registry(spark, data_dir)
    companies = read_table(spark, data_dir, "tenant_companies").select(F.col("id").alias("tenant_id"))
    dedicated = endpoints(chosen_connections(conns, tenants, routes)).select(
        "tenant_id", F.col("database_name").alias("dedicated_source")
    )
    return dedicated.join(companies.distinct(), "tenant_id", "left_semi")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant ids referenced elsewhere that are not in the tenant registry, per table."""
    ids = bounded_broadcast(read_table(spark, data_dir, "tenants").select(F.col("id").alias("tenant_id")).distinct())
    references = [
        ("tenant_connections", "tenant_id"),
        ("tenant_companies", "id"),
        ("overrides", "tenant_id"),
        ("scan_state", "tenant_id"),
    ]
    parts = []
    for table, column in references:
        refs = read_table(spark, data_dir, table).select(F.col(column).alias("tenant_id"))
        counted = refs.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n_rows"))
        orphans = counted.join(ids, "tenant_id", "left_anti")
        parts.append(orphans.select(F.lit(table).alias("source_table"), "tenant_id", "n_rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.where(F.col("tenant_id").isNotNull())


ORPHAN_REFERENCES_SQL = """
SELECT 'tenant_connections' AS source_table, tenant_id, count(*) AS n_rows FROM tenant_connections
WHERE tenant_id NOT IN (SELECT id FROM tenants) GROUP BY tenant_id
UNION ALL
SELECT 'tenant_companies', id, count(*) FROM tenant_companies WHERE id NOT IN (SELECT id FROM tenants) GROUP BY id
UNION ALL
SELECT 'overrides', tenant_id, count(*) FROM overrides WHERE tenant_id NOT IN (SELECT id FROM tenants) GROUP BY tenant_id
UNION ALL
SELECT 'scan_state', tenant_id, count(*) FROM scan_state WHERE tenant_id NOT IN (SELECT id FROM tenants) GROUP BY tenant_id
"""


def redacted_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection registry with every password value masked, safe to publish or log."""
    conns = read_table(spark, data_dir, "tenant_connections")
    return conns.select("tenant_id", "name", mask_connection_string(F.col("value")).alias("value_masked"))


REDACTED_CONNECTIONS_SQL = r"""
SELECT tenant_id, name,
       regexp_replace(value, '(?i)(^|;)(\s*password=)[^;]*', '\1\2***', 'g') AS value_masked
FROM tenant_connections
"""


def override_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the override list before a scan: missing keys, unregistered tenants, host kind."""
    overrides = read_table(spark, data_dir, "overrides")
    ids = bounded_broadcast(
        read_table(spark, data_dir, "tenants").select(F.col("id").alias("_id"), F.lit(True).alias("registered")).distinct()
    )
    routes = read_table(spark, data_dir, "routes")
    host_kinds = (
        routes.select(F.col("primary_host").alias("_host"), F.lit("primary").alias("_kind"))
        .unionByName(routes.select(F.col("replica_host").alias("_host"), F.lit("replica").alias("_kind")))
        .groupBy("_host")
        .agg(F.min("_kind").alias("_kind"))
    )
    host = F.col("props")["Host"]
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    checked = overrides.join(ids, F.col("tenant_id") == F.col("_id"), "left").join(
        bounded_broadcast(host_kinds), host == F.col("_host"), "left"
    )
    return checked.select(
        "tenant_id",
        missing_keys(F.col("props")).alias("missing_keys"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        F.when(host.isNull(), F.lit(None)).otherwise(F.coalesce(F.col("_kind"), F.lit("other"))).alias("host_kind"),
        F.sort_array(F.filter(F.map_keys("props"), lambda k: ~F.array_contains(required, k))).alias("extra_keys"),
    )


def route_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection strings that match several routes, or one only through a longer host name."""
    conns = read_table(spark, data_dir, "tenant_connections")
    routes = read_table(spark, data_dir, "routes")
    matched = route_matches(conns, routes).groupBy(*CONNECTION_KEY).agg(
        F.sort_array(F.collect_list(F.struct("priority", "primary_host"))).alias("m")
    )
    host = parse_properties(F.col("value"))["Host"]
    first_primary = F.col("m")[0]["primary_host"]
    rows = matched.select(
        "tenant_id",
        "name",
        F.transform("m", lambda x: x["priority"]).alias("matched"),
        host.alias("host"),
        first_primary.alias("_first"),
    )
    rows = rows.withColumn("host_exact", F.col("host").eqNullSafe(F.col("_first")))
    ambiguous = (F.size("matched") >= 2) | ((F.size("matched") == 1) & ~F.col("host_exact"))
    return rows.where(ambiguous).select("tenant_id", "name", "matched", "host", "host_exact")


# SQL statements of the registry results. ``PARSED_CONNECTIONS_CTE`` splits every connection string into its
# key-value pieces; ``CHOSEN_CONNECTIONS_CTE`` keeps, per registered tenant, the routable well-formed string with
# the greatest (name, value) and its full property list (Host replaced by the replica).
PARSED_CONNECTIONS_CTE = """
p AS (
  SELECT tenant_id, name, value, string_split(value, ';') AS parts FROM tenant_connections
), q AS (
  SELECT tenant_id, name, value, parts[1:len(parts) - 1] AS pieces FROM p
), b AS (
  SELECT *, coalesce(list_bool_or(list_transform(pieces, lambda x: len(string_split(x, '=')) <> 2)), false) AS bad FROM q
), kv AS (
  SELECT tenant_id, name, value, split_part(piece, '=', 1) AS k, split_part(piece, '=', 2) AS v, pos
  FROM (SELECT tenant_id, name, value, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos FROM b WHERE NOT bad)
), last AS (
  SELECT tenant_id, name, value, k, arg_max(v, pos) AS v FROM kv GROUP BY 1, 2, 3, 4
), keys AS (
  SELECT tenant_id, name, value, list(k) AS keys FROM last GROUP BY 1, 2, 3
)"""

CHOSEN_CONNECTIONS_CTE = PARSED_CONNECTIONS_CTE + """,
routed AS (
  SELECT b.tenant_id, b.name, b.value, r.priority, r.replica_host,
         row_number() OVER (PARTITION BY b.tenant_id, b.name, b.value ORDER BY r.priority) AS rn
  FROM b JOIN routes r ON contains(b.value, r.primary_host)
  WHERE NOT b.bad AND b.tenant_id IN (SELECT id FROM tenants)
), chosen AS (
  SELECT tenant_id, name, value, replica_host FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY name DESC, value DESC) AS w FROM routed WHERE rn = 1
  ) WHERE w = 1
), endpoint AS (
  SELECT c.tenant_id, c.replica_host AS host,
         max(l.v) FILTER (WHERE l.k = 'Port') AS port,
         trim(max(l.v) FILTER (WHERE l.k = 'Database'), ' ') AS database_name,
         max(l.v) FILTER (WHERE l.k = 'User ID') AS user_id,
         coalesce(bool_or(l.k = 'Port'), false) AND coalesce(bool_or(l.k = 'Database'), false)
           AND coalesce(bool_or(l.k = 'User ID'), false) AND coalesce(bool_or(l.k = 'Password'), false) AS complete
  FROM chosen c LEFT JOIN last l USING (tenant_id, name, value)
  GROUP BY 1, 2
)"""

ROUTING_TABLE_SQL = """
WITH c AS (
  SELECT tenant_id, name, value, string_split(value, ';') AS parts
  FROM tenant_connections WHERE tenant_id IN (SELECT id FROM tenants)
), p AS (
  SELECT tenant_id, name, value, parts[1:len(parts) - 1] AS pieces FROM c
), ok AS (
  SELECT * FROM p
  WHERE coalesce(list_bool_or(list_transform(pieces, lambda x: len(string_split(x, '=')) <> 2)), false) = false
), routed AS (
  SELECT ok.*, r.priority, r.replica_host,
         row_number() OVER (PARTITION BY ok.tenant_id, ok.name, ok.value ORDER BY r.priority) AS rn
  FROM ok JOIN routes r ON contains(ok.value, r.primary_host)
), win AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY name DESC, value DESC) AS w
  FROM routed WHERE rn = 1
), chosen AS (SELECT tenant_id, name, pieces, replica_host FROM win WHERE w = 1),
kv AS (
  SELECT tenant_id, split_part(piece, '=', 1) AS k, split_part(piece, '=', 2) AS v, pos
  FROM (SELECT tenant_id, unnest(pieces) AS piece, unnest(range(1, len(pieces) + 1)) AS pos FROM chosen)
), last AS (
  SELECT tenant_id, k, arg_max(v, pos) AS v FROM kv WHERE k <> 'Host' AND lower(trim(k)) <> 'password' GROUP BY 1, 2
), kept AS (
  SELECT tenant_id, list(struct_pack(k := k, v := v)) AS entries FROM last GROUP BY 1
)
SELECT c.tenant_id, c.name AS connection_name,
       map_from_entries(list_concat(coalesce(kept.entries, []), [struct_pack(k := 'Host', v := c.replica_host)])) AS props
FROM chosen c LEFT JOIN kept USING (tenant_id)
"""


PARSE_CONNECTIONS_SQL = "WITH " + PARSED_CONNECTIONS_CTE + """,
m AS (
  SELECT tenant_id, name, value,
         map_from_entries(coalesce(list(struct_pack(k := k, v := v)) FILTER (WHERE lower(trim(k)) <> 'password'), [])) AS props,
         bool_or(k = 'Password') AS has_password
  FROM last GROUP BY 1, 2, 3
)
SELECT b.tenant_id, b.name,
       CASE WHEN b.bad THEN NULL ELSE coalesce(m.props, map_from_entries([])) END AS props,
       CASE WHEN b.bad THEN NULL ELSE coalesce(m.has_password, false) END AS has_password,
       CASE WHEN b.bad THEN 'bad_piece'
            WHEN len(list_filter(['Database', 'Host', 'Password', 'Port', 'User ID'],
                                 lambda x: NOT list_contains(coalesce(keys.keys, []), x))) > 0
            THEN 'missing:' || array_to_string(list_filter(['Database', 'Host', 'Password', 'Port', 'User ID'],
                                 lambda x: NOT list_contains(coalesce(keys.keys, []), x)), ',')
       END AS error
FROM b LEFT JOIN m USING (tenant_id, name, value) LEFT JOIN keys USING (tenant_id, name, value)
"""

ENDPOINT_GROUPS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """
SELECT host, port, database_name, user_id, list_sort(list(tenant_id)) AS tenant_ids, count(*) AS n_tenants
FROM endpoint WHERE complete GROUP BY 1, 2, 3, 4
"""

DOUBLE_SCANNED_TENANTS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """
SELECT tenant_id, database_name AS dedicated_source FROM endpoint
WHERE complete AND tenant_id IN (SELECT id FROM tenant_companies)
"""

CONNECTION_AUDIT_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """,
best AS (
  SELECT c.tenant_id, c.name, c.value, min(r.priority) AS route_priority
  FROM tenant_connections c JOIN routes r ON contains(c.value, r.primary_host) GROUP BY 1, 2, 3
)
SELECT c.tenant_id, c.name, c.tenant_id IN (SELECT id FROM tenants) AS registered,
       CASE WHEN b.bad THEN 'bad_piece'
            WHEN len(list_filter(['Database', 'Host', 'Password', 'Port', 'User ID'],
                                 lambda x: NOT list_contains(coalesce(keys.keys, []), x))) > 0
            THEN 'missing:' || array_to_string(list_filter(['Database', 'Host', 'Password', 'Port', 'User ID'],
                                 lambda x: NOT list_contains(coalesce(keys.keys, []), x)), ',')
       END AS parse_error,
       best.route_priority,
       chosen.tenant_id IS NOT NULL AS chosen
FROM tenant_connections c
JOIN b USING (tenant_id, name, value)
LEFT JOIN keys USING (tenant_id, name, value)
LEFT JOIN best USING (tenant_id, name, value)
LEFT JOIN chosen USING (tenant_id, name, value)
"""

OVERRIDE_VALIDATION_SQL = """
SELECT o.tenant_id,
       list_filter(['Database', 'Host', 'Password', 'Port', 'User ID'], lambda k: NOT list_contains(map_keys(o.props), k)) AS missing_keys,
       o.tenant_id IN (SELECT id FROM tenants) AS registered,
       CASE WHEN o.props['Host'] IS NULL THEN NULL
            WHEN o.props['Host'] IN (SELECT primary_host FROM routes) THEN 'primary'
            WHEN o.props['Host'] IN (SELECT replica_host FROM routes) THEN 'replica'
            ELSE 'other' END AS host_kind,
       list_sort(list_filter(map_keys(o.props), lambda k: NOT list_contains(['Database', 'Host', 'Password', 'Port', 'User ID'], k))) AS extra_keys
FROM overrides o
"""

ROUTE_AMBIGUITY_SQL = "WITH " + PARSED_CONNECTIONS_CTE + """,
m AS (
  SELECT c.tenant_id, c.name, c.value, list_sort(list(r.priority)) AS matched, arg_min(r.primary_host, r.priority) AS first
  FROM tenant_connections c JOIN routes r ON contains(c.value, r.primary_host) GROUP BY 1, 2, 3
), h AS (SELECT tenant_id, name, value, v AS host FROM last WHERE k = 'Host')
SELECT m.tenant_id, m.name, m.matched, h.host, coalesce(h.host = m.first, false) AS host_exact
FROM m LEFT JOIN h USING (tenant_id, name, value)
WHERE len(m.matched) >= 2 OR (len(m.matched) = 1 AND h.host IS DISTINCT FROM m.first)
"""


UNSCANNED_TENANTS_SQL = "WITH " + CHOSEN_CONNECTIONS_CTE + """,
scanned AS (
  SELECT id AS tenant_id FROM tenant_companies UNION SELECT tenant_id FROM endpoint WHERE complete
),
facts AS (
  SELECT t.id AS tenant_id, t.is_active, t.is_deleted,
         (SELECT count(*) FROM tenant_connections c WHERE c.tenant_id = t.id) AS n_conn,
         (SELECT count(*) FROM b JOIN routes r ON contains(b.value, r.primary_host) WHERE b.tenant_id = t.id) AS n_routed,
         (SELECT count(*) FROM b JOIN routes r ON contains(b.value, r.primary_host) WHERE b.tenant_id = t.id AND NOT b.bad) AS n_routed_ok,
         (SELECT bool_or(NOT complete) FROM endpoint e WHERE e.tenant_id = t.id) AS kept_incomplete
  FROM tenants t WHERE t.id NOT IN (SELECT tenant_id FROM scanned)
)
SELECT tenant_id,
       CASE WHEN n_conn = 0 THEN 'no_connection' WHEN n_routed = 0 THEN 'unroutable'
            WHEN n_routed_ok = 0 THEN 'malformed' WHEN kept_incomplete THEN 'missing_key' END AS reason,
       is_active, is_deleted
FROM facts
"""
