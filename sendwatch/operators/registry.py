"""Tenant registry operators: which database and replica each tenant is read from.

Routing is by substring: a connection string takes the route
with the smallest priority whose primary host occurs anywhere in the string (so a primary host also
matches a longer host name, or a password that contains it). Unmatched strings are not routed.
Per tenant, the routable, well-formed string with the greatest ``(name, value)`` wins.

Secrets: the parsed map carries ``Password`` only until an endpoint is formed; every public result
drops it together with the raw string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwatch.functions.connections import (
    has_bad_piece,
    has_required_keys,
    parse_properties,
    with_host,
    without_secret,
)
from sendwatch.operators.joins import bounded_broadcast, substring_join

CONNECTION_KEY = ("tenant_id", "name", "value")


def registered(connections: DataFrame, tenants: DataFrame) -> DataFrame:
    """Connections whose tenant is in the registry (active or not); left columns only."""
    ids = bounded_broadcast(tenants.select(F.col("id").alias("tenant_id")).distinct())
    return connections.join(ids, "tenant_id", "left_semi")


def route_matches(connections: DataFrame, routes: DataFrame) -> DataFrame:
    """Every (connection, route) pair whose primary host occurs in the connection string."""
    return substring_join(
        connections.select(*CONNECTION_KEY),
        "value",
        routes.select("priority", "primary_host", "replica_host"),
        "primary_host",
    )


def best_routes(connections: DataFrame, routes: DataFrame) -> DataFrame:
    """Per connection string, the matching route with the smallest priority (struct ``route``).

    Connections that match no route are absent.
    """
    return route_matches(connections, routes).groupBy(*CONNECTION_KEY).agg(
        F.min(F.struct("priority", "primary_host", "replica_host")).alias("route")
    )


def chosen_connections(connections: DataFrame, tenants: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per registered tenant with a routable, well-formed connection string.

    Columns: ``tenant_id``, ``name``, ``value``, ``priority``, ``replica_host`` and ``props`` - the
    parsed map with ``Host`` set to the replica. ``value`` and ``props`` still hold the password
    here; callers that publish must drop ``value`` and apply ``without_secret``.
    """
    usable = registered(connections, tenants).where(~has_bad_piece(F.col("value")))
    # The route matches carry every connection column, so no join back to the connections.
    routed = best_routes(usable, routes)
    winner = routed.groupBy("tenant_id").agg(
        F.max_by(
            F.struct(
                "name",
                "value",
                F.col("route.priority").alias("priority"),
                F.col("route.replica_host").alias("replica_host"),
            ),
            F.struct("name", "value"),
        ).alias("w")
    )
    return winner.select(
        "tenant_id",
        F.col("w.name").alias("name"),
        F.col("w.value").alias("value"),
        F.col("w.priority").alias("priority"),
        F.col("w.replica_host").alias("replica_host"),
        with_host(parse_properties(F.col("w.value")), F.col("w.replica_host")).alias("props"),
    )


def routing_rows(chosen: DataFrame) -> DataFrame:
    """The public routing table: replica connection properties per tenant, no secrets."""
    return chosen.select("tenant_id", F.col("name").alias("connection_name"), without_secret(F.col("props")).alias("props"))


def endpoints(chosen: DataFrame) -> DataFrame:
    """Endpoint columns of chosen connections that hold every required key.

    An endpoint is (replica host, port, database name without edge spaces, user); other keys and
    their order do not matter.
    """
    complete = chosen.where(has_required_keys(F.col("props")))
    return complete.select(
        "tenant_id",
        F.col("props")["Host"].alias("host"),
        F.col("props")["Port"].alias("port"),
        F.trim(F.col("props")["Database"]).alias("database_name"),
        F.col("props")["User ID"].alias("user_id"),
    )


def tenants_by_endpoint(endpoint_rows: DataFrame) -> DataFrame:
    """One row per endpoint with its tenants sorted ascending, so each database is read once."""
    return endpoint_rows.groupBy("host", "port", "database_name", "user_id").agg(
        F.sort_array(F.collect_list("tenant_id")).alias("tenant_ids"),
        F.count(F.lit(1)).alias("n_tenants"),
    )
