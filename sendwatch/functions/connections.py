"""Column expressions for tenant connection strings (``Host=h;Port=5432;Database=d;...``).

The grammar:

* split on ``;`` and always drop the last piece, even when it holds data;
* every other piece must contain exactly one ``=`` (an empty piece does not), else the whole
  string is malformed (``bad_piece``);
* the key is the text before ``=`` and the value the text after, neither trimmed, keys
  case-sensitive; a repeated key keeps its last value.

``str_to_map`` is not used: it keeps the last piece, accepts extra ``=`` and rejects repeats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Connection properties a scan needs, in ascending order.
REQUIRED_KEYS = ("Database", "Host", "Password", "Port", "User ID")
SECRET_KEY = "Password"
MASK = "***"

# A Password property anywhere in a connection string (key in any case, leading spaces allowed):
# group 1 keeps the separator, group 2 the key; the value up to ';' or the end is masked.
_PASSWORD_PROPERTY = r"(?i)(^|;)(\s*password=)[^;]*"
# A Password assignment anywhere in free text, such as a driver error message.
_PASSWORD_ASSIGNMENT = r"(?i)(password=)[^;]*"


def connection_pieces(value: Column) -> Column:
    parts = F.split(value, ";", -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def has_bad_piece(value: Column) -> Column:
    """True when some kept piece does not hold exactly one ``=``."""
    return F.exists(connection_pieces(value), lambda p: F.size(F.split(p, "=", -1)) != 2)


def parse_properties(value: Column) -> Column:
    """The property map of a well-formed string (secrets included), null when malformed."""
    entries = F.transform(
        connection_pieces(value),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"), F.substring_index(p, "=", -1).alias("value")
        ),
    )
    last_of_key = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]
        ),
    )
    return F.when(has_bad_piece(value), F.lit(None)).otherwise(F.map_from_entries(last_of_key))


def without_secret(props: Column) -> Column:
    """``props`` without its password, however the key is cased and whatever white space is around it."""
    return F.map_filter(props, lambda k, v: ~k.rlike(r"(?i)^\s*password\s*\z"))


def with_host(props: Column, host: Column) -> Column:
    """``props`` with its ``Host`` entry set (or replaced) by ``host``."""
    return F.map_concat(F.map_filter(props, lambda k, v: k != F.lit("Host")), F.create_map(F.lit("Host"), host))


def missing_keys(props: Column) -> Column:
    """The required keys absent from ``props``, in ascending order."""
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    return F.filter(required, lambda k: ~F.array_contains(F.map_keys(props), k))


def has_required_keys(props: Column) -> Column:
    return F.size(missing_keys(props)) == 0


def parse_error(value: Column) -> Column:
    """'bad_piece', 'missing:<keys>' or null for a usable connection string."""
    props = parse_properties(value)
    missing = missing_keys(props)
    return (
        F.when(has_bad_piece(value), F.lit("bad_piece"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ",")))
        .otherwise(F.lit(None).cast("string"))
    )


def mask_connection_string(value: Column) -> Column:
    """``value`` with every Password property's value replaced by ``***``."""
    return F.regexp_replace(value, _PASSWORD_PROPERTY, f"$1$2{MASK}")


def mask_passwords(text: Column) -> Column:
    """Free text with the value after every ``Password=`` (any case) masked up to ``;`` or end."""
    return F.regexp_replace(text, _PASSWORD_ASSIGNMENT, f"$1{MASK}")
