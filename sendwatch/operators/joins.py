"""Join strategies the optimizer cannot pick on its own.

* ``bounded_broadcast`` broadcasts a side only after measuring its rows and bytes; above the
  bounds the join stays a shuffle join (and AQE may still convert it at run time).
* ``hour_range_join`` turns a time-range condition into an equi-join on whole-hour buckets, so a
  large fact table is joined to a list of instants without a nested loop.
* ``substring_join`` finds, for each text, the rows of a pattern table whose value occurs in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwatch.functions.timecols import epoch_hour

# Bounds under which a dimension is broadcast to every executor: they cover any realistic tenant or
# route registry and are small beside an executor's memory, however wide the rows are.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20
# Bytes that a row takes beside its text: a hash entry and its fixed-width columns.
ROW_OVERHEAD = 64


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``
    unchanged.

    Both are measured over at most ``max_rows + 1`` rows, so the check stops early on a large input.
    """
    texts = [F.octet_length(F.col(f"`{c}`").cast("string")) for c, kind in df.dtypes if not kind.startswith(FIXED_WIDTH)]
    width = sum((F.coalesce(t, F.lit(0)) for t in texts), F.lit(ROW_OVERHEAD)).cast("bigint")
    n, size = df.limit(max_rows + 1).select(width.alias("width")).agg(F.count("width"), F.coalesce(F.sum("width"), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


FIXED_WIDTH = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp", "decimal")


def single_row(df: DataFrame) -> DataFrame:
    """Mark a one-row aggregate (a global total) for broadcast; its size is one row by design."""
    return F.broadcast(df)


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (totals) to every row of ``df``.

    The one-row side is broadcast; every row of ``df`` meets exactly that row.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def hour_range_join(
    facts: DataFrame,
    fact_ts: str,
    instants: DataFrame,
    instant_ts: str,
    before_hours: int,
    after_hours: int = 0,
) -> DataFrame:
    """Pairs (fact, instant) with ``instant - before_hours <= fact_ts <= instant + after_hours``,
    as an equi-join on hour buckets.

    Each instant is copied into the hour buckets its window touches (``before_hours +
    after_hours + 1`` copies), the facts keep their own bucket, and the two are equi-joined on the
    bucket. The caller applies the exact bounds. Work grows with facts times instants per bucket,
    not facts times all instants.
    """
    span = F.sequence(
        epoch_hour(F.col(instant_ts)) - F.lit(before_hours),
        epoch_hour(F.col(instant_ts)) + F.lit(after_hours),
    )
    buckets = instants.withColumn("_hour", F.explode(span))
    instants_side = bounded_broadcast(buckets)
    return facts.withColumn("_hour", epoch_hour(F.col(fact_ts))).join(instants_side, "_hour").drop("_hour")


# Length of the pieces by which patterns are looked up.
GRAM = 8


def substring_join(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Rows of ``texts`` paired with every ``patterns`` row whose value occurs in the text
    (case-sensitive, anywhere). Repeated rows give repeated pairs.

    Every pattern is indexed by one of its pieces, the one that fewest patterns share. A text can hold
    a pattern only if it holds that piece, so an equi-join on pieces finds all candidates, and an exact
    test follows. The work grows with the texts' length, whatever the number of patterns.
    """
    size = F.least(F.length(pattern_col), F.lit(GRAM))

    def pieces(text: Column, length: Column) -> Column:
        last = F.greatest(F.length(text) - length + 1, F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(text, at, length)))

    values = patterns.where(F.col(pattern_col).isNotNull()).select(pattern_col).distinct()
    listed = values.select(F.col(pattern_col).alias("_pattern"), F.explode(pieces(F.col(pattern_col), size)).alias("_piece"))
    shared = listed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_n"))
    rarest = listed.join(shared, "_piece").groupBy("_pattern").agg(F.min(F.struct("_n", "_piece")).alias("_best"))
    index = patterns.join(rarest.select("_pattern", F.col("_best._piece").alias("_piece")), F.col(pattern_col) == F.col("_pattern"))

    # At most GRAM different lengths: those of short patterns, and GRAM itself.
    lengths = patterns.select(size.alias("_size")).agg(F.collect_set("_size").alias("_sizes"))
    held = F.array_distinct(F.flatten(F.transform("_sizes", lambda length: pieces(F.col(text_col), length))))
    found = with_scalars(texts, lengths).withColumn("_piece", F.explode(held))
    pairs = found.join(bounded_broadcast(index.drop("_pattern")), "_piece").where(F.col(text_col).contains(F.col(pattern_col)))
    return pairs.select(*texts.columns, *patterns.columns)
