"""Exact order statistics per group without gathering a group into one task.

``exact_lower_median`` finds, per key, the value at position ``ceil(n / 2)`` in ascending order.
A plain ``percentile_disc`` or a window over the whole group would hold every value of a key in
one task, which a key with a third of all rows cannot afford. Instead:

1. one aggregation gives ``n`` and a narrow value band around the median from the mergeable
   Greenwald-Khanna sketch behind ``percentile_approx`` (rank error at most ``n / accuracy``);
2. a second aggregation counts, exactly, the rows below the band and inside it;
3. only the values inside the band are ranked, each once with its number of rows, so rows that
   share the median cost no more than one.

A key whose band does not contain the wanted rank (the sketch bound makes this impossible, but the
check is cheap) falls back to ranking all of its rows, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwatch.operators.joins import bounded_broadcast
from sendwatch.runtime import cut_lineage

SKETCH_ACCURACY = 10_000


def exact_lower_median(df: DataFrame, key: str, value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per ``key``: ``median`` = the ``ceil(n/2)``-th smallest non-null ``value``."""
    return exact_kth(df, key, value, F.ceil(F.col("_n") / 2), 0.5, accuracy).withColumnRenamed("_kth", "median")


def exact_kth(df: DataFrame, key: str, value: str, rank, fraction: float, accuracy: int) -> DataFrame:
    rows = cut_lineage(df.select(key, value).where(F.col(value).isNotNull()))
    margin = 2.0 / accuracy
    lo_p, hi_p = max(0.0, fraction - margin), min(1.0, fraction + margin)
    bands = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [lo_p, hi_p], accuracy).alias("_band"),
    )
    bands = bands.select(key, "_n", F.col("_band")[0].alias("_lo"), F.col("_band")[1].alias("_hi"))
    bands = bands.withColumn("_k", rank.cast("bigint"))

    # One row per key, materialised once: broadcast when the key count allows, so a key holding
    # most rows never lands in a single shuffle partition of these joins.
    bands = bounded_broadcast(cut_lineage(bands))
    tagged = rows.join(bands, key)
    counts = tagged.groupBy(key).agg(
        F.count(F.when(F.col(value) < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when(F.col(value).between(F.col("_lo"), F.col("_hi")), 1)).alias("_inside"),
    )
    plan = bands.join(counts, key).withColumn(
        "_ok", (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside"))
    )
    plan = plan.withColumn("_pos", F.when(F.col("_ok"), F.col("_k") - F.col("_below")).otherwise(F.col("_k")))

    plan = cut_lineage(plan.select(key, "_lo", "_hi", "_ok", "_pos"))
    candidates = rows.join(bounded_broadcast(plan), key).where(
        ~F.col("_ok") | F.col(value).between(F.col("_lo"), F.col("_hi"))
    )
    values = candidates.groupBy(key, value, "_pos").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("_upto", F.sum("_rows").over(running))
    wanted = (F.col("_upto") >= F.col("_pos")) & (F.col("_upto") - F.col("_rows") < F.col("_pos"))
    return ranked.where(wanted).select(key, F.col(value).alias("_kth"))
