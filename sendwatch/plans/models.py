"""Learned estimates over the change feed and invoices: how likely a stuck invoice is to be
resolved soon, and how many invoices each tenant will see stuck tomorrow.

Both are fitted with aggregations rather than iterative solvers, so fitting is one shuffle of
partial counts however many episodes there are, and the fitted model is a small table joined back
to what it scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.functions.timecols import delta_hours, instant
from sendwatch.operators.changes import INVOICE, episodes, first_deliveries
from sendwatch.operators.joins import with_scalars
from sendwatch.operators.stuck import with_status
from sendwatch.sources.tables import read_table

AS_OF = "2024-10-01 00:00:00"
RESOLVE_HOURS = 6
# Hours an episode has been open at the start of each age band; the last band has no end. Most
# episodes end early, so the chance of ending soon changes fastest there.
AGE_BANDS = (0, 0.25, 0.5, 1, 2, 3, 4, 6, 8, 12, 18, 24, 36, 48, 72)
# Strength of the prior (in pseudo-episodes) pulling each cell towards its parent's rate.
PRIOR_WEIGHT = 50.0


# --- resolution within the next 6 hours ------------------------------------------------------------


def labelled_episodes(changes: DataFrame, as_of: str, horizon_hours: float = RESOLVE_HOURS) -> DataFrame:
    """Episodes known at ``as_of`` with their features, once for each age at which they were seen.

    Only changes at or before ``as_of`` are used. An episode has a row for the start of every age
    band (``open_for``, in hours) at which it was still open and since which ``horizon_hours`` have
    passed: ``label`` is 1 if it ended within them, else 0. Later bands are left out even if the
    episode has ended, because those still open have no label there yet. An episode open at
    ``as_of`` also has one row for its present band with a null label: the one to score.
    """
    now = instant(as_of)
    eps = episodes(first_deliveries(changes.where(F.col("changed_at") <= now)))
    order = Window.partitionBy(*INVOICE).orderBy("start_at", "start_seq")
    duration = delta_hours(F.col("start_at"), F.col("end_at"))
    age = delta_hours(F.col("start_at"), now)
    is_open = F.col("end_at").isNull()
    bands = F.array(*[F.lit(float(b)) for b in AGE_BANDS])

    def seen(band: Column, label: Column) -> Column:
        return F.struct(band.alias("open_for"), label.cast("int").alias("label"))

    followed = F.filter(bands, lambda b: (b + horizon_hours <= age) & (is_open | (duration > b) | (b == 0)))
    decided = F.transform(followed, lambda b: seen(b, ~is_open & (duration <= b + horizon_hours)))
    present = F.array(seen(F.array_max(F.filter(bands, lambda b: b <= age)), F.lit(None)))
    return eps.select(
        *INVOICE,
        "tenant_id",
        "seller_tax_code",
        "start_at",
        "end_at",
        F.hour("start_at").alias("start_hour"),
        (F.row_number().over(order) > 1).alias("resend"),
        F.when(is_open, F.concat(decided, present)).otherwise(decided).alias("_seen"),
    ).select("*", F.inline("_seen")).drop("_seen")


def _smoothed(counts: DataFrame, parent_rate: Column, weight: float) -> Column:
    return (F.col("wins") + F.lit(weight) * parent_rate) / (F.col("n") + F.lit(weight))


def fit_resolution_rates(labelled: DataFrame, weight: float = PRIOR_WEIGHT) -> dict[str, DataFrame]:
    """Hierarchically smoothed resolution rates: global, per age band, per (band, start hour), per
    (band, hour, resend), per (source, band, hour, resend). Each level is shrunk towards the level
    above it. A band nobody was followed in yet has the rate of the band before it."""
    known = labelled.where(F.col("label").isNotNull())
    cells = known.groupBy("source_id", "open_for", "start_hour", "resend").agg(
        F.sum("label").alias("wins"), F.count(F.lit(1)).alias("n")
    )

    def counts(*keys: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum("wins").alias("wins"), F.sum("n").alias("n"))

    overall = cells.agg((F.sum("wins") / F.sum("n")).alias("p_global"))
    bands = overall.select("p_global", F.explode(F.array(*[F.lit(float(b)) for b in AGE_BANDS])).alias("open_for"))
    by_band = bands.join(counts("open_for"), "open_for", "left")
    # One row per band, so a window over all of them is small.
    by_band = by_band.select(
        "open_for",
        F.last(_smoothed(by_band, F.col("p_global"), weight), ignorenulls=True).over(Window.orderBy("open_for")).alias("p_band"),
    )
    by_hour = counts("open_for", "start_hour").join(F.broadcast(by_band), "open_for")
    by_hour = by_hour.select("open_for", "start_hour", _smoothed(by_hour, F.col("p_band"), weight).alias("p_hour"))
    by_resend = counts("open_for", "start_hour", "resend").join(F.broadcast(by_hour), ["open_for", "start_hour"])
    by_resend = by_resend.select(
        "open_for", "start_hour", "resend", _smoothed(by_resend, F.col("p_hour"), weight).alias("p_resend")
    )
    by_cell = cells.join(F.broadcast(by_resend), ["open_for", "start_hour", "resend"]).select(
        "source_id", "open_for", "start_hour", "resend", _smoothed(cells, F.col("p_resend"), weight).alias("p_cell")
    )
    return {"overall": overall, "band": by_band, "hour": by_hour, "resend": by_resend, "cell": by_cell}


def score_episodes(rates: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Adds ``p_resolve``: the most specific fitted rate available for each row."""
    # All tables but the last have at most 48 rows per age band.
    scored = (
        with_scalars(rows, rates["overall"])
        .join(F.broadcast(rates["band"]), "open_for", "left")
        .join(F.broadcast(rates["hour"]), ["open_for", "start_hour"], "left")
        .join(F.broadcast(rates["resend"]), ["open_for", "start_hour", "resend"], "left")
        .join(rates["cell"], ["source_id", "open_for", "start_hour", "resend"], "left")
    )
    return scored.withColumn(
        "p_resolve", F.coalesce("p_cell", "p_resend", "p_hour", "p_band", "p_global")
    ).drop("p_cell", "p_resend", "p_hour", "p_band", "p_global")


def log_loss(scored: DataFrame) -> DataFrame:
    """One row: mean log loss of ``p_resolve`` against ``label`` over labelled rows, and of the
    constant base rate of those rows, for comparison."""
    known = scored.where(F.col("label").isNotNull())
    eps = 1e-6
    p = F.least(F.greatest(F.col("p_resolve"), F.lit(eps)), F.lit(1 - eps))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    base = known.agg(F.avg("label").alias("_b"))
    b = F.least(F.greatest(F.col("_b"), F.lit(eps)), F.lit(1 - eps))
    base_loss = -(F.col("label") * F.log(b) + (1 - F.col("label")) * F.log(1 - b))
    return with_scalars(known, base).agg(F.avg(loss).alias("model_log_loss"), F.avg(base_loss).alias("base_log_loss"))


def stuck_resolution_model(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fit, from what is known at ``as_of``, the chance that an invoice in sending status leaves it
    within the next 6 hours given how long it has been there; score every episode still open."""
    labelled = labelled_episodes(read_table(spark, data_dir, "invoice_changes"), as_of)
    rates = fit_resolution_rates(labelled)
    open_now = labelled.where(F.col("label").isNull())
    scored = score_episodes(rates, open_now)
    return scored.select(
        *INVOICE,
        "tenant_id",
        "seller_tax_code",
        "start_at",
        delta_hours(F.col("start_at"), instant(as_of)).alias("hours_open"),
        "resend",
        F.col("p_resolve").alias("p_resolve_6h"),
    )


# --- next-day stuck volume ---------------------------------------------------------------------

SHORT_DAYS = 7
LONG_DAYS = 28
SHORT_WEIGHT = 0.6


def daily_stuck_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and UTC day: invoices that entered sending status that day - episode starts
    in the change feed plus, by creation day, stuck invoices of the landed snapshot that the feed does
    not have."""
    feed = first_deliveries(read_table(spark, data_dir, "invoice_changes"))
    starts = episodes(feed).select("tenant_id", F.to_date("start_at").alias("day"))
    snapshot = with_status(read_table(spark, data_dir, "invoices")).where(F.col("invoice_id").isNotNull())
    followed = feed.select("source_id", "invoice_id").distinct()
    landed = snapshot.join(followed, ["source_id", "invoice_id"], "left_anti").groupBy("source_id", "invoice_id").agg(
        F.min(F.struct("creation_time", "tenant_id")).alias("f")
    ).select(F.col("f.tenant_id").alias("tenant_id"), F.to_date("f.creation_time").alias("day"))
    return starts.unionByName(landed).groupBy("tenant_id", "day").agg(F.count(F.lit(1)).alias("n"))


def forecast_from(history: DataFrame, days: DataFrame) -> DataFrame:
    """For each (tenant, day) of ``days``: the forecast from the history strictly before it -
    a blend of the trailing 7- and 28-day daily means (missing days count as zero) - and an
    alert threshold three Poisson standard deviations above it."""
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    recent = with_scalars(history, bounds).where(
        (F.col("day") >= F.date_sub("lo", LONG_DAYS)) & (F.col("day") < F.col("hi"))
    ).select("tenant_id", F.col("day").alias("h_day"), "n")
    joined = days.join(recent, "tenant_id")
    lag = F.datediff(F.col("day"), F.col("h_day"))
    sums = joined.where((lag >= 1) & (lag <= LONG_DAYS)).groupBy("tenant_id", "day").agg(
        F.sum(F.when(lag <= SHORT_DAYS, F.col("n")).otherwise(0)).alias("s_short"),
        F.sum("n").alias("s_long"),
    )
    expected = F.lit(SHORT_WEIGHT) * F.col("s_short") / SHORT_DAYS + F.lit(1 - SHORT_WEIGHT) * F.col("s_long") / LONG_DAYS
    return (
        days.join(sums, ["tenant_id", "day"], "left")
        .fillna(0, subset=["s_short", "s_long"])
        .select("tenant_id", "day", expected.alias("expected"))
        .withColumn("alert_threshold", F.ceil(F.col("expected") + 3 * F.sqrt(F.col("expected")) + 1).cast("bigint"))
    )


def stuck_volume_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per tenant: the expected number of invoices entering sending status on ``as_of``'s day,
    and an alert threshold, from the daily history before it.

    The history is joined to the forecast days by tenant and filtered to the trailing 28 days, so
    each tenant's work is bounded by 28 history rows per forecast day."""
    history = daily_stuck_history(spark, data_dir)
    day = F.to_date(F.lit(as_of[:10]))
    tenants = history.where(F.col("day") < day).select("tenant_id").distinct()
    targets = tenants.withColumn("day", day)
    forecast = forecast_from(history, targets)
    return forecast.select("tenant_id", F.col("day").alias("forecast_day"), "expected", "alert_threshold")


def backtest_volume(spark: SparkSession, data_dir: str, first: str, last: str) -> DataFrame:
    """Forecast every tenant-day in ``[first, last]`` and compare with what happened: one row
    with the forecast's mean absolute error and that of 'same as yesterday'."""
    history = daily_stuck_history(spark, data_dir)
    days = F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
    tenants = history.where(F.col("day") < F.to_date(F.lit(first))).select("tenant_id").distinct()
    grid = tenants.select("tenant_id", F.explode(days).alias("day"))
    forecast = forecast_from(history, grid)
    actual = grid.join(history, ["tenant_id", "day"], "left").select("tenant_id", "day", F.coalesce("n", F.lit(0)).alias("actual"))
    yesterday = history.select("tenant_id", F.date_add("day", 1).alias("day"), F.col("n").alias("naive"))
    table = forecast.join(actual, ["tenant_id", "day"]).join(yesterday, ["tenant_id", "day"], "left").fillna(0, subset=["naive"])
    return table.agg(
        F.avg(F.abs(F.col("expected") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
        F.count(F.lit(1)).alias("tenant_days"),
    )

