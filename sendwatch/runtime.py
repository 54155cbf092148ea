"""Session-level helpers: time zone, the shared work folder and lineage cuts.

Jobs that write (reports, outboxes, state versions, stream checkpoints) write below the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage, so it is
read from the session and never invented. Only a local session (tests, a laptop) without that
setting gets a fresh temporary folder, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all zone-less timestamps are read as UTC wall-clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(WORK_DIR_KEY, None)
    if value:
        return value
    context = _context(spark)
    if context is None:
        return None
    return context.getConf().get(WORK_DIR_KEY, None) or context.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints (``spark.checkpoint.dir``)."""
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    context = _context(spark)
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"{WORK_DIR_KEY} is not set: point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="sendwatch-")
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
