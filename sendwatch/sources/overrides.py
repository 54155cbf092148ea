"""The override file: explicit connection properties for the tenants to scan.

The file is one JSON object mapping tenant ids to property objects, for example
``{"t1": {"Database": "d", "Host": "h", "Port": "5432", "User ID": "u", "Password": "..."}}``.
A missing file, a zero-byte file and ``{}`` all mean "no overrides" (the scan falls back to
discovery); any other content that is not such an object fails the read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.sources.tables import SCHEMAS

OVERRIDE_FILE_SCHEMA = "map<string, map<string, string>>"


def read_overrides(spark: SparkSession, path: str) -> DataFrame:
    """``(tenant_id, props)`` rows from an override file, or no rows when there is nothing."""
    try:
        text = spark.read.text(path, wholetext=True)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS["overrides"])
    body = F.trim(F.col("value"))
    parsed = F.from_json(F.col("value"), OVERRIDE_FILE_SCHEMA)
    checked = text.where(body != "").select(
        F.when(parsed.isNull(), F.raise_error(F.lit(f"override file is not a JSON object of objects: {path}")))
        .otherwise(parsed)
        .alias("m")
    )
    return checked.select(F.explode("m").alias("tenant_id", "props"))
