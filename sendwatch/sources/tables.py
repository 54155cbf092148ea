"""The landed monitoring tables and their declared schemas.

Each table is one Parquet dataset below a data folder (``<data_dir>/<name>.parquet``). Reading with
a declared schema keeps types stable (tax codes stay text, zone-less times stay ``TIMESTAMP_NTZ``)
and lets Parquet prune columns and push filters without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwatch.runtime import use_utc

INVOICE_COLUMNS = (
    "invoice_id STRING, source_id STRING, tenant_id STRING, seller_tax_code STRING, "
    "seller_legal_name STRING, send_tax_status INT, creation_time TIMESTAMP_NTZ, "
    "date_sign TIMESTAMP_NTZ"
)

SCHEMAS = {
    "invoices": INVOICE_COLUMNS,
    "invoice_changes": (
        "change_seq BIGINT, source_id STRING, invoice_id STRING, tenant_id STRING, "
        "seller_tax_code STRING, seller_legal_name STRING, send_tax_status INT, "
        "creation_time TIMESTAMP_NTZ, date_sign TIMESTAMP_NTZ, changed_at TIMESTAMP, "
        "received_at TIMESTAMP"
    ),
    "tenants": "id STRING, name STRING, is_active BOOLEAN, is_deleted BOOLEAN, creation_time TIMESTAMP_NTZ",
    "tenant_connections": "tenant_id STRING, name STRING, value STRING",
    "tenant_companies": "id STRING, creation_time TIMESTAMP_NTZ",
    "routes": "priority INT, primary_host STRING, replica_host STRING",
    "overrides": "tenant_id STRING, props MAP<STRING, STRING>",
    "scan_state": "tenant_id STRING, source_id STRING, checkpoint_ts TIMESTAMP_NTZ, failed BOOLEAN",
    "scan_runs": "run_id BIGINT, run_ts TIMESTAMP_NTZ",
    "scan_outcomes": "run_id BIGINT, run_ts TIMESTAMP_NTZ, source_id STRING, error STRING",
    "report_files": "path STRING, body STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).invoices``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
