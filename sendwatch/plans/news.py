"""What a report adds to the one before it, so that alerts carry only news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.plans.archive import ARCHIVE_CTE
from sendwatch.plans.cycle import queue_alerts
from sendwatch.runtime import new_run_dir
from sendwatch.sources.report_archive import classify_files
from sendwatch.sources.tables import read_table

NEWS = "path string, run_ts timestamp_ntz, TaxCode string, change string, sending bigint, previous_sending bigint"


def changes_between_reports(files: DataFrame) -> DataFrame:
    """Per report and seller whose standing changed since the node's previous report: ``new``, ``worse``,
    ``better`` or ``cleared``, with both counts.

    Reports of a node are numbered by time. Each count is then used twice, for its own report and as the
    previous count of the next one, so both meet in one aggregation, without a join of reports.
    """
    usable = classify_files(files).where(F.col("entries").isNotNull())
    node = F.regexp_extract("path", r"^(?:(.*)/)?[^/]*$", 1)
    in_order = Window.partitionBy("node").orderBy("run_ts", "path")
    reports = usable.select("path", "run_ts", node.alias("node")).withColumn("number", F.row_number().over(in_order))
    entries = usable.select("path", F.explode("entries").alias("e")).groupBy("path", F.col("e.TaxCode").alias("TaxCode"))
    counts = entries.agg(F.sum(F.coalesce("e.SendingInvoice", F.lit(0))).alias("n")).join(reports, "path")
    none = F.lit(None).cast("bigint")
    uses = F.array(
        F.struct(F.col("number").alias("number"), F.col("n").alias("sending"), none.alias("previous_sending")),
        F.struct((F.col("number") + 1).alias("number"), none.alias("sending"), F.col("n").alias("previous_sending")),
    )
    both = counts.select("node", "TaxCode", F.inline(uses)).groupBy("node", "number", "TaxCode")
    compared = both.agg(F.max("sending").alias("sending"), F.max("previous_sending").alias("previous_sending"))
    change = (
        F.when(F.col("previous_sending").isNull(), "new")
        .when(F.col("sending").isNull(), "cleared")
        .when(F.col("sending") > F.col("previous_sending"), "worse")
        .when(F.col("sending") < F.col("previous_sending"), "better")
    )
    changed = compared.withColumn("change", change).where("change IS NOT NULL")
    return changed.join(reports, ["node", "number"]).select("path", "run_ts", "TaxCode", "change", "sending", "previous_sending")


def report_news(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each report of the archive adds to the one before it from the same scanner node.

    Writes the news below ``out_dir`` and queues one alert for each report that has any.
    """
    out = out_dir or new_run_dir(spark, "report_news")
    changes_between_reports(read_table(spark, data_dir, "report_files")).write.mode("overwrite").parquet(f"{out}/news")
    news = spark.read.schema(NEWS).parquet(f"{out}/news")
    item = F.struct("TaxCode", "change", "sending", "previous_sending")
    alerts = news.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_entries"), F.to_json(F.sort_array(F.collect_list(item)), {"ignoreNullFields": "false"}).alias("body")
    )
    queue_alerts(alerts.withColumn("report_name", F.substring_index("path", "/", -1)), f"{out}/outbox")
    return news


REPORT_NEWS_SQL = (
    "WITH "
    + ARCHIVE_CTE
    + """, reports AS (SELECT path, run_ts, regexp_replace(path, '[^/]*$', '') AS node,
                   row_number() OVER (PARTITION BY regexp_replace(path, '[^/]*$', '') ORDER BY run_ts) AS k
             FROM judged WHERE problem IS NULL OR problem = 'empty'),
counts AS (SELECT r.node, r.k, e.TaxCode, sum(coalesce(e.SendingInvoice, 0)) AS n
           FROM (SELECT path, unnest(from_json(body, '[{"TaxCode":"VARCHAR","SendingInvoice":"BIGINT"}]'), recursive := true)
                 FROM judged WHERE problem IS NULL) e JOIN reports r USING (path) GROUP BY ALL),
pairs AS (SELECT coalesce(c.node, p.node) AS node, coalesce(c.k, p.k + 1) AS k, coalesce(c.TaxCode, p.TaxCode) AS TaxCode,
                 c.n AS sending, p.n AS previous_sending
          FROM counts c FULL JOIN counts p ON p.node = c.node AND p.k + 1 = c.k AND p.TaxCode IS NOT DISTINCT FROM c.TaxCode)
SELECT path, run_ts, TaxCode, CASE WHEN previous_sending IS NULL THEN 'new' WHEN sending IS NULL THEN 'cleared'
         WHEN sending > previous_sending THEN 'worse' ELSE 'better' END AS change,
       CAST(sending AS BIGINT) AS sending, CAST(previous_sending AS BIGINT) AS previous_sending
FROM pairs JOIN reports USING (node, k) WHERE sending IS DISTINCT FROM previous_sending
"""
)
