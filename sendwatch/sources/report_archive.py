"""The report archive: JSON report files written by past scans, one per run.

A report file is named ``yyyyMMdd_HH-mm-ss.json`` after its run and holds a JSON array of
``{"TaxCode", "SellerLegalName", "SendingInvoice"}`` objects. Archives collect stray files
(notes, backups), truncated bodies and empty reports; this module classifies every file, flattens
the usable ones into one row per entry, and writes reports back in the same layout.

Archives arrive either as a table of ``(path, body)`` rows or as a folder of files
(``read_report_folder``); both go through the same column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.sources.storage import glob_paths, move_into_place, staging_folder

REPORT_SCHEMA = "array<struct<TaxCode:string,SellerLegalName:string,SendingInvoice:bigint>>"
NAME_FORMAT = "yyyyMMdd_HH-mm-ss"
DATE_FOLDER = "report_date="
# A well-formed report file name: run date and time, then the .json suffix.
NAME_PATTERN = r"^[0-9]{8}_[0-9]{2}-[0-9]{2}-[0-9]{2}\.json\z"

STRAY = "stray_name"
CORRUPT = "corrupt"
EMPTY = "empty"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def node_of(path: Column) -> Column:
    """The folder part between the first and the last '/' of a path (the scanner node)."""
    return F.regexp_extract(path, r"^[^/]*/(.*)/[^/]*$", 1)


def name_time(name: Column) -> Column:
    """Run time read from a well-formed report name (``TIMESTAMP_NTZ``), else null."""
    stamp = F.try_to_timestamp(F.substring(name, 1, 17), F.lit(NAME_FORMAT))
    return F.when(name.rlike(NAME_PATTERN), stamp.cast("timestamp_ntz"))


def name_day(name: Column) -> Column:
    """Date of a name starting with 8 digits that form a valid ``yyyyMMdd`` date, else null."""
    day = F.try_to_timestamp(F.substring(name, 1, 8), F.lit("yyyyMMdd"))
    return F.when(name.rlike(r"^[0-9]{8}"), F.to_date(day))


def parse_body(body: Column) -> Column:
    """The entries of a body that is a JSON array of objects, else null (corrupt)."""
    parsed = F.from_json(body, REPORT_SCHEMA)
    is_array = F.json_array_length(body).isNotNull()
    objects_only = ~F.exists(parsed, lambda e: e.isNull())
    return F.when(is_array & parsed.isNotNull() & objects_only, parsed)


def report_name(run_ts: Column) -> Column:
    """``yyyyMMdd_HH-mm-ss.json`` for a run time; fractions of a second are dropped."""
    return F.concat(F.date_format(run_ts, NAME_FORMAT), F.lit(".json"))


def classify_files(files: DataFrame) -> DataFrame:
    """Adds ``report_name``, ``run_ts``, ``report_date``, ``entries`` (null unless usable) and
    ``problem`` ('stray_name', 'corrupt', 'empty' or null) to ``(path, body)`` rows."""
    name = base_name(F.col("path"))
    run_ts = name_time(name)
    parsed = parse_body(F.col("body"))
    problem = (
        F.when(run_ts.isNull(), F.lit(STRAY))
        .when(parsed.isNull(), F.lit(CORRUPT))
        .when(F.size(parsed) == 0, F.lit(EMPTY))
    )
    return files.select(
        "path",
        "body",
        name.alias("report_name"),
        run_ts.alias("run_ts"),
        F.to_date(run_ts).alias("report_date"),
        F.when(run_ts.isNotNull(), parsed).alias("entries"),
        problem.alias("problem"),
    )


def explode_entries(classified: DataFrame) -> DataFrame:
    """One row per entry of each usable file, with its file, date, run time and position."""
    usable = classified.where(F.col("entries").isNotNull())
    exploded = usable.select(
        "path", "report_name", "report_date", "run_ts", F.posexplode("entries").alias("entry_index", "e")
    )
    return exploded.select(
        "path",
        "report_name",
        "report_date",
        "run_ts",
        F.col("entry_index").cast("int"),
        F.col("e.TaxCode").alias("TaxCode"),
        F.col("e.SellerLegalName").alias("SellerLegalName"),
        F.col("e.SendingInvoice").alias("SendingInvoice"),
    )


def seller_label(tax_code: Column, name: Column) -> Column:
    """``<TaxCode> - <SellerLegalName>`` with null printed as ``None``, text kept exactly."""
    return F.concat(F.coalesce(tax_code, F.lit("None")), F.lit(" - "), F.coalesce(name, F.lit("None")))


def read_report_folder(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """``(path, body)`` rows for every file below ``folder`` (one row per whole file).

    If ``folder`` is divided by date, as ``write_reports`` does it, a range of dates (``yyyy-MM-dd``,
    both ends included) opens only the folders of those days.
    """
    days = glob_paths(spark, f"{folder}/{DATE_FOLDER}*") if start and end else []
    wanted = [day for day in days if start <= day.rsplit(DATE_FOLDER, 1)[1] <= end]
    if days and not wanted:
        return spark.createDataFrame([], "path string, body string")
    files = spark.read.option("recursiveFileLookup", "true").text(wanted or folder, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def report_documents(rows: DataFrame, *keys: str) -> DataFrame:
    """One JSON body per report from its entry rows (``TaxCode``, ``SellerLegalName``,
    ``SendingInvoice``): nulls written as null, non-ASCII text unescaped, entries sorted. A report
    is identified by ``keys``, its name unless given."""
    entry = F.struct("TaxCode", "SellerLegalName", "SendingInvoice")
    return rows.groupBy(*(keys or ("report_name",))).agg(
        F.to_json(F.sort_array(F.collect_list(entry)), {"ignoreNullFields": "false"}).alias("body")
    )


def write_reports(documents: DataFrame, folder: str) -> None:
    """Write ``(report_date, report_name, body)`` rows as one file per report, which bears the
    report's name: ``folder/report_date=<d>/<name>``.

    The files are written elsewhere first and then given their names, so a task that runs twice leaves
    one file and no reader sees half a report. Writing a report again replaces it and nothing else.
    """
    spark = documents.sparkSession
    with staging_folder(spark, folder) as staged:
        by_report = documents.select("report_date", "report_name", "body").repartition("report_date", "report_name")
        by_report.write.partitionBy("report_date", "report_name").text(staged)
        written = glob_paths(spark, f"{staged}/{DATE_FOLDER}*/report_name=*/part-*")
        moves = []
        for path in written:
            day, name, _ = path.rsplit("/", 3)[1:]
            moves.append((path, f"{folder}/{day}/{name.split('=', 1)[1]}"))
        move_into_place(spark, moves)


def read_written_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports written by ``write_reports``: ``report_date``, ``report_name``, ``body``."""
    files = read_report_folder(spark, folder)
    return files.select(
        F.to_date(F.regexp_extract("path", DATE_FOLDER + "([0-9-]+)/", 1)).alias("report_date"),
        base_name(F.col("path")).alias("report_name"),
        "body",
    )
