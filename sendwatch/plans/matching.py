"""Seller name matching across tax codes, to merge report rows of one business."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.functions.text import name_core, name_keys, normalize_name
from sendwatch.operators.components import components, with_sizes
from sendwatch.sources.report_archive import classify_files, explode_entries
from sendwatch.sources.tables import read_table

# Length of a core name from which one differing letter counts as a misspelling.
MIN_MISSPELT_CHARS = 12


def seller_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(``code``, ``name``) pairs from the invoices and the report archive, with their rows (``n``)."""
    invoices = read_table(spark, data_dir, "invoices").select(
        F.col("seller_tax_code").alias("code"), F.col("seller_legal_name").alias("name")
    )
    reported = explode_entries(classify_files(read_table(spark, data_dir, "report_files"))).select(
        F.col("TaxCode").alias("code"), F.col("SellerLegalName").alias("name")
    )
    both = invoices.unionByName(reported)
    return both.where(F.col("code").isNotNull() & F.col("name").isNotNull()).groupBy("code", "name").agg(F.count(F.lit(1)).alias("n"))


def misspellings(cores: DataFrame) -> DataFrame:
    """Pairs of distinct ``core`` values that differ by one letter or space: ``core`` and ``other``.

    Two such texts are equal once at most one character of each is left out, so they meet in a join
    on all texts with one left out. Few distinct cores can share such a key, however many there are.
    Numbers tell businesses apart and must agree. Short names take no part, as one letter often
    makes another name there.
    """
    core = F.col("core")
    shortened = F.transform(
        F.sequence(F.lit(1), F.length(core) + 1),
        lambda i: F.xxhash64(F.concat(core.substr(F.lit(1), i - 1), core.substr(i + 1, F.length(core)))),
    )
    long = cores.where(F.length(core) >= MIN_MISSPELT_CHARS).select("core").distinct()
    keyed = long.select(
        "core", F.regexp_replace(core, "[^0-9]+", " ").alias("numbers"), F.explode(F.array_distinct(shortened)).alias("key")
    )
    others = keyed.select(F.col("core").alias("other"), F.col("numbers").alias("other_numbers"), "key")
    same_numbers = F.trim("numbers") == F.trim("other_numbers")
    pairs = keyed.join(others, "key").where((F.col("core") < F.col("other")) & same_numbers)
    return pairs.where(F.levenshtein("core", "other") <= 1).select("core", "other").distinct()


def seller_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax codes whose names are likely the same business despite spelling differences.

    One row per code in a group of two or more: the group (its smallest code), its size, and the
    code's most common normal name.
    """
    return match_names(seller_names(spark, data_dir))


def match_names(pairs: DataFrame) -> DataFrame:
    """Groups the codes of distinct (``code``, ``name``) pairs by their names. ``n`` tells how often a
    pair occurs; without it, each counts once.

    Each distinct name yields blocking keys (normal form; accents folded; core words without the
    legal form). Codes are linked if they share a key or if their cores are misspellings of
    each other, and linked codes form groups by connected components.
    """
    if "n" not in pairs.columns:
        pairs = pairs.withColumn("n", F.lit(1))
    names = pairs.select("name").distinct()
    keyed = names.select("name", F.explode(name_keys(F.col("name"))).alias("hub"), normalize_name(F.col("name")).alias("norm"))
    cores = names.select("name", name_core(F.col("name")).alias("core"))
    misspelt = misspellings(cores).select(
        F.explode(F.array("core", "other")).alias("core"), F.concat(F.lit("near:"), "core").alias("hub")
    )
    hubs = keyed.select("name", "hub").unionByName(cores.join(misspelt, "core").select("name", "hub"))
    links = pairs.join(hubs, "name").select(F.col("code").alias("node"), "hub")
    codes = pairs.select(F.col("code").alias("node")).distinct()
    groups = with_sizes(components(codes, links)).where(F.col("size") >= 2)
    display = (
        pairs.join(keyed.select("name", "norm").distinct(), "name")
        .groupBy("code", "norm")
        .agg(F.sum("n").alias("n"))
        .groupBy("code")
        .agg(F.max(F.struct("n", "norm")).alias("best"))
    )
    return groups.join(display, groups.node == display.code).select(
        F.col("node").alias("seller_tax_code"),
        F.col("label").alias("match_group"),
        F.col("size").alias("group_size"),
        F.col("best.norm").alias("name"),
    )
