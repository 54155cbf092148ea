"""From raw documents to training sequences: a pipeline of five stages.

Each stage works on all documents that the one before it kept, written to shared storage in between:
language identification, quality rules, near-duplicate removal, removal of personal data, packing.
All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.llm import language, packing, pii, quality, simhash
from sendwatch.llm.frames import free_name, read_corpus
from sendwatch.runtime import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told; fills in the language where it is missing.

    Null texts and texts without a letter have none. If no document has a language to learn from,
    nothing can be told apart, and every document with a letter stays.
    """
    dictionaries = language.learn_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "language")
    found = language.with_language(docs, dictionaries, name=name)
    sure = (F.col(f"{name}.lang") != language.UNKNOWN) & (F.col(f"{name}.margin") >= language.MIN_MARGIN)
    return found.where(sure).withColumn("lang", F.coalesce("lang", F.col(f"{name}.lang"))).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the standard quality policy."""
    name = free_name(docs, "ledger")
    ledger = quality.with_ledger(docs, name=name)
    return ledger.where(~quality.fails(F.col(f"{name}.failed"), quality.STANDARD)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows that share an id but not their content are documents of their own, in a fixed order.
    Documents without an id are in no group and stay.
    """
    key = free_name(docs, "key")
    content = F.xxhash64(*docs.columns).alias("content")
    keyed = docs.where("doc_id IS NOT NULL").withColumn(key, F.struct("doc_id", content))
    groups = simhash.near_duplicates(keyed, id_col=key)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(first, key, "left_semi").dropDuplicates([key])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in texts by its kind in brackets, and counts their characters anew."""
    name = free_name(docs, "redacted")
    redacted = pii.with_redacted(docs, pii.learned_tagger(docs), name=name)
    changed = redacted.withColumns({"text": F.col(name), "n_chars": F.length(name).cast(docs.schema["n_chars"].dataType)})
    return changed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences, one row per piece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack_documents(docs, f.read(), end_id=1)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
