"""Shared plumbing: reading corpus tables and adding Arrow-computed columns to a frame."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows computed at once; keeps a worker's memory low while texts are large.
BATCH_ROWS = 512


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ...) of a data folder on any storage Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, extended until it clashes with no column of ``df`` in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_computed(
    df: DataFrame,
    inputs: list[str],
    start: Callable[[], Callable[..., pa.Array]],
    result: T.DataType,
    name: str,
) -> DataFrame:
    """Adds column ``name``, computed in Python over Arrow batches, and keeps every other column.

    ``start`` runs once per task and returns the function that turns the ``inputs`` columns of one
    batch into one Arrow array. Columns travel under positional names, so no name can clash.
    """
    places = [df.columns.index(c) for c in inputs]
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(df.schema.fields)]

    def run(batches):
        compute = start()
        for batch in batches:
            names = [f"c{i}" for i in range(batch.num_columns)]
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                added = compute(*(part.column(i) for i in places))
                yield pa.RecordBatch.from_arrays([*part.columns, added], [*names, "added"])

    schema = T.StructType([*fields, T.StructField("added", result)])
    renamed = df.toDF(*(f.name for f in fields))
    return renamed.mapInArrow(run, schema).toDF(*df.columns, name)


def id_and_text(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns as ``doc_id`` and ``text``; a null text becomes the empty text."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
