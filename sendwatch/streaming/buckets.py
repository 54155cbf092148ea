"""A table of invoices that micro-batches update in place, a few hash buckets at a time.

Each bucket has two slots. A batch reads the current slot of the buckets it touches, writes their new
rows to the other slot and then notes which slot is current now. All other buckets stay as they are,
so a batch costs what it touches, not what the table holds, and the table never takes more than two
copies. A batch that runs again after a failure finds its input unchanged, since it never writes to
what it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwatch.operators.changes import INVOICE

BUCKETS = 64
# Tasks that may share the rows of one bucket.
SLICES = 4


class BucketTable:
    """Rows keyed by invoice below ``path``. ``schema`` lists the columns (``name type, ...``)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets

    def slice(self) -> Column:
        return F.pmod(F.xxhash64(*INVOICE), F.lit(self.buckets * SLICES)).cast("int")

    def bucket(self) -> Column:
        return F.pmod(self.slice(), F.lit(self.buckets))

    def spread(self, rows: DataFrame) -> DataFrame:
        """Rows with their ``slice``, all rows of a slice in one task. What groups them by ``slice`` and invoice,
        and ``replace`` in the end, need not move them again."""
        return rows.withColumn("slice", self.slice()).repartition("slice")

    def slots(self, batch_id: int) -> dict[int, int]:
        """The current slot of every filled bucket, as batch ``batch_id`` left it."""
        if batch_id < 0:
            return {}
        return {r.bucket: r.slot for r in self.spark.read.parquet(f"{self.path}-slots/turn={batch_id % 2}").collect()}

    def last_batch(self) -> int:
        """The last batch that finished; -1 before the first."""
        try:
            return self.spark.read.parquet(f"{self.path}-latest").first().batch_id
        except AnalysisException:
            return -1

    def rows(self, slots: dict[int, int]) -> DataFrame:
        """The rows of some buckets, each in its given slot."""
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/bucket={b}/slot={s}" for b, s in slots.items()])

    def touched(self, batch: DataFrame) -> list[int]:
        """The buckets that a batch has invoices of: at most as many numbers as there are buckets."""
        return [r[0] for r in batch.select(self.bucket()).distinct().collect()]

    def replace(self, rows: DataFrame, touched: list[int], slots: dict[int, int], batch_id: int) -> dict[int, int]:
        """Writes the new rows of the touched buckets and returns the slots now current. Buckets left
        without rows have none. The rows come from ``spread`` and are read twice."""
        new = {bucket: 1 - slots.get(bucket, 1) for bucket in self.touched(rows)}
        if new:
            pairs = [F.lit(value) for pair in new.items() for value in pair]
            placed = rows.drop("slice").withColumn("bucket", self.bucket())
            placed = placed.withColumn("slot", F.create_map(*pairs)[F.col("bucket")])
            writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("bucket", "slot").parquet(self.path)
        now = {bucket: slot for bucket, slot in slots.items() if bucket not in touched} | new
        listed = self.spark.createDataFrame(list(now.items()), "bucket int, slot int")
        listed.write.mode("overwrite").parquet(f"{self.path}-slots/turn={batch_id % 2}")
        return now

    def finish(self, batch_id: int) -> None:
        """Notes that all work of a batch is done."""
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite").parquet(f"{self.path}-latest")

    def current(self) -> DataFrame:
        """The whole table as the last finished batch left it."""
        return self.rows(self.slots(self.last_batch()))
