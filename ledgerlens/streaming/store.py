"""Batch-partitioned Parquet tables written idempotently from ``foreachBatch``.

Each micro-batch writes its rows into the partition ``_batch = <batch id>``
with dynamic partition overwrite, so a batch replayed after a failure
replaces its own partition instead of adding rows twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all partitions, with the ``_batch`` column."""
    return spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])).parquet(path)


@dataclass(frozen=True)
class KeyedLog:
    """A table of changing values: every batch holds the keys it changed, with their new values."""

    schema: T.StructType
    key: tuple[str, ...]

    def latest(self, spark: SparkSession, path: str) -> DataFrame:
        """The current value of every key."""
        return self._latest(spark, path).drop(BATCH)

    def _latest(self, spark: SparkSession, path: str) -> DataFrame:
        values = [name for name in [*self.schema.names, BATCH] if name not in self.key]
        last = F.max_by(F.struct(*values), BATCH).alias("_last")
        current = read_batches(spark, path, self.schema).groupBy(*self.key).agg(last)
        return current.select(*self.key, "_last.*").select(*self.schema.names, BATCH)

    def compact(self, spark: SparkSession, path: str, new_path: str) -> None:
        """Write the current values to a new log, which a stopped job can go on with in place of the old one.

        Without this a log, and the time to read it, grows with every change
        that was ever made.  The old log is left as it is.
        """
        current = self._latest(spark, path)
        last = current.agg(F.max(BATCH)).first()[0]
        write_batch(current.drop(BATCH), new_path, -1 if last is None else last)
