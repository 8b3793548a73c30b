"""A keyed Parquet table with last-writer-wins upserts.

Rows are identified by ``keys`` and carry a ``version`` column (such as the
delivery time).  Merging a batch keeps, for every key, the row with the
greatest version, so a merge is idempotent (re-applying a batch changes
nothing) and order-free (batches may arrive in any order).  This is the
property that lets a stream restart from its checkpoint and replay a batch
without harm.

The table is partitioned by a partition column derived from the row's key
(the month of its date, a hash bucket of the symbol, or both).  A merge
rewrites only the partitions its batch touches: it reads those partitions,
folds the batch in, writes the result to a new folder beside the table and
then overwrites exactly those partitions from it.  A note of that folder stays
until the overwrite is done, so the next reader or merge completes one that was
stopped half-way.  The result is rebalanced by partition, so adaptive execution
spreads a large partition over several tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

PART = "part"


def symbol_bucket(buckets: int, column: str = "symbol") -> Callable[[], Column]:
    """Partition builder: a stable hash bucket of a key column."""
    return lambda: F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def month_bucket(column: str) -> Callable[[], Column]:
    """Partition builder: the month (yyyymm) of a date or timestamp key column.

    Feeds deliver mostly recent rows, so a batch touches the latest months
    (and the month of any late correction) instead of every partition.
    """
    return lambda: (F.year(F.col(column)) * 100 + F.month(F.col(column))).cast("int")


class KeyedStore:
    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 version: str | None, partition: Callable[[], Column]):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.version, self.partition = list(keys), version, partition

    def _written(self, path: str, schema: StructType | str) -> DataFrame | None:
        """The Parquet rows at ``path``; None if nothing was ever written there."""
        try:
            rows = self.spark.read.schema(schema).parquet(path)
            rows.take(1)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return rows

    def stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields)).add(PART, IntegerType())

    def read(self) -> DataFrame:
        """The current table (empty with the declared schema before the first merge)."""
        self.finish_merge()
        rows = self._written(self.path, self.stored_schema())
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.drop(PART)

    def _note(self, folders: DataFrame) -> None:
        folders.coalesce(1).write.mode("overwrite").parquet(f"{self.path}_merges/unfinished")

    def finish_merge(self) -> None:
        """Bring the last merge's result into the table, if that is not done yet."""
        noted = self._written(f"{self.path}_merges/unfinished", "folder string")
        for row in noted.collect() if noted is not None else ():
            self.replace_partitions(self.spark.read.schema(self.stored_schema()).parquet(row.folder))
            self._note(self.spark.range(0).select(F.lit("").alias("folder")))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite every partition that occurs in ``rows`` and leave the others."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self.version is None:
            return rows.dropDuplicates(self.keys)
        columns = [c for c in rows.columns if c not in self.keys]
        newest = F.max_by(F.struct(*columns), F.col(self.version))
        return (rows.groupBy(*self.keys).agg(newest.alias("_r"))
                .select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in columns]))

    def merge(self, batch: DataFrame) -> int:
        """Fold a batch into the table; returns the number of partitions rewritten."""
        self.finish_merge()
        # A few partition numbers; as literals they prune the scan of the table.
        incoming = self._newest(batch.select(*self.schema.fieldNames())).withColumn(
            PART, self.partition())
        touched = [row[0] for row in incoming.select(PART).distinct().collect()]
        if not touched:
            return 0
        stored = self._written(self.path, self.stored_schema())
        rows = incoming if stored is None else stored.where(
            F.col(PART).isin(touched)).unionByName(incoming)
        merged = self._newest(rows.drop(PART)).withColumn(PART, self.partition())
        folder = f"{self.path}_merges/{uuid.uuid4().hex}"
        # Rebalance by partition: rows of a partition are gathered, and
        # adaptive execution splits a large partition over several tasks
        # (and files) instead of writing it from one task.
        merged.hint("rebalance", PART).write.parquet(folder)
        self._note(self.spark.range(1).select(F.lit(folder).alias("folder")))
        self.finish_merge()
        return len(touched)
