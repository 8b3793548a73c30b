"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str = "doc_id", folds: int = 3) -> F.Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def fold_of(doc_id: int | None, folds: int = 3) -> int:
    """The same fold for one id on the driver."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str,
                    limit: int, each: int = 0) -> list[tuple[int, str, object]]:
    """(id, whole text, label) of at most ``limit`` labelled documents, the same ones on every run.

    Up to ``each`` documents of every label come on top, so that rare labels are not missed.
    Both tables have ``doc_id``; ``docs`` has ``text``.  Rows are chosen by a hash
    of the id from the narrow label table; only the chosen texts are then read.
    """
    labelled = (labels.select("doc_id", F.col(label_col).alias("label"))
                .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = labelled.orderBy(*order).limit(limit)
    if each:
        place = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        chosen = chosen.union(labelled.withColumn("place", place).where(F.col("place") <= each).drop("place"))
    chosen = chosen.dropDuplicates(["doc_id"])
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return sorted((tuple(row) for row in rows), key=lambda row: (row[0], row[1]))
