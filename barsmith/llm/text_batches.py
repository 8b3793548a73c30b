"""Working on Arrow batches of texts inside Spark tasks.

Texts arrive as Arrow string columns.  The helpers cut a batch into slices of
bounded size, so that a task's working memory follows the slice, not the batch
(one very long text still forms a slice of its own: texts are never cut).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.tables import table_path

SLICE_BYTES = 500_000
BATCH_BYTES = 4_000_000


def limit_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python a few megabytes at a time instead of 10,000 rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet text table below a data folder."""
    limit_batches(spark)
    return spark.read.parquet(table_path(root, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text; null texts become empty, other columns are left out."""
    limit_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and the n + 1 offsets of its texts."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with about ``limit`` bytes of text or a single row."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def series_slices(texts: pd.Series) -> Iterator[pa.Array]:
    """The texts of a pandas column as consecutive Arrow arrays of bounded size; null becomes empty."""
    texts = texts.fillna("").astype(object)
    sizes = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    first = 0
    while first < len(texts):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield pa.array(texts.iloc[first:last], pa.large_string())
        first = last


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range offsets[i]:offsets[i + 1]; empty ranges give 0."""
    running = np.zeros(len(values) + 1, np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]
