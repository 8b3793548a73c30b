"""Keeping the clean bars current from the feed.

Bar deliveries are read as a stream with the declared schema and each
micro-batch is upserted into the clean bars table by (symbol, trade_date),
the newest delivery winning.  No delivery is dropped for being late: the
merge is keyed, not windowed, so a correction of a years-old bar lands like
any other.  The stream's checkpoint records which input is done; because the
merge is idempotent, a batch replayed after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith.schemas import DAILY_BARS
from barsmith.sinks.keyed_store import KeyedStore, month_bucket, symbol_bucket
from barsmith.sources.bars import normalize_deliveries

# Symbol hash buckets of the bar and score tables, which are partitioned by
# (trade-date month, bucket).
BUCKETS = 16

STORED_BARS = StructType([f for f in DAILY_BARS.fields])


def _bar_partition():
    """yyyymm * 100 + symbol bucket of the bar."""
    return month_bucket("trade_date")() * 100 + symbol_bucket(BUCKETS)()


def bar_store(spark: SparkSession, path: str) -> KeyedStore:
    """The clean bars table: one row per (symbol, trade_date), newest delivery wins.

    Partitioned by trade-date month and symbol bucket: a day's deliveries
    rewrite the current month, and a late correction only the month (and
    bucket) of the bar it corrects.
    """
    return KeyedStore(spark, path, STORED_BARS, ["symbol", "trade_date"], "received_at",
                      _bar_partition)


def merge_deliveries(store: KeyedStore, deliveries: DataFrame) -> int:
    """Upsert raw deliveries (NaN read as NULL) into the clean bars table."""
    return store.merge(normalize_deliveries(deliveries))


def read_delivery_stream(spark: SparkSession, source: str, name_glob: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Bar deliveries as a stream from a folder of Parquet files (optionally filtered by name)."""
    return stream_reader(spark, DAILY_BARS, name_glob, max_files).parquet(source)


def stream_reader(spark: SparkSession, schema: StructType, name_glob: str | None,
                  max_files: int | None):
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def start_bar_ingest(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                     name_glob: str | None = None, available_now: bool = True,
                     max_files: int | None = None):
    """Start the stream that upserts every micro-batch into the clean bars table."""
    store = bar_store(spark, store_path)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_deliveries(store, batch)

    writer = (read_delivery_stream(spark, source, name_glob, max_files).writeStream
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
