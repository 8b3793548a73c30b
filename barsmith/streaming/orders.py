"""Keeping each account's count of buy orders per UTC day current.

The order-update feed repeats rows and delivers late.  Each micro-batch
adds its buy orders to a keyed set of (account_id, day, order_id), where a
repeat is a no-op, then recounts the months the batch touched.  Counting
distinct orders from the set, instead of adding batch counts, is what makes
duplicates, several updates of one order, late rows and replayed batches
all harmless.  Nothing is dropped for lateness: a row for an old day simply
touches that day's month again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from barsmith.schemas import ORDER_UPDATES
from barsmith.sinks.keyed_store import PART, KeyedStore, month_bucket
from barsmith.sources.broker import merged_histories
from barsmith.streaming.bars import stream_reader

ORDER_EVENT = StructType([
    StructField("event_at", TimestampType()), StructField("stage", IntegerType()),
    StructField("event", StringType()), StructField("account_id", LongType()),
    StructField("symbol", StringType()), StructField("side", StringType()),
    StructField("submitted_at", TimestampType()), StructField("status", StringType()),
    StructField("filled_qty", DoubleType())])
ORDERS = StructType([StructField("order_id", LongType()),
                     StructField("history", ArrayType(ORDER_EVENT))])

BUY_ORDERS = StructType([StructField("account_id", LongType()), StructField("day", DateType()),
                         StructField("order_id", LongType())])
DAILY_BUYS = StructType([StructField("account_id", LongType()), StructField("day", DateType()),
                         StructField("buys", LongType())])


def _day_partition():
    """Month of the day (yyyymm): a partition holds a month of orders."""
    return month_bucket("day")()


def _order_partition():
    """Blocks of a million order numbers, so that new orders share few partitions."""
    return F.pmod(F.floor(F.col("order_id") / 1_000_000), F.lit(4096)).cast("int")


class OrderTable(KeyedStore):
    """One row per order, with the different events seen so far.

    A merge adds only unseen events to an order, so duplicate deliveries and
    replays change nothing, and arrival order does not matter.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ORDERS, ["order_id"], None, _order_partition)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return merged_histories(rows)


def buy_order_set(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, BUY_ORDERS, ["account_id", "day", "order_id"], None,
                      _day_partition)


def buy_orders(updates: DataFrame) -> DataFrame:
    """Distinct (account, UTC submission day, order) of buy orders in a batch of updates."""
    return (updates.where(F.col("side") == "buy")
            .select("account_id", F.to_date("submitted_at").alias("day"), "order_id")
            .distinct())


def count_buys(orders: DataFrame) -> DataFrame:
    return orders.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("buys"))


def recount_touched(spark: SparkSession, orders: KeyedStore, counts_path: str,
                    batch_orders: DataFrame) -> None:
    touched = [row[0] for row in
               batch_orders.select(orders.partition().alias(PART)).distinct().collect()]
    stored = (spark.read.schema(orders.stored_schema()).parquet(orders.path)
              .where(F.col(PART).isin(touched)).drop(PART))
    fresh = count_buys(stored).withColumn(PART, _day_partition())
    fresh = fresh.hint("rebalance", PART).checkpoint(eager=True)
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(counts_path))


def start_daily_buys(spark: SparkSession, source: str, orders_path: str, counts_path: str,
                     checkpoint: str, name_glob: str | None = None, available_now: bool = True,
                     max_files: int | None = None):
    """Start the stream that maintains the per-account daily buy counts table."""
    orders = buy_order_set(spark, orders_path)

    def update(batch: DataFrame, _batch_id: int) -> None:
        new = buy_orders(batch)
        if not new.take(1):
            return
        orders.merge(new)
        recount_touched(spark, orders, counts_path, new)

    reader = stream_reader(spark, ORDER_UPDATES, name_glob, max_files)
    writer = (reader.parquet(source).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_buys(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema(StructType(list(DAILY_BUYS.fields)).add(PART, IntegerType())).parquet(
        counts_path).drop(PART)
