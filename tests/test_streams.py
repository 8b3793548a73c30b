"""Streams and merges: equal to the batch result for any batch split, across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.sources.bars import clean_bars, normalize_deliveries
from barsmith.sources.tables import read_table
from barsmith.streaming import bars as bar_streams
from barsmith.streaming import orders as order_streams


def split_into_files(df: pd.DataFrame, folder: str, parts: int, order_col: str) -> None:
    """Write the table as ``parts`` files in arrival order (one micro-batch each)."""
    os.makedirs(folder, exist_ok=True)
    df = df.sort_values(order_col).reset_index(drop=True)
    size = -(-len(df) // parts)
    for k in range(parts):
        df.iloc[k * size:(k + 1) * size].to_parquet(os.path.join(folder, f"part-{k:03d}.parquet"))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory, small_root):
    folder = str(tmp_path_factory.mktemp("feed"))
    raw = pd.read_parquet(os.path.join(small_root, "daily_bars.parquet"))
    split_into_files(raw, os.path.join(folder, "bars"), 6, "received_at")
    orders = pd.read_parquet(os.path.join(small_root, "order_updates.parquet"))
    split_into_files(orders, os.path.join(folder, "orders"), 5, "received_at")
    return folder


def expected_bars(spark, root):
    return clean_bars(read_table(spark, root, "daily_bars")).drop("deliveries")


def test_bar_stream_equals_batch_across_restart(spark, feed, small_root, tmp_path):
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    # First run stops after two micro-batches; the second resumes from the checkpoint.
    first = bar_streams.start_bar_ingest(spark, os.path.join(feed, "bars"), store, ck,
                                         available_now=True, max_files=1)
    first.processAllAvailable()
    first.stop()
    second = bar_streams.start_bar_ingest(spark, os.path.join(feed, "bars"), store, ck,
                                          available_now=True, max_files=2)
    second.awaitTermination()
    got = bar_streams.bar_store(spark, store).read()
    exp = expected_bars(spark, small_root)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_merge_is_order_free_and_idempotent(spark, small_root, tmp_path):
    raw = read_table(spark, small_root, "daily_bars")
    store = bar_streams.bar_store(spark, str(tmp_path / "merged"))
    months = raw.select(F.date_format("received_at", "yyyy-MM").alias("m")).distinct().collect()
    batches = sorted((r.m for r in months), reverse=True)[:6]
    rest = raw.where(~F.date_format("received_at", "yyyy-MM").isin(batches))
    for m in batches:
        bar_streams.merge_deliveries(store, raw.where(F.date_format("received_at", "yyyy-MM") == m))
    bar_streams.merge_deliveries(store, rest)
    bar_streams.merge_deliveries(store, raw.where(F.date_format("received_at", "yyyy-MM")
                                                  == batches[0]))  # applied twice
    got = store.read()
    exp = expected_bars(spark, small_root)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert normalize_deliveries(raw).where(F.isnan("close")).count() == 0


def test_daily_buy_stream_equals_batch(spark, feed, small_root, tmp_path):
    counts, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    first = order_streams.start_daily_buys(spark, os.path.join(feed, "orders"),
                                           str(tmp_path / "set"), counts, ck, max_files=2)
    first.processAllAvailable()
    first.stop()
    second = order_streams.start_daily_buys(spark, os.path.join(feed, "orders"),
                                            str(tmp_path / "set"), counts, ck, max_files=1)
    second.awaitTermination()
    got = order_streams.read_daily_buys(spark, counts)
    updates = read_table(spark, small_root, "order_updates")
    exp = order_streams.count_buys(order_streams.buy_orders(updates))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_late_correction_rewrites_only_its_month(spark, tmp_path):
    # Made-up bars over three months, then one late correction of a January bar.
    days = pd.bdate_range("2025-01-01", "2025-03-31").date
    utc = dt.timezone.utc
    rows = [("QQQQ", d, 1.0, 1.0, 1.0, 1.0 + k / 100, 10.0, dt.datetime(2025, 4, 1, tzinfo=utc))
            for k, d in enumerate(days)]
    schema = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "daily_bars").schema
    store = bar_streams.bar_store(spark, str(tmp_path / "bars"))
    assert bar_streams.merge_deliveries(store, spark.createDataFrame(rows, schema)) == 3
    fix = [("QQQQ", days[3], 1.0, 1.0, 1.0, 9.0, 10.0, dt.datetime(2025, 4, 2, tzinfo=utc))]
    assert bar_streams.merge_deliveries(store, spark.createDataFrame(fix, schema)) == 1
    got = {r.trade_date: r.close for r in store.read().collect()}
    assert len(got) == len(days) and got[days[3]] == 9.0 and got[days[4]] == 1.04
