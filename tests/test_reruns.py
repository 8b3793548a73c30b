"""Jobs as they are run: tables of one or many files, reruns, and rows that must not stop a day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barsmith.operators.portfolio import exit_decisions
from barsmith.plans import cycle, jobs
from barsmith.sources.bars import bars_lookback, bars_range, latest_bar, min_history_symbols

TABLES = ("daily_bars", "order_updates", "accounts", "positions", "fundamentals", "assets", "snapshots",
          "universe_files")
DAY = dt.date(2026, 1, 2)


@pytest.fixture()
def folder_root(spark, tiny_root):
    """The small tables, each as a folder of several part files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{tiny_root}/{name}.parquet").repartition(3).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_whole_tables(spark, tiny_root, folder_root):
    clean = jobs.ingest_daily_bars(spark, tiny_root)
    scores = rows(jobs.score_series(spark, tiny_root).select("symbol", "trade_date"))
    orders = spark.read.parquet(f"{tiny_root}/order_updates.parquet").where("side = 'buy'")
    for root in (tiny_root, folder_root):
        assert jobs.stream_bar_ingest(spark, root).count() == clean.count() > 0
        assert rows(jobs.stream_technical_scores(spark, root).select("symbol", "trade_date")) == scores
        bought = jobs.stream_daily_buys(spark, root).agg(F.sum("buys")).first()[0]
        assert bought == orders.select("order_id").distinct().count()


def test_merging_goes_on_where_it_stopped(spark, folder_root, monkeypatch):
    whole = jobs.bar_streams.merge_deliveries
    calls = []

    def stops(store, batch):
        calls.append(batch)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return whole(store, batch)

    monkeypatch.setattr(jobs.bar_streams, "merge_deliveries", stops)
    with pytest.raises(RuntimeError):
        jobs.merge_bar_deliveries(spark, folder_root)
    merged = jobs.merge_bar_deliveries(spark, folder_root).count()
    years = spark.read.parquet(f"{folder_root}/daily_bars.parquet").select(F.year("received_at")).distinct()
    assert len(calls) == years.count() + 1
    assert merged == jobs.ingest_daily_bars(spark, folder_root).count()


def test_published_bars_follow_the_input(spark, folder_root):
    bars = spark.read.parquet(f"{folder_root}/daily_bars.parquet")
    gone = bars.first().symbol
    first = jobs.ingest_daily_bars(spark, folder_root)
    before = first.count()
    kept = bars.where(F.col("symbol") != gone).checkpoint()
    kept.write.mode("overwrite").parquet(f"{folder_root}/daily_bars.parquet")
    second = jobs.ingest_daily_bars(spark, folder_root)
    assert second.where(F.col("symbol") == gone).count() == 0 < second.count()
    assert first.count() == before


def test_a_day_can_lose_its_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = spark.createDataFrame([(1, "AAA")], "account_id long, symbol string")
    first = cycle.write_day(orders, path, DAY)
    cycle.write_day(orders, path, DAY + dt.timedelta(1))
    assert cycle.write_day(orders.limit(0), path, DAY).count() == 0
    stored = spark.read.schema("account_id long, symbol string, as_of date").parquet(path)
    assert [r.as_of for r in stored.collect()] == [DAY + dt.timedelta(1)]
    assert first.count() == 1


def test_a_zero_entry_price_stops_nothing(spark, tiny_root):
    # Made-up holdings.
    positions = spark.read.parquet(f"{tiny_root}/positions.parquet").limit(1)
    priced = [("AAA", "0"), ("BBB", "100"), ("CCC", "100")]
    held = None
    for (symbol, entry), price in zip(priced, ("91", "91", "92"), strict=True):
        row = (positions.withColumn("symbol", F.lit(symbol)).withColumn("account_id", F.lit(1).cast("long"))
               .withColumn("avg_entry_price", F.lit(entry)).withColumn("current_price", F.lit(price)))
        held = row if held is None else held.unionByName(row)
    scores = spark.createDataFrame([(s, 5.0, None) for s, _ in priced],
                                   "symbol string, combined double, error string")
    found = {r.symbol: r for r in exit_decisions(
        spark.createDataFrame([(1,)], "account_id long"), held, scores).collect()}
    assert (found["AAA"].action, found["AAA"].pnl, found["AAA"].combined) == ("HOLD", None, 5.0)
    assert (found["BBB"].action, found["CCC"].action) == ("SELL(stop)", "HOLD")


def test_watchlist_tier_is_logged(spark, tiny_root):
    tiers = {r.tier for r in jobs.tiered_watchlist(spark, tiny_root).collect()}
    path = jobs._state(spark, tiny_root, "universe_log")
    logged = spark.read.parquet(f"{path}/as_of={DAY}").collect()
    assert [(r.action, r.tier) for r in logged] == [("UNIVERSE", tiers.pop())]


def test_bar_windows(spark):
    # Made-up prices: 300 and 299 days up to the decision day.
    days = [(s, DAY - dt.timedelta(n), 1.0 + n) for s, count in (("AAA", 300), ("BBB", 299))
            for n in range(count)]
    series = spark.createDataFrame(days, "symbol string, trade_date date, close double")
    series = series.select("*", *(F.col("close").alias(c) for c in ("open", "high", "low")), F.lit(1.0).alias("volume"))
    assert {r.symbol: r.eligible for r in min_history_symbols(series, 300).collect()} == {
        "AAA": True, "BBB": False}
    back = bars_lookback(series, DAY, 10).select("trade_date").distinct().collect()
    assert min(r.trade_date for r in back) >= DAY - dt.timedelta(10)
    part = bars_range(series, DAY - dt.timedelta(5), DAY).where("symbol = 'AAA'").collect()
    assert {r.trade_date for r in part} == {DAY - dt.timedelta(n) for n in range(1, 6)}
    assert {(r.symbol, r.trade_date) for r in latest_bar(series, DAY - dt.timedelta(3)).collect()} == {
        ("AAA", DAY - dt.timedelta(3)), ("BBB", DAY - dt.timedelta(3))}
