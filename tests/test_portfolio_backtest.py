"""The portfolio backtest against a plain replay of the same rules over all rows."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.fundamental_scores import fundamental_scores
from barsmith.operators.portfolio_backtest import combined_scores, portfolio_backtest
from barsmith.operators.signals import score_series
from barsmith.schemas import FUNDAMENTALS
from barsmith.sources.bars import load_series
from barsmith.sources.fundamentals import latest_profiles
from barsmith.sources.tables import read_table

ROW = "symbol string, trade_date date, close double, ret_1d double, combined double"


def made_up_rows(symbols: int = 30, days: int = 300) -> pd.DataFrame:
    """Random prices and scores; some days are missing, some scores null, some prices 0."""
    rng = np.random.default_rng(3)
    frames = []
    for number in range(symbols):
        close = np.round(20 * np.exp(np.cumsum(rng.normal(0, 0.02, days))), 2)
        frame = pd.DataFrame({
            "symbol": f"S{number:03d}", "trade_date": pd.bdate_range("2024-06-03", periods=days).date,
            "close": close, "combined": np.round(np.cumsum(rng.normal(0, 9, days)) / 2) + 10})
        frame["ret_1d"] = frame["close"].pct_change()
        frame.loc[rng.random(days) < 0.03, "combined"] = np.nan
        frame.loc[rng.random(days) < 0.003, "close"] = 0.0
        frames.append(frame[rng.random(days) < 0.95])
    return pd.concat(frames)


def plain_replay(rows: pd.DataFrame) -> tuple[list[tuple], list[tuple]]:
    cash, held, made, trades, top, market = 100_000.0, {}, [], [], 0.0, 1.0
    for day, today in rows.groupby("trade_date"):
        bars = {r.symbol: r for r in today.itertuples()}
        for symbol, h in held.items():
            h["price"] = bars[symbol].close if symbol in bars else h["price"]
        value = sum(h["n"] * h["price"] for h in held.values())
        equity, exposure, free, done = cash + value, value / (cash + value), cash, []
        for symbol in [s for s in held if s in bars]:
            h = held[symbol]
            reason = ("stop" if h["price"] / h["entry"] - 1 < -0.08 else
                      "signal" if bars[symbol].combined <= 0 else None)
            if reason:
                done.append((symbol, "sell", reason))
        able = sorted(((r.combined, r.symbol) for r in bars.values()
                       if r.close > 0 and r.combined >= 30 and r.symbol not in held), reverse=True)
        for symbol, *_ in done:
            h = held.pop(symbol)
            cash += h["n"] * h["price"] * 0.999
        sells = len(done)
        for _, symbol in able:
            size = min(0.1 * equity, 0.95 * free)
            if len(done) - sells == 2 or exposure >= 0.8 or size < 100:
                break
            price = bars[symbol].close
            held[symbol] = {"n": size / price, "entry": price, "price": price}
            free, cash, exposure = free - size, cash - size * 1.001, exposure + size / equity
            done.append((symbol, "buy", "score"))
        equity = cash + sum(h["n"] * h["price"] for h in held.values())
        top = max(top, equity)
        mean = today["ret_1d"].mean()
        market *= 1 + (0 if np.isnan(mean) else mean)
        made.append((day, equity, cash, len(held), len(done) - sells, sells, equity / top - 1, market))
        trades += [(day, *trade) for trade in done]
    return made, trades


@pytest.mark.parametrize("candidates", [1, 24])
def test_equals_a_plain_replay(spark, candidates):
    rows = made_up_rows()
    table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None)[ROW.replace(",", "").split()[::2]],
                                  ROW).checkpoint()
    days, trades = portfolio_backtest(table, candidates=candidates)
    expected, expected_trades = plain_replay(rows)
    got = [tuple(r) for r in days.collect()]
    assert len(expected_trades) > 50 and {t[3] for t in expected_trades} == {"stop", "signal", "score"}
    assert sorted(tuple(t)[:4] for t in trades.collect()) == sorted(expected_trades)
    for row, wanted in zip(got, expected, strict=True):
        assert row[0] == wanted[0] and row[3:6] == wanted[3:6]
        assert row[1:3] + row[6:] == pytest.approx(wanted[1:3] + wanted[6:])


def test_no_rows_give_no_days(spark):
    days, trades = portfolio_backtest(spark.createDataFrame([], ROW))
    assert days.count() == trades.count() == 0


def test_scores_use_the_profile_of_the_day_before(spark, small_root):
    series = load_series(spark, small_root)
    # Changed for the test: a third of the symbols become funds.
    profiles = read_table(spark, small_root, "fundamentals").withColumn("quote_type", F.when(
        F.crc32(F.col("symbol").cast("binary")) % 3 == 0, "ETF").otherwise(F.col("quote_type")))
    day = dt.date(2025, 10, 15)
    known = latest_profiles(profiles, day - dt.timedelta(days=1))
    rated = {r.symbol: r.fund_score for r in fundamental_scores(known).collect()}
    kinds = {r.symbol: r.quote_type for r in known.collect()}
    scores = {r.symbol: r.score for r in score_series(series).where(f"trade_date = '{day}'").collect()}
    made = {r.symbol: r.combined for r in combined_scores(series, profiles)
            .where(f"trade_date = '{day}'").collect()}
    assert made == {s: None if kinds.get(s) not in (None, "EQUITY") else
                    pytest.approx(0.4 * score + 0.6 * rated.get(s, 0.0)) for s, score in scores.items()}
    assert None in made.values() and len(rated) > 0


def test_bars_meet_their_profiles_and_scores_in_one_shuffle_by_symbol(spark, small_root):
    plan = combined_scores(load_series(spark, small_root), read_table(spark, small_root, "fundamentals")
                           )._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert len(re.findall(r"Sort \[symbol#\d+ ASC NULLS FIRST, trade_date", plan)) == 1


def test_odd_profiles_leave_every_bar_in_place(spark):
    # Made up for the test: A has no profile, B's came twice, C's has no kind or values, D is a fund, E has no bars.
    days = [dt.date(2024, 1, n) for n in range(1, 6)]
    series = spark.createDataFrame([(s, day, 10.0, 5.0) for s in "ABCD" for day in days],
                                   "symbol string, trade_date date, close double, volume double")
    fetched = dt.datetime(2024, 1, 3, 12)
    rest = (None,) * 6
    profiles = spark.createDataFrame(
        [("B", fetched, None, "EQUITY", 10.0, *rest)] * 2 + [("C", fetched, None, None, float("nan"), *rest),
         ("D", fetched, None, "ETF", 10.0, *rest), ("E", fetched, None, "EQUITY", 10.0, *rest)], FUNDAMENTALS)
    rows = combined_scores(series, profiles).collect()
    made = {(r.symbol, r.trade_date): r.combined for r in rows}
    assert len(rows) == len(made) == 20
    for day in days:
        known, plain = day > fetched.date(), made["A", day]
        assert made["C", day] == plain
        assert made["B", day] == pytest.approx(plain + known * 0.6 * 1.5 / 11 * 100)
        assert made["D", day] == (None if known else plain)
