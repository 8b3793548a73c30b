"""Signals with memory: their values, their place in the scorecard and in the IC matrix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsmith.operators.factors import custom_signal_ic
from barsmith.operators.scorecards import technical_scorecard
from barsmith.operators.stateful_signals import REVERSAL, Reversal, WeightedSignal, custom_scorecard, with_signals
from barsmith.sources.bars import load_clean_bars, load_series
from test_model_study import synthetic_bars


def reversal_loop(closes: list[float]) -> list[int]:
    made = []
    for i in range(len(closes)):
        steps = [b - a for a, b in zip(closes[max(0, i - 3): i], closes[max(0, i - 3) + 1: i + 1])]
        value = made[-1] if made else 0
        if len(steps) == 3 and all(s < 0 for s in steps):
            value = 1
        if len(steps) == 3 and all(s > 0 for s in steps):
            value = -1
        made.append(value)
    return made


def test_every_symbol_has_its_own_memory(spark):
    bars = synthetic_bars(spark, 80, ("AAAA", "BBBB", "CCCC")).withColumn("close", F.round("close")).repartition(7)
    rows = with_signals(bars, REVERSAL).orderBy("symbol", "trade_date").collect()
    assert len(rows) == 240
    for symbol in ("AAAA", "BBBB", "CCCC"):
        own = [r for r in rows if r.symbol == symbol]
        assert [r.reversal for r in own] == reversal_loop([r.close for r in own])


def test_scorecard_with_own_signals(spark, small_root):
    clean = load_clean_bars(spark, small_root).checkpoint()
    plain = {r.symbol: r for r in technical_scorecard(clean).collect()}
    without = {r.symbol: r for r in custom_scorecard(clean, ()).collect()}
    assert {s: (r.score, r.verdict) for s, r in without.items()} == {
        s: (r.score, r.verdict) for s, r in plain.items()}
    signals = (*REVERSAL, WeightedSignal("shown", 0.0, Reversal))
    made = {r.symbol: r for r in custom_scorecard(clean, signals).collect()}
    assert made.keys() == plain.keys() and {r.custom["reversal"] for r in made.values()} >= {1, -1}
    for symbol, row in made.items():
        p = plain[symbol]
        assert row.custom["shown"] == row.custom["reversal"]
        total = 2 * p.trend + p.rsi + p.macd + 1.5 * p.volume + row.custom["reversal"]
        assert row.score == pytest.approx(100 * total / 13)


def test_own_signals_join_the_ic_matrix(spark, small_root):
    series = with_signals(load_series(spark, small_root), REVERSAL)
    rows = custom_signal_ic(series, {"reversal": lambda: F.col("reversal")}, [5]).collect()
    assert {r.signal for r in rows} == {"trend", "rsi", "macd", "volume", "reversal"}
    assert len({r.n for r in rows}) == 1
