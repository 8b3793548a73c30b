"""Scorecards on the decision day against a pandas re-computation from the raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from barsmith.plans import jobs
from conftest import data_dir
from test_recurrences import atr_loop, ema_loop, rsi_warm_loop, smooth_from

AS_OF = dt.date(2026, 1, 2)


def clean_bars(root):
    raw = pd.read_parquet(os.path.join(root, "daily_bars.parquet"))
    for c in ("open", "high", "low", "close", "volume"):
        raw[c] = raw[c].astype("float64")
    raw = raw.drop_duplicates(["symbol", "trade_date", "received_at"])
    return raw.sort_values("received_at").groupby(["symbol", "trade_date"]).tail(1)


def profiles(root):
    f = pd.read_parquet(os.path.join(root, "fundamentals.parquet"))
    cutoff = pd.Timestamp(AS_OF + dt.timedelta(days=1), tz="UTC")
    f = f[f.fetched_at < cutoff].sort_values("fetched_at").groupby("symbol").tail(1)
    return {r.symbol: r for r in f.itertuples()}


def num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def fund_score(p):
    if p is None:
        return 0.0
    pe, fpe = num(p.trailing_pe), num(p.forward_pe)
    if pe is None or pe <= 0:
        val = 0
    elif fpe is not None and 0 < fpe < pe * 0.7:
        val = 1
    else:
        val = 1 if pe < 15 else -1 if pe > 40 else 0
    m, r = num(p.profit_margins), num(p.return_on_equity)
    prof = (0 if m is None else 1 if m > 0.15 else -1 if m < 0.02 else 0) + \
           (0 if r is None else 1 if r > 0.15 else -1 if r < 0.05 else 0)
    g = num(p.revenue_growth)
    gr = 0 if g is None else 2 if g > 0.15 else 1 if g > 0.05 else -2 if g < -0.05 else 0
    d, fc = num(p.debt_to_equity), num(p.free_cashflow)
    bal = (0 if d is None else -1 if d > 150 else 1 if d < 50 else 0) + \
          (0 if fc is None else 1 if fc > 0 else -1)
    bal = max(-2, min(2, bal))
    return (val * 1.5 + prof * 1.5 + gr * 1.5 + bal * 1.0) / 11.0 * 100.0


def last_row_signals(g, with_atr):
    g = g.sort_values("trade_date")
    closes = g.close.tolist()
    ci = (g.close * 1e6).round().astype("int64").tolist()
    vi = (g.volume * 1e3).round().astype("int64").tolist()
    i = len(g) - 1
    s20 = sum(ci[i - 19:i + 1]) if i >= 19 else None
    s50 = sum(ci[i - 49:i + 1]) if i >= 49 else None
    c = ci[i] * 1000
    if s20 is None:
        trend = -1
    elif s50 is not None and c > s20 * 50 and s20 * 50 > s50 * 20:
        trend = 2
    elif s50 is not None and c < s20 * 50 and s20 * 50 < s50 * 20:
        trend = -2
    else:
        trend = 1 if c > s20 * 50 else -1
    rsi = rsi_warm_loop(closes, 14)[i]
    rs = 0 if rsi is None else (-1 if rsi > 70 else 1 if rsi < 30 else 1 if rsi > 55
                                else -1 if rsi < 45 else 0)
    dif = [a - b for a, b in zip(ema_loop(closes, 12), ema_loop(closes, 26))]
    if i >= 33:
        sig = smooth_from(dif, 25, 0.2, dif[25])[i]
        line, hist = dif[i], dif[i] - sig
    else:
        line = dif[i] if i >= 25 else None
        sig = hist = None
    ternary = 0
    if line is not None and sig is not None:
        ternary = 1 if (line > sig and hist > 0) else -1 if (line < sig and hist < 0) else 0
    level = 1 if (line is not None and sig is not None and line > sig) else -1
    vol = 0
    if i >= 19:
        q5, q20 = sum(vi[i - 4:i + 1]), sum(vi[i - 19:i + 1])
        if q20 > 0 and 40 * q5 > 12 * q20 and i >= 5:
            vol = int(np.sign(closes[i] / closes[i - 5] - 1))
    atr = atr_loop(g.high.tolist(), g.low.tolist(), closes)[i] if with_atr else None
    return dict(trade_date=g.trade_date.iloc[-1], close=closes[i], trend=trend, rsi=rs,
                ternary=ternary, level=level, volume=vol, atr=atr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request):
    root = data_dir(request.param)
    clean = clean_bars(root)
    window = clean[(clean.trade_date >= AS_OF - dt.timedelta(days=310))
                   & (clean.trade_date <= AS_OF)]
    return root, window, profiles(root)


def test_technical_scorecard(spark, inputs):
    root, window, _ = inputs
    usable = window[window.close.notna() & window.volume.notna() & window.high.notna()
                    & window.low.notna()]
    got = {r.symbol: r for r in jobs.technical_scorecard(spark, root).collect()}
    assert set(got) == set(usable.symbol)
    for sym, g in usable.groupby("symbol"):
        e = last_row_signals(g, True)
        r = got[sym]
        assert (r.trend, r.rsi, r.macd, r.volume) == (e["trend"], e["rsi"], e["ternary"],
                                                      e["volume"]), sym
        score = (e["trend"] * 2.0 + e["rsi"] + e["ternary"] + e["volume"] * 1.5) / 11.0 * 100.0
        assert abs(r.score - score) < 1e-9
        assert abs(r.atr_pct - 100 * e["atr"] / e["close"]) < 1e-9
        verdict = ("bullish" if score >= 50 else "mildly_bullish" if score >= 20 else
                   "neutral" if score > -20 else "mildly_bearish" if score > -50 else "bearish")
        assert r.verdict == verdict


def test_dual_and_agent_scores(spark, inputs):
    root, window, profs = inputs
    usable = window[window.close.notna() & window.volume.notna()]
    dual = {r.symbol: r for r in jobs.dual_scorecard(spark, root).collect()}
    agent = {r.symbol: r for r in jobs.agent_scores(spark, root).collect()}
    assert set(dual) == set(usable.symbol)
    for sym, g in usable.groupby("symbol"):
        e = last_row_signals(g, False)
        tech = (e["trend"] * 2.0 + e["rsi"] + e["level"] + e["volume"] * 1.5) / 11.0 * 100.0
        fund = fund_score(profs.get(sym))
        r = dual[sym]
        assert abs(r.tech_score - tech) < 1e-9 and abs(r.fund_score - fund) < 1e-9
        assert abs(r.combined - (0.2 * tech + 0.8 * fund)) < 1e-9
        a = agent[sym]
        p = profs.get(sym)
        if p is not None and p.quote_type is not None and p.quote_type != "EQUITY":
            assert a.error == "not_equity" and a.combined is None
        else:
            assert a.error is None and abs(a.combined - (0.4 * tech + 0.6 * fund)) < 1e-9
    for sym, a in agent.items():
        if sym not in set(usable.symbol) and a.error != "not_equity":
            assert a.error == "no_bars" and a.close is None


def test_explanation_and_gauge(spark, inputs):
    root, window, _ = inputs
    expl = jobs.score_explanation(spark, root).toPandas()
    dual = {r.symbol: r for r in jobs.dual_scorecard(spark, root).collect()}
    assert set(expl.symbol) == set(dual)
    for sym, g in expl.groupby("symbol"):
        assert len(g) == 8
        tech = g[g.kind == "technical"]
        fund = g[g.kind == "fundamental"]
        assert abs(tech.contribution.sum() / 11.0 * 100.0 - dual[sym].tech_score) < 1e-9
        assert abs(fund.contribution.sum() / 11.0 * 100.0 - dual[sym].fund_score) < 1e-9
    gauge = jobs.volatility_gauge(spark, root).toPandas()
    card = {r.symbol: r for r in jobs.technical_scorecard(spark, root).collect()}
    for r in gauge.itertuples():
        assert abs(r.atr_pct - card[r.symbol].atr_pct) < 1e-9
        assert abs(r.stop_width - 2 * r.atr_14) < 1e-12
