"""Recursive indicators against plain loops written from their definitions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from barsmith.operators.indicators import commodity_channel_index
from barsmith.operators.recurrences import recurrence_pass


def ema_loop(xs, span):
    a = 2 / (span + 1)
    out, y = [], None
    for x in xs:
        y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def smooth_from(xs, start, alpha, seed):
    """y_start = seed, then y_i = (1 - alpha) y_(i-1) + alpha x_i; None before start."""
    out, y = [], None
    for i, x in enumerate(xs):
        if i < start:
            out.append(None)
            continue
        y = seed if i == start else (1 - alpha) * y + alpha * x
        out.append(y)
    return out


def rsi_wilder_loop(closes):
    out = [None]
    g = l = None
    for i in range(1, len(closes)):
        ch = closes[i] - closes[i - 1]
        gain, loss = max(ch, 0.0), max(-ch, 0.0)
        if i == 1:
            g, l = gain, loss
        else:
            g, l = g * 13 / 14 + gain / 14, l * 13 / 14 + loss / 14
        if l == 0:
            out.append(100.0 if g > 0 else None)
        else:
            out.append(100 - 100 / (1 + g / l))
    return out


def rsi_warm_loop(closes, k):
    out, g, l = [], 0.0, 0.0
    for i in range(len(closes)):
        ch = 0.0 if i == 0 else closes[i] - closes[i - 1]
        g = (1 - 1 / k) * g + max(ch, 0.0) / k
        l = (1 - 1 / k) * l + max(-ch, 0.0) / k
        if i < k - 1:
            out.append(None)
        elif l == 0:
            out.append(100.0)
        else:
            out.append(100 - 100 / (1 + g / l))
    return out


def atr_loop(highs, lows, closes):
    trs = []
    for i in range(len(closes)):
        r = highs[i] - lows[i]
        if i > 0:
            r = max(r, abs(highs[i] - closes[i - 1]), abs(lows[i] - closes[i - 1]))
        trs.append(r)
    out = []
    for i in range(len(closes)):
        if i < 13:
            out.append(0.0)
        elif i == 13:
            out.append(sum(trs[:14]) / 14)
        else:
            out.append((13 * out[-1] + trs[i]) / 14)
    return out


def make_series(symbol, closes, start=dt.date(2024, 1, 1)):
    rows = []
    for i, c in enumerate(closes):
        rows.append((symbol, start + dt.timedelta(days=i), c + 1.0, c - 1.0, c))
    return rows


def series_cases():
    rng = random.Random(7)
    walk = [100.0]
    for _ in range(299):
        walk.append(round(max(1.0, walk[-1] + rng.uniform(-2, 2)), 2))
    return {
        "WALK": walk,
        "FLAT": [50.0] * 40,                      # never moves: RSI undefined, ATR constant
        "UP": [10.0 + i for i in range(30)],       # only gains: RSI 100
        "SHORT": [5.0, 6.0, 5.5],                  # shorter than every warm-up
        "ONE": [7.0],
    }


@pytest.fixture(scope="module")
def computed(spark):
    cases = series_cases()
    rows = [r for sym, closes in cases.items() for r in make_series(sym, closes)]
    random.Random(3).shuffle(rows)  # input order must not matter
    df = spark.createDataFrame(rows, "symbol string, trade_date date, high double, low double, "
                                     "close double").repartition(3)
    out = recurrence_pass(df, ["ema_12", "ema_26", "dif", "dea", "rsi_wilder", "rsi_6", "rsi_14",
                               "macd", "macd_signal", "macd_diff", "atr_14"]).toPandas()
    return cases, out.sort_values(["symbol", "trade_date"])


def close_to(actual, expected, tol):
    for i, (a, e) in enumerate(zip(actual, expected)):
        if e is None:
            assert a is None or (isinstance(a, float) and math.isnan(a)), (i, a, e)
        else:
            assert a is not None and not math.isnan(a), (i, a, e)
            assert abs(a - e) <= tol * max(1.0, abs(e)), (i, a, e)


@pytest.mark.parametrize("symbol", list(series_cases()))
def test_recurrences_match_loops(computed, symbol):
    cases, out = computed
    closes = cases[symbol]
    got = out[out.symbol == symbol]
    got = {c: [None if pd.isna(v) else float(v) for v in got[c]] for c in got.columns
           if c not in ("symbol", "trade_date")}
    e12, e26 = ema_loop(closes, 12), ema_loop(closes, 26)
    dif = [a - b for a, b in zip(e12, e26)]
    close_to(got["ema_12"], e12, 1e-12)
    close_to(got["ema_26"], e26, 1e-12)
    close_to(got["dif"], dif, 1e-9)
    close_to(got["dea"], smooth_from(dif, 0, 0.2, dif[0]), 1e-9)
    close_to(got["rsi_wilder"], rsi_wilder_loop(closes), 1e-9)
    close_to(got["rsi_6"], rsi_warm_loop(closes, 6), 1e-9)
    close_to(got["rsi_14"], rsi_warm_loop(closes, 14), 1e-9)
    macd = [d if i >= 25 else None for i, d in enumerate(dif)]
    signal = (smooth_from([d if d is not None else 0.0 for d in macd], 25, 0.2, macd[25])
              if len(closes) > 25 else [None] * len(closes))
    signal = [s if i >= 33 else None for i, s in enumerate(signal)]
    close_to(got["macd"], macd, 1e-9)
    close_to(got["macd_signal"], signal, 1e-9)
    diff = [m - s if m is not None and s is not None else None for m, s in zip(macd, signal)]
    close_to(got["macd_diff"], diff, 1e-9)
    highs = [c + 1.0 for c in closes]
    lows = [c - 1.0 for c in closes]
    close_to(got["atr_14"], atr_loop(highs, lows, closes), 1e-9)


def test_flat_and_rising_edge_values(computed):
    _, out = computed
    flat = out[out.symbol == "FLAT"]
    assert flat["rsi_wilder"].isna().all()
    assert (flat["rsi_14"].dropna() == 100.0).all()
    up = out[out.symbol == "UP"]
    assert (up["rsi_wilder"].iloc[1:] == 100.0).all()


def test_channel_index_of_flat_prices_is_missing(spark):
    # Made-up prices, each repeated for 30 days: their means often differ in the last bit.
    rows = [(f"S{n}", dt.date(2024, 1, 1) + dt.timedelta(days=i), 7.13 + n * 1.37, 6.91 + n * 1.37,
             7.02 + n * 1.37) for n in range(60) for i in range(30)]
    series = spark.createDataFrame(rows, "symbol string, trade_date date, high double, low double, close double")
    assert commodity_channel_index(series).where("cci_14 is not null").count() == 0
