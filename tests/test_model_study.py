"""Feature matrix, split, rule predictions and the strategy ledger against pandas loops.

Prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.config import ModelParams
from barsmith.operators import features, model, performance
from barsmith.sources.bars import load_series
from test_recurrences import atr_loop, ema_loop, rsi_warm_loop, smooth_from


def synthetic_bars(spark, n=100, symbols=("AAAA", "BBBB"), seed=5):
    rng = random.Random(seed)
    rows = []
    for sym in symbols:
        price = 50.0
        day = dt.date(2022, 1, 3)
        for _ in range(n):
            price = round(max(1.0, price + rng.uniform(-1.5, 1.5)), 2)
            vol = float(rng.randint(1_000, 9_000))
            rows.append((sym, day, price - 0.2, price + 0.5, price - 0.6, price, vol))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, "
                                       "high double, low double, close double, volume double")


def test_feature_laws_and_split(spark):
    series = synthetic_bars(spark)
    fm = features.feature_matrix(series, dt.date(2022, 1, 1), dt.date(2025, 1, 1))
    counts = {r.symbol: r["count"] for r in fm.groupBy("symbol").count().collect()}
    assert counts == {"AAAA": 41, "BBBB": 41}
    split = features.time_split(fm)
    sizes = {(r.symbol, r.split): r["count"] for r in split.groupBy("symbol", "split").count().collect()}
    assert sizes[("AAAA", "train")] == 24 and sizes[("AAAA", "validation")] == 8
    assert sizes[("AAAA", "test")] == 9
    order = split.where("symbol = 'AAAA'").orderBy("trade_date").select("split").collect()
    assert [r.split for r in order] == ["train"] * 24 + ["validation"] * 8 + ["test"] * 9


def pandas_features(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("trade_date").reset_index(drop=True)
    c, v = g.close, g.volume
    out = pd.DataFrame({"symbol": g.symbol, "trade_date": g.trade_date, "close": c})
    for k in (1, 3, 5, 10, 20):
        out[f"ret_{k}d"] = c / c.shift(k) - 1
    for k in (5, 10, 20, 60):
        m = c.rolling(k).mean()
        out[f"ma_dev_{k}"] = (c - m) / m
    for k in (5, 10, 20):
        out[f"vol_ratio_{k}"] = v / v.rolling(k).mean()
    closes = c.tolist()
    out["rsi_6"] = rsi_warm_loop(closes, 6)
    out["rsi_14"] = rsi_warm_loop(closes, 14)
    dif = [a - b for a, b in zip(ema_loop(closes, 12), ema_loop(closes, 26))]
    macd = [d if i >= 25 else np.nan for i, d in enumerate(dif)]
    sig = smooth_from([0.0 if np.isnan(x) else x for x in macd], 25, 0.2, macd[25]) \
        if len(closes) > 25 else [None] * len(closes)
    out["macd"] = macd
    out["macd_signal"] = [s if i >= 33 else np.nan for i, s in enumerate(sig)]
    out["macd_diff"] = out.macd - out.macd_signal
    m20, sd = c.rolling(20).mean(), c.rolling(20).std(ddof=0)
    out["bb_pct"] = ((c - (m20 - 2 * sd)) / (4 * sd)).where(sd > 0)
    out["atr_14"] = atr_loop(g.high.tolist(), g.low.tolist(), closes)
    out["atr_pct"] = out.atr_14 / c
    tp = (g.high + g.low + c) / 3
    mean = tp.rolling(14).mean()
    mad = tp.rolling(14).apply(lambda w: np.mean(np.abs(w - w.mean())), raw=True)
    out["cci_14"] = ((tp - mean) / (0.015 * mad)).where(mad != 0)
    out["label"] = (c.shift(-1) > c).astype(int)
    return out.dropna().reset_index(drop=True)


def test_feature_matrix_matches_pandas(spark):
    series = synthetic_bars(spark, n=160)
    got = (features.feature_matrix(series, dt.date(2022, 1, 1), dt.date(2025, 1, 1))
           .toPandas().sort_values(["symbol", "trade_date"]).reset_index(drop=True))
    raw = series.toPandas()
    exp = pd.concat([pandas_features(g) for _, g in raw.groupby("symbol")]).reset_index(drop=True)
    assert len(got) == len(exp)
    for col in features.FEATURES:
        assert np.allclose(got[col].astype(float), exp[col].astype(float), rtol=1e-9,
                           atol=1e-9), col
    assert (got.label.to_numpy() == exp.label.to_numpy()).all()


def ledger_loop(rows, fee=0.001):
    """rows: (close, prediction) of one symbol's test rows in date order."""
    out, prev_sig = [], 0
    curve_s = curve_b = 1.0
    peak = None
    for i, (close, pred) in enumerate(rows):
        nxt = rows[i + 1][0] / close - 1 if i + 1 < len(rows) else None
        trade = int(pred != prev_sig)
        prev_sig = pred
        if nxt is None:
            out.append((pred, trade, None, None, None, None, None))
            continue
        strat = pred * nxt - trade * fee
        curve_s *= 1 + strat
        curve_b *= 1 + nxt
        peak = curve_s if peak is None else max(peak, curve_s)
        out.append((pred, trade, nxt, strat, curve_s, curve_b, curve_s / peak - 1))
    return out


@pytest.fixture(scope="module")
def rule_preds(spark, small_root):
    split = features.time_split(features.feature_matrix(load_series(spark, small_root)))
    return features.rule_predictions(split).persist()


def test_ledger_performance_histogram(spark, rule_preds):
    test = rule_preds.where(F.col("split") == "test")
    ledger = performance.strategy_ledger(test).toPandas()
    rows = test.select("symbol", "trade_date", "close", "prediction").toPandas()
    perf = {r.symbol: r for r in performance.strategy_performance(
        performance.strategy_ledger(test)).collect()}
    hist = performance.return_histogram(performance.strategy_ledger(test)).toPandas()
    for sym, g in rows.groupby("symbol"):
        g = g.sort_values("trade_date")
        exp = ledger_loop(list(zip(g.close, g.prediction)))
        got = ledger[ledger.symbol == sym].sort_values("trade_date")
        for (p, t, nr, sr, cs, cb, dd), (_, r) in zip(exp, got.iterrows()):
            assert r.signal == p and r.trade == t
            for e, a in ((nr, r.next_ret), (sr, r.strat_ret), (cs, r.cum_strat),
                         (cb, r.cum_bh), (dd, r.drawdown)):
                assert (e is None and pd.isna(a)) or abs(e - a) <= 1e-9 * max(1, abs(e))
        strat = np.array([e[3] for e in exp if e[3] is not None])
        bh = np.array([e[2] for e in exp if e[2] is not None])
        row = perf[sym]
        assert abs(row.strat_annual - strat.mean() * 252) < 1e-9
        assert abs(row.bh_annual - bh.mean() * 252) < 1e-9
        if len(strat) >= 2:
            assert abs(row.sharpe - strat.mean() / (strat.std(ddof=1) + 1e-9) * math.sqrt(252)) < 1e-6
        assert abs(row.max_drawdown - min(e[6] for e in exp if e[6] is not None)) < 1e-12
        assert abs(row.total_strat - ([e[4] for e in exp if e[4] is not None][-1] - 1)) < 1e-9
        h = hist[hist.symbol == sym].sort_values("bin")
        assert list(h.bin) == list(range(1, 41)) and h["count"].sum() == len(strat)
        lo, hi = strat.min(), strat.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        idx = np.minimum(np.floor((strat - lo) / ((hi - lo) / 40)).astype(int) + 1, 40)
        assert list(h["count"]) == [int((idx == b).sum()) for b in range(1, 41)]


def test_accuracy_and_class_report(rule_preds):
    pdf = rule_preds.toPandas()
    acc = {r.split: r for r in performance.direction_accuracy(rule_preds).collect()}
    for split in ("validation", "test"):
        part = pdf[pdf.split == split]
        assert acc[split].n == len(part)
        assert acc[split].correct == int((part.prediction == part.label).sum())
    test = pdf[pdf.split == "test"]
    report = {r["class"]: r for r in performance.class_report(rule_preds).collect()}
    f1s, sup = [], []
    for c in (0, 1):
        tp = int(((test.prediction == c) & (test.label == c)).sum())
        pp, ap = int((test.prediction == c).sum()), int((test.label == c).sum())
        p = tp / pp if pp else 0.0
        r = tp / ap if ap else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        row = report[str(c)]
        assert abs(row.precision - p) < 1e-12 and abs(row.recall - r) < 1e-12
        assert abs(row.f1 - f) < 1e-12 and row.support == ap
        f1s.append(f), sup.append(ap)
    assert abs(report["macro"].f1 - sum(f1s) / 2) < 1e-12
    assert abs(report["weighted"].f1 - (f1s[0] * sup[0] + f1s[1] * sup[1]) / sum(sup)) < 1e-12


def test_model_recovers_planted_signal(spark):
    """A label that follows the 5-row return is learnt well above chance."""
    rng = np.random.default_rng(1)
    rows = []
    for k in range(3000):
        feats = rng.normal(size=len(features.FEATURES)).tolist()
        label = int(feats[2] > 0)                       # ret_5d decides the direction
        split = "train" if k < 1800 else "validation" if k < 2400 else "test"
        rows.append(("SYN", dt.date(2020, 1, 1) + dt.timedelta(days=k), 1.0, *feats, label,
                     split))
    cols = ["symbol", "trade_date", "close", *features.FEATURES, "label", "split"]
    df = spark.createDataFrame(rows, cols)
    fitted = model.fit_direction_model(df, ModelParams(max_rounds=40, patience=5))
    preds = model.predict_direction(df, fitted.model).where("split = 'test'")
    accuracy = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert accuracy > 0.9
    top = model.top_features(spark, fitted.model).orderBy(F.desc("rank")).first()
    assert top.feature == "ret_5d"
