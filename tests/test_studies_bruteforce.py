"""Score series and signal studies against a pandas re-computation from the raw table.

The pandas side follows the written definitions step by step: newest
delivery per key, series with close and volume, per-symbol loops for the
smoothed indicators, the four signals, the score, samples, buckets, the
Welch t statistic and Spearman correlations.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import factors, signals
from barsmith.sources.bars import load_series
from conftest import data_dir
from test_recurrences import ema_loop, rsi_wilder_loop, smooth_from


def pandas_series(root: str) -> pd.DataFrame:
    raw = pd.read_parquet(os.path.join(root, "daily_bars.parquet"))
    for c in ("open", "high", "low", "close", "volume"):
        raw[c] = raw[c].astype("float64")
    raw = raw.drop_duplicates(["symbol", "trade_date", "received_at"])
    newest = raw.sort_values("received_at").groupby(["symbol", "trade_date"]).tail(1)
    s = newest[newest.close.notna() & newest.volume.notna()]
    return s.sort_values(["symbol", "trade_date"]).reset_index(drop=True)


def pandas_scores(series: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for _, g in series.groupby("symbol", sort=False):
        g = g.copy()
        closes = g.close.tolist()
        vol = g.volume
        # Exact comparisons on integer micro-units: prices and volumes are
        # compared through their sums, so ties are exact.
        ci = (g.close * 1e6).round().astype("int64")
        vi = (vol * 1e6).round().astype("int64")
        s20, s50 = ci.rolling(20).sum(), ci.rolling(50).sum()
        v5, v20 = vi.rolling(5).sum(), vi.rolling(20).sum()
        rsi = pd.Series(rsi_wilder_loop(closes), index=g.index, dtype="float64")
        e12, e26 = ema_loop(closes, 12), ema_loop(closes, 26)
        dif = [a - b for a, b in zip(e12, e26)]
        dea = smooth_from(dif, 0, 0.2, dif[0])
        ret5 = g.close / g.close.shift(5) - 1
        trend, rsig, macd, vsig = [], [], [], []
        for i in range(len(g)):
            c, a20, a50 = int(ci.iloc[i]), s20.iloc[i], s50.iloc[i]
            if math.isnan(a20):
                t = 0
            elif 20 * c > a20 and not math.isnan(a50) and 50 * a20 > 20 * a50:
                t = 2
            elif 20 * c < a20 and not math.isnan(a50) and 50 * a20 < 20 * a50:
                t = -2
            elif 20 * c > a20:
                t = 1
            else:
                t = -1
            r = rsi.iloc[i]
            rs = 0 if math.isnan(r) else (-1 if r > 70 else 1 if r < 30 else 1 if r > 55
                                          else -1 if r < 45 else 0)
            md = 1 if dif[i] > dea[i] else -1
            q5, q20, r5 = v5.iloc[i], v20.iloc[i], ret5.iloc[i]
            surging = not math.isnan(q20) and q20 > 0 and 40 * q5 > 12 * q20
            vs = int(np.sign(r5)) if (surging and not math.isnan(r5)) else 0
            trend.append(t), rsig.append(rs), macd.append(md), vsig.append(vs)
        g["trend"], g["rsi"], g["macd"], g["volume_sig"] = trend, rsig, macd, vsig
        g["score"] = (np.array(trend) * 2.0 + np.array(rsig) * 1.0 + np.array(macd) * 1.0
                      + np.array(vsig) * 1.5) / 11.0 * 100.0
        g["i"] = range(len(g))
        g["n"] = len(g)
        g["fwd_20"] = g.close.shift(-20) / g.close - 1
        parts.append(g)
    return pd.concat(parts)


def pandas_samples(scored: pd.DataFrame, h: int = 20) -> pd.DataFrame:
    s = scored[(scored.n >= 300) & (scored.i >= 60) & (scored.i < scored.n - h)
               & ((scored.i - 60) % 5 == 0)].copy()
    s["fwd_ret"] = s["fwd_20"]
    s["bucket"] = pd.cut(s.score, [-np.inf, -50, -20, 20, 50, np.inf], labels=[1, 2, 3, 4, 5],
                         right=True).astype(int)
    return s


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark):
    root = data_dir(request.param)
    series = load_series(spark, root)
    scored = pandas_scores(pandas_series(root))
    return spark, series, scored


def test_score_series_matches(both):
    _, series, scored = both
    got = signals.score_series(series).toPandas().sort_values(["symbol", "trade_date"])
    exp = scored.sort_values(["symbol", "trade_date"])
    assert len(got) == len(exp)
    assert np.allclose(got.score.to_numpy(), exp.score.to_numpy(), atol=1e-9)
    sig = signals.technical_signals(series).toPandas().sort_values(["symbol", "trade_date"])
    for c, e in (("trend", "trend"), ("rsi", "rsi"), ("macd", "macd"), ("volume", "volume_sig")):
        assert (sig[c].to_numpy() == exp[e].to_numpy()).all(), c


def test_bucket_study_and_spread(both):
    _, series, scored = both
    s = pandas_samples(scored)
    samples = factors.factor_samples(series, 20)
    got = factors.bucket_study(samples).toPandas().set_index("label")
    assert got.loc["all", "n"] == len(s)
    assert got.drop("all")["n"].sum() == len(s)
    for b, g in s.groupby("bucket"):
        row = got[got.bucket == b].iloc[0]
        assert row.n == len(g)
        assert abs(row.mean_fwd_ret - g.fwd_ret.mean()) < 1e-12
        assert abs(row.win_rate - (g.fwd_ret > 0).mean()) < 1e-12
    top, bot = s[s.bucket == 5].fwd_ret, s[s.bucket == 1].fwd_ret
    spread = factors.spread_ttest(samples).toPandas()
    if len(top) > 30 and len(bot) > 30:
        t = (top.mean() - bot.mean()) / math.sqrt(top.var() / len(top) + bot.var() / len(bot))
        assert len(spread) == 1
        assert abs(spread.t_stat[0] - t) < 1e-9
        assert spread.significant[0] == (abs(t) > 2)
    else:
        assert len(spread) == 0


def test_rank_ic_exact_and_approximate(both):
    _, series, scored = both
    s = pandas_samples(scored)
    samples = factors.factor_samples(series, 20)
    exact = s[["score", "fwd_ret"]].corr(method="spearman").iloc[0, 1]
    got = factors.score_rank_ic(samples).toPandas()
    assert got.n[0] == len(s)
    assert abs(got.ic[0] - exact) < 1e-12
    approx = factors.approx_score_rank_ic(samples).toPandas()
    assert approx.n[0] == len(s)
    assert abs(approx.ic[0] - exact) <= 0.01


def test_factor_study_matrix(both):
    _, series, scored = both
    s = scored[(scored.n >= 300) & (scored.i >= 60) & (scored.i < scored.n - 60)
               & ((scored.i - 60) % 5 == 0)].copy()
    got = factors.factor_study(series).toPandas()
    assert len(got) == 12
    for h in (5, 20, 60):
        parts = []
        for _, g in scored.groupby("symbol"):
            parts.append(g.close.shift(-h) / g.close - 1)
        scored[f"f{h}"] = pd.concat(parts)
    s = scored.loc[s.index]
    for sig, col in (("trend", "trend"), ("rsi", "rsi"), ("macd", "macd"),
                     ("volume", "volume_sig")):
        for h in (5, 20, 60):
            pair = s[[col, f"f{h}"]].dropna()
            row = got[(got.signal == sig) & (got.horizon == h)].iloc[0]
            assert row.n == len(pair)
            exp = pair.corr(method="spearman").iloc[0, 1]
            if pair[col].nunique() < 2:
                assert pd.isna(row.ic)
            else:
                assert abs(row.ic - exp) < 1e-12, (sig, h)


def test_studies_by_year(both):
    _, series, scored = both
    s = pandas_samples(scored)
    s["year"] = pd.to_datetime(s.trade_date).dt.year
    samples = factors.factor_samples(series, 20)
    got = factors.bucket_study_by_year(samples).toPandas()
    assert got.year.notna().all()
    assert len(got) == s.year.nunique() + s.groupby(["year", "bucket"]).ngroups
    for year, g in s.groupby("year"):
        total = got[(got.year == year) & (got.label == "all")].iloc[0]
        assert total.n == len(g)
        assert abs(total.mean_fwd_ret - g.fwd_ret.mean()) < 1e-12
        for b, gb in g.groupby("bucket"):
            row = got[(got.year == year) & (got.bucket == b)].iloc[0]
            assert row.n == len(gb)
            assert abs(row.mean_fwd_ret - gb.fwd_ret.mean()) < 1e-12
            assert abs(row.win_rate - (gb.fwd_ret > 0).mean()) < 1e-12
    ic = factors.score_ic_by_year(samples).toPandas().set_index("year")
    assert sorted(ic.index) == sorted(s.year.unique())
    for year, g in s.groupby("year"):
        row = ic.loc[year]
        assert row.n == len(g)
        if g.score.nunique() < 2 or g.fwd_ret.nunique() < 2:
            assert pd.isna(row.ic)
        else:
            exp = g[["score", "fwd_ret"]].corr(method="spearman").iloc[0, 1]
            assert abs(row.ic - exp) < 1e-12, year
            assert abs(row.t_stat - exp * math.sqrt(len(g))) < 1e-9


def test_spread_ttest_by_year(both):
    _, series, scored = both
    s = pandas_samples(scored)
    s["year"] = pd.to_datetime(s.trade_date).dt.year
    got = factors.spread_ttest_by_year(factors.factor_samples(series, 20)).toPandas()
    expected_years = []
    for year, g in s.groupby("year"):
        top, bot = g[g.bucket == 5].fwd_ret, g[g.bucket == 1].fwd_ret
        if len(top) > 30 and len(bot) > 30:
            expected_years.append(year)
            row = got[got.year == year].iloc[0]
            t = (top.mean() - bot.mean()) / math.sqrt(top.var() / len(top) + bot.var() / len(bot))
            assert (row.n_top, row.n_bottom) == (len(top), len(bot))
            assert abs(row.spread - (top.mean() - bot.mean())) < 1e-12
            assert abs(row.t_stat - t) < 1e-9
            assert row.significant == (abs(t) > 2)
    assert sorted(got.year) == sorted(expected_years)


def test_custom_signal_ic_matches_pandas(both):
    from pyspark.sql import functions as F

    from barsmith.operators import indicators
    _, series, scored = both
    custom = {
        "momentum_20": lambda: indicators.ret_back(20),
        # NULL on down days, so cells must drop missing pairs before ranking.
        "up_day_ret": lambda: F.when(F.col("close") > F.col("open"), indicators.ret_back(1)),
    }
    got = factors.custom_signal_ic(series, custom, (5, 20), include_builtin=False).toPandas()
    assert sorted(got.signal.unique()) == ["momentum_20", "up_day_ret"]
    parts = []
    for _, g in scored.groupby("symbol", sort=False):
        g = g.copy()
        g["momentum_20"] = g.close / g.close.shift(20) - 1
        g["up_day_ret"] = (g.close / g.close.shift(1) - 1).where(g.close > g.open)
        for h in (5, 20):
            g[f"f{h}"] = g.close.shift(-h) / g.close - 1
        parts.append(g)
    frame = pd.concat(parts)
    s = frame[(frame.n >= 300) & (frame.i >= 60) & (frame.i < frame.n - 20)
              & ((frame.i - 60) % 5 == 0)]
    for sig in ("momentum_20", "up_day_ret"):
        for h in (5, 20):
            pair = s[[sig, f"f{h}"]].dropna()
            row = got[(got.signal == sig) & (got.horizon == h)].iloc[0]
            assert row.n == len(pair)
            exp = pair.corr(method="spearman").iloc[0, 1]
            assert abs(row.ic - exp) < 1e-12, (sig, h)
            assert abs(row.t_stat - exp * math.sqrt(len(pair))) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dataset_counts_match_pandas(spark, scale):
    from barsmith.plans import jobs
    root = data_dir(scale)
    got = {r.measure: r.value for r in jobs.dataset_counts(spark, root).collect()}
    raw = pd.read_parquet(os.path.join(root, "daily_bars.parquet"))
    newest = (raw.drop_duplicates(["symbol", "trade_date", "received_at"])
              .sort_values("received_at").groupby(["symbol", "trade_date"]).tail(1))
    series = pandas_series(root)
    scored = pandas_scores(series)
    counts = series.groupby("symbol").size()
    ic = scored[(scored.n >= 300) & (scored.i >= 60) & (scored.i < scored.n - 60)
                & ((scored.i - 60) % 5 == 0)]
    assert got["raw_rows"] == len(raw)
    assert got["clean_bars"] == len(newest)
    assert got["quarantined_bars"] == int((newest.close.isna() | newest.volume.isna()).sum())
    assert got["analysis_bars"] == len(series)
    assert got["symbols"] == series.symbol.nunique()
    assert got["eligible_symbols"] == int((counts >= 300).sum())
    assert got["bucket_samples"] == len(pandas_samples(scored))
    assert got["ic_samples"] == len(ic)
    assert got["feature_rows"] == got["train_rows"] + got["validation_rows"] + got["test_rows"]


def test_factor_study_by_year(both):
    _, series, scored = both
    got = factors.factor_study_by_year(series).toPandas()
    parts = []
    for _, g in scored.groupby("symbol", sort=False):
        g = g.copy()
        for h in (5, 20, 60):
            g[f"f{h}"] = g.close.shift(-h) / g.close - 1
        parts.append(g)
    frame = pd.concat(parts)
    s = frame[(frame.n >= 300) & (frame.i >= 60) & (frame.i < frame.n - 60)
              & ((frame.i - 60) % 5 == 0)].copy()
    s["year"] = pd.to_datetime(s.trade_date).dt.year
    assert len(got) == s.year.nunique() * 12
    for (year, sig, col, h) in [(y, sig, col, h) for y in s.year.unique()
                                for sig, col in (("trend", "trend"), ("rsi", "rsi"),
                                                 ("macd", "macd"), ("volume", "volume_sig"))
                                for h in (5, 20, 60)]:
        pair = s[s.year == year][[col, f"f{h}"]].dropna()
        row = got[(got.year == year) & (got.signal == sig) & (got.horizon == h)].iloc[0]
        assert row.n == len(pair)
        if pair[col].nunique() < 2 or pair[f"f{h}"].nunique() < 2:
            assert pd.isna(row.ic)
        else:
            exp = pair.corr(method="spearman").iloc[0, 1]
            assert abs(row.ic - exp) < 1e-12, (year, sig, h)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fundamental_factor_study_pairs_profiles_known_before(spark, scale):
    from pyspark.sql import functions as F

    from barsmith.operators import fundamental_scores as rules
    root = data_dir(scale)
    series = load_series(spark, root)
    scored = pandas_scores(pandas_series(root))
    raw = pd.read_parquet(os.path.join(root, "fundamentals.parquet"))
    raw["fd"] = raw.fetched_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize()
    daily = raw.sort_values("fetched_at").groupby(["symbol", "fd"]).tail(1)
    daily = daily.assign(visible=daily.fd + pd.Timedelta(days=1)).sort_values("visible")
    parts = []
    for _, g in scored.groupby("symbol", sort=False):
        g = g.copy()
        for h in (5, 20, 60):
            g[f"f{h}"] = g.close.shift(-h) / g.close - 1
        parts.append(g)
    frame = pd.concat(parts)
    s = frame[(frame.n >= 300) & (frame.i >= 60) & (frame.i < frame.n - 60)
              & ((frame.i - 60) % 5 == 0)].copy()
    s["day"] = pd.to_datetime(s.trade_date)
    picked = pd.merge_asof(s.sort_values("day"), daily[["symbol", "visible", "fetched_at"]],
                           left_on="day", right_on="visible", by="symbol", direction="backward")
    samples = spark.createDataFrame(s[["symbol", "trade_date"]])
    known = factors.profiles_known_before(samples, spark.read.parquet(
        os.path.join(root, "fundamentals.parquet")))
    got = {(r.symbol, r.trade_date): r.fetched_at for r in
           known.select("symbol", "trade_date", "profile.fetched_at").collect()}
    assert len(got) == len(picked)
    for r in picked.itertuples():
        g = got[(r.symbol, r.trade_date)]
        if pd.isna(r.fetched_at):
            assert g is None
        else:
            assert pd.Timestamp(g).tz_localize("UTC") == r.fetched_at
    study = factors.fundamental_factor_study(series, spark.read.parquet(
        os.path.join(root, "fundamentals.parquet"))).toPandas()
    scores = known.select(
        "symbol", "trade_date",
        F.when(F.col("profile").isNotNull(),
               rules.growth_score(F.col("profile.revenue_growth"))).alias("growth")).toPandas()
    merged = s.merge(scores, on=["symbol", "trade_date"])
    for h in (5, 20, 60):
        pair = merged[["growth", f"f{h}"]].dropna()
        row = study[(study.signal == "growth") & (study.horizon == h)].iloc[0]
        assert row.n == len(pair)
        if pair.growth.nunique() > 1:
            assert abs(row.ic - pair.corr(method="spearman").iloc[0, 1]) < 1e-12
