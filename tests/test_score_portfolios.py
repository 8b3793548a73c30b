"""Score portfolios and survivorship universes against loops over plain lists."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.operators.factors import factor_samples, score_rank_ic
from barsmith.operators.score_portfolios import score_portfolios
from barsmith.operators.signals import with_backtest_score
from barsmith.operators.survivorship import survivorship_bias, universe_samples
from barsmith.sources.bars import load_series


@pytest.fixture(scope="module")
def series(spark, tiny_root):
    """Real bars; one symbol stops early, and one has a day with a close of zero."""
    rows = load_series(spark, tiny_root)
    first, last = rows.agg(F.min("symbol"), F.max("symbol")).first()
    zero = (F.col("symbol") == last) & (F.col("trade_date") == F.lit("2023-02-01").cast("date"))
    return (rows.where((F.col("symbol") != first) | (F.col("trade_date") < "2024-03-05"))
            .withColumn("close", F.when(zero, 0.0).otherwise(F.col("close"))).checkpoint())


def bucket(score: float) -> int:
    return 1 + sum(score > edge for edge in (-50, -20, 20, 50))


def test_portfolios_equal_a_replay(series):
    bars = with_backtest_score(series).where("close > 0").select(
        "symbol", "trade_date", "close", "score").toPandas()
    prices = bars.pivot(index="trade_date", columns="symbol", values="close").sort_index()
    scores = bars.pivot(index="trade_date", columns="symbol", values="score").sort_index()
    latest = prices.ffill()
    weights, growth, expected = {b: {} for b in range(1, 6)}, dict.fromkeys(range(1, 6), 1.0), {}
    for place in range(60, len(prices) - 20, 20):
        day, bought = prices.index[place], prices.iloc[place].dropna()
        ret = latest.iloc[place + 20][bought.index] / bought - 1
        for b in range(1, 6):
            held = [s for s in bought.index if bucket(scores.iloc[place][s]) == b]
            new = {s: 1 / len(held) for s in held}
            turnover = sum(abs(new.get(s, 0) - weights[b].get(s, 0)) for s in {*new, *weights[b]})
            gross = sum(new[s] * ret[s] for s in held)
            weights[b] = {s: new[s] * (1 + ret[s]) / (1 + gross) for s in held}
            growth[b] *= 1 + gross - 0.001 * turnover
            expected[day, b] = (len(held), gross, turnover, gross - 0.001 * turnover, growth[b], ret.mean())
    rows = {(r.trade_date, r.bucket): tuple(r)[2:] for r in score_portfolios(series).collect()}
    assert rows.keys() == expected.keys() and len(rows) > 100
    for key, values in expected.items():
        assert rows[key] == pytest.approx(values, abs=1e-9)


def test_universes_equal_a_count_by_hand(series):
    bars = series.toPandas().sort_values(["symbol", "trade_date"])
    bars = bars[bars.groupby("symbol")["close"].transform("size") >= 300]
    bars["size"] = (bars["close"] * bars["volume"]).groupby(bars["symbol"]).transform(
        lambda x: x.rolling(20).mean())
    sized = bars.dropna(subset=["size"]).sort_values(["size", "symbol"], ascending=False)
    top = sized.groupby("trade_date").head(2)[["trade_date", "symbol"]]
    today = set(top[top["trade_date"] == bars["trade_date"].max()]["symbol"])
    samples = factor_samples(series).toPandas().dropna(subset=["fwd_ret"])
    expected = {"all": samples, "hindsight": samples[samples["symbol"].isin(today)],
                "at_the_time": samples.merge(top, on=["trade_date", "symbol"])}
    rows = {r.universe: r for r in survivorship_bias(series, top=2).collect()}
    assert rows.keys() == expected.keys()
    for name, part in expected.items():
        ic = np.corrcoef(part["score"].rank(), part["fwd_ret"].rank())[0, 1]
        assert tuple(rows[name])[1:] == pytest.approx((
            part["symbol"].nunique(), len(part), part["fwd_ret"].mean(), (part["fwd_ret"] > 0).mean(), ic))
    assert rows["all"].n == score_rank_ic(factor_samples(series)).first().n


def test_bars_without_a_symbol_count_only_among_all(series):
    largest = series.groupBy("symbol").agg(F.sum(F.col("close") * F.col("volume")).alias("size"))
    name = largest.orderBy(F.desc("size")).first().symbol
    nameless = series.withColumn("symbol", F.when(F.col("symbol") != name, F.col("symbol")))
    before, after = ({r.universe: r for r in survivorship_bias(s, top=1).collect()} for s in (series, nameless))
    assert after["all"].n == before["all"].n and after["all"].symbols == before["all"].symbols - 1
    assert before["at_the_time"].n > after["at_the_time"].n


def test_sizes_and_scores_share_their_shuffles(spark, tiny_root):
    samples = universe_samples(load_series(spark, tiny_root))
    samples.collect()
    plan = samples._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for key in ("symbol", "trade_date"):
        assert len(re.findall(rf"[+:]- Exchange hashpartitioning\({key}#\d+, \d+\)", plan)) == 1
    assert plan.count("FileScan") == 1


def test_without_bars(series):
    assert score_portfolios(series.limit(0)).count() == 0
    assert [tuple(r)[1:] for r in survivorship_bias(series.limit(0)).collect()] == [(0, 0, None, None, None)] * 3
