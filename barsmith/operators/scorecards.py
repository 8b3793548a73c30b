"""Scorecards on a decision day, for every symbol at once.

Each symbol's series is cut to ``lookback_days`` calendar days up to the
decision day *before* the indicators run, so recursive indicators start
where the scorecard's history starts.  Values come from the series' last
row.

* ``technical_scorecard``: five signals (trend, RSI-14, three-way MACD,
  volume, and an ATR gauge of weight 0) with a verdict.
* ``dual_scorecard``: technical score (level MACD), fundamental score and a
  0.2 / 0.8 blend with a two-sided verdict.
* ``agent_scores``: the decision cycle's 0.4 / 0.6 blend, or why a symbol
  could not be scored, shared by every account.
* ``score_explanation``: one row per signal with the rule that fired and
  the values it compared.
* ``volatility_gauge``: ATR, ATR as percent of price and a two-ATR stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.config import (DEFAULT_AS_OF, FUND_WEIGHTS, RISK, TECH_WEIGHTS, FundamentalWeights,
                             RiskRules, TechnicalWeights)
from barsmith.functions.columns import safe_div
from barsmith.operators.fundamental_scores import (FUNDAMENTAL_SIGNALS, fund_weight_map,
                                                   fundamental_scores)
from barsmith.operators.recurrences import recurrence_pass
from barsmith.operators.signals import (macd_level_signal, macd_ternary_signal, rsi_signal,
                                        tech_weight_map, weighted_score, window_signals)
from barsmith.sources.bars import bars_lookback

LOOKBACK_DAYS = 310


def scorecard_series(clean: DataFrame, as_of: dt.date, lookback_days: int,
                     require_range: bool) -> DataFrame:
    """Clean bars usable by a scorecard, cut to the lookback before the decision day."""
    cond = F.col("close").isNotNull() & F.col("volume").isNotNull()
    if require_range:
        cond = cond & F.col("high").isNotNull() & F.col("low").isNotNull()
    return bars_lookback(clean.where(cond), as_of, lookback_days)


def _latest(frame: DataFrame, columns: list[str]) -> DataFrame:
    """The last row (greatest trade_date) of each symbol, as flat columns."""
    last = F.max_by(F.struct(*columns), "trade_date")
    return (frame.groupBy("symbol").agg(last.alias("r"))
            .select("symbol", *[F.col(f"r.{c}").alias(c) for c in columns]))


def latest_signal_inputs(series: DataFrame, with_atr: bool) -> DataFrame:
    """Per symbol, from the last row: close, means, RSI-14, MACD, surge and the window signals.

    Window columns come first and the grouped recursive pass last, so both
    share the bar source's partitioning by symbol.
    """
    outputs = ["rsi_14", "macd", "macd_signal", "macd_diff"] + (["atr_14"] if with_atr else [])
    needed = series if with_atr else series.drop("open", "high", "low")
    rec = recurrence_pass(window_signals(needed.drop("open"), warmup_trend=-1), outputs)
    cols = ["trade_date", "close", "ma20", "ma50", "rsi_14", "macd", "macd_signal",
            "macd_diff", "surge", "ret_5d", "trend", "volume_sig"] + (
        ["atr_14"] if with_atr else [])
    return _latest(rec, cols)


def _tech_signals(ternary_macd: bool) -> dict[str, Column]:
    macd = (macd_ternary_signal(F.col("macd"), F.col("macd_signal"), F.col("macd_diff"))
            if ternary_macd else macd_level_signal(F.col("macd"), F.col("macd_signal")))
    return {"trend": F.col("trend"),
            "rsi": rsi_signal(F.col("rsi_14")),
            "macd": macd,
            "volume": F.col("volume_sig")}


def technical_verdict(score: Column) -> Column:
    return (F.when(score >= 50, "bullish").when(score >= 20, "mildly_bullish")
            .when(score > -20, "neutral").when(score > -50, "mildly_bearish")
            .otherwise("bearish"))


def dual_verdict(tech: Column, fund: Column) -> Column:
    return (F.when((tech > 20) & (fund > 20), "both_bullish")
            .when((tech > 20) & (fund <= 0), "speculative")
            .when((tech <= 0) & (fund > 20), "watch")
            .when((tech < -20) & (fund < -20), "avoid")
            .otherwise("wait"))


def technical_scorecard(clean: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        lookback_days: int = LOOKBACK_DAYS,
                        weights: TechnicalWeights = TECH_WEIGHTS) -> DataFrame:
    """Five-signal technical scorecard with a verdict per symbol."""
    latest = latest_signal_inputs(scorecard_series(clean, as_of, lookback_days, True), True)
    sig = _tech_signals(ternary_macd=True)
    out = latest.select("symbol", "trade_date", "close",
                        *[c.alias(f"_{n}") for n, c in sig.items()],
                        (F.lit(100.0) * safe_div(F.col("atr_14"), F.col("close"))).alias("atr_pct"))
    out = out.select("symbol", "trade_date", "close",
                     *[F.col(f"_{n}").alias(n) for n in sig], "atr_pct")
    score = weighted_score({n: F.col(n) for n in sig}, tech_weight_map(weights))
    return (out.withColumn("score", score)
            .withColumn("verdict", technical_verdict(F.col("score"))))


def _tech_scores(clean: DataFrame, as_of: dt.date, lookback_days: int,
                 weights: TechnicalWeights) -> DataFrame:
    """Per symbol with a lookback series: last date and close, signals and tech_score."""
    latest = latest_signal_inputs(scorecard_series(clean, as_of, lookback_days, False), False)
    sig = _tech_signals(ternary_macd=False)
    frame = latest.select("*", *[c.alias(f"sig_{n}") for n, c in sig.items()])
    return frame.withColumn("tech_score", weighted_score(
        {n: F.col(f"sig_{n}") for n in sig}, tech_weight_map(weights)))


def _fund_scores(profiles: DataFrame, weights: FundamentalWeights) -> DataFrame:
    return fundamental_scores(profiles, weights)


def dual_scorecard(clean: DataFrame, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   lookback_days: int = LOOKBACK_DAYS,
                   tech_weights: TechnicalWeights = TECH_WEIGHTS,
                   fund_weights: FundamentalWeights = FUND_WEIGHTS,
                   blend: tuple[float, float] = (0.2, 0.8)) -> DataFrame:
    """Technical, fundamental and blended scores with a two-sided verdict."""
    tech = _tech_scores(clean, as_of, lookback_days, tech_weights)
    fund = _fund_scores(profiles, fund_weights).join(
        profiles.select("symbol", "short_name"), "symbol")
    joined = tech.join(fund, "symbol", "left")
    fund_score = F.coalesce(F.col("fund_score"), F.lit(0.0))
    combined = F.lit(blend[0]) * F.col("tech_score") + F.lit(blend[1]) * fund_score
    return joined.select(
        "symbol", F.coalesce("short_name", "symbol").alias("display_name"), "trade_date",
        "close", "tech_score", fund_score.alias("fund_score"), combined.alias("combined"),
        dual_verdict(F.col("tech_score"), fund_score).alias("verdict"))


def agent_scores(clean: DataFrame, profiles: DataFrame, universe_symbols: DataFrame,
                 as_of: dt.date = DEFAULT_AS_OF, lookback_days: int = LOOKBACK_DAYS,
                 rules: RiskRules = RISK,
                 tech_weights: TechnicalWeights = TECH_WEIGHTS,
                 fund_weights: FundamentalWeights = FUND_WEIGHTS) -> DataFrame:
    """The cycle's combined score per symbol, or the reason scoring failed.

    ``universe_symbols`` lists every symbol the cycle may need (with bars,
    profiles or holdings).  A profile whose quote type is present and not
    'EQUITY' fails with 'not_equity'; a symbol without a lookback series
    fails with 'no_bars'.  Failures carry no scores.
    """
    tech = _tech_scores(clean, as_of, lookback_days, tech_weights)
    fund = _fund_scores(profiles, fund_weights).join(
        profiles.select("symbol", "quote_type"), "symbol")
    symbols = universe_symbols.select("symbol").distinct()
    joined = (symbols.join(tech.select("symbol", "close", "tech_score"), "symbol", "left")
              .join(fund.select("symbol", "fund_score", "quote_type"), "symbol", "left"))
    error = (F.when(F.col("quote_type").isNotNull() & (F.col("quote_type") != "EQUITY"),
                    "not_equity")
             .when(F.col("tech_score").isNull(), "no_bars"))
    ok = error.isNull()
    fund_score = F.coalesce(F.col("fund_score"), F.lit(0.0))
    combined = F.lit(rules.tech_weight) * F.col("tech_score") + F.lit(rules.fund_weight) * fund_score
    return joined.select(
        "symbol", F.when(ok, F.col("close")).alias("close"),
        F.when(ok, F.col("tech_score")).alias("tech_score"),
        F.when(ok, fund_score).alias("fund_score"),
        F.when(ok, combined).alias("combined"), error.alias("error"))


def _evidence(pairs: dict[str, Column]) -> Column:
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("double").alias("value"))
                        for k, v in pairs.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def _sign_rule(score: Column, inputs: list[Column]) -> Column:
    missing = None
    for c in inputs:
        missing = c.isNull() if missing is None else (missing & c.isNull())
    return (F.when(missing, "missing").when(score > 0, "positive").when(score < 0, "negative")
            .otherwise("neutral"))


def score_explanation(clean: DataFrame, profiles: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      lookback_days: int = LOOKBACK_DAYS,
                      tech_weights: TechnicalWeights = TECH_WEIGHTS,
                      fund_weights: FundamentalWeights = FUND_WEIGHTS) -> DataFrame:
    """One row per symbol and signal: score, weight, contribution, rule and evidence.

    A fundamental signal's rule is 'missing' when all of its inputs are null.  With one
    of two inputs, the other decides: the rule then follows the score's sign.
    """
    tech = _tech_scores(clean, as_of, lookback_days, tech_weights)
    fund = _fund_scores(profiles, fund_weights).join(profiles, "symbol")
    f = tech.join(fund.drop("trade_date", "close"), "symbol", "left")
    tw, fw = tech_weight_map(tech_weights), fund_weight_map(fund_weights)
    close, ma20, ma50 = F.col("close"), F.col("ma20"), F.col("ma50")
    rsi = F.col("rsi_14")
    # The trend signal was taken on exact means; its value names the case.
    trend_rule = (F.when(F.col("sig_trend") == 2, "stacked_up")
                  .when(F.col("sig_trend") == -2, "stacked_down")
                  .when(F.col("sig_trend") == 1, "above_ma20")
                  .otherwise("below_ma20"))
    rsi_rule = (F.when(rsi > 70, "overbought").when(rsi < 30, "oversold")
                .when(rsi > 55, "strong").when(rsi < 45, "weak").otherwise("neutral"))
    macd_rule = F.when(F.col("macd") > F.col("macd_signal"), "above_signal") \
        .otherwise("below_signal")
    vol_rule = (F.when(F.col("sig_volume") > 0, "surge_up").when(F.col("sig_volume") < 0, "surge_down")
                .otherwise("normal"))
    fund_inputs = {
        "valuation": ["trailing_pe", "forward_pe"],
        "profitability": ["profit_margins", "return_on_equity"],
        "growth": ["revenue_growth"],
        "balance": ["debt_to_equity", "free_cashflow"],
    }
    rows = [
        ("trend", "technical", F.col("sig_trend"), tw["trend"], trend_rule,
         {"close": close, "ma20": ma20, "ma50": ma50}),
        ("rsi", "technical", F.col("sig_rsi"), tw["rsi"], rsi_rule, {"rsi_14": rsi}),
        ("macd", "technical", F.col("sig_macd"), tw["macd"], macd_rule,
         {"macd": F.col("macd"), "macd_signal": F.col("macd_signal")}),
        ("volume", "technical", F.col("sig_volume"), tw["volume"], vol_rule,
         {"surge": F.col("surge"), "ret_5d": F.col("ret_5d")}),
    ]
    for name in FUNDAMENTAL_SIGNALS:
        score = F.coalesce(F.col(name), F.lit(0))
        inputs = fund_inputs[name]
        rows.append((name, "fundamental", score, fw[name],
                     _sign_rule(score, [F.col(c) for c in inputs]),
                     {c: F.col(c) for c in inputs}))
    structs = [F.struct(F.lit(n).alias("signal"), F.lit(k).alias("kind"),
                        s.cast("int").alias("score"), F.lit(float(w)).alias("weight"),
                        (s.cast("double") * F.lit(float(w))).alias("contribution"),
                        r.alias("rule"), _evidence(ev).alias("evidence"))
               for n, k, s, w, r, ev in rows]
    return f.select("symbol", F.inline(F.array(*structs)))


def volatility_gauge(clean: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     lookback_days: int = LOOKBACK_DAYS, stop_multiple: float = 2.0) -> DataFrame:
    """Latest ATR, ATR as percent of close and the stop width per symbol."""
    series = scorecard_series(clean, as_of, lookback_days, True)
    rec = recurrence_pass(series.select("symbol", "trade_date", "high", "low", "close"), ["atr_14"])
    latest = _latest(rec, ["trade_date", "close", "atr_14"])
    return latest.select("symbol", "trade_date", "close", "atr_14",
                         (F.lit(100.0) * safe_div(F.col("atr_14"), F.col("close"))).alias("atr_pct"),
                         (F.lit(stop_multiple) * F.col("atr_14")).alias("stop_width"))
