"""Technical scoring rules and the technical score series.

Each rule is a ``Column`` builder; the first matching case wins.  The
backtests and the scorecards use slightly different variants, which are
kept apart on purpose:

* trend: the value before the 20-row mean exists is 0 in the backtests and
  -1 in the scorecards (``warmup_value``);
* RSI: Wilder RSI without warm-up in the backtests, warm RSI-14 in the
  scorecards;
* MACD: a level test (+1 above the signal line, else -1) in the backtests
  and the second scorecard, a three-way test with the histogram in the
  first scorecard.

score = sum(signal * weight) / sum(2 * weight) * 100, so it runs from about
-68 to +68 with the default weights (the maximum of each signal is 2 for
trend and 1 for the others).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.config import TECH_WEIGHTS, TechnicalWeights
from barsmith.functions.columns import signum_int
from barsmith.operators.indicators import ret_back, sma, surge_above, surge_col, trend_terms
from barsmith.operators.recurrences import recurrence_pass

SIGNALS = ("trend", "rsi", "macd", "volume")


def trend_signal(close: Column, ma20: Column, ma50: Column, warmup_value: int = 0) -> Column:
    """+2 stacked up, -2 stacked down, +1 above the 20-row mean, else -1."""
    return (F.when(ma20.isNull(), F.lit(warmup_value))
            .when((close > ma20) & (ma20 > ma50), 2)
            .when((close < ma20) & (ma20 < ma50), -2)
            .when(close > ma20, 1)
            .otherwise(-1)).cast("int")


def rsi_signal(rsi: Column) -> Column:
    """Overbought above 70 (-1), oversold below 30 (+1), strong above 55, weak below 45."""
    return (F.when(rsi > 70, -1).when(rsi < 30, 1).when(rsi > 55, 1).when(rsi < 45, -1)
            .otherwise(0)).cast("int")


def macd_level_signal(line: Column, signal: Column) -> Column:
    """+1 when the MACD line is above its signal line, else -1 (also when missing)."""
    return F.when(line > signal, 1).otherwise(-1).cast("int")


def macd_ternary_signal(line: Column, signal: Column, hist: Column) -> Column:
    """+1 above the signal with a positive histogram, -1 for both reversed, else 0."""
    return (F.when((line > signal) & (hist > 0), 1)
            .when((line < signal) & (hist < 0), -1).otherwise(0)).cast("int")


def volume_signal(surging: Column, ret_5d: Column) -> Column:
    """On a volume surge (5-row mean volume above 1.2 x the 20-row mean), the
    direction of the 5-row return; else 0."""
    return (F.when(surging & ret_5d.isNotNull(), signum_int(ret_5d))
            .otherwise(0)).cast("int")


def weighted_score(signals: dict[str, Column], weights: dict[str, float]) -> Column:
    """sum(signal * weight) / sum(2 * weight) * 100, 0 when the weights sum to 0."""
    names = list(signals)
    num = None
    for name in names:
        term = signals[name].cast("double") * F.lit(float(weights[name]))
        num = term if num is None else num + term
    den = sum(2.0 * weights[n] for n in names)
    if den == 0:
        return F.lit(0.0)
    return num / F.lit(den) * F.lit(100.0)


def tech_weight_map(w: TechnicalWeights = TECH_WEIGHTS) -> dict[str, float]:
    return {"trend": w.trend, "rsi": w.rsi, "macd": w.macd, "volume": w.volume}


def window_signals(series: DataFrame, warmup_trend: int = 0) -> DataFrame:
    """Signals that need only windows over close and volume: trend and volume-price.

    Both rules compare exact integer sums, so ties (flat prices) are exact;
    the frame also carries the double means (ma20, ma50, surge) for reports.
    """
    close, mean20, mean50 = trend_terms()
    return (series.withColumn("ma20", sma(20)).withColumn("ma50", sma(50))
            .withColumn("surge", surge_col()).withColumn("ret_5d", ret_back(5))
            .withColumn("trend", trend_signal(close, mean20, mean50, warmup_trend))
            .withColumn("volume_sig", volume_signal(F.coalesce(surge_above(1.2), F.lit(False)),
                                                    F.col("ret_5d"))))


def backtest_signal_frame(series: DataFrame, extra: dict[str, Column] | None = None,
                          keep: Sequence[str] = ()) -> DataFrame:
    """Series plus the inputs of the four backtest signals and the signals themselves.

    Every window column (the signals' and the caller's ``extra`` ones, such
    as forward returns) is computed before the grouped recursive pass, so
    the windows and the pass share the bar source's partitioning by symbol
    and the plan holds a single shuffle.  Open, high and low are dropped
    before the pass (the optimizer cannot prune columns through it) unless
    named in ``keep``.
    """
    frame = series.drop(*[c for c in ("open", "high", "low") if c not in keep])
    for name, column in (extra or {}).items():
        frame = frame.withColumn(name, column)
    rec = recurrence_pass(window_signals(frame, 0), ["rsi_wilder", "dif", "dea"])
    return (rec.withColumn("rsi", rsi_signal(F.col("rsi_wilder")))
            .withColumn("macd", macd_level_signal(F.col("dif"), F.col("dea"))))


def technical_signals(series: DataFrame) -> DataFrame:
    f = backtest_signal_frame(series)
    return f.select("symbol", "trade_date", "trend", "rsi", "macd",
                    F.col("volume_sig").alias("volume"))


def with_backtest_score(series: DataFrame, weights: TechnicalWeights = TECH_WEIGHTS,
                        extra: dict[str, Column] | None = None,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Series rows with the four signals and the technical score on every date."""
    f = backtest_signal_frame(series, extra, keep)
    sig = {"trend": F.col("trend"), "rsi": F.col("rsi"), "macd": F.col("macd"),
           "volume": F.col("volume_sig")}
    return f.withColumn("score", weighted_score(sig, tech_weight_map(weights)))


def score_series(series: DataFrame, weights: TechnicalWeights = TECH_WEIGHTS) -> DataFrame:
    return with_backtest_score(series, weights).select("symbol", "trade_date", "score")
