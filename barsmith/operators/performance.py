"""Prediction quality and a fee-aware long-or-flat strategy per symbol.

Predictions are any 0/1 column per (symbol, trade_date); the rule-based
call (up when the 5-row return is positive) keeps every figure checkable
without a model.  The ledger holds the position (the prediction), trades
(position changes, starting flat), the fee-adjusted return, both equity
curves and the drawdown; the per-symbol scorecard and the return histogram
summarise it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import MODEL, ModelParams
from barsmith.functions.columns import safe_div

BINS = 40


def direction_accuracy(predictions: DataFrame) -> DataFrame:
    """Per split among validation and test: rows, correct calls, accuracy."""
    rows = predictions.where(F.col("split").isin("validation", "test"))
    return (rows.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def class_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class on the test split, plus averages."""
    test = predictions.where(F.col("split") == "test")
    stats = test.agg(*[
        F.count(F.when((F.col("label") == a) & (F.col("prediction") == p), 1)).alias(f"c_{a}{p}")
        for a in (0, 1) for p in (0, 1)])

    def per_class(c: int):
        other = 1 - c
        tp = F.col(f"c_{c}{c}")
        predicted = tp + F.col(f"c_{other}{c}")
        actual = tp + F.col(f"c_{c}{other}")
        precision = F.coalesce(safe_div(tp.cast("double"), predicted.cast("double")), F.lit(0.0))
        recall = F.coalesce(safe_div(tp.cast("double"), actual.cast("double")), F.lit(0.0))
        f1 = F.coalesce(safe_div(2 * precision * recall, precision + recall), F.lit(0.0))
        return precision, recall, f1, actual

    p0, r0, f0, s0 = per_class(0)
    p1, r1, f1, s1 = per_class(1)
    total = s0 + s1
    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"),
                 f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"),
                 f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted").alias("class"),
                 F.coalesce(safe_div(p0 * s0 + p1 * s1, total.cast("double")), F.lit(0.0))
                 .alias("precision"),
                 F.coalesce(safe_div(r0 * s0 + r1 * s1, total.cast("double")), F.lit(0.0))
                 .alias("recall"),
                 F.coalesce(safe_div(f0 * s0 + f1 * s1, total.cast("double")), F.lit(0.0))
                 .alias("f1"),
                 total.alias("support")))
    return stats.select(F.inline(rows)).withColumn("support", F.col("support").cast("long"))


def strategy_ledger(test_predictions: DataFrame, params: ModelParams = MODEL) -> DataFrame:
    """Long-or-flat ledger over each symbol's test rows, in date order.

    next_ret is the next test row's close over this close - 1; the last row
    has no outcome, so its return, curves and drawdown are NULL.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    wcum = w.rowsBetween(Window.unboundedPreceding, 0)
    ledger = (test_predictions
              .select("symbol", "trade_date", "close", F.col("prediction").cast("int").alias("signal"))
              .withColumn("next_ret", safe_div(F.lead("close", 1).over(w), F.col("close")) - 1.0)
              .withColumn("trade", (F.col("signal") != F.lag("signal", 1, 0).over(w)).cast("int"))
              .withColumn("strat_ret", F.col("signal") * F.col("next_ret")
                          - F.col("trade") * F.lit(params.fee_rate)))
    # Running products through sums of logs would lose exactness on total
    # losses, so the curves use Spark's product aggregate over the frame.
    cum_strat = F.product(F.lit(1.0) + F.col("strat_ret")).over(wcum)
    cum_bh = F.product(F.lit(1.0) + F.col("next_ret")).over(wcum)
    ledger = (ledger.withColumn("cum_strat", F.when(F.col("strat_ret").isNotNull(), cum_strat))
              .withColumn("cum_bh", F.when(F.col("next_ret").isNotNull(), cum_bh)))
    peak = F.max("cum_strat").over(wcum)
    ledger = ledger.withColumn("drawdown", F.when(F.col("cum_strat").isNotNull(),
                                                  F.col("cum_strat") / peak - 1.0))
    return ledger.select("symbol", "trade_date", "signal", "trade", "next_ret", "strat_ret",
                         "cum_strat", "cum_bh", "drawdown")


def strategy_performance(ledger: DataFrame, params: ModelParams = MODEL) -> DataFrame:
    """Per symbol: annualised returns, Sharpe ratio, maximum drawdown, total returns."""
    ppy = params.periods_per_year
    last_curve = F.max_by(F.struct("cum_strat", "cum_bh"),
                          F.when(F.col("cum_strat").isNotNull(), F.col("trade_date")))
    return (ledger.groupBy("symbol")
            .agg(F.avg("strat_ret").alias("m_s"), F.avg("next_ret").alias("m_b"),
                 F.stddev_samp("strat_ret").alias("sd_s"), F.count("strat_ret").alias("k"),
                 F.min("drawdown").alias("max_drawdown"), last_curve.alias("last"))
            .select("symbol",
                    (F.col("m_s") * ppy).alias("strat_annual"),
                    (F.col("m_b") * ppy).alias("bh_annual"),
                    F.when(F.col("k") >= 2, F.col("m_s") / (F.col("sd_s") + 1e-9)
                           * math.sqrt(ppy)).alias("sharpe"),
                    "max_drawdown",
                    (F.col("last.cum_strat") - 1.0).alias("total_strat"),
                    (F.col("last.cum_bh") - 1.0).alias("total_bh")))


def return_histogram(ledger: DataFrame, bins: int = BINS) -> DataFrame:
    """Per symbol, counts of strategy returns in equal-width bins over [min, max].

    Each bin is left-closed; the last also holds the maximum.  A symbol whose
    returns are all equal gets the range [value - 0.5, value + 0.5].  Empty
    bins are listed with a count of 0.
    """
    # Read three times below, so the ledger is computed once.
    values = (ledger.where(F.col("strat_ret").isNotNull()).select("symbol", "strat_ret")
              .checkpoint(eager=True))
    bounds = (values.groupBy("symbol").agg(F.min("strat_ret").alias("lo"),
                                           F.max("strat_ret").alias("hi"))
              .withColumn("flat", F.col("lo") == F.col("hi"))
              .withColumn("lo", F.when(F.col("flat"), F.col("lo") - 0.5).otherwise(F.col("lo")))
              .withColumn("hi", F.when(F.col("flat"), F.col("hi") + 0.5).otherwise(F.col("hi")))
              .drop("flat"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = (values.join(bounds, "symbol")
              .withColumn("bin", F.least(F.floor((F.col("strat_ret") - F.col("lo")) / width) + 1,
                                         F.lit(bins)).cast("int"))
              .groupBy("symbol", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("symbol", "lo", "hi",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(binned, ["symbol", "bin"], "left")
            .select("symbol", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    F.when(F.col("bin") == bins, F.col("hi"))
                    .otherwise(F.col("lo") + F.col("bin") * width).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
