"""What would portfolios that follow the technical score have earned after fees?

Every 20 trading days the symbols are sorted into five portfolios by their score bucket,
with equal weights.  Prices then move the weights until the next rebalance, and the
difference is what has to be traded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import STUDY, StudyParams
from barsmith.operators.factors import BUCKET_LABELS, score_bucket
from barsmith.operators.signals import with_backtest_score


def holding_periods(rows: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """Return of every symbol from each rebalance day to the next: period, symbol, bucket, ret.

    The return ends at the symbol's latest close up to the next rebalance day; a symbol
    without later rows has a return of 0.
    """
    day = F.col("place") - params.warmup
    # One row for each calendar day with trades, so both joins with it are small.
    calendar = (rows.select("trade_date").distinct()
                .withColumn("place", F.row_number().over(Window.orderBy("trade_date")) - 1)
                .withColumn("last", F.max("place").over(Window.partitionBy())))
    starts = calendar.where((day >= 0) & (day % params.horizon == 0)
                            & (F.col("place") + params.horizon <= F.col("last"))).select(
        "trade_date", (day / params.horizon).cast("int").alias("period"))
    ends = calendar.where(day > 0).select(
        "trade_date", (F.ceil(day / params.horizon) - 1).cast("int").alias("period"))
    bought = rows.join(F.broadcast(starts), "trade_date")
    later = (rows.join(F.broadcast(ends), "trade_date").groupBy("symbol", "period")
             .agg(F.max_by("close", "trade_date").alias("end_close")))
    return bought.join(later, ["symbol", "period"], "left").select(
        "period", "trade_date", "symbol", score_bucket(F.col("score")).alias("bucket"),
        (F.coalesce("end_close", "close") / F.col("close") - 1).alias("ret"))


def score_portfolios(series: DataFrame, fee: float = 0.001, params: StudyParams = STUDY) -> DataFrame:
    """One row per rebalance day and score bucket, also for empty portfolios.

    All portfolios start as cash.  Turnover is the sum of all changes in weight, and the
    fee is paid on it.
    """
    rows = (with_backtest_score(series).where("close > 0")
            .select("symbol", "trade_date", "close", "score").checkpoint(eager=True))
    held = holding_periods(rows, params).checkpoint(eager=True)
    cell = ["period", "bucket"]
    totals = held.groupBy(*cell).agg(F.count(F.lit(1)).cast("int").alias("holdings"),
                                     F.avg("ret").alias("gross_ret"))
    weighted = held.join(F.broadcast(totals), cell)
    bought = weighted.select(*cell, "symbol", (1 / F.col("holdings")).alias("change"))
    drifted = (1 + F.col("ret")) / (1 + F.col("gross_ret")) / F.col("holdings")
    left = weighted.select((F.col("period") + 1).alias("period"), "bucket", "symbol",
                           (-drifted).alias("change"))
    turnover = (bought.unionByName(left).groupBy(*cell, "symbol").agg(F.sum("change").alias("change"))
                .groupBy(*cell).agg(F.sum(F.abs("change")).alias("turnover")))
    days = held.groupBy("period", "trade_date").agg(F.avg("ret").alias("market_ret"))
    buckets = F.explode(F.sequence(F.lit(1), F.lit(len(BUCKET_LABELS)))).alias("bucket")
    upto = Window.partitionBy("bucket").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("*", buckets).join(totals, cell, "left").join(turnover, cell, "left")
            .fillna(0, ["holdings", "gross_ret", "turnover"])
            .withColumn("net_ret", F.col("gross_ret") - fee * F.col("turnover"))
            .withColumn("growth", F.product(1 + F.col("net_ret")).over(upto))
            .select("trade_date", "bucket", "holdings", "gross_ret", "turnover", "net_ret", "growth",
                    "market_ret"))
