"""How much do studies of today's largest stocks flatter a score?

Picking today's giants and testing on their past favours stocks that are known to have
risen.  The same samples are therefore studied for three universes: all symbols, today's
largest (hindsight), and those that were largest on each sample's own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import STUDY, StudyParams
from barsmith.functions.columns import full_mean
from barsmith.functions.ranks import rank_ic
from barsmith.operators.factors import eligible_series, factor_samples

UNIVERSES = ("all", "hindsight", "at_the_time")


def largest_by_day(series: DataFrame, top: int = 20, days: int = 20,
                   params: StudyParams = STUDY) -> DataFrame:
    """The symbols with the greatest mean traded value over their last ``days`` rows, per day."""
    size = full_mean(F.col("close") * F.col("volume"), days)
    # Joins on the day would drop rows without one; dropping them here keeps all uses of the
    # result alike, so that Spark computes it once.
    sized = (eligible_series(series, params).select("symbol", "trade_date", size.alias("size"))
             .where("size is not null and trade_date is not null"))
    order = Window.partitionBy("trade_date").orderBy(F.desc("size"), F.desc("symbol"))
    return (sized.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
            .select("symbol", "trade_date"))


def universe_samples(series: DataFrame, top: int = 20, params: StudyParams = STUDY) -> DataFrame:
    """symbol, score, fwd_ret and universe of every sample, one row per universe that it belongs to.

    Nothing is stored on the way: within one query, the sizes and the scores read the same
    shuffled bars.
    """
    largest = largest_by_day(series, top, params=params)
    newest = largest.agg(F.max("trade_date").alias("trade_date"))
    # At most ``top`` symbols.
    today = largest.join(F.broadcast(newest), "trade_date").select("symbol", F.lit(True).alias("today"))
    samples = (factor_samples(series, params.horizon, params).where("fwd_ret is not null")
               .join(largest.withColumn("then", F.lit(True)), ["symbol", "trade_date"], "left")
               .join(F.broadcast(today), "symbol", "left"))
    universes = F.array_compact(F.array(F.lit("all"), F.when(F.col("today"), "hindsight"),
                                        F.when(F.col("then"), "at_the_time")))
    return samples.select("symbol", "score", "fwd_ret", F.explode(universes).alias("universe"))


def survivorship_bias(series: DataFrame, top: int = 20, params: StudyParams = STUDY) -> DataFrame:
    """One row per universe: symbols, samples, mean return, win rate and rank IC.

    A universe without samples has counts of 0 and no other values.
    """
    spark = series.sparkSession
    rows = universe_samples(series, top, params).checkpoint(eager=True)
    returns = rows.groupBy("universe").agg(
        F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("n"),
        F.avg("fwd_ret").alias("mean_ret"),
        F.avg((F.col("fwd_ret") > 0).cast("double")).alias("win_rate"))
    ics = rank_ic(rows, "score", "fwd_ret", ["universe"]).select("universe", "ic")
    return (spark.createDataFrame([(u,) for u in UNIVERSES], "universe string")
            .join(returns, "universe", "left").join(ics, "universe", "left")
            .fillna(0, ["symbols", "n"]))
