"""How far a signal's rank IC could be luck: a bootstrap over calendar quarters.

Forward returns overlap, and all symbols move with the market, so samples are far from
independent; the rough t statistic takes them for it.  Whole quarters are drawn instead,
each with all its samples, and the IC is computed again for every draw.

Spark counts the samples by quarter, signal value and return, with returns on a fixed
logarithmic grid of a fiftieth of a percent.  What is left for the draws has a size that
follows the calendar and the grid, not the number of samples.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.config import STUDY, StudyParams
from barsmith.operators.factors import eligible_series, sample_mask, signal_ic_matrix
from barsmith.operators.indicators import ret_ahead
from barsmith.operators.signals import SIGNALS, with_backtest_score
from barsmith.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS, DRAWS, SEED, AT_ONCE = 5000, 2000, 42, 100


def middle_ranks(counts: np.ndarray) -> np.ndarray:
    """Average ranks, less their mean, of values that occur ``counts`` times, along the last axis."""
    return np.cumsum(counts, axis=-1) - counts / 2 - counts.sum(axis=-1, keepdims=True) / 2


def drawn_ics(counts: np.ndarray, draws: int = DRAWS, seed: int = SEED) -> np.ndarray:
    """The rank IC of every draw; ``counts`` has the axes quarter, signal value and return."""
    quarters = len(counts)
    weights = np.random.default_rng(seed).multinomial(quarters, [1 / quarters] * quarters, draws)
    made = []
    for first in range(0, draws, AT_ONCE):
        cells = np.tensordot(weights[first: first + AT_ONCE].astype(float), counts, 1)
        by_value, by_return = cells.sum(axis=2), cells.sum(axis=1)
        x, y = middle_ranks(by_value), middle_ranks(by_return)
        spread = np.sqrt((by_value * x**2).sum(axis=1) * (by_return * y**2).sum(axis=1))
        with np.errstate(invalid="ignore", divide="ignore"):
            made.append(np.where(spread > 0, np.einsum("dxy,dx,dy->d", cells, x, y) / spread, np.nan))
    return np.concatenate(made)


def _interval(cells: pd.DataFrame) -> pd.DataFrame:
    quarter, value, step = (np.unique(cells[c], return_inverse=True)[1] for c in ("quarter", "x", "step"))
    counts = np.zeros((quarter.max() + 1, value.max() + 1, step.max() + 1))
    counts[quarter, value, step] = cells["rows"]
    ics = drawn_ics(counts)
    ics = ics[~np.isnan(ics)]
    low, high = np.quantile(ics, [0.025, 0.975]) if len(ics) else (np.nan, np.nan)
    return pd.DataFrame({"signal": cells["signal"].iloc[:1], "horizon": cells["horizon"].iloc[:1],
                         "quarters": len(counts), "low": low, "high": high})


def ic_confidence(series: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """Each built-in signal's IC at each horizon with its 95% interval over drawn quarters.

    ``n`` and ``ic`` are those of the factor study.  The interval and ``beyond_luck`` (it
    leaves out zero) are null without an IC or with a single quarter.
    """
    checkpoint_root(series.sparkSession)
    horizons = params.ic_horizons
    frame = with_backtest_score(eligible_series(series, params), extra={f"fwd_{h}": ret_ahead(h) for h in horizons})
    samples = (frame.withColumn("volume", F.col("volume_sig")).where(sample_mask(params, max(horizons)))
               .select("symbol", "trade_date", "i", "n", *SIGNALS, *(f"fwd_{h}" for h in horizons))
               .checkpoint())
    exact = signal_ic_matrix(samples, SIGNALS, horizons, params, complete=SIGNALS)

    signals = F.array(*(F.struct(F.lit(s).alias("signal"), F.col(s).alias("x")) for s in SIGNALS))
    returns = F.array(*(F.struct(F.lit(h).alias("horizon"), F.col(f"fwd_{h}").alias("y")) for h in horizons))
    grown = F.when(F.col("y") > -1, F.round(F.log1p("y") * STEPS)).otherwise(-2**31).cast("long")
    cells = (samples.select(F.trunc("trade_date", "quarter").alias("quarter"), F.inline(signals),
                            returns.alias("returns"))
             .select("quarter", "signal", "x", F.inline("returns")).where("y is not null and x is not null")
             .groupBy("signal", "horizon", "quarter", "x", grown.alias("step")).agg(F.count("*").alias("rows")))
    intervals = cells.groupBy("signal", "horizon").applyInPandas(
        _interval, "signal string, horizon int, quarters int, low double, high double")
    known = F.col("ic").isNotNull() & (F.col("quarters") >= 2)
    return (exact.join(intervals, ["signal", "horizon"])
            .select("signal", "horizon", "n", "ic", "quarters", *(F.when(known, F.col(c)).alias(c)
                                                                  for c in ("low", "high")))
            .withColumn("beyond_luck", (F.col("low") > 0) | (F.col("high") < 0)))
