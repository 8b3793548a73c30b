"""Which scores of the past rest on price data that wasn't there yet?

A study reads today's bars, with every correction applied and every late bar in place.
On the evening of a trading day the feed had delivered less.  Both scores are computed
here for each day, and the days on which they differ are reported.

What was known changes only on days on which a late delivery arrives.  Between two such
days the series merely grows, so it is scored onward; when one arrives, scoring goes back
to the start of the month of the earliest bar that it changed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.config import TECH_WEIGHTS, TechnicalWeights
from barsmith.operators.carried_scores import EMPTY, score_onward
from barsmith.sources.bars import normalize_deliveries

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _newest(days: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of ``rows``, which are in order of delivery within each day, the last of every day."""
    return rows[np.diff(days[rows], append=np.iinfo(days.dtype).max) != 0]


def evening_scores(bars: pd.DataFrame, weights: TechnicalWeights) -> pd.Series:
    """The score of each day from what was known that evening; bars sorted by day and delivery."""
    day, known, close, volume = (bars[c].to_numpy() for c in ("day", "known", "close", "volume"))
    days, late = np.unique(day), known > day
    months = day.astype("datetime64[D]").astype("datetime64[M]")
    _, month_starts = np.unique(months, return_index=True)
    bounds = [*month_starts, len(bars)]
    version = np.searchsorted(np.unique(known[late]), days, side="right")
    carries, scores, done = {0: EMPTY}, {}, days[0] - 1
    for v in np.unique(version):
        evenings = days[version == v]
        first, last = evenings[0], evenings[-1]
        changed = day[late & (known > done) & (known <= last)]
        start, end = (np.searchsorted(month_starts, np.searchsorted(day, d), side="right") - 1
                      for d in (min(first, changed.min(initial=first)), last))
        for month in range(start, end + 1):
            rows = np.arange(bounds[month], bounds[month + 1])
            rows = _newest(day, rows[known[rows] <= last])
            rows = rows[~np.isnan(close[rows]) & ~np.isnan(volume[rows])]
            made, carries[month + 1] = score_onward(carries[month], close[rows], volume[rows], weights)
            scores.update((d, s) for d, s in zip(day[rows], made, strict=True) if d >= first)
        done = last
    return pd.Series(scores, dtype=float)


def restated_scores(bars: pd.DataFrame, weights: TechnicalWeights) -> pd.DataFrame:
    """One symbol's days on which today's score and the evening's differ."""
    bars = bars.assign(known=bars["day"] + bars["delay"]).sort_values(["day", "known"])
    final = bars.drop_duplicates("day", keep="last")
    usable = final.dropna(subset=["close", "volume"])
    scores, _ = score_onward(EMPTY, usable["close"].to_numpy(), usable["volume"].to_numpy(), weights)
    both = pd.DataFrame({"score": pd.Series(scores, usable["day"].to_numpy(), dtype=float),
                         "known_score": evening_scores(bars, weights)})
    both = both[(both["score"] != both["known_score"]) & both.notna().any(axis=1)]
    present, arrived = final["day"].to_numpy(), np.sort(final["known"].to_numpy())
    late = (np.searchsorted(present, both.index, side="right")
            - np.searchsorted(arrived, both.index, side="right"))
    return both.assign(symbol=bars["symbol"].iloc[0], day=both.index, late_bars=late)[
        ["symbol", "day", "score", "known_score", "late_bars"]]


def lookahead_audit(raw: DataFrame, weights: TechnicalWeights = TECH_WEIGHTS) -> DataFrame:
    """Days whose score differs from the one known that evening, or exists only in one of them.

    ``late_bars`` counts the symbol's bars up to that day whose newest delivery came after
    it.  A symbol's group holds one row for each bar and day of delivery, however often
    the feed repeats itself.

    Every bar is shuffled twice, so rows carry the delivery's delay in days, which is mostly
    0 and compresses well, and nothing that can be derived from the day.
    """
    known = F.greatest(F.to_date("received_at"), F.col("trade_date"))
    deliveries = (normalize_deliveries(raw).groupBy(
        "symbol", F.unix_date("trade_date").alias("day"), F.date_diff(known, "trade_date").alias("delay"))
        .agg(F.max_by("close", "received_at").alias("close"),
             F.max_by("volume", "received_at").alias("volume")))
    found = deliveries.groupBy("symbol").applyInPandas(
        lambda bars: restated_scores(bars, weights),
        "symbol string, day int, score double, known_score double, late_bars int")
    return found.select("symbol", F.date_from_unix_date("day").alias("trade_date"),
                        "score", "known_score", "late_bars")
