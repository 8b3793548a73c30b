"""The technical score of one symbol, continued from what earlier bars left behind.

The same rules as the score series: the trend and volume rules compare exact integer
sums, and each smoothed value continues with the same arithmetic, so a series scored in
parts equals one scored at once, to the last bit.
"""

from __future__ import annotations

import sys
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from barsmith.config import TechnicalWeights
from barsmith.operators.recurrences import (MACD_FAST, MACD_SIGNAL, MACD_SLOW, ewm, rsi_from, span_alpha)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG, MIDDLE, SHORT = 50, 20, 5
PRICE_UNITS, VOLUME_UNITS = 1_000_000, 1_000


@dataclass(frozen=True)
class Carry:
    """Last 50 closes and 20 volumes, and the smoothed values after the last bar (NaN: none yet)."""

    closes: np.ndarray
    volumes: np.ndarray
    fast: float = np.nan
    slow: float = np.nan
    dea: float = np.nan
    gain: float = np.nan
    loss: float = np.nan

    @classmethod
    def of(cls, values: tuple) -> Carry:
        closes, volumes, *smoothed = values
        return cls(np.array(closes, float), np.array(volumes, float),
                   *(np.nan if v is None else v for v in smoothed))

    def values(self) -> tuple:
        closes, volumes, *smoothed = astuple(self)
        return closes.tolist(), volumes.tolist(), *map(float, smoothed)


EMPTY = Carry(np.zeros(0), np.zeros(0))


def _smoothed(carried: float, values: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential smoothing that goes on from the value after the last bar."""
    return ewm(pd.Series(np.concatenate([[carried], values])), alpha).to_numpy()[1:]


def _trailing_sums(values: np.ndarray, units: int, k: int) -> np.ndarray:
    """Exact sums of the last k values in whole units; before k values there is none (-1)."""
    running = np.concatenate([[0], np.cumsum(np.floor(values * units + 0.5).astype(np.int64))])
    sums = np.full(len(values), -1, np.int64)
    sums[k - 1:] = running[k:] - running[:-k]
    return sums


def score_onward(carry: Carry, closes: np.ndarray, volumes: np.ndarray,
                 weights: TechnicalWeights) -> tuple[np.ndarray, Carry]:
    """Scores of the bars that follow a carry, and the carry after them."""
    if not len(closes):
        return np.zeros(0), carry
    new = slice(len(carry.closes), None)
    price, traded = np.concatenate([carry.closes, closes]), np.concatenate([carry.volumes, volumes])

    close = np.floor(price * PRICE_UNITS + 0.5).astype(np.int64)[new] * 1000
    sum20, sum50 = (_trailing_sums(price, PRICE_UNITS, k)[new] for k in (MIDDLE, LONG))
    mean20, mean50 = sum20 * 50, sum50 * 20
    trend = np.select([sum20 < 0, (close > mean20) & (mean20 > mean50) & (sum50 >= 0),
                       (close < mean20) & (mean20 < mean50) & (sum50 >= 0), close > mean20],
                      [0, 2, -2, 1], -1)

    change = np.diff(price, prepend=np.nan)[new]
    gain = _smoothed(carry.gain, np.where(np.isnan(change), np.nan, np.maximum(change, 0)), 1 / 14)
    loss = _smoothed(carry.loss, np.where(np.isnan(change), np.nan, np.maximum(-change, 0)), 1 / 14)
    rsi = rsi_from(gain, loss, flat_is_null=True)
    strength = np.select([rsi > 70, rsi < 30, rsi > 55, rsi < 45], [-1, 1, 1, -1], 0)

    fast = _smoothed(carry.fast, closes, span_alpha(MACD_FAST))
    slow = _smoothed(carry.slow, closes, span_alpha(MACD_SLOW))
    dea = _smoothed(carry.dea, fast - slow, span_alpha(MACD_SIGNAL))
    macd = np.where(fast - slow > dea, 1, -1)

    recent = slice(len(carry.volumes), None)
    week, month = (_trailing_sums(traded, VOLUME_UNITS, k)[recent] for k in (SHORT, MIDDLE))
    before = np.concatenate([np.full(SHORT, np.nan), price])[: len(price)][new]
    with np.errstate(divide="ignore", invalid="ignore"):
        moved = np.where(before == 0, np.nan, closes / before) - 1
    surging = (month > 0) & (week * 100 > month * 30)  # week / 5 > 1.2 x month / 20
    volume = np.where(surging, np.nan_to_num(np.sign(moved)), 0)

    parts = ((trend, weights.trend), (strength, weights.rsi), (macd, weights.macd), (volume, weights.volume))
    most = sum(2.0 * weight for _, weight in parts)
    total = sum(signal.astype(float) * weight for signal, weight in parts)
    scores = total / most * 100.0 if most else np.zeros(len(closes))
    return scores, Carry(price[-LONG:], traded[-MIDDLE:], fast[-1], slow[-1], dea[-1], gain[-1], loss[-1])
