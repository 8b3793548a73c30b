"""The model's features of one symbol, computed together from its date-sorted bars.

Spark's window operator goes through a whole frame again for each row and function, which
makes a study with many overlapping frames slow.  Here every step of a frame is one numpy
operation over the symbol's history.  Sums run from the oldest row of a frame to the newest,
as in a Spark window, so both give the same values to the last bit.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barsmith.operators.recurrences import compute_recurrences

# Tasks get these functions by value, so executors need only numpy, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECURSIVE = ("rsi_6", "rsi_14", "macd", "macd_signal", "macd_diff", "atr_14")


def frames(x: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """The first, second, ... k-th row of every full frame of k rows."""
    return (x[j: len(x) - k + 1 + j] for j in range(k))


def full(values: np.ndarray, n: int) -> np.ndarray:
    """Values of the full frames, after NaN for the rows before them."""
    return np.concatenate([np.full(n - len(values), np.nan), values])


def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """NaN where the denominator is 0."""
    return np.where(denominator == 0, np.nan, numerator / denominator)


def mean(x: np.ndarray, k: int) -> np.ndarray:
    return full(sum(frames(x, k)) / k, len(x)) if len(x) >= k else np.full(len(x), np.nan)


def returns(close: np.ndarray, k: int) -> np.ndarray:
    """close_i / close_(i-k) - 1."""
    return full(ratio(close[k:], close[:-k]) - 1.0, len(close)) if len(close) > k else np.full(len(close), np.nan)


def band_position(close: np.ndarray, k: int = 20, width: float = 2.0) -> np.ndarray:
    """Place of close in its bands at +/- width population deviations; NaN for flat frames."""
    if len(close) < k:
        return np.full(len(close), np.nan)
    middle = squares = np.zeros(len(close) - k + 1)
    for n, x in enumerate(frames(close, k), start=1):
        off = x - middle
        step = off / n
        middle, squares = middle + step, squares + off * (off - step)
    deviation, center = full(np.sqrt(squares / k), len(close)), mean(close, k)
    lower, upper = center - width * deviation, center + width * deviation
    return np.where(deviation > 0, ratio(close - lower, upper - lower), np.nan)


def channel_index(high: np.ndarray, low: np.ndarray, close: np.ndarray, k: int = 14,
                  constant: float = 0.015) -> np.ndarray:
    """Commodity channel index of the typical price; NaN for flat frames."""
    typical = (high + low + close) / 3.0
    if len(close) < k:
        return np.full(len(close), np.nan)
    center = mean(typical, k)[k - 1:]
    spread = sum(np.abs(x - center) for x in frames(typical, k)) / k
    moved = np.any([x != typical[k - 1:] for x in frames(typical, k)], axis=0)
    return full(np.where(moved, ratio(typical[k - 1:] - center, constant * spread), np.nan), len(close))


def compute_features(bars: pa.Table) -> dict[str, np.ndarray]:
    """All features, by name, of one symbol's date-sorted bars."""
    high, low, close, volume = (bars[c].to_numpy() for c in ("high", "low", "close", "volume"))
    with np.errstate(all="ignore"):
        out = {f"ret_{k}d": returns(close, k) for k in (1, 3, 5, 10, 20)}
        for k in (5, 10, 20, 60):
            average = mean(close, k)
            out[f"ma_dev_{k}"] = ratio(close - average, average)
        out |= {f"vol_ratio_{k}": ratio(volume, mean(volume, k)) for k in (5, 10, 20)}
        out |= compute_recurrences(bars.select(["high", "low", "close"]).to_pandas(), RECURSIVE)
        out |= {"bb_pct": band_position(close), "cci_14": channel_index(high, low, close),
                "atr_pct": ratio(out["atr_14"], close)}
    return out


def with_features(series: DataFrame, names: Sequence[str]) -> DataFrame:
    """Appends the named features; ``series`` has no missing price or volume.

    A symbol's daily history is one group, so a task's memory doesn't grow with the table.
    """
    def of_symbol(bars: pa.Table) -> pa.Table:
        bars = bars.take(pc.sort_indices(bars["trade_date"]))
        found = compute_features(bars)
        return pa.table(bars.columns + [pa.array(found[name], pa.float64(), from_pandas=True) for name in names],
                        names=bars.column_names + list(names))

    schema = StructType(series.schema.fields + [StructField(name, DoubleType()) for name in names])
    return series.groupBy("symbol").applyInArrow(of_symbol, schema)
