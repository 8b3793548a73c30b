"""Recursive indicators: exponential smoothing, RSI, MACD and ATR.

A window function cannot read its own previous output, so these run as one
grouped pass per symbol (``applyInPandas``), sorted by date inside the
group and vectorised with pandas' exponential smoothing.  Only the columns
a caller asks for are computed, and all of them come out of the same pass.

The group of a symbol is its daily history (about 252 rows a year), which
bounds the memory of a task however large the table grows; Spark spreads
the symbols over all tasks.  The input is hash-partitioned by symbol by the
bar source, so the pass adds no shuffle of its own.

Definitions (i is the 0-based row of the symbol's series):

* ``ema_s``: y_0 = close_0, y_i = (1 - a) y_(i-1) + a close_i, a = 2 / (s + 1).
* ``dif``/``dea`` (cold MACD): dif = ema_12 - ema_26; dea smooths dif at
  span 9 from dea_0 = dif_0.
* ``rsi_wilder``: Wilder smoothing (a = 1/14) of gains and losses seeded
  with the first change at i = 1; 100 when only gains; NULL when flat.
* ``rsi_6``/``rsi_14`` (warm RSI): gains and losses start at 0 on i = 0,
  smoothed at a = 1/k; NULL before i = k - 1; 100 when there are no losses.
* ``macd``/``macd_signal``/``macd_diff`` (warm MACD): macd = dif from
  i = 25; the signal smooths macd from i = 25 at span 9 and shows from i = 33.
* ``atr_14``: true range smoothed Wilder-style; 0 before i = 13, the mean
  of the first 14 true ranges at i = 13.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

# The grouped pass runs these functions on executors; shipping them by value
# means executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECURSIVE_OUTPUTS = ("ema_12", "ema_26", "dif", "dea", "rsi_wilder", "rsi_6", "rsi_14",
                     "macd", "macd_signal", "macd_diff", "atr_14")

MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9


def ewm(x: pd.Series, alpha: float) -> pd.Series:
    """y_i = (1 - alpha) y_(i-1) + alpha x_i, starting at the first non-missing x."""
    return x.ewm(alpha=alpha, adjust=False).mean()


def span_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def rsi_from(g: np.ndarray, l: np.ndarray, flat_is_null: bool) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = 100.0 - 100.0 / (1.0 + g / l)
    no_loss = l == 0
    if flat_is_null:
        rsi = np.where(no_loss, np.where(g > 0, 100.0, np.nan), rsi)
    else:
        rsi = np.where(no_loss, 100.0, rsi)
    return np.where(np.isnan(g) | np.isnan(l), np.nan, rsi)


def compute_recurrences(pdf: pd.DataFrame, outputs: Sequence[str]) -> dict[str, np.ndarray]:
    """All requested recursive indicators for one symbol's date-sorted rows."""
    close = pdf["close"].astype("float64")
    n = len(close)
    idx = np.arange(n)
    out: dict[str, np.ndarray] = {}
    want = set(outputs)

    need_ema = want & {"ema_12", "ema_26", "dif", "dea", "macd", "macd_signal", "macd_diff"}
    if need_ema:
        ema_fast = ewm(close, span_alpha(MACD_FAST))
        ema_slow = ewm(close, span_alpha(MACD_SLOW))
        dif = ema_fast - ema_slow
        out["ema_12"], out["ema_26"] = ema_fast.to_numpy(), ema_slow.to_numpy()
        out["dif"] = dif.to_numpy()
        out["dea"] = ewm(dif, span_alpha(MACD_SIGNAL)).to_numpy()
        macd = dif.where(idx >= MACD_SLOW - 1)
        signal = ewm(macd, span_alpha(MACD_SIGNAL)).where(idx >= MACD_SLOW + MACD_SIGNAL - 2)
        out["macd"] = macd.to_numpy()
        out["macd_signal"] = signal.to_numpy()
        out["macd_diff"] = (macd - signal).to_numpy()

    change = close.diff()
    if "rsi_wilder" in want:
        gain, loss = change.clip(lower=0), (-change).clip(lower=0)
        g = ewm(gain, 1.0 / 14).to_numpy()
        l = ewm(loss, 1.0 / 14).to_numpy()
        out["rsi_wilder"] = rsi_from(g, l, flat_is_null=True)
    for k in (6, 14):
        name = f"rsi_{k}"
        if name in want:
            gain = change.clip(lower=0).fillna(0.0)
            loss = (-change).clip(lower=0).fillna(0.0)
            g = ewm(gain, 1.0 / k).to_numpy()
            l = ewm(loss, 1.0 / k).to_numpy()
            rsi = rsi_from(g, l, flat_is_null=False)
            out[name] = np.where(idx >= k - 1, rsi, np.nan)

    if "atr_14" in want:
        high = pdf["high"].astype("float64")
        low = pdf["low"].astype("float64")
        prev_close = close.shift(1)
        tr = pd.concat([high - low, (high - prev_close).abs(), (low - prev_close).abs()],
                       axis=1).max(axis=1, skipna=True)
        atr = np.zeros(n)
        if n >= 14:
            seeded = tr.copy()
            seeded.iloc[13] = tr.iloc[:14].mean()
            seeded.iloc[:13] = np.nan
            atr = ewm(seeded, 1.0 / 14).to_numpy()
            atr[:13] = 0.0
        out["atr_14"] = atr
    return {k: out[k] for k in outputs}


def recurrence_pass(series: DataFrame, outputs: Sequence[str],
                    key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Appends the requested recursive indicators to every row of ``series``.

    ``series`` needs ``close`` (and ``high``/``low`` for ATR); all of its
    columns are carried through unchanged.
    """
    unknown = set(outputs) - set(RECURSIVE_OUTPUTS)
    if unknown:
        raise ValueError(f"unknown recursive indicators: {sorted(unknown)}")
    outputs = list(outputs)
    schema = StructType(list(series.schema.fields)
                        + [StructField(o, DoubleType(), True) for o in outputs])
    columns = series.columns

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        values = compute_recurrences(pdf, outputs)
        result = pdf[columns].copy()
        for name in outputs:
            result[name] = values[name]
        return result

    return series.groupBy(key).applyInPandas(per_symbol, schema)
