"""Caller-supplied signals that remember earlier days of their symbol.

A signal is a class whose instances see one symbol's bars in date order.  Spark hands
each symbol's rows, sorted, to a table function; it makes fresh instances for the symbol
and adds their values to every bar.  A symbol is streamed through, never held as a whole.

The values are ordinary columns, so they enter the signal x horizon IC matrix like any
other custom signal, and the scorecard below with a weight of their own.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barsmith.config import DEFAULT_AS_OF, TECH_WEIGHTS, TechnicalWeights
from barsmith.operators.scorecards import (LOOKBACK_DAYS, scorecard_series, technical_scorecard,
                                           technical_verdict)
from barsmith.operators.signals import SIGNALS, tech_weight_map, weighted_score

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Signal(Protocol):
    """Sees the bars of one symbol by date; gives a whole number from -2 to 2, or None for 0."""

    def update(self, bar: Row) -> int | None: ...


class Reversal:
    """+1 once close fell three rows running, -1 once it rose three rows running, else as before.

    Starts at 0; an unchanged close ends a run.
    """

    def __init__(self) -> None:
        self.close, self.run, self.value = None, 0, 0

    def update(self, bar: Row) -> int:
        if self.close is not None:
            step = (bar.close > self.close) - (bar.close < self.close)
            self.run = self.run + step if self.run * step > 0 else step
            if abs(self.run) >= 3:
                self.value = -step
        self.close = bar.close
        return self.value


@dataclass(frozen=True)
class WeightedSignal:
    """A signal with its column name and its weight in the scorecard."""

    name: str
    weight: float
    make: Callable[[], Signal]


REVERSAL = (WeightedSignal("reversal", 1.0, Reversal),)


def with_signals(series: DataFrame, signals: Sequence[WeightedSignal]) -> DataFrame:
    """The series with one int column for each signal; a column of the same name is replaced."""
    if not signals:
        return series
    bars = series.drop(*(s.name for s in signals))
    makers = [s.make for s in signals]

    class AddSignals:
        def __init__(self) -> None:
            self.signals = [make() for make in makers]

        def eval(self, bar: Row):
            yield (*bar, *(signal.update(bar) or 0 for signal in self.signals))

    schema = StructType([*bars.schema.fields, *(StructField(s.name, IntegerType()) for s in signals)])
    add = F.udtf(AddSignals, returnType=schema)
    return add(bars.asTable().partitionBy("symbol").orderBy("trade_date"))


def custom_scorecard(clean: DataFrame, signals: Sequence[WeightedSignal] = REVERSAL,
                     as_of: dt.date = DEFAULT_AS_OF, lookback_days: int = LOOKBACK_DAYS,
                     weights: TechnicalWeights = TECH_WEIGHTS) -> DataFrame:
    """The technical scorecard with further signals: symbol, trade_date, custom, score, verdict.

    ``custom`` maps each signal's name to its value on the symbol's last bar.  A signal
    with weight 0 is shown and changes nothing.
    """
    card = technical_scorecard(clean, as_of, lookback_days, weights)
    names = [s.name for s in signals]
    if signals:
        bars = with_signals(scorecard_series(clean, as_of, lookback_days, True), signals)
        latest = bars.groupBy("symbol").agg(F.max_by(F.struct(*names), "trade_date").alias("own"))
        card = card.join(latest, "symbol")
    own = {name: F.col(f"own.{name}") for name in names}
    shown = F.create_map(*(part for name in names for part in (F.lit(name), own[name])))
    score = weighted_score({**{name: F.col(name) for name in SIGNALS}, **{f"own {n}": c for n, c in own.items()}},
                           {**tech_weight_map(weights), **{f"own {s.name}": s.weight for s in signals}})
    return card.select("symbol", "trade_date", shown.cast("map<string,int>").alias("custom"),
                       score.alias("score")).withColumn("verdict", technical_verdict(F.col("score")))
