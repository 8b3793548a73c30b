"""Exponential smoothing of series that are too long for one task.

Smoothing is linear, so a series can be cut into blocks: each block is smoothed on its own
from zero, and what the blocks before it left behind is added afterwards, faded by the
number of rows since.  Only one row for each block is read in order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.recurrences import ewm

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def smoothed_in_blocks(rows: DataFrame, block: Column, alphas: dict[str, float], value: str = "close",
                       key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Key, order and one smoothed column for each alpha: y_i = (1 - alpha) y_(i-1) + alpha x_i, y_0 = x_0.

    ``block`` must never fall when ``order`` rises, such as the year of a date; one block of a
    key has to fit into a task.  Values must not be null, and no key may have an order twice.
    """
    names = list(alphas)
    doubles = ", ".join(f"{name} double" for name in names)
    source = rows.select(F.col(key).alias("key"), F.col(order).alias("at"),
                         F.col(value).cast("double").alias("value"), block.cast("long").alias("block"))
    at = source.schema["at"].dataType.simpleString()

    def from_zero(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        started = pd.Series(np.concatenate([[0.0], part["value"]]))
        return part.assign(place=np.arange(1, len(part) + 1), **{
            name: ewm(started, alpha).to_numpy()[1:] for name, alpha in alphas.items()})

    def carried(ends: pd.DataFrame) -> pd.DataFrame:
        ends = ends.sort_values("block")
        out = {"key": ends["key"], "block": ends["block"]}
        for name, alpha in alphas.items():
            # A series that starts at its first value behaves as if it had always been there.
            carry, carries = ends["first"].iloc[0], []
            for end, size in zip(ends[name], ends["size"], strict=True):
                carries.append(carry)
                carry = end + (1 - alpha) ** size * carry
            out[name] = carries
        return pd.DataFrame(out)

    # Read twice below: for the ends of the blocks and for the result.
    local = source.groupBy("key", "block").applyInPandas(
        from_zero, f"key string, at {at}, value double, block long, place long, {doubles}").checkpoint(eager=True)
    ends = local.groupBy("key", "block").agg(
        F.max("place").alias("size"), F.min_by("value", "place").alias("first"),
        *[F.max_by(name, "place").alias(name) for name in names])
    carries = ends.groupBy("key").applyInPandas(carried, f"key string, block long, {doubles}")
    faded = [(F.col(f"l.{name}") + F.pow(F.lit(1 - alpha), "l.place") * F.col(f"c.{name}")).alias(name)
             for name, alpha in alphas.items()]
    return local.alias("l").join(carries.alias("c"), ["key", "block"]).select(
        F.col("key").alias(key), F.col("at").alias(order), *faded)
