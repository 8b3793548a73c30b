"""The score's rank IC as known at the end of each month, continued month by month.

A sample becomes known in the month in which both its later close exists and its symbol
has enough history.  For every month the table below ``path`` keeps two things: how many
samples of each score became known with each later return, and what every symbol needs
to be scored onward.  A new month reads its own bars and those two, never earlier bars.

Returns are counted in steps of 0.2% of their own size.  Within a step they share a rank,
which moves the IC by far less than 0.01, and the counts don't grow with the samples.

A month whose bars were corrected later is computed again, with the months after it.  The
work goes on from the last step that ended before the change.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import uuid
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType)

from barsmith.config import STUDY, TECH_WEIGHTS, StudyParams, TechnicalWeights
from barsmith.operators.carried_scores import EMPTY, Carry, score_onward
from barsmith.sinks.keyed_store import KeyedStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARRIED = ["closes", "volumes", "fast", "slow", "dea", "gain", "loss"]
STATE = ("symbol string, bars long, past_closes array<double>, past_scores array<double>, "
         "closes array<double>, volumes array<double>, fast double, slow double, dea double, "
         "gain double, loss double")
SAMPLES = "months array<int>, scores array<double>, returns array<double>"
RETURN_STEP = 0.002

HISTORY = StructType([
    StructField("month", DateType()), StructField("n", LongType()), StructField("ic", DoubleType()),
    StructField("bars", LongType()), StructField("digest", StringType()),
    StructField("step", StringType()), StructField("made", LongType())])


def return_step(value: Column) -> Column:
    """A whole number that grows with the value; values that differ by over 0.2% get different ones."""
    size = F.greatest(F.floor(F.ln(F.abs(value)) / RETURN_STEP) + 20_000, F.lit(1))
    return F.when(value == 0, 0).otherwise(F.signum(value) * size).cast("int")


def samples_onward(state: pd.DataFrame, bars: pd.DataFrame, params: StudyParams,
                   weights: TechnicalWeights) -> pd.DataFrame:
    """One symbol's state after new bars, and the samples that became known with them.

    The state keeps the closes and scores that later samples need: the last ``horizon``
    rows, or all of them while the symbol is too young to be sampled.
    """
    bars = bars.sort_values("trade_date")
    before, past_closes, past_scores, carry = 0, np.zeros(0), np.zeros(0), EMPTY
    if len(state):
        old = state.iloc[0]
        before, past_closes, past_scores = int(old["bars"]), old["past_closes"], old["past_scores"]
        carry = Carry.of(tuple(old[CARRIED]))
    new, carry = score_onward(carry, bars["close"].to_numpy(), bars["volume"].to_numpy(), weights)
    closes = np.concatenate([past_closes, bars["close"].to_numpy()])
    scores = np.concatenate([past_scores, new])
    total, first = before + len(bars), before - len(past_closes)

    rows = np.arange(params.warmup, total - params.horizon, params.stride)
    known = np.maximum(rows + params.horizon, params.min_bars - 1)
    rows, known = (x[(known >= before) & (known < total)] for x in (rows, known))
    base = closes[rows - first]
    usable = base != 0
    rows, known, base = rows[usable], known[usable], base[usable]
    keep = max(total - params.horizon - first, 0) if total >= params.min_bars else 0
    return pd.DataFrame([{
        "symbol": (bars if len(bars) else state)["symbol"].iloc[0], "bars": total,
        "past_closes": closes[keep:], "past_scores": scores[keep:],
        **dict(zip(CARRIED, carry.values(), strict=True)),
        "months": bars["month"].to_numpy()[known - before], "scores": scores[rows - first],
        "returns": closes[rows - first + params.horizon] / base - 1}])


def counted_rank_ics(cells: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Rank correlation per group of pairs (x, y) that occur n times: group, n, ic."""
    rows = Window.partitionBy(group)

    def centred(value: str) -> Column:
        return (F.sum("n").over(rows.orderBy(value)) - F.sum("n").over(Window.partitionBy(group, value)) / 2
                - F.sum("n").over(rows) / 2)

    ranked = cells.select(group, "n", centred(x).alias("rx"), centred(y).alias("ry"))
    n, rx, ry = (F.col(c) for c in ("n", "rx", "ry"))
    spread = F.sqrt(F.sum(n * rx * rx)) * F.sqrt(F.sum(n * ry * ry))
    return ranked.groupBy(group).agg(
        F.sum(n * rx * ry).alias("_xy"), spread.alias("_spread"), F.sum(n).alias("total")).select(
        group, F.col("total").alias("n"),
        F.try_divide("_xy", F.when(F.col("_spread") != 0, F.col("_spread"))).alias("ic"))


class ICHistory:
    """The monthly table below ``path``; its parameters must stay the same between runs."""

    def __init__(self, spark: SparkSession, path: str, params: StudyParams = STUDY,
                 weights: TechnicalWeights = TECH_WEIGHTS):
        self.spark, self.path, self.params, self.weights = spark, path, params, weights
        self.table = KeyedStore(spark, f"{path}/months", HISTORY, ["month"], "made",
                                lambda: F.year("month"))

    def _unchanged(self, present: dict[dt.date, tuple[int, str]]) -> list[tuple[str, list[dt.date]]]:
        """The finished steps (folder, months) before the first month that changed."""
        stored = self.table.read().orderBy("month").collect()
        steps, seen = [], set()
        for step, rows in groupby(stored, key=lambda r: r.step):
            rows = list(rows)
            seen |= {r.month for r in rows}
            if (any(present.get(r.month) != (r.bars, r.digest) for r in rows)
                    or seen != {m for m in present if m <= rows[-1].month}):
                break
            steps.append((step, [r.month for r in rows]))
        return steps

    def _advance(self, bars: DataFrame, steps: list[str]) -> str:
        """Score the bars of new months; returns the folder with the states and counts."""
        params, weights = self.params, self.weights
        states = (self.spark.read.parquet(f"{steps[-1]}/symbols").drop("months", "scores", "returns")
                  if steps else self.spark.createDataFrame([], STATE))
        folder = f"{self.path}/steps/{uuid.uuid4().hex}"
        (states.groupBy("symbol").cogroup(bars.groupBy("symbol"))
         .applyInPandas(lambda state, new: samples_onward(state, new, params, weights),
                        f"{STATE}, {SAMPLES}").write.parquet(f"{folder}/symbols"))
        samples = self.spark.read.parquet(f"{folder}/symbols").select(
            F.inline(F.arrays_zip("months", "scores", "returns")))
        (samples.groupBy(F.date_from_unix_date("months").alias("month"), F.col("scores").alias("score"),
                         return_step(F.col("returns")).alias("later"))
         .agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts"))
        return folder

    def update(self, series: DataFrame) -> DataFrame:
        """Bring the table up to the given bars; returns month, n and ic.

        All months but the newest form one step and the newest another, since bars still
        arrive for it.  Months before the first sample have no row.
        """
        bars = series.select("symbol", "trade_date", "close", "volume",
                             F.trunc("trade_date", "month").alias("start"))
        digest = F.sum(F.xxhash64("symbol", "trade_date", "close", "volume").cast("decimal(38,0)"))
        # One row for each calendar month.
        present = {r.start: (r.bars, r.digest) for r in bars.groupBy("start").agg(
            F.count(F.lit(1)).alias("bars"), digest.cast("string").alias("digest")).collect()}
        steps = self._unchanged(present)
        folders = [folder for folder, _ in steps]
        missing = sorted(set(present) - {m for _, months in steps for m in months})
        for months in filter(None, (missing[:-1], missing[-1:])):
            new = bars.where(F.col("trade_date") >= months[0]).where(F.col("start") <= months[-1])
            folders.append(self._advance(new.withColumn("month", F.unix_date("start")), folders))
            counts = self.spark.read.parquet(*[f"{folder}/counts" for folder in folders])
            ends = F.filter(F.array(*map(F.lit, months)), lambda end: end >= F.col("month"))
            upto = (counts.select(F.explode(ends).alias("end"), "score", "later", "n")
                    .groupBy("end", "score", "later").agg(F.sum("n").alias("n")))
            ics = counted_rank_ics(upto, "end", "score", "later").withColumnRenamed("end", "month")
            rows = self.spark.createDataFrame(
                [(m, *present[m], folders[-1], time.time_ns()) for m in months],
                "month date, bars long, digest string, step string, made long")
            self.table.merge(rows.join(ics, "month", "left"))
        return (self.table.read().where(F.col("month").isin(list(present)) & (F.col("n") > 0))
                .select("month", "n", "ic").checkpoint(eager=True))
