"""Technical scores kept current from the delivery stream, with state for every symbol.

A symbol's state has two parts.  The carry holds what the next score needs: the last 50
closes and 20 volumes, the smoothed values and the last date.  The history holds the
newest delivery of every bar, in one entry a month.  New bars read the carry and their
own month only.  A late or corrected bar goes into its month; then that one symbol is
scored again from its history, and the rows from the changed day on are replaced.

State and input position lie in the stream's checkpoint, so a restart goes on where the
last finished batch ended.  The score table keeps the newest row of every (symbol,
trade_date), so a batch that is written twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barsmith.config import TECH_WEIGHTS, TechnicalWeights
from barsmith.operators.carried_scores import EMPTY, Carry, score_onward
from barsmith.sinks.keyed_store import KeyedStore, month_bucket
from barsmith.sources.bars import normalize_deliveries
from barsmith.streaming.bars import read_delivery_stream

# Executors get this code by value, as for the other grouped passes.
for module in (__name__, "barsmith.config"):
    cloudpickle.register_pickle_by_value(sys.modules[module])

CARRY_TYPE = ("last_day int, closes array<double>, volumes array<double>, fast double, slow double, "
              "dea double, gain double, loss double")
MONTH_TYPE = "days array<int>, received array<long>, closes array<double>, volumes array<double>"
BAR_FIELDS = ("days", "received", "closes", "volumes")
ROWSTORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCORES = StructType([StructField("symbol", StringType()), StructField("trade_date", DateType()),
                     StructField("score", DoubleType()), StructField("batch", LongType())])


def newest_bars(bars: pd.DataFrame) -> pd.DataFrame:
    """The newest delivery of every day, by day."""
    return bars.sort_values(["days", "received"]).drop_duplicates("days", keep="last")


class SymbolScores(StatefulProcessor):
    """Scores one symbol's new bars; a null score takes back the score of a day."""

    def __init__(self, weights: TechnicalWeights = TECH_WEIGHTS) -> None:
        self.weights = weights

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.carry = handle.getValueState("carry", CARRY_TYPE)
        self.months = handle.getMapState("months", "month int", MONTH_TYPE)

    def _store(self, bars: pd.DataFrame) -> np.ndarray:
        """Put newer deliveries into their months; the days that changed."""
        changed = []
        days = pd.to_datetime(bars["days"], unit="D")
        for month, new in bars.groupby(days.dt.year * 100 + days.dt.month):
            key = (int(month),)
            if self.months.containsKey(key):
                old = pd.DataFrame(dict(zip(BAR_FIELDS, self.months.getValue(key), strict=True)))
                known = old.set_index("days")["received"].reindex(new["days"]).to_numpy()
                new = new[~(known >= new["received"].to_numpy())]
                merged = newest_bars(pd.concat([old, new]))
            else:
                merged = new
            if len(new):
                self.months.updateValue(key, tuple(merged[f].tolist() for f in BAR_FIELDS))
                changed.append(new["days"].to_numpy())
        return np.concatenate(changed) if changed else np.zeros(0, np.int64)

    def _history(self) -> pd.DataFrame:
        months = [pd.DataFrame(dict(zip(BAR_FIELDS, value, strict=True)))
                  for _, value in self.months.iterator()]
        return pd.concat(months).sort_values("days")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bars = newest_bars(pd.concat(list(rows)))
        changed = self._store(bars)
        if not len(changed):
            return
        stored = self.carry.get() if self.carry.exists() else None
        carry = EMPTY if stored is None else Carry.of(stored[1:])
        bars, first = bars[bars["days"].isin(changed)], int(changed.min())
        removed = np.zeros(0, np.int64)
        if stored is not None and first <= stored[0]:
            bars, carry = self._history(), EMPTY
            removed = bars["days"][bars["closes"].isna() | bars["volumes"].isna()].to_numpy()
            removed = np.intersect1d(removed, changed)
        last = max(int(bars["days"].max()), -1 if stored is None else stored[0])
        usable = bars.dropna(subset=["closes", "volumes"])
        scores, carry = score_onward(carry, usable["closes"].to_numpy(), usable["volumes"].to_numpy(),
                                     self.weights)
        self.carry.update((last, *carry.values()))
        made = pd.DataFrame({"days": usable["days"].to_numpy(), "score": scores})
        made = pd.concat([made[made["days"] >= first], pd.DataFrame({"days": removed, "score": np.nan})])
        yield pd.DataFrame({"symbol": key[0], "trade_date": [
            dt.date(1970, 1, 1) + dt.timedelta(days=int(d)) for d in made["days"]], "score": made["score"]})

    def close(self) -> None:
        pass


def scored_stream(deliveries: DataFrame, weights: TechnicalWeights = TECH_WEIGHTS) -> DataFrame:
    """New and changed scores (symbol, trade_date, score) of a stream of bar deliveries."""
    bars = normalize_deliveries(deliveries).select(
        "symbol", F.unix_date("trade_date").alias("days"), F.unix_micros("received_at").alias("received"),
        F.col("close").alias("closes"), F.col("volume").alias("volumes"))
    return bars.groupBy("symbol").transformWithStateInPandas(
        SymbolScores(weights), "symbol string, trade_date date, score double",
        outputMode="Update", timeMode="None")


def score_store(spark: SparkSession, path: str) -> KeyedStore:
    """The scores by (symbol, trade_date), the newest batch winning, in partitions by month."""
    return KeyedStore(spark, path, SCORES, ["symbol", "trade_date"], "batch", month_bucket("trade_date"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The current score of every symbol and day."""
    return score_store(spark, path).read().where("score is not null").drop("batch")


def start_score_stream(spark: SparkSession, source: str, scores_path: str, checkpoint: str,
                       name_glob: str | None = None, available_now: bool = True,
                       max_files: int | None = None):
    """Start the stream that keeps the technical scores current."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROWSTORE)
    scores = score_store(spark, scores_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        scores.merge(batch.withColumn("batch", F.lit(batch_id).cast("long")))

    writer = (scored_stream(read_delivery_stream(spark, source, name_glob, max_files)).writeStream
              .outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
