"""Feature matrix and chronological split of the direction-model study.

Every indicator is computed on the study range only (the model study reads
its bars from a start date), so values differ from full-history ones for
the first rows of the range.  Rows with any missing feature drop; with the
60-row mean that is the first 59 rows of each symbol.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_STUDY_END, DEFAULT_STUDY_START, MODEL, ModelParams
from barsmith.operators.indicators import direction_label_col
from barsmith.operators.rolling import with_features
from barsmith.sources.bars import bars_range

FEATURES = ("ret_1d", "ret_3d", "ret_5d", "ret_10d", "ret_20d",
            "ma_dev_5", "ma_dev_10", "ma_dev_20", "ma_dev_60",
            "vol_ratio_5", "vol_ratio_10", "vol_ratio_20",
            "rsi_6", "rsi_14", "macd", "macd_signal", "macd_diff",
            "bb_pct", "atr_14", "atr_pct", "cci_14")


def feature_matrix(series: DataFrame, start: dt.date = DEFAULT_STUDY_START,
                   end: dt.date = DEFAULT_STUDY_END, symbols=None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The 21 features and the next-day direction label per symbol and day.

    ``keep`` may name ``label_date``: the day of the next close, on which the label rests.
    """
    ranged = bars_range(series, start, end, symbols)
    complete = ranged.where(F.col("open").isNotNull() & F.col("high").isNotNull()
                            & F.col("low").isNotNull())
    labelled = complete.select(
        "symbol", "trade_date", "high", "low", "close", "volume", "pct_chg",
        direction_label_col().alias("label"),
        F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date")).alias("label_date"))
    # The label's windows and the grouped pass both use the bar source's
    # partitioning by symbol, so the matrix costs one shuffle.
    frame = with_features(labelled, FEATURES)
    complete = F.col("pct_chg").isNotNull()
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull()
    return frame.where(complete).select("symbol", "trade_date", "close", *FEATURES, "label", *keep)


def time_split(features: DataFrame, params: ModelParams = MODEL) -> DataFrame:
    """Adds split ('train', 'validation', 'test') and row_in_symbol per symbol.

    The first floor(0.6 n) rows train, the next floor(0.2 n) validate, the
    rest test, so every train date precedes every validation and test date
    of the same symbol.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    n_train = F.floor(n * params.train_ratio)
    n_val = F.floor(n * params.validation_ratio)
    r = F.row_number().over(w) - 1
    return (features.withColumn("row_in_symbol", r.cast("int"))
            .withColumn("_n_train", n_train).withColumn("_n_val", n_val)
            .withColumn("split", F.when(F.col("row_in_symbol") < F.col("_n_train"), "train")
                        .when(F.col("row_in_symbol") < F.col("_n_train") + F.col("_n_val"),
                              "validation")
                        .otherwise("test"))
            .drop("_n_train", "_n_val"))


def rule_predictions(split_features: DataFrame) -> DataFrame:
    """The rule-based direction call: up when the 5-row return is positive."""
    return split_features.withColumn(
        "prediction", F.when(F.col("ret_5d") > 0, 1).otherwise(0).cast("int"))
