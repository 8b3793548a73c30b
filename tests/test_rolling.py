"""The model's features against the window queries of the same indicators.

Prices below are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from barsmith.operators import features, indicators, rolling
from test_model_study import synthetic_bars


def test_features_equal_the_window_indicators_to_the_last_bit(spark):
    flat = synthetic_bars(spark, symbols=("FLAT",)).withColumns(
        {name: F.lit(20.1) for name in ("open", "high", "low", "close")}).withColumn("volume", F.lit(0.0))
    short = synthetic_bars(spark, n=3, symbols=("NEW",))
    series = synthetic_bars(spark).union(flat).union(short).persist()
    names = [name for name in features.FEATURES if not name.startswith(("rsi", "macd", "atr"))]
    found = rolling.with_features(series, names).select("symbol", "trade_date", *names)
    expected = indicators.trailing_returns(series).drop("pct_chg")
    for made in (indicators.ma_deviation, indicators.volume_ratios, indicators.bollinger_pct,
                 indicators.commodity_channel_index):
        expected = expected.join(made(series), ["symbol", "trade_date"])
    rows, wanted = (sorted(map(tuple, d.select("symbol", "trade_date", *names).collect()), key=lambda r: r[:2])
                    for d in (found, expected))
    assert len(rows) == 303 and rows == wanted


def test_no_frame_is_gone_through_again_for_each_row(spark, capsys):
    """Time of a matrix must not grow with the summed lengths of all frames."""
    features.feature_matrix(synthetic_bars(spark)).explain(True)
    assert not re.search(r"RowFrame, -\d+, currentrow", capsys.readouterr().out)


def test_histories_shorter_than_a_frame_have_no_values():
    x = np.arange(1.0, 4.0)
    for values in (rolling.mean(x, 4), rolling.returns(x, 3), rolling.band_position(x), rolling.channel_index(x, x, x)):
        assert len(values) == 3 and np.isnan(values).all()
