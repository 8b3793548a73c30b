"""Smoothing in blocks against one pass over each whole series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.block_smoothing import smoothed_in_blocks
from barsmith.operators.recurrences import recurrence_pass
from barsmith.plans import jobs
from barsmith.sources.bars import load_series


def test_yearly_blocks_equal_the_single_pass(spark, tiny_root):
    whole = recurrence_pass(load_series(spark, tiny_root), ["ema_12", "ema_26"])
    expected = {(r.symbol, r.trade_date): (r.ema_12, r.ema_26) for r in whole.collect()}
    rows = {(r.symbol, r.trade_date): (r.ema_12, r.ema_26)
            for r in jobs.ewm_long_series(spark, tiny_root).collect()}
    assert rows.keys() == expected.keys()
    assert np.array(list(rows.values())) == pytest.approx(np.array([expected[k] for k in rows]), rel=1e-12)


def test_one_long_series_runs_in_many_blocks(spark):
    n = 300_000
    rows = spark.range(n).select(F.lit("S").alias("symbol"), F.col("id").alias("tick"),
                                 (F.pmod(F.xxhash64("id"), F.lit(1000)) / 10.0).alias("close"))
    # Blocks of uneven length, single rows among them.
    block = F.when(F.col("tick") < 5, F.col("tick")).otherwise(5 + F.floor(F.col("tick") / 7001))
    out = smoothed_in_blocks(rows, block, {"fast": 0.5, "slow": 0.001}, order="tick").toPandas()
    out = out.sort_values("tick")
    close = pd.Series(rows.orderBy("tick").toPandas()["close"])
    for name, alpha in (("fast", 0.5), ("slow", 0.001)):
        assert out[name].to_numpy() == pytest.approx(close.ewm(alpha=alpha, adjust=False).mean().to_numpy())
    assert smoothed_in_blocks(rows.limit(0), block, {"fast": 0.5}, order="tick").count() == 0
