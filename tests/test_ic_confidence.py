"""Bootstrap intervals of the rank IC against draws computed sample by sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barsmith.operators.factors import factor_study
from barsmith.operators.ic_confidence import drawn_ics, ic_confidence
from barsmith.sources.bars import load_series


def test_draws_equal_ranking_every_sample_again():
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"q": rng.integers(0, 6, 500), "x": rng.integers(-2, 3, 500), "y": rng.integers(0, 40, 500)})
    counts = np.zeros((6, 5, 40))
    np.add.at(counts, (rows.q, rows.x + 2, rows.y), 1)
    weights = np.random.default_rng(7).multinomial(6, [1 / 6] * 6, 50)
    expected = []
    for drawn in weights:
        sample = pd.concat([rows[rows.q == q] for q, times in enumerate(drawn) for _ in range(times)])
        expected.append(sample.x.rank().corr(sample.y.rank()))
    assert drawn_ics(counts, 50, 7) == pytest.approx(np.array(expected))


def test_a_real_signal_stands_out_and_noise_does_not():
    rng = np.random.default_rng(3)
    counts = np.zeros((2, 20, 2, 50))
    for quarter in range(20):
        x, y = rng.integers(0, 2, 400), rng.integers(0, 50, 400)
        np.add.at(counts[0, quarter], (x, y), 1)
        np.add.at(counts[1, quarter], (x, np.minimum(y // 2 + 20 * x, 49)), 1)
    noise, signal = (np.quantile(drawn_ics(c), [0.025, 0.975]) for c in counts)
    assert noise[0] < 0 < noise[1] and 0 < signal[0] < signal[1]


def test_study_rows(spark, small_root):
    series = load_series(spark, small_root)
    exact = {(r.signal, r.horizon): r for r in factor_study(series).collect()}
    rows = ic_confidence(series).collect()
    assert len(rows) == len(exact) == 12
    for row in rows:
        wanted = exact[row.signal, row.horizon]
        assert row.n == wanted.n and row.ic == pytest.approx(wanted.ic)
        assert row.low <= row.ic <= row.high and row.beyond_luck == (row.low > 0 or row.high < 0)
    again = ic_confidence(series.repartition(3, "trade_date")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    assert ic_confidence(series.limit(0)).count() == 0
