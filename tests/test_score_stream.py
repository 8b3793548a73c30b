"""The score stream: equal to the batch scores over restarts, late bars and corrections."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from barsmith.config import TECH_WEIGHTS
from barsmith.operators.carried_scores import EMPTY, Carry, score_onward
from barsmith.operators.signals import score_series
from barsmith.sources.bars import load_series
from barsmith.streaming.scores import SymbolScores, read_scores, start_score_stream


def test_stream_equals_batch_over_a_restart(spark, small_root, tmp_path):
    raw = pd.read_parquet(os.path.join(small_root, "daily_bars.parquet")).sort_values("received_at")
    source = tmp_path / "feed"
    source.mkdir()
    for number, part in enumerate(np.array_split(np.arange(len(raw)), 5)):
        raw.iloc[part].to_parquet(source / f"part-{number}.parquet", coerce_timestamps="us")
    scores, checkpoint = str(tmp_path / "scores"), str(tmp_path / "checkpoint")
    first = start_score_stream(spark, str(source), scores, checkpoint, "part-[01].parquet", max_files=1)
    first.awaitTermination()
    assert read_scores(spark, scores).count() > 0
    start_score_stream(spark, str(source), scores, checkpoint, max_files=1).awaitTermination()
    got, expected = read_scores(spark, scores), score_series(load_series(spark, small_root))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_scoring_in_parts_equals_scoring_at_once():
    rng = np.random.default_rng(1)
    closes = np.round(50 * np.exp(np.cumsum(rng.normal(0, 0.03, 400))), 2)
    closes[100:160] = closes[100]  # flat prices
    volumes = rng.integers(0, 10_000, 400).astype(float)
    whole, _ = score_onward(EMPTY, closes, volumes, TECH_WEIGHTS)
    carry, parts = EMPTY, []
    for part in np.split(np.arange(400), [1, 2, 7, 30, 31, 120, 121, 399]):
        made, carry = score_onward(Carry.of(carry.values()), closes[part], volumes[part], TECH_WEIGHTS)
        parts.append(made)
    assert np.array_equal(np.concatenate(parts), whole)


class Memory:
    """State variables of one symbol, counting how often the history is read."""

    def __init__(self) -> None:
        self.value, self.entries, self.history_reads = None, {}, 0

    def getValueState(self, *_):
        return self

    def getMapState(self, *_):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def containsKey(self, key):
        return key in self.entries

    def getValue(self, key):
        return self.entries[key]

    def updateValue(self, key, value):
        self.entries[key] = value

    def iterator(self):
        self.history_reads += 1
        return iter(self.entries.items())


@pytest.fixture
def symbol():
    scorer, memory = SymbolScores(), Memory()
    scorer.init(memory)

    def feed(days, closes, received):
        rows = pd.DataFrame({"symbol": "ZZZZ", "days": days, "received": received,
                             "closes": closes, "volumes": 100.0})
        made = list(scorer.handleInputRows(("ZZZZ",), iter([rows]), None))
        return made[0] if made else pd.DataFrame(columns=["symbol", "trade_date", "score"])

    return feed, memory


def test_new_bars_read_no_history_and_late_ones_do(symbol):
    feed, memory = symbol
    closes = 10 + np.sin(np.arange(100.0))
    feed(range(100, 160), closes[:60], 1)
    made = feed([99 + 1, *range(160, 190)], [closes[0], *closes[60:90]], 1)  # one repeated delivery
    assert len(made) == 30 and memory.history_reads == 0
    assert feed(range(150, 160), closes[50:60], 1).empty and memory.history_reads == 0
    made = feed([120], [5.0], 2)
    assert memory.history_reads == 1 and len(made) == 70
    assert feed([120], [7.0], 1).empty  # an older delivery changes nothing


def test_a_correction_takes_scores_back(symbol):
    feed, _ = symbol
    feed(range(10), np.arange(1.0, 11), 1)
    made = feed(range(10), [np.nan] * 10, 2)
    assert len(made) == 10 and made["score"].isna().all()
    assert len(feed([20], [3.0], 3)) == 1
