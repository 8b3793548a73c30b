"""Permutation importance finds a planted feature and gives unused ones nothing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barsmith.config import ModelParams
from barsmith.operators.boosting import scores
from barsmith.operators.features import FEATURES
from barsmith.operators.model import fit_direction_model
from barsmith.operators.permutation import correct_calls, permutation_importance


def test_planted_feature_comes_first(spark):
    # Made up: the label follows ret_5d; bb_pct never changes; the rest is noise.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        values = dict(zip(FEATURES, rng.normal(size=len(FEATURES)).tolist()), bb_pct=0.5)
        rows.append((f"S{i % 9}", dt.date(2022, 1, 1) + dt.timedelta(days=i), int(values["ret_5d"] > 0),
                     "train" if i < 500 else "validation" if i < 600 else "test", *values.values()))
    columns = ", ".join(f"{name} double" for name in FEATURES)
    table = spark.createDataFrame(rows, f"symbol string, trade_date date, label int, split string, {columns}")
    model = fit_direction_model(table, ModelParams(max_rounds=6, patience=3, max_depth=2)).model
    tested = table.where("split = 'test'").checkpoint()
    made = {r.feature: r for r in permutation_importance(tested, model).collect()}
    assert made["ret_5d"]["rank"] == 1 and made["ret_5d"].accuracy_drop == pytest.approx(0.5, abs=0.12)
    assert made["bb_pct"].accuracy_drop == 0 and {r.n_test for r in made.values()} == {300}
    assert sorted(r["rank"] for r in made.values()) == list(range(1, 22))
    again = permutation_importance(tested.repartition(5), model).collect()
    assert {r.feature: tuple(r) for r in again} == {f: tuple(r) for f, r in made.items()}
    assert permutation_importance(tested.limit(0), model).count() == 0


def test_changed_trees_give_the_same_calls_as_all_trees():
    # Made up: random trees of two levels and random bin numbers of five features.
    rng = np.random.default_rng(2)
    trees = rng.integers(0, 5, (12, 3)), rng.integers(5, 25, (12, 3)), rng.integers(-99, 99, (12, 4)) / 1024
    own, donor = rng.integers(0, 32, (2, 400, 5)).astype(np.uint8)
    label = rng.integers(0, 2, 400)
    batch = pd.DataFrame({"label": label, "own": [r.tobytes() for r in own], "donor": [r.tobytes() for r in donor]})
    made = pd.concat(correct_calls(trees)(iter([batch]))).set_index("number")["correct"]
    for f in range(-1, 5):
        mixed = own.copy()
        if f >= 0:
            mixed[:, f] = donor[:, f]
        assert made[f] == ((sum(scores(mixed.T, trees)) > 0) == (label == 1)).sum()
