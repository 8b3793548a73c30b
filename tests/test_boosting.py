"""Boosted trees: the same rows give the same model, and no round is fitted twice.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.config import ModelParams
from barsmith.operators import boosting, model
from barsmith.operators.features import FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """The label follows two features and noise; ret_1d never changes."""
    rng = np.random.default_rng(7)
    made = []
    for i in range(3000):
        values = dict(zip(FEATURES, rng.normal(size=len(FEATURES)).tolist()), ret_1d=1.0)
        label = int(values["rsi_6"] + values["macd"] + rng.normal() > 0)
        made.append((f"S{i % 7}", dt.date(2020, 1, 1) + dt.timedelta(days=i), label,
                     "train" if i < 2000 else "validation", *values.values()))
    columns = ", ".join(f"{name} double" for name in FEATURES)
    return spark.createDataFrame(made, f"symbol string, trade_date date, label int, split string, {columns}").checkpoint()


def test_every_round_is_grown_once(rows, monkeypatch):
    grown = []
    grow = boosting.grow
    monkeypatch.setattr(boosting, "grow", lambda *args: grown.append(args[3]) or grow(*args))
    fitted = model.fit_direction_model(rows, ModelParams(max_rounds=40, patience=3, learning_rate=0.5))
    assert grown == list(range(len(grown))) and len(grown) <= fitted.rounds + 3 + boosting.STORED_ROUNDS
    assert len(fitted.model.gains) == fitted.rounds < 40
    best = min(fitted.validation_losses[: fitted.rounds + 3])
    assert fitted.validation_losses[fitted.rounds - 1] == best
    summary = model.training_summary(rows, fitted).first()
    assert summary.validation_logloss == pytest.approx(best, abs=1e-5) and summary.validation_accuracy > 0.7


def test_model_depends_on_rows_only_and_survives_storage(rows, tmp_path):
    params = ModelParams(max_rounds=7, patience=7, max_depth=3)
    one = model.fit_direction_model(rows, params)
    two = model.fit_direction_model(rows.orderBy(F.rand(3)).repartition(5), params)
    assert one.model.to_json() == two.model.to_json()
    model.save_model(one, str(tmp_path / "kept"))
    assert model.load_model(str(tmp_path / "kept")).to_json() == one.model.to_json()
    assert one.model.importances[FEATURES.index("ret_1d")] == 0 and one.model.importances.sum() == pytest.approx(1)


def test_probabilities_match_a_plain_loop(rows):
    fitted = model.fit_direction_model(rows, ModelParams(max_rounds=5, patience=5, max_depth=3)).model
    made = {(r.symbol, r.trade_date): r for r in model.predict_direction(rows, fitted).collect()}
    tested = rows.where("split = 'validation'").collect()
    assert len(made) == len(tested) == 1000
    for row in tested[:200]:
        score = 0.0
        for features, cuts, values in zip(*fitted.trees, strict=True):
            node = 0
            while node < len(features):
                cut, value = cuts[node], row[FEATURES[features[node]]]
                edges = fitted.edges[features[node]]
                node = 2 * node + (2 if cut < len(edges) and value > edges[cut] else 1)
            score += values[node - len(features)]
        got = made[row.symbol, row.trade_date]
        assert got.probability == pytest.approx(1 / (1 + np.exp(-score))) and got.prediction == int(score > 0)


def test_first_split_is_the_best_one(rows):
    """One tree of one level, all rows and features: compared with all cuts tried in a loop."""
    fitted = model.fit_direction_model(rows, ModelParams(max_rounds=1, max_depth=1, subsample=1.0,
                                                         feature_fraction=1.0)).model
    train = rows.where("split = 'train'").toPandas()
    gradient = train["label"].to_numpy() - 0.5

    def gain(feature: int, cut: int) -> float:
        left = train[FEATURES[feature]].to_numpy() <= fitted.edges[feature][cut]
        parts = [gradient[left], gradient[~left]]
        return sum(p.sum() ** 2 / len(p) for p in parts if len(p)) - gradient.sum() ** 2 / len(gradient)

    best = max(gain(f, c) for f, edges in enumerate(fitted.edges) for c in range(len(edges)))
    features, cuts, values = (x[0] for x in fitted.trees)
    assert gain(features[0], cuts[0]) == pytest.approx(best) == pytest.approx(fitted.gains[0][0])
    left = train[FEATURES[features[0]]].to_numpy() <= fitted.edges[features[0]][cuts[0]]
    assert values == pytest.approx([0.2 * gradient[left].mean(), 0.2 * gradient[~left].mean()], abs=1e-5)


def test_bin_sums_match_a_count_for_each_feature():
    rng = np.random.default_rng(3)
    node, weight = rng.integers(0, 4, 500), rng.integers(-9, 9, 500).astype(float)
    for n_features in (1, 2, 5):
        bins = rng.integers(0, boosting.BINS, (n_features, 500)).astype(np.uint8)
        plain = np.zeros((n_features, 4, boosting.BINS))
        for f in range(n_features):
            np.add.at(plain[f], (node, bins[f]), weight)
        assert (boosting.bin_sums(bins, node, weight, 4) == plain).all()


def test_bin_edges_are_sparks_percentiles(rows):
    keyed = rows.withColumn("key", F.lit(0))
    parts = F.array(*(F.lit(k / boosting.BINS) for k in range(1, boosting.BINS)))
    wanted = rows.agg(*(F.percentile(name, parts) for name in FEATURES)).first()
    for edges, exact in zip(boosting.bin_edges(keyed, FEATURES, 3000), wanted, strict=True):
        assert edges.tolist() == sorted(set(exact))
    assert all(len(edges) == 0 for edges in boosting.bin_edges(keyed.where("false"), FEATURES, 0))


def test_a_small_table_is_fitted_in_one_task(rows, monkeypatch):
    tasks = []
    blocks = boosting.blocks
    monkeypatch.setattr(boosting, "blocks", lambda *args: tasks.append(args[3]) or blocks(*args))
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    model.fit_direction_model(rows, ModelParams(max_rounds=1))
    assert tasks == [1, 1]
