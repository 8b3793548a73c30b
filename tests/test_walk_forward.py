"""Walk-forward validation: who may teach which model, and that the future never does."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.config import ModelParams
from barsmith.operators import boosting
from barsmith.operators.features import FEATURES, feature_matrix
from barsmith.operators.walk_forward import Period, fit_period, months_later, walk_forward_study
from test_model_study import synthetic_bars

QUICK = ModelParams(max_rounds=4, patience=2, max_depth=2)
STARTS = (dt.date(2022, 7, 1), dt.date(2022, 9, 1), dt.date(2024, 1, 1))


@pytest.fixture(scope="module")
def bars(spark):
    return synthetic_bars(spark, n=330, symbols=("AAAA", "BBBB", "CCCC")).checkpoint()


def matrix(bars):
    return feature_matrix(bars, keep=("label_date",)).checkpoint()


def test_months_end_at_the_right_day():
    assert months_later(dt.date(2023, 1, 1), -6) == dt.date(2022, 7, 1)
    assert months_later(dt.date(2023, 12, 1), 1) == dt.date(2024, 1, 1)


def test_sizes_of_the_periods(bars):
    table = matrix(bars)
    rows = table.select("trade_date", "label_date", "label").collect()
    made = {r.test_start: r for r in walk_forward_study(table, STARTS, 2, QUICK).collect()}
    assert set(made) == set(STARTS[:2])  # no rows in 2024
    for start, row in made.items():
        before, end = months_later(start, -2), months_later(start, 2)
        tested = [r.label for r in rows if start <= r.trade_date < end]
        assert row.n_train == sum(r.label_date is not None and r.label_date < before for r in rows)
        assert row.n_validation == sum(r.trade_date >= before and r.label_date is not None
                                       and r.label_date < start for r in rows)
        assert row.n_test == len(tested) and row.up_share == pytest.approx(sum(tested) / len(tested))
        assert 0 <= row.accuracy <= 1


def test_bars_of_a_period_do_not_change_its_model(bars):
    period = Period(dt.date(2022, 9, 1), 2)
    changed = bars.withColumn("close", F.when(F.col("trade_date") >= period.start, F.col("close") * 3)
                              .otherwise(F.col("close"))).where("trade_date != '2022-09-05'").repartition(5)
    models = []
    for series in (bars, changed):
        table = matrix(series)
        rows = table.where(period.split().isin("train", "validation")).count()
        models.append(fit_period(table, period, rows, QUICK).model.toDebugString.split("\n", 1)[1])
    assert models[0] == models[1]


def test_periods_without_a_past_have_no_accuracy(spark, bars):
    rows = walk_forward_study(matrix(bars), (dt.date(2022, 3, 1),), 2, QUICK).collect()
    assert [(r.n_train, r.accuracy) for r in rows] == [(0, None)]
    empty = matrix(bars.limit(0))
    assert set(FEATURES) <= set(empty.columns)
    assert walk_forward_study(empty, STARTS, 2, QUICK).count() == 0


def test_periods_grow_each_round_once(bars, monkeypatch):
    grown = []
    grow = boosting.grow
    monkeypatch.setattr(boosting, "grow", lambda *args: grown.append(args[3]) or grow(*args))
    walk_forward_study(matrix(bars), STARTS[:2], 2, ModelParams(max_rounds=7, patience=7, max_depth=2))
    assert sorted(grown) == sorted([*range(7)] * 2)
