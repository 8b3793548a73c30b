"""The monthly rank IC against studies of the bars known at each month's end."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barsmith.config import STUDY
from barsmith.operators.factors import factor_samples, score_rank_ic
from barsmith.operators.ic_history import ICHistory
from barsmith.session import work_path
from barsmith.sources.bars import load_series


def as_rows(table):
    return {r.month: (r.n, r.ic) for r in table.collect()}


def steps_of(history):
    return {r.month: r.step for r in history.table.read().collect()}


def test_rows_equal_studies_of_the_bars_known_then(spark, small_root):
    series = load_series(spark, small_root).checkpoint()
    rows = as_rows(ICHistory(spark, work_path(spark, "history", unique=True)).update(series))
    months = sorted(rows)
    assert [rows[m][0] for m in months] == sorted(n for n, _ in rows.values())
    for month in (months[0], months[len(months) // 2], months[-1]):
        known = series.where(F.col("trade_date") < F.add_months(F.lit(month), 1))
        n, ic = score_rank_ic(factor_samples(known)).first()
        assert rows[month][0] == n and rows[month][1] == pytest.approx(ic, abs=0.002)
    earlier = series.where(F.col("trade_date") < F.lit(months[0]))
    assert score_rank_ic(factor_samples(earlier)).where("n > 0").count() == 0


def test_new_months_go_on_and_corrected_months_are_done_again(spark, tiny_root):
    params = replace(STUDY, min_bars=100)
    series = load_series(spark, tiny_root).checkpoint()
    whole = as_rows(ICHistory(spark, work_path(spark, "history", unique=True), params).update(series))
    history = ICHistory(spark, work_path(spark, "history", unique=True), params)
    for end in (dt.date(2023, 3, 10), dt.date(2024, 6, 1)):
        history.update(series.where(F.col("trade_date") < F.lit(end)))
    before = steps_of(history)
    assert as_rows(history.update(series)) == whole
    after = steps_of(history)
    assert all(after[m] == before[m] for m in before if m < dt.date(2024, 5, 1))

    assert as_rows(history.update(series)) == whole and steps_of(history) == after

    corrected = series.withColumn("close", F.when(F.col("trade_date") == F.lit(dt.date(2024, 8, 1)),
                                                  F.col("close") * 3).otherwise(F.col("close")))
    again = as_rows(history.update(corrected))
    fresh = ICHistory(spark, work_path(spark, "history", unique=True), params).update(corrected)
    assert again == as_rows(fresh) and again != whole
    assert steps_of(history)[dt.date(2023, 2, 1)] == after[dt.date(2023, 2, 1)]


def test_without_bars_there_are_no_months(spark, tiny_root):
    history = ICHistory(spark, work_path(spark, "history", unique=True))
    assert history.update(load_series(spark, tiny_root).limit(0)).count() == 0
