"""Walk-forward validation of the direction model.

For every test period a new model learns from earlier rows only: the months right before
the period choose the number of rounds, everything before them trains.  A label rests on
the next close, so a row whose next close lies in a later part is left out.

A model depends only on the rows that it learns from, so bars dated in or after a period
can't change its model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.config import MODEL, ModelParams
from barsmith.operators.model import FittedDirectionModel, fit_direction_model

HALF_YEAR = 6
HALF_YEARS = tuple(dt.date(year, month, 1) for year in (2023, 2024) for month in (1, 7))
RESULT = ("test_start date, n_train long, n_validation long, n_test long, up_share double, accuracy double")


def months_later(day: dt.date, months: int) -> dt.date:
    """The first of the month that lies ``months`` after the month of ``day``."""
    count = day.year * 12 + day.month - 1 + months
    return dt.date(count // 12, count % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A test period of ``months`` months; the same time before it validates."""

    start: dt.date
    months: int = HALF_YEAR

    def split(self) -> Column:
        """'train', 'validation', 'test' or null for each feature row."""
        day, label = F.col("trade_date"), F.col("label_date")
        validated, ended = months_later(self.start, -self.months), months_later(self.start, self.months)
        return (F.when((day < validated) & (label < validated), "train")
                .when((day >= validated) & (day < self.start) & (label < self.start), "validation")
                .when((day >= self.start) & (day < ended), "test"))


def fit_period(features: DataFrame, period: Period, rows: int, params: ModelParams = MODEL,
               rows_a_task: int = 250_000) -> FittedDirectionModel:
    """Fit a period's model; ``rows`` is the number of its training and validation rows."""
    learned = features.withColumn("split", period.split()).where("split in ('train', 'validation')")
    return fit_direction_model(learned.coalesce(1 + rows // rows_a_task), params)


def walk_forward_study(features: DataFrame, starts: Sequence[dt.date] = HALF_YEARS,
                       months: int = HALF_YEAR, params: ModelParams = MODEL,
                       at_once: int = 4) -> DataFrame:
    """One row for each period with test rows: sizes, share of up days, and accuracy.

    ``features`` is a stored feature matrix with ``label_date``.  Accuracy is null when
    there is nothing to train on or to validate with.  ``at_once`` periods are fitted
    side by side; each fit is a chain of small jobs that leaves most of a cluster idle.
    """
    periods = [Period(start, months) for start in starts]
    splits = [period.split() for period in periods]
    counts = features.agg(*(
        F.struct(*(F.count(F.when(split == part, 1)).alias(part) for part in ("train", "validation", "test")),
                 F.avg(F.when(split == "test", F.col("label"))).alias("up_share")).alias(f"p{i}")
        for i, split in enumerate(splits))).first() if periods else ()

    def study(item) -> tuple:
        period, split, sizes = item
        accuracy = None
        if sizes.train and sizes.validation:
            fitted = fit_period(features, period, sizes.train + sizes.validation, params)
            tested = features.where(split == "test").select("label", fitted.model.probability().alias("probability"))
            accuracy = tested.agg(F.avg(
                ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
        return (period.start, *sizes[:3], sizes.up_share, accuracy)

    spark = features.sparkSession
    tested = [item for item in zip(periods, splits, counts, strict=True) if item[2].test]
    with ThreadPoolExecutor(max(1, at_once)) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(study), tested))
    return spark.createDataFrame(rows, RESULT)
