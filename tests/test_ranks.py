"""Distributed average ranks against pandas' average ranks on rows built here."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.ranks import average_ranks, rank_ic, rank_ics


def rows(seed: int):
    rng = random.Random(seed)
    out = []
    for k in range(3000):
        group = "hot" if rng.random() < 0.5 else rng.choice(["a", "b"])
        r = rng.random()
        # A third of the rows share one value; others repeat often; some are NULL.
        value = 0.0 if r < 0.33 else None if r < 0.38 else round(rng.gauss(0, 1), 1)
        out.append((group, value, rng.gauss(0, 1)))
    return out


@pytest.mark.parametrize("slices", [2, 7, None])
def test_average_ranks_match_pandas(spark, slices):
    data = rows(11)
    df = spark.createDataFrame(data, "g string, x double, y double")
    got = average_ranks(df, "x", ["g"], "r", slices).toPandas()
    exp = pd.DataFrame(data, columns=["g", "x", "y"])
    exp["r"] = exp.groupby("g")["x"].rank(method="average")
    key = ["g", "x", "y"]
    merged = got.merge(exp, on=key, suffixes=("_got", "_exp"))
    assert len(got) == len(exp) == len(merged)
    both_null = merged.r_got.isna() & merged.r_exp.isna()
    assert (both_null | ((merged.r_got - merged.r_exp).abs() < 1e-9)).all()


def test_rank_ic_per_group_matches_pandas(spark):
    data = rows(5)
    df = spark.createDataFrame(data, "g string, x double, y double")
    got = {r.g: r for r in rank_ic(df, "x", "y", ["g"]).collect()}
    frame = pd.DataFrame(data, columns=["g", "x", "y"]).dropna()
    for g, part in frame.groupby("g"):
        assert got[g].n == len(part)
        assert abs(got[g].ic - part[["x", "y"]].corr(method="spearman").iloc[0, 1]) < 1e-12


def test_signals_that_share_an_outcome_match_pandas(spark):
    rng = random.Random(3)
    # A third of the outcomes are zero, and one signal never changes.
    data = [(rng.choice([-1.0, 0.0, 1.0]), rng.gauss(0, 1), 2.0,
             0.0 if rng.random() < 0.33 else rng.gauss(0, 1)) for _ in range(2000)]
    df = spark.createDataFrame(data, "few double, many double, constant double, y double")
    names = ["few", "many", "constant"]
    signals = F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).alias("x")) for n in names])
    got = {r.signal: r for r in rank_ics(
        df.select(F.lit(1).alias("g"), "y", signals.alias("signals")), ["g"]).collect()}
    frame = pd.DataFrame(data, columns=[*names, "y"])
    assert {r.n for r in got.values()} == {2000} and got["constant"].ic is None
    for name in ("few", "many"):
        assert abs(got[name].ic - frame[[name, "y"]].corr(method="spearman").iloc[0, 1]) < 1e-12
