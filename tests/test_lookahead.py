"""The look-ahead audit against a study of each evening's deliveries."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from barsmith.operators.lookahead import lookahead_audit
from barsmith.operators.signals import score_series
from barsmith.sources.bars import analysis_series, clean_bars

SCHEMA = ("symbol string, trade_date date, open double, high double, low double, close double, "
          "volume double, received_at timestamp")


def made_up_deliveries(late: bool) -> list[tuple]:
    """Invented bars of two symbols; with ``late``, some are corrected, emptied or delayed."""
    rng, rows = random.Random(4), []
    for symbol in ("UP", "DN"):
        price = 50.0
        for n in range(110):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=n)
            price *= 1 + rng.uniform(-0.04, 0.04)
            evening = dt.datetime.combine(day, dt.time(22))
            luck = rng.random() if late else 1.0
            delay = dt.timedelta(days=rng.choice([1, 3, 40]) if luck < 0.06 else 0)
            volume = rng.uniform(1e5, 4e5)
            rows.append((symbol, day, None, None, None, price, volume, evening + delay))
            if 0.06 <= luck < 0.14:  # corrected, or taken back, within minutes or weeks
                fixed = rng.choice([price * 1.2, None, float("nan")])
                after = rng.choice([dt.timedelta(minutes=30), dt.timedelta(hours=2), dt.timedelta(days=35)])
                rows.append((symbol, day, None, None, None, fixed, volume, evening + after))
    return rows + rows[::7]


def scores_by_day(rows):
    return {(r.symbol, r.trade_date): r.score for r in rows.collect()}


def test_audit_equals_a_study_for_every_evening(spark):
    raw = spark.createDataFrame(made_up_deliveries(late=True), SCHEMA).checkpoint()
    today = scores_by_day(score_series(analysis_series(clean_bars(raw))))
    # One copy of the deliveries for each evening, under a symbol that names the evening.
    evenings = raw.select(F.col("trade_date").alias("evening")).distinct()
    copies = raw.join(evenings, F.col("received_at") < F.date_add("evening", 1)).withColumn(
        "symbol", F.concat_ws("|", "symbol", "evening")).drop("evening")
    known = {(s.split("|")[0], d): score for (s, d), score in scores_by_day(
        score_series(analysis_series(clean_bars(copies)))).items() if s.endswith(str(d))}
    newest = {(r.symbol, r.trade_date): r.received_at.date() for r in clean_bars(raw).collect()}
    expected = {}
    for symbol, day in today.keys() | known.keys():
        pair = today.get((symbol, day)), known.get((symbol, day))
        if pair[0] != pair[1]:
            expected[symbol, day] = (*pair, sum(
                s == symbol and d <= day < received for (s, d), received in newest.items()))
    rows = {(r.symbol, r.trade_date): tuple(r)[2:] for r in lookahead_audit(raw).collect()}
    assert rows == expected
    assert len(rows) > 20 and any(None in r for r in rows.values())


def test_timely_feeds_have_no_rows(spark):
    raw = spark.createDataFrame(made_up_deliveries(late=False), SCHEMA)
    assert lookahead_audit(raw).count() == 0
    assert lookahead_audit(raw.limit(0)).count() == 0


def test_bars_delivered_before_their_day_are_known_that_day(spark):
    raw = spark.createDataFrame(made_up_deliveries(late=False), SCHEMA)
    early = raw.withColumn("received_at", F.expr("received_at - INTERVAL 3 DAYS"))
    assert lookahead_audit(early).count() == 0


def test_grouped_rows_carry_nothing_that_follows_from_the_day(spark):
    raw = spark.createDataFrame(made_up_deliveries(late=False), SCHEMA)
    plan = lookahead_audit(raw)._jdf.queryExecution().executedPlan().toString()
    carried = re.search(r"FlatMapGroupsInPandas \[\S+\], .*?\((.*?)\)#", plan)[1]
    assert re.findall(r"(\w+)#", carried) == ["symbol", "day", "delay", "close", "volume"]
