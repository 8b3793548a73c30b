"""Profile, universe and broker jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from barsmith.operators import fundamental_scores, portfolio, universe
from barsmith.plans import jobs
from barsmith.sources import broker, fundamentals
from compare import assert_frames_match
from conftest import data_dir, duck

CASES = [
    ("ingest_fundamentals", fundamentals.LATEST_PROFILES_SQL, ["symbol"]),
    ("fundamental_scores", fundamental_scores.FUNDAMENTAL_SCORES_SQL, ["symbol"]),
    ("eligible_assets", universe.ELIGIBLE_ASSETS_SQL, ["symbol"]),
    ("snapshot_dollar_volume", universe.SNAPSHOT_DOLLAR_VOLUME_SQL, ["symbol", "snapshot_date"]),
    ("daily_liquidity_rank", universe.DAILY_LIQUIDITY_RANK_SQL, ["snapshot_date", "rank"]),
    ("account_exposure", portfolio.ACCOUNT_EXPOSURE_SQL, ["account_id"]),
    ("position_status", portfolio.POSITION_STATUS_SQL, ["account_id", "symbol"]),
    ("buys_today", broker.BUYS_TODAY_SQL, ["account_id"]),
    ("order_status_current", broker.ORDER_STATUS_SQL, ["order_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql, keys):
    root = data_dir(scale)
    actual = getattr(jobs, name)(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_frames_match(actual, expected, keys, rtol=1e-9, atol=1e-9)
