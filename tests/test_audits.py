"""Account, price-source and stock-pick checks against SQL, plain Python and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import audits
from barsmith.plans import jobs
from compare import assert_frames_match
from conftest import data_dir, duck

CASES = [("risk_rule_breaches", audits.RISK_RULE_BREACHES_SQL, ["account_id", "rule", "symbol", "day"]),
         ("price_source_check", audits.PRICE_SOURCE_CHECK_SQL, ["symbol"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, sql, keys):
    root = data_dir(scale)
    actual = getattr(jobs, name)(spark, root).toPandas()
    assert len(actual)
    assert_frames_match(actual, duck(root).execute(sql).df(), keys)


def updates(spark, rows):
    """Order events made up for the test: order, minute, account, symbol, side, quantity, price."""
    at = dt.datetime(2025, 1, 2, 15, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(o, at + dt.timedelta(minutes=m), a, s, side, q, p) for o, m, a, s, side, q, p in rows],
        "order_id long, event_at timestamp, account_id long, symbol string, side string, "
        "filled_qty string, filled_avg_price string")


def test_track_record_by_hand(spark):
    rows = [(1, 0, 7, "AAAA", "buy", "4", "10.00"), (1, 5, 7, "AAAA", "buy", "10", "10.00"),
            (2, 6, 7, "AAAA", "buy", "10", "20.00"), (3, 7, 7, "AAAA", "sell", "5", "18.00"),
            (4, 8, 7, "AAAA", "sell", "100", "14.00"), (5, 9, 7, "AAAA", "sell", "1", "99.00"),
            (6, 9, 8, "AAAA", "buy", "1", "5.00"), (7, 9, 9, "AAAA", "buy", None, None)]
    expected = {7: (2, 1, 5 * 3.0 - 15 * 1.0, 20 * 15.0, 0.0), 8: (0, 0, 0.0, 0.0, None)}
    for given in (rows, rows[::-1] + rows):  # repeated and late rows change nothing
        found = {r[0]: tuple(r[1:]) for r in audits.account_track_record(updates(spark, given)).collect()}
        assert found == expected


def test_track_record_matches_plain_python(spark, small_root):
    raw = pd.read_parquet(f"{small_root}/order_updates.parquet").dropna(subset=["filled_qty", "filled_avg_price"])
    best = {}
    for r in raw.itertuples():
        key = (Decimal(r.filled_qty), r.event_at, float(r.filled_avg_price))
        if key[0] > 0 and key[2] > 0 and (r.order_id not in best or key > best[r.order_id][0]):
            best[r.order_id] = (key, r.account_id, r.symbol, r.side)
    held, average, totals = defaultdict(Decimal), defaultdict(float), defaultdict(lambda: [0, 0, 0.0, 0.0])
    for _, ((qty, _, price), account, symbol, side) in sorted(best.items(), key=lambda o: (o[1][0][1], o[0])):
        at, total = (account, symbol), totals[account]
        if side == "buy":
            average[at] = (float(held[at]) * average[at] + float(qty) * price) / float(held[at] + qty)
            held[at] += qty
        elif held[at]:
            closed = min(held[at], qty)
            profit = float(closed) * (price - average[at])
            held[at] -= closed
            for i, more in enumerate((1, profit > 0.0001, profit, float(closed) * average[at])):
                total[i] += more
    expected = pd.DataFrame([(a, *t, t[2] / t[3] if t[0] else None) for a, t in totals.items()], columns=[
        "account_id", "closed_trades", "wins", "realized_pnl", "cost", "return_on_cost"])
    assert_frames_match(jobs.account_track_record(spark, small_root).toPandas(), expected, ["account_id"],
                        rtol=1e-7, atol=1e-6)


def test_pick_returns_match_pandas(spark, small_root):
    docs = jobs.parse_universe_files(spark, small_root).where("status = 'ok'").toPandas()
    ahead = jobs.forward_returns(spark, small_root).toPandas()
    days = np.sort(ahead["trade_date"].unique())
    rows = []
    for d in docs.itertuples():
        later = days[days > d.modified_at.date()]
        if len(later):
            day = ahead[ahead["trade_date"] == later[0]]
            for h in (5, 20, 60):
                picks = day.loc[day["symbol"].isin(set(d.tickers)), f"fwd_{h}d"].mean()
                rows.append((d.source_rank, h, picks, day[f"fwd_{h}d"].mean()))
    cells = pd.DataFrame(rows, columns=["source_rank", "horizon", "picks", "market"]).dropna(subset=["picks"])
    cells["gap"] = cells["picks"] - cells["market"]
    expected = cells.groupby(["source_rank", "horizon"]).agg(
        documents=("gap", "size"), mean_picks=("picks", "mean"), mean_market=("market", "mean"),
        excess=("gap", "mean"), spread=("gap", "std")).reset_index()
    expected["t_stat"] = expected["excess"] / (expected.pop("spread") / np.sqrt(expected["documents"]))
    actual = jobs.universe_pick_returns(spark, small_root).toPandas()
    assert len(actual)
    significant = actual.pop("significant")
    assert_frames_match(actual, expected, ["source_rank", "horizon"])
    assert (significant.dropna() == (actual["t_stat"].abs() > 2)[significant.notna()]).all()
