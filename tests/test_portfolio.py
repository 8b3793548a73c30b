"""Decision-cycle operators on small accounts, holdings and candidates built here.

Account numbers, symbols and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barsmith.config import RISK
from barsmith.operators import portfolio
from barsmith.schemas import ORDER_UPDATES
from barsmith.sources import broker

ACC_SCHEMA = ("account_id long, account_number string, status string, currency string, "
              "equity string, cash string, buying_power string, last_equity string, "
              "updated_at timestamp")
POS_SCHEMA = ("account_id long, symbol string, qty string, avg_entry_price string, "
              "current_price string, market_value string, cost_basis string, "
              "unrealized_pl string, unrealized_plpc string, side string, asset_class string")


def sequential_allocation(candidates, equity, cash, exposure, buys_today):
    """The risk gates applied one candidate at a time, in rank order."""
    out, buys = [], buys_today
    for rank, symbol in candidates:
        if buys >= RISK.max_new_buys_a_day:
            out.append((rank, symbol, "SKIP(day-cap)", None))
            continue
        if exposure >= RISK.max_exposure:
            out.append((rank, symbol, "SKIP(exposure)", None))
            continue
        size = min(equity * RISK.entry_size, equity * RISK.max_position,
                   cash * RISK.cash_buffer)
        if size < RISK.min_order:
            continue
        out.append((rank, symbol, "BUY", round(size, 2)))
        buys += 1
        exposure += size / equity
        cash -= size
    return out


def test_allocation_matches_sequential_rule(spark):
    rng = random.Random(11)
    states, cands, expected = [], [], []
    for acc in range(1, 41):
        equity = rng.choice([1_000.0, 50_000.0, 100_000.0, 2_000_000.0])
        cash = rng.choice([-500.0, 50.0, 120.0, 3_000.0, 40_000.0, 900_000.0])
        exposure = rng.choice([0.0, 0.5, 0.79, 0.8, 0.85, 0.7])
        buys = rng.choice([0, 0, 1, 2, 3])
        n = rng.randint(0, 6)
        symbols = [(r, f"S{acc}_{r}") for r in range(1, n + 1)]
        states.append((acc, equity, cash, exposure, buys))
        cands += [(acc, s, 50.0, r) for r, s in symbols]
        expected += [(acc, *row) for row in sequential_allocation(symbols, equity, cash,
                                                                   exposure, buys)]
    state = spark.createDataFrame(states, "account_id long, equity double, cash double, "
                                          "exposure double, buys_today int")
    candidates = spark.createDataFrame(cands, "account_id long, symbol string, combined double, "
                                              "rank int")
    got = portfolio.allocate_buys(candidates, state).select(
        "account_id", "rank", "symbol", "action", "notional").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_allocation_laws(spark):
    state = spark.createDataFrame([(1, 100_000.0, 100_000.0, 0.0, 1)],
                                  "account_id long, equity double, cash double, exposure double, "
                                  "buys_today int")
    candidates = spark.createDataFrame([(1, f"X{r}", 40.0, r) for r in range(1, 5)],
                                       "account_id long, symbol string, combined double, rank int")
    rows = portfolio.allocate_buys(candidates, state).orderBy("rank").collect()
    assert [r.action for r in rows] == ["BUY", "SKIP(day-cap)", "SKIP(day-cap)", "SKIP(day-cap)"]
    assert rows[0].notional == 10_000.0


def accounts_frame(spark, rows):
    return spark.createDataFrame(
        [(a, f"N{a}", st, "USD", eq, cash, None, None, dt.datetime(2026, 1, 2, 13))
         for a, st, eq, cash in rows], ACC_SCHEMA)


def positions_frame(spark, rows):
    return spark.createDataFrame(
        [(a, s, q, e, p, mv, None, None, plpc, "long", "us_equity")
         for a, s, q, e, p, mv, plpc in rows], POS_SCHEMA)


def test_exit_decisions_order_of_rules(spark):
    accounts = accounts_frame(spark, [(1, "ACTIVE", "100000.00", "5000.00"),
                                      (2, "ACCOUNT_CLOSED", "50000.00", "10.00")])
    positions = positions_frame(spark, [
        (1, "STOP", "10", "100.00", "91.00", "910.00", "-0.09"),    # below -8%: stop
        (1, "EDGE", "10", "100.00", "92.00", "920.00", "-0.08"),    # exactly -8%: not a stop
        (1, "FAIL", "5", "10.00", "10.00", "50.00", "0"),           # score error
        (1, "NONE", "5", "10.00", "10.00", "50.00", "0"),           # no score row
        (1, "WEAK", "5", "10.00", "11.00", "55.00", "0.1"),         # score <= 0
        (1, "GOOD", "5", "10.00", "11.00", "55.00", "0.1"),
        (2, "GOOD", "5", "10.00", "11.00", "55.00", "0.1"),         # closed account: no row
    ])
    scores = spark.createDataFrame(
        [("STOP", 50.0, None), ("EDGE", 10.0, None), ("FAIL", None, "not_equity"),
         ("WEAK", 0.0, None), ("GOOD", 35.0, None)],
        "symbol string, combined double, error string")
    participants = broker.participating_accounts(accounts)
    got = {(r.account_id, r.symbol): (r.action, r.combined)
           for r in portfolio.exit_decisions(participants, positions, scores).collect()}
    assert got == {(1, "STOP"): ("SELL(stop)", None), (1, "EDGE"): ("HOLD", 10.0),
                   (1, "FAIL"): ("HOLD(data-error)", None),
                   (1, "NONE"): ("HOLD(data-error)", None),
                   (1, "WEAK"): ("SELL(signal)", 0.0), (1, "GOOD"): ("HOLD", 35.0)}


def test_exposure_status_and_unheld(spark):
    accounts = accounts_frame(spark, [(1, "ACTIVE", "1000.00", "-20.00"),
                                      (2, "ONBOARDING", "0.00", "0.00"),
                                      (3, "ACTIVE", "500.00", "500.00")])
    positions = positions_frame(spark, [(1, "AAA", "1", "100", "100", "300.00", "0"),
                                        (1, "BBB", "1", "100", "100", "500.00", "0")])
    exp = {r.account_id: r for r in portfolio.account_exposure(accounts, positions).collect()}
    assert exp[1].positions == 2 and exp[1].market_value == 800.0 and exp[1].exposure == 0.8
    assert exp[1].cash == -20.0
    assert exp[2].exposure is None and exp[3].exposure == 0.0
    status = portfolio.position_status(accounts, positions).collect()
    assert len(status) == 4 and sum(r.symbol is None for r in status) == 2
    watch = spark.createDataFrame(
        [(dt.date(2026, 1, 2), "fixed", 1, "AAA"), (dt.date(2026, 1, 2), "fixed", 2, "CCC")],
        "as_of date, tier string, position int, symbol string")
    unheld = portfolio.unheld_watchlist(broker.participating_accounts(accounts), positions, watch,
                                        dt.date(2026, 1, 2)).collect()
    assert sorted((r.account_id, r.symbol) for r in unheld) == [(1, "CCC"), (3, "AAA"), (3, "CCC")]


def test_buy_candidates_rank_ties(spark):
    unheld = spark.createDataFrame([(1, "AAA", 1), (1, "BBB", 2), (1, "CCC", 3), (1, "DDD", 4)],
                                   "account_id long, symbol string, position int")
    scores = spark.createDataFrame(
        [("AAA", 40.0, None), ("BBB", 40.0, None), ("CCC", 29.99, None), ("DDD", None, "no_bars")],
        "symbol string, combined double, error string")
    got = [(r.symbol, r.rank) for r in
           portfolio.buy_candidates(unheld, scores).orderBy("rank").collect()]
    assert got == [("BBB", 1), ("AAA", 2)]


@pytest.fixture
def order_rows():
    t = dt.datetime(2026, 1, 2, 14, 30)
    day_before = dt.datetime(2026, 1, 1, 23, 59)
    # (order, account, side, event, status, submitted, event_at, filled_qty)
    return [
        (1, 10, "buy", "new", "new", t, t, None),
        (1, 10, "buy", "fill", "filled", t, t, "5"),          # same time: later stage wins
        (1, 10, "buy", "fill", "filled", t, t, "5"),          # exact copy
        (2, 10, "buy", "new", "new", t, t, None),
        (2, 10, "buy", "canceled", "canceled", t, t + dt.timedelta(minutes=5), None),
        (3, 10, "sell", "new", "new", t, t, None),
        (4, 10, "buy", "new", "new", day_before, day_before, None),
        (5, 11, "buy", "new", "new", t, t, None),
        (5, 11, "buy", "partial_fill", "partially_filled", t, t + dt.timedelta(seconds=1), "2.5"),
    ]


def test_order_status_and_buys_today(spark, order_rows):
    rows = [(o, f"c{o}", a, "SYM", side, "market", "day", "1", None, ev, st, fq, None, sub, at,
             at + dt.timedelta(hours=1)) for o, a, side, ev, st, sub, at, fq in order_rows]
    updates = spark.createDataFrame(rows, ORDER_UPDATES)
    state = {r.order_id: r for r in broker.order_status_current(updates).collect()}
    assert state[1].status == "filled" and state[1].events == 2 and state[1].filled_qty == 5.0
    assert state[2].status == "canceled" and state[5].status == "partially_filled"
    accounts = accounts_frame(spark, [(10, "ACTIVE", "1.00", "1.00"), (11, "ACTIVE", "1", "1"),
                                      (12, "ACTIVE", "1", "1")])
    counts = {r.account_id: r.buys_today for r in
              broker.buys_today(accounts, updates, dt.date(2026, 1, 2)).collect()}
    assert counts == {10: 2, 11: 1, 12: 0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cycle_writes_are_whole_and_rerun_safe(spark, scale):
    import tempfile

    from barsmith.config import DEFAULT_AS_OF
    from barsmith.plans import cycle
    from conftest import data_dir
    root = data_dir(scale)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = cycle.run_cycle(spark, root, out, DEFAULT_AS_OF)[0].collect()
    frames = cycle.build_cycle(spark, root, DEFAULT_AS_OF, cache_path=f"{out}/universe_cache")
    exits = frames.exits.collect()
    allocations = frames.allocations.collect()
    key = lambda r: (r.account_id, r.symbol, r.side, r.reason)
    sells = [r for r in exits if r.action in ("SELL(stop)", "SELL(signal)")]
    buys = [r for r in allocations if r.action == "BUY"]
    assert sorted(map(key, first)) == sorted(
        [(r.account_id, r.symbol, "sell", r.action) for r in sells]
        + [(r.account_id, r.symbol, "buy", "BUY") for r in buys])
    qty = {(r.account_id, r.symbol): r.qty for r in sells}
    for r in first:
        if r.side == "sell":
            assert r.qty == qty[(r.account_id, r.symbol)] and r.notional is None
        else:
            assert r.qty is None and r.notional > 0
    log = spark.read.parquet(f"{out}/decision_log").where(F.col("as_of") == DEFAULT_AS_OF)
    logged = log.collect()
    assert sum(r.action == "UNIVERSE" for r in logged) == 1
    assert len(logged) == 1 + len(exits) + len(allocations)
    # A rerun of the same day replaces the day's rows instead of adding to them.
    second = cycle.run_cycle(spark, root, out, DEFAULT_AS_OF)[0].collect()
    assert sorted(map(key, second)) == sorted(map(key, first))
    again = spark.read.parquet(f"{out}/decision_log").where(F.col("as_of") == DEFAULT_AS_OF)
    assert again.count() == len(logged)


def test_the_log_keeps_decisions_without_a_watchlist(spark):
    from barsmith.operators.portfolio import decision_log

    day, time = dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 14, tzinfo=dt.timezone.utc)
    watchlist = spark.createDataFrame([], "as_of date, position int, symbol string, tier string")
    exits = spark.createDataFrame([(1, "ABCD", "SELL(stop)", -0.1, None, 5.0, None)],
                                  "account_id long, symbol string, action string, pnl double, "
                                  "combined double, qty double, error string")
    none = spark.createDataFrame([], "account_id long, rank int, symbol string, action string, "
                                     "notional double, combined double")
    rows = decision_log(watchlist, exits, none, day, time).collect()
    assert [(r.action, r.symbol, r.tier) for r in rows] == [("SELL(stop)", "ABCD", None)]
