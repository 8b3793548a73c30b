"""Portfolio decisions for every account at once.

Symbols are scored once (``agent_scores``) and shared by all accounts; the
account-level work then joins on ``account_id``.  Nothing is sent to a
broker: decisions become order-intent rows and audit-log rows.

Buy allocation follows the risk gates in rank order: the daily cap of new
buys, the exposure limit, and the entry size (the smaller of 10% and 15% of
equity and 95% of cash, skipped without a log row when below the minimum
order).  The account state changes only on a buy, so once a candidate is
not bought every later candidate meets the same state and gets the same
outcome; and no more than ``cap`` buys can happen.  The allocation is
therefore a fold of at most ``cap + 1`` steps per account, done with a
``aggregate`` over a bounded sequence, then joined to the ranked candidates.
No account's candidate list is ever collected into one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import RISK, RiskRules
from barsmith.functions.columns import safe_div
from barsmith.sources.broker import parse_accounts, parse_positions


def account_exposure(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Per account: holdings, their market value and the invested share of equity."""
    acc = parse_accounts(accounts)
    held = (parse_positions(positions).groupBy("account_id")
            .agg(F.count(F.lit(1)).cast("int").alias("positions"),
                 F.sum("market_value").alias("market_value")))
    joined = acc.join(held, "account_id", "left")
    n = F.coalesce("positions", F.lit(0))
    mv = F.coalesce("market_value", F.lit(0.0))
    exposure = (F.when(~(F.col("equity") > 0), F.lit(None).cast("double"))
                .when(n == 0, F.lit(0.0)).otherwise(mv / F.col("equity")))
    return joined.select("account_id", "status", "equity", "cash", n.alias("positions"),
                         mv.alias("market_value"), exposure.alias("exposure"))


def position_status(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Every holding with its account's equity and cash; empty accounts get one row."""
    acc = parse_accounts(accounts).select("account_id", "equity", "cash")
    pos = parse_positions(positions).select("account_id", "symbol", "qty", "avg_entry_price",
                                            "current_price", "unrealized_plpc")
    return acc.join(pos, "account_id", "left").select(
        "account_id", "equity", "cash", "symbol", "qty", "avg_entry_price", "current_price",
        "unrealized_plpc")


def exit_decisions(participants: DataFrame, positions: DataFrame, scores: DataFrame,
                   rules: RiskRules = RISK) -> DataFrame:
    """Per holding: SELL(stop), HOLD(data-error), SELL(signal) or HOLD, first match wins.

    A holding with entry price 0 has no pnl and is never stopped for it.
    """
    pos = (parse_positions(positions)
           .join(participants.select("account_id"), "account_id", "left_semi"))
    joined = pos.join(scores.select("symbol", "combined", "error"), "symbol", "left")
    pnl = safe_div(F.col("current_price"), F.col("avg_entry_price")) - 1.0
    stopped = F.coalesce(pnl < -rules.stop_loss, F.lit(False))
    failed = F.col("error").isNotNull() | F.col("combined").isNull()
    action = (F.when(stopped, "SELL(stop)")
              .when(failed, "HOLD(data-error)")
              .when(F.col("combined") <= rules.sell_threshold, "SELL(signal)")
              .otherwise("HOLD"))
    return joined.select(
        "account_id", "symbol", action.alias("action"), pnl.alias("pnl"),
        F.when(~stopped & ~failed, F.col("combined")).alias("combined"),
        "qty", F.col("error"))


def unheld_watchlist(participants: DataFrame, positions: DataFrame, watchlist: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Per participating account: watchlist symbols it does not hold before the cycle.

    The watchlist is one decision day's list (at most the top-k, the fixed
    list or one document's tickers), joined to the accounts on the day.
    """
    accounts = participants.select("account_id", F.lit(as_of).alias("as_of"))
    wl = watchlist.where(F.col("as_of") == F.lit(as_of)).select("as_of", "symbol", "position")
    held = parse_positions(positions).select("account_id", "symbol")
    return (accounts.join(F.broadcast(wl), "as_of")
            .join(held, ["account_id", "symbol"], "left_anti")
            .select("account_id", "symbol", F.col("position").cast("int").alias("position")))


def buy_candidates(unheld: DataFrame, scores: DataFrame, rules: RiskRules = RISK) -> DataFrame:
    """Unheld symbols scoring at least the buy threshold, ranked per account."""
    ok = scores.where(F.col("error").isNull() & F.col("combined").isNotNull())
    kept = (unheld.join(ok.select("symbol", "combined"), "symbol")
            .where(F.col("combined") >= rules.buy_threshold))
    w = Window.partitionBy("account_id").orderBy(F.desc("combined"), F.desc("symbol"))
    return kept.select("account_id", "symbol", "combined",
                       F.row_number().over(w).cast("int").alias("rank"))


def allocation_plan(state: DataFrame, rules: RiskRules = RISK) -> DataFrame:
    """Per account: the sizes of its buys in rank order and the outcome after them.

    ``state`` has account_id, equity, cash, exposure and buys_today.  The
    outcome is 'SKIP(day-cap)', 'SKIP(exposure)' or 'NONE' (size below the
    minimum order, not logged) and applies to every candidate after the buys.
    """
    cap = rules.max_new_buys_a_day
    eq = F.col("equity")
    init = F.struct(F.col("buys_today").cast("int").alias("b"),
                    F.col("exposure").cast("double").alias("e"),
                    F.col("cash").cast("double").alias("c"),
                    F.array().cast("array<double>").alias("sizes"),
                    F.lit(None).cast("string").alias("outcome"))

    def step(acc: Column, _: Column) -> Column:
        size = F.least(eq * rules.entry_size, eq * rules.max_position, acc["c"] * rules.cash_buffer)
        outcome = (F.when(acc["outcome"].isNotNull(), acc["outcome"])
                   .when(acc["b"] >= cap, "SKIP(day-cap)")
                   .when(acc["e"] >= rules.max_exposure, "SKIP(exposure)")
                   .when(size < rules.min_order, "NONE"))
        buy = outcome.isNull()
        return F.struct(F.when(buy, acc["b"] + 1).otherwise(acc["b"]).alias("b"),
                        F.when(buy, acc["e"] + size / eq).otherwise(acc["e"]).alias("e"),
                        F.when(buy, acc["c"] - size).otherwise(acc["c"]).alias("c"),
                        F.when(buy, F.array_append(acc["sizes"], size))
                        .otherwise(acc["sizes"]).alias("sizes"),
                        outcome.alias("outcome"))

    folded = F.aggregate(F.sequence(F.lit(1), F.lit(cap + 1)), init, step)
    return state.select("account_id", folded["sizes"].alias("sizes"),
                        folded["outcome"].alias("outcome"))


def allocation_state(participants: DataFrame, exposure: DataFrame, buys: DataFrame) -> DataFrame:
    return (participants.select("account_id", "equity", "cash")
            .join(exposure.select("account_id", "exposure"), "account_id", "left")
            .join(buys, "account_id", "left")
            .select("account_id", "equity", "cash",
                    F.coalesce("exposure", F.lit(0.0)).alias("exposure"),
                    F.coalesce("buys_today", F.lit(0)).alias("buys_today")))


def allocate_buys(candidates: DataFrame, state: DataFrame, rules: RiskRules = RISK) -> DataFrame:
    """Per candidate in rank order: BUY with a notional, a logged SKIP, or nothing."""
    plan = allocation_plan(state, rules)
    joined = candidates.join(plan, "account_id")
    is_buy = F.col("rank") <= F.size("sizes")
    action = F.when(is_buy, "BUY").otherwise(F.col("outcome"))
    notional = F.when(is_buy, F.round(F.element_at("sizes", F.col("rank")), 2))
    return (joined.select("account_id", "rank", "symbol", action.alias("action"),
                          notional.alias("notional"), "combined")
            .where(F.col("action") != "NONE"))


def order_intents(exits: DataFrame, allocations: DataFrame) -> DataFrame:
    """Day market orders: whole-quantity sells for exits, notional buys for BUYs."""
    sells = (exits.where(F.col("action").isin("SELL(stop)", "SELL(signal)"))
             .select("account_id", "symbol", F.lit("sell").alias("side"), "qty",
                     F.lit(None).cast("double").alias("notional"),
                     F.col("action").alias("reason")))
    buys = (allocations.where(F.col("action") == "BUY")
            .select("account_id", "symbol", F.lit("buy").alias("side"),
                    F.lit(None).cast("double").alias("qty"), "notional",
                    F.col("action").alias("reason")))
    return (sells.unionByName(buys)
            .select("account_id", "symbol", "side", "qty", "notional",
                    F.lit("market").alias("order_type"), F.lit("day").alias("time_in_force"),
                    "reason"))


def universe_decision(watchlist: DataFrame, as_of: dt.date, cycle_time: dt.datetime) -> DataFrame:
    """One log row that names the tier which the day's watchlist comes from."""
    return (watchlist.where(F.col("as_of") == F.lit(as_of))
            .groupBy().agg(F.min("tier").alias("tier"), F.count(F.lit(1)).alias("symbols"))
            .where("symbols > 0").select(
                F.lit(cycle_time).alias("logged_at"), F.lit(None).cast("long").alias("account_id"),
                F.lit("UNIVERSE").alias("action"), F.lit("-").alias("symbol"), "tier",
                F.when(F.col("tier") == "thematic", "ai-thematic").otherwise("volume-fallback")
                .alias("reason"), F.format_string("%d symbols", "symbols").alias("detail")))


def decision_log(watchlist: DataFrame, exits: DataFrame, allocations: DataFrame,
                 as_of: dt.date, cycle_time: dt.datetime) -> DataFrame:
    """Audit rows of one cycle: the universe choice, every exit, every logged skip and buy."""
    universe = universe_decision(watchlist, as_of, cycle_time)
    score = F.format_string("combined score %.1f", "combined")
    change = F.coalesce(F.format_string("%.2f percent since entry", F.col("pnl") * 100),
                        F.lit("no entry price"))
    exit_rows = exits.select(
        "account_id", "action", "symbol",
        F.when(F.col("action") == "SELL(stop)", F.lit("loss beyond the stop"))
        .when(F.col("action") == "HOLD(data-error)",
              F.concat(F.lit("not scored: "), F.coalesce("error", F.lit("no score"))))
        .otherwise(score).alias("reason"), change.alias("detail"))
    alloc_rows = allocations.select(
        "account_id", "action", "symbol", score.alias("reason"),
        F.concat(F.format_string("candidate %d", "rank"), F.coalesce(
            F.format_string(", order of %.2f dollars", "notional"), F.lit(""))).alias("detail"))
    # An aggregate without keys is always one row, also for an empty watchlist.
    tier = watchlist.where(F.col("as_of") == F.lit(as_of)).agg(F.min("tier").alias("tier"))
    body = (exit_rows.unionByName(alloc_rows).withColumn("logged_at", F.lit(cycle_time))
            .crossJoin(F.broadcast(tier)))
    return universe.unionByName(body)


# DuckDB statements of the same results over the raw tables registered as
# views (accounts, positions).  Tests compare the jobs with them.
ACCOUNT_EXPOSURE_SQL = """
WITH acc AS (
  SELECT account_id, status, TRY_CAST(trim(equity) AS DOUBLE) AS equity,
         TRY_CAST(trim(cash) AS DOUBLE) AS cash FROM accounts
), held AS (
  SELECT account_id, CAST(count(*) AS INTEGER) AS positions,
         sum(TRY_CAST(trim(market_value) AS DOUBLE)) AS market_value
  FROM (SELECT DISTINCT ON (account_id, symbol) * FROM positions) GROUP BY account_id
)
SELECT a.account_id, a.status, a.equity, a.cash, coalesce(h.positions, 0) AS positions,
       coalesce(h.market_value, 0.0) AS market_value,
       CASE WHEN NOT (a.equity > 0) OR a.equity IS NULL THEN NULL
            WHEN coalesce(h.positions, 0) = 0 THEN 0.0
            ELSE coalesce(h.market_value, 0.0) / a.equity END AS exposure
FROM acc a LEFT JOIN held h USING (account_id)"""

POSITION_STATUS_SQL = """
SELECT a.account_id, TRY_CAST(trim(a.equity) AS DOUBLE) AS equity,
       TRY_CAST(trim(a.cash) AS DOUBLE) AS cash, p.symbol,
       TRY_CAST(trim(p.qty) AS DOUBLE) AS qty,
       TRY_CAST(trim(p.avg_entry_price) AS DOUBLE) AS avg_entry_price,
       TRY_CAST(trim(p.current_price) AS DOUBLE) AS current_price,
       TRY_CAST(trim(p.unrealized_plpc) AS DOUBLE) AS unrealized_plpc
FROM accounts a LEFT JOIN (SELECT DISTINCT ON (account_id, symbol) * FROM positions) p
  USING (account_id)"""
