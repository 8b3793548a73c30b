"""Checks on accounts, price sources and stock picks, from the records they left behind.

* ``account_track_record``: what every account earned on its closed trades;
* ``risk_rule_breaches``: where accounts broke the cycle's risk rules;
* ``price_source_check``: how far the price feed and the broker's quotes disagree;
* ``universe_pick_returns``: whether thematic documents' picks beat the market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import RISK, STUDY, RiskRules
from barsmith.functions.columns import decimal_text, nan_to_null, safe_div
from barsmith.operators.indicators import forward_returns
from barsmith.operators.portfolio import account_exposure
from barsmith.sources.broker import parse_positions, participating_accounts

# Share quantities: exact to ten decimals, so a position that is sold off is exactly zero.
QUANTITY = "decimal(28,10)"
WIN = 0.0001


def order_fills(updates: DataFrame) -> DataFrame:
    """The final fill of every order that traded: its greatest cumulative quantity.

    Equal quantities are decided by the later event, then by the higher price.
    """
    rows = updates.select(
        "order_id", F.trim("filled_qty").try_cast(QUANTITY).alias("qty"), "event_at",
        decimal_text("filled_avg_price").alias("price"), "account_id", "symbol", "side")
    fill = F.max(F.struct("qty", "event_at", "price", "account_id", "symbol", "side"))
    return (rows.where((F.col("qty") > 0) & (F.col("price") > 0)).groupBy("order_id")
            .agg(fill.alias("f")).select("order_id", "f.*"))


def account_track_record(updates: DataFrame) -> DataFrame:
    """Per account with a fill: closed trades, wins, profit, cost and return on cost.

    Fills apply in event order to the average cost of the account's position in
    a symbol, which starts at zero.  A sale closes at most what is held.  The
    fold runs over one account's orders in one symbol, never over an account or
    a symbol as a whole.
    """
    ordered = F.sort_array(F.collect_list(F.struct("event_at", "order_id", "side", "qty", "price")))
    start = F.struct(F.lit(0).cast(QUANTITY).alias("held"), F.lit(0.0).alias("average"),
                     F.lit(0).cast("long").alias("closed_trades"), F.lit(0).cast("long").alias("wins"),
                     F.lit(0.0).alias("realized_pnl"), F.lit(0.0).alias("cost"))

    def apply_fill(s: Column, fill: Column) -> Column:
        buys = fill["side"] == "buy"
        closed = F.when(buys, F.lit(0).cast(QUANTITY)).otherwise(F.least(s["held"], fill["qty"]))
        held = (s["held"] + F.when(buys, fill["qty"]).otherwise(-closed)).cast(QUANTITY)
        before, added = s["held"].cast("double"), fill["qty"].cast("double")
        average = F.when(buys, (before * s["average"] + added * fill["price"]) / (before + added)) \
            .otherwise(s["average"])
        profit = closed.cast("double") * (fill["price"] - s["average"])
        return F.struct(
            held.alias("held"), average.alias("average"),
            (s["closed_trades"] + (closed > 0).cast("long")).alias("closed_trades"),
            (s["wins"] + (profit > WIN).cast("long")).alias("wins"),
            (s["realized_pnl"] + profit).alias("realized_pnl"),
            (s["cost"] + closed.cast("double") * s["average"]).alias("cost"))

    by_symbol = (order_fills(updates).groupBy("account_id", "symbol").agg(ordered.alias("fills"))
                 .select("account_id", F.aggregate("fills", start, apply_fill).alias("r")))
    return (by_symbol.groupBy("account_id")
            .agg(*[F.sum(f"r.{c}").alias(c) for c in ("closed_trades", "wins", "realized_pnl", "cost")])
            .withColumn("return_on_cost", F.when(F.col("closed_trades") > 0, safe_div(
                F.col("realized_pnl"), F.col("cost")))))


def risk_rule_breaches(accounts: DataFrame, positions: DataFrame, updates: DataFrame,
                       rules: RiskRules = RISK) -> DataFrame:
    """One row per breach of a risk rule by an active, funded account.

    Rules: share of equity in one holding, invested share of equity, negative
    cash, and buy orders submitted on one UTC day of the whole order history.  A
    value equal to its limit is no breach.
    """
    active = participating_accounts(accounts).select("account_id", "equity", "cash")

    def breaches(rows: DataFrame, rule: str, value: Column, limit: float, symbol: Column | None = None,
                 day: Column | None = None) -> DataFrame:
        none = F.lit(None)
        return rows.select(
            "account_id", F.lit(rule).alias("rule"),
            (none if symbol is None else symbol).cast("string").alias("symbol"),
            (none if day is None else day).cast("date").alias("day"),
            value.cast("double").alias("value"), F.lit(float(limit)).alias("limit"))

    held = parse_positions(positions).join(active, "account_id")
    exposed = account_exposure(accounts, positions).join(active.select("account_id"), "account_id")
    buys = (updates.where(F.col("side") == "buy")
            .select("account_id", "order_id", F.to_date("submitted_at").alias("day")).distinct()
            .groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("orders"))
            .join(active.select("account_id"), "account_id"))
    above = F.col("value") > F.col("limit")
    return (breaches(held, "position_cap", F.col("market_value") / F.col("equity"), rules.max_position,
                     symbol=F.col("symbol")).where(above)
            .unionByName(breaches(exposed, "exposure_cap", F.col("exposure"), rules.max_exposure).where(above))
            .unionByName(breaches(active, "no_leverage", F.col("cash"), 0).where("value < limit"))
            .unionByName(breaches(buys, "day_cap", F.col("orders"), rules.max_new_buys_a_day,
                                  day=F.col("day")).where(above)))


def price_source_check(clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per symbol with a broker close: days compared with the feed, and how far closes differ.

    Of several quotes of a day the snapshot taken last counts, then the later bar,
    then the daily bar before the previous day's.
    """
    quotes = F.explode(F.array(*[F.struct(F.col(bar).alias("bar"), F.lit(rank).alias("rank"))
                                 for rank, bar in enumerate(("previous_daily_bar", "daily_bar"))]))
    newest = F.max(F.struct("taken_at", "q.bar.bar_time", "q.rank", nan_to_null("q.bar.close").alias("close")))
    broker = (snapshots.select("symbol", "taken_at", quotes.alias("q"))
              .where(F.col("q.bar.bar_time").isNotNull() & nan_to_null("q.bar.close").isNotNull())
              .groupBy("symbol", F.to_date("q.bar.bar_time").alias("trade_date"))
              .agg(newest.alias("quote")))
    feed = clean.where(F.col("close") > 0).select("symbol", "trade_date", F.col("close").alias("feed"))
    apart = F.abs(F.col("quote.close") / F.col("feed") - 1)
    both = broker.join(feed, ["symbol", "trade_date"], "left").withColumn("apart", apart)
    # The greatest difference, and of equal ones the earliest day.
    worst = F.min_by("trade_date", F.when(F.col("apart").isNotNull(), F.struct(-F.col("apart"), "trade_date")))
    return both.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("broker_days"), F.count("apart").cast("int").alias("compared"),
        F.count_if(F.col("apart").isNull()).cast("int").alias("missing"),
        F.avg("apart").alias("mean_diff"), F.max("apart").alias("max_diff"), worst.alias("worst_date"))


def next_trading_days(trading: DataFrame, days: DataFrame) -> DataFrame:
    """(day, entry): the first trading day after each day, null where there is none.

    Both inputs are reduced to distinct days first, so the one ordered window
    holds a row per calendar day, however large the tables are.
    """
    calendar = (trading.select(F.col("trade_date").alias("day")).distinct().withColumn("traded", F.col("day"))
                .unionByName(days.select("day").distinct().withColumn("traded", F.lit(None).cast("date")))
                .groupBy("day").agg(F.max("traded").alias("traded")))
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return calendar.select("day", F.first("traded", ignorenulls=True).over(later).alias("entry"))


def universe_pick_returns(documents: DataFrame, series: DataFrame,
                          horizons: Sequence[int] = STUDY.ic_horizons,
                          significance_t: float = STUDY.significance_t) -> DataFrame:
    """Per document source and horizon: mean return of the picks, of the market, and a t test.

    ``documents`` are parsed universe documents.  A document's picks are bought on
    the first trading day after the day it was last changed.
    """
    ahead = forward_returns(series, horizons)
    fields = [f"fwd_{h}d" for h in horizons]
    usable = documents.where(F.col("status") == "ok").select(
        "path", "source_rank", F.to_date("modified_at").alias("day"), F.array_distinct("tickers").alias("tickers"))
    entered = (usable.join(next_trading_days(series, usable), "day").where(F.col("entry").isNotNull())
               .select("path", "source_rank", "entry", F.explode("tickers").alias("symbol")))
    picks = (entered.join(ahead.withColumnRenamed("trade_date", "entry"), ["symbol", "entry"])
             .groupBy("path", "source_rank", "entry").agg(*[F.avg(f).alias(f) for f in fields]))
    market = (ahead.groupBy(F.col("trade_date").alias("entry"))
              .agg(*[F.avg(f).alias(f"market_{f}") for f in fields]))
    cells = F.explode(F.array(*[F.struct(
        F.lit(h).alias("horizon"), F.col(f).alias("picks"), F.col(f"market_{f}").alias("market"))
        for h, f in zip(horizons, fields, strict=True)]))
    gap = F.col("picks") - F.col("market")
    t = safe_div(F.col("excess"), F.col("spread") / F.sqrt("documents"))
    return (picks.join(market, "entry").select("source_rank", cells.alias("c")).select("source_rank", "c.*")
            .where(F.col("picks").isNotNull()).groupBy("source_rank", "horizon")
            .agg(F.count(F.lit(1)).alias("documents"), F.avg("picks").alias("mean_picks"),
                 F.avg("market").alias("mean_market"), F.avg(gap).alias("excess"),
                 F.stddev_samp(gap).alias("spread"))
            .withColumn("t_stat", t).drop("spread")
            .withColumn("significant", F.abs("t_stat") > significance_t))


# DuckDB statements of the same results over the raw tables registered as views.
RISK_RULE_BREACHES_SQL = """
WITH active AS (
  SELECT account_id, TRY_CAST(trim(equity) AS DOUBLE) AS equity, TRY_CAST(trim(cash) AS DOUBLE) AS cash
  FROM accounts WHERE status = 'ACTIVE' AND TRY_CAST(trim(equity) AS DOUBLE) > 0
), held AS (
  SELECT account_id, symbol, TRY_CAST(trim(market_value) AS DOUBLE) / equity AS share
  FROM (SELECT DISTINCT ON (account_id, symbol) * FROM positions) JOIN active USING (account_id)
), buys AS (
  SELECT account_id, CAST(submitted_at AS DATE) AS day, count(DISTINCT order_id) AS n
  FROM order_updates JOIN active USING (account_id) WHERE side = 'buy' GROUP BY ALL
)
SELECT account_id, 'position_cap' AS rule, symbol, CAST(NULL AS DATE) AS day, share AS value, 0.15 AS "limit"
FROM held WHERE share > 0.15
UNION ALL SELECT account_id, 'exposure_cap', NULL, NULL, sum(share), 0.80 FROM held
GROUP BY account_id HAVING sum(share) > 0.80
UNION ALL SELECT account_id, 'no_leverage', NULL, NULL, cash, 0 FROM active WHERE cash < 0
UNION ALL SELECT account_id, 'day_cap', NULL, day, n, 2 FROM buys WHERE n > 2"""

PRICE_SOURCE_CHECK_SQL = """
WITH quotes AS (
  SELECT symbol, taken_at, daily_bar AS bar, 1 AS rank FROM snapshots
  UNION ALL SELECT symbol, taken_at, previous_daily_bar, 0 FROM snapshots
), broker AS (
  SELECT DISTINCT ON (symbol, trade_date) symbol, CAST(bar.bar_time AS DATE) AS trade_date, bar.close AS close
  FROM quotes WHERE bar.bar_time IS NOT NULL AND bar.close IS NOT NULL AND NOT isnan(bar.close)
  ORDER BY symbol, trade_date, taken_at DESC, bar.bar_time DESC, rank DESC
), feed AS (
  SELECT DISTINCT ON (symbol, trade_date) symbol, trade_date, close
  FROM daily_bars ORDER BY symbol, trade_date, received_at DESC
), compared AS (
  SELECT b.symbol, b.trade_date, CASE WHEN f.close > 0 AND NOT isnan(f.close)
                                      THEN abs(b.close / f.close - 1) END AS apart
  FROM broker b LEFT JOIN feed f USING (symbol, trade_date)
)
SELECT symbol, CAST(count(*) AS INTEGER) AS broker_days, CAST(count(apart) AS INTEGER) AS compared,
       CAST(count(*) - count(apart) AS INTEGER) AS missing, avg(apart) AS mean_diff, max(apart) AS max_diff,
       min(trade_date) FILTER (apart = top) AS worst_date
FROM (SELECT *, max(apart) OVER (PARTITION BY symbol) AS top FROM compared) GROUP BY symbol"""
