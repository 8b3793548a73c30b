"""The daily trading rules replayed over the price history as one portfolio.

What a portfolio does today depends on what it did before, so the replay itself is
sequential.  Everything else is done by Spark for all symbols at once: scores, profiles
known at the time, the market's return, and each day's ranking of candidates.  The replay
goes year by year and reads only the best candidates of each day and the prices of the
symbols that it holds or may buy in that year: at most ``candidates`` x trading days
symbols, however many there are.  If the best candidates of a day are all held, the year
is replayed with a longer list, so the bound never changes the result.
"""

from __future__ import annotations

import copy
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import RISK, RiskRules
from barsmith.operators.factors import profiles_known_before
from barsmith.operators.fundamental_scores import fundamental_scores
from barsmith.operators.indicators import ret_back
from barsmith.operators.signals import with_backtest_score

START_CASH, FEE_RATE, CANDIDATES = 100_000.0, 0.001, 24
DAYS = ("trade_date date, equity double, cash double, holdings int, buys int, sells int, "
        "drawdown double, market double")
TRADES = "trade_date date, symbol string, side string, reason string, price double, value double"


def combined_scores(series: DataFrame, raw_profiles: DataFrame, rules: RiskRules = RISK) -> DataFrame:
    """symbol, trade_date, close, ret_1d and the combined score of every series row.

    The fundamental part comes from the latest profile fetched before the day, 0 without
    one; the score is null for symbols whose profile says that they aren't shares.

    Profiles are matched before the bars are scored: the grouped pass hides how its rows are
    partitioned, so a match after it would shuffle every row by symbol again.
    """
    known = profiles_known_before(series.select("symbol", "trade_date", "close", "volume"), raw_profiles)
    rated = fundamental_scores(known.select("symbol", "trade_date", "close", "volume", "profile.*"),
                               keep=("trade_date", "close", "volume", "quote_type"))
    fundamental = F.when(F.coalesce("quote_type", F.lit("EQUITY")) == "EQUITY",
                         F.coalesce("fund_score", F.lit(0.0)))
    scored = with_backtest_score(
        rated.select("symbol", "trade_date", "close", "volume", fundamental.alias("fundamental")),
        extra={"ret_1d": ret_back(1)})
    combined = F.col("score") * rules.tech_weight + F.col("fundamental") * rules.fund_weight
    return scored.select("symbol", "trade_date", "close", "ret_1d", combined.alias("combined"))


@dataclass
class Holding:
    shares: float
    entry: float
    price: float


@dataclass
class Portfolio:
    """Cash and holdings that are carried from day to day."""

    rules: RiskRules
    cash: float = START_CASH
    fee_rate: float = FEE_RATE
    holdings: dict[str, Holding] = field(default_factory=dict)

    def invested(self) -> float:
        return sum(h.shares * h.price for h in self.holdings.values())

    def _exits(self, bars: dict[str, tuple]) -> list[tuple[str, str]]:
        reasons = []
        for symbol, holding in self.holdings.items():
            if symbol in bars:
                combined = bars[symbol][1]
                if holding.price / holding.entry - 1 < -self.rules.stop_loss:
                    reasons.append((symbol, "stop"))
                elif combined is not None and combined <= self.rules.sell_threshold:
                    reasons.append((symbol, "signal"))
        return reasons

    def _sizes(self, equity: float, exposure: float) -> list[float]:
        """Values of the buys that the risk gates allow today."""
        rules, cash, sizes = self.rules, self.cash, []
        while len(sizes) < rules.max_new_buys_a_day and exposure < rules.max_exposure:
            size = min(rules.entry_size * equity, rules.max_position * equity, rules.cash_buffer * cash)
            if size < rules.min_order:
                break
            sizes.append(size)
            exposure, cash = exposure + size / equity, cash - size
        return sizes

    def trade(self, bars: dict[str, tuple], ranked: list[str], listed_all: bool) -> list[tuple] | None:
        """One day's trades (symbol, side, reason, price, value); None if the list is too short."""
        for symbol in self.holdings.keys() & bars.keys():
            self.holdings[symbol].price = bars[symbol][0]
        invested = self.invested()
        equity = self.cash + invested
        exits = self._exits(bars)
        sizes = self._sizes(equity, invested / equity) if equity > 0 else []
        wanted = [symbol for symbol in ranked if symbol not in self.holdings]
        if len(wanted) < len(sizes) and not listed_all:
            return None
        trades = []
        for symbol, reason in exits:
            sold = self.holdings.pop(symbol)
            value = sold.shares * sold.price
            self.cash += value * (1 - self.fee_rate)
            trades.append((symbol, "sell", reason, sold.price, value))
        for symbol, size in zip(wanted, sizes):
            price = bars[symbol][0]
            self.cash -= size * (1 + self.fee_rate)
            self.holdings[symbol] = Holding(size / price, price, price)
            trades.append((symbol, "buy", "score", price, size))
        return trades


def _replay_year(portfolio: Portfolio, rows: DataFrame, days: list, limit: int) -> tuple | None:
    """Replay some days; None if a day needs more than ``limit`` candidates."""
    in_year = rows.where(F.col("trade_date").between(days[0], days[-1]))
    best = Window.partitionBy("trade_date").orderBy(F.desc("combined"), F.desc("symbol"))
    able = (F.col("close") > 0) & (F.col("combined") >= portfolio.rules.buy_threshold)
    ranked = defaultdict(list)
    for day, symbol, _ in sorted(in_year.where(able).withColumn("rank", F.row_number().over(best))
                                 .where(F.col("rank") <= limit).select("trade_date", "symbol", "rank").collect(),
                                 key=lambda r: r.rank):
        ranked[day].append(symbol)
    needed = {*portfolio.holdings, *(symbol for symbols in ranked.values() for symbol in symbols)}
    names = rows.sparkSession.createDataFrame([(symbol,) for symbol in needed], "symbol string")
    bars = defaultdict(dict)
    for day, symbol, close, combined in in_year.join(F.broadcast(names), "symbol").select(
            "trade_date", "symbol", "close", "combined").toLocalIterator():
        bars[day][symbol] = (close, combined)
    made, trades = [], []
    for day in days:
        done = portfolio.trade(bars[day], ranked[day], len(ranked[day]) < limit)
        if done is None:
            return None
        sells = sum(trade[1] == "sell" for trade in done)
        made.append((day, portfolio.cash + portfolio.invested(), portfolio.cash, len(portfolio.holdings),
                     len(done) - sells, sells))
        trades += [(day, *trade) for trade in done]
    return portfolio, made, trades


def portfolio_backtest(rows: DataFrame, rules: RiskRules = RISK, cash: float = START_CASH,
                       fee_rate: float = FEE_RATE, candidates: int = CANDIDATES
                       ) -> tuple[DataFrame, DataFrame]:
    """The portfolio after every trading day, and the log of all its trades.

    ``rows`` are the stored rows of ``combined_scores``.  Each day, holdings that hit the
    stop or lost their score are sold, then the best unheld symbols are bought; sizes follow
    the state before the sales.  Drawdown is measured from the highest equity so far, and
    ``market`` grows by the mean return of all symbols.
    """
    spark = rows.sparkSession
    returns = {day: mean or 0.0 for day, mean in
               rows.groupBy("trade_date").agg(F.avg("ret_1d")).collect()}
    years = defaultdict(list)
    for day in sorted(returns):
        years[day.year].append(day)
    portfolio, made, trades = Portfolio(rules, cash, fee_rate), [], []
    for days in years.values():
        limit = candidates
        while (done := _replay_year(copy.deepcopy(portfolio), rows, days, limit)) is None:
            limit *= 4
        portfolio = done[0]
        made += done[1]
        trades += done[2]
    highest, market, result = 0.0, 1.0, []
    for day, equity, *rest in made:
        highest, market = max(highest, equity), market * (1 + returns[day])
        result.append((day, equity, *rest, equity / highest - 1, market))
    return spark.createDataFrame(result, DAYS), spark.createDataFrame(trades, TRADES)
