"""The daily decision cycle for every account at once.

Tables in, tables out: the cycle scores each symbol once, decides exits,
builds the tiered watchlist, allocates risk-gated buys and emits order
intents and an audit log.  Re-running a day replaces that day's rows of the
intent and log tables, even if it has none any more, and never touches
other days.  One symbol that cannot be scored becomes a row with
an error, never a failed job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_AS_OF, RISK, UNIVERSE, RiskRules, UniverseParams
from barsmith.operators.portfolio import (account_exposure, allocate_buys, allocation_state,
                                          buy_candidates, decision_log, exit_decisions,
                                          order_intents, unheld_watchlist)
from barsmith.operators.scorecards import agent_scores
from barsmith.operators.universe import (daily_liquidity_rank, eligible_assets,
                                         liquidity_screen, snapshot_dollar_volume,
                                         tiered_watchlist)
from barsmith.sources.bars import clean_bars
from barsmith.sources.broker import buys_today, participating_accounts
from barsmith.sources.fundamentals import latest_profiles
from barsmith.sources.tables import read_table
from barsmith.sources.universe_files import (decision_days, parse_universe_files,
                                             select_thematic_universe)


@dataclass
class CycleFrames:
    """The intermediate tables of one decision cycle."""
    scores: DataFrame
    participants: DataFrame
    exits: DataFrame
    thematic: DataFrame
    liquidity: DataFrame
    watchlist: DataFrame
    unheld: DataFrame
    candidates: DataFrame
    allocations: DataFrame
    intents: DataFrame


def scoring_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every symbol the cycle may need: with bars, with a profile or held."""
    return (read_table(spark, root, "daily_bars").select("symbol")
            .unionByName(read_table(spark, root, "fundamentals").select("symbol"))
            .unionByName(read_table(spark, root, "positions").select("symbol"))
            .distinct())


def cycle_scores(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                 rules: RiskRules = RISK) -> DataFrame:
    clean = clean_bars(read_table(spark, root, "daily_bars"))
    profiles = latest_profiles(read_table(spark, root, "fundamentals"), as_of)
    return agent_scores(clean, profiles, scoring_universe(spark, root), as_of, rules=rules)


def watchlist_for(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                  params: UniverseParams = UNIVERSE,
                  cache_path: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(thematic selection, liquidity screen, tiered watchlist) for one day."""
    parsed = parse_universe_files(read_table(spark, root, "universe_files"))
    thematic = select_thematic_universe(parsed, decision_days(spark, [as_of]), params)
    snapshots = read_table(spark, root, "snapshots")
    ranked = daily_liquidity_rank(
        snapshot_dollar_volume(snapshots, eligible_assets(read_table(spark, root, "assets")),
                               params), params.top_k)
    liquidity = liquidity_screen(spark, ranked, snapshots, as_of, params, cache_path)
    return thematic, liquidity, tiered_watchlist(thematic, liquidity)


def build_cycle(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                rules: RiskRules = RISK, params: UniverseParams = UNIVERSE,
                cache_path: str | None = None, cut_lineage: bool = False) -> CycleFrames:
    """All tables of one cycle, lazily; scores are shared by every account.

    With ``cut_lineage`` the shared scores are checkpointed once to the
    session's checkpoint folder, so the exits and the buys read them
    instead of recomputing the indicator pass.
    """
    scores = cycle_scores(spark, root, as_of, rules)
    if cut_lineage:
        scores = scores.checkpoint(eager=True)
    accounts = read_table(spark, root, "accounts")
    positions = read_table(spark, root, "positions")
    participants = participating_accounts(accounts)
    exits = exit_decisions(participants, positions, scores, rules)
    thematic, liquidity, watchlist = watchlist_for(spark, root, as_of, params, cache_path)
    unheld = unheld_watchlist(participants, positions, watchlist, as_of)
    # Only symbols worth buying are spread over the accounts.
    wanted = watchlist.join(scores.where(F.col("error").isNull() & (
        F.col("combined") >= rules.buy_threshold)).select("symbol"), "symbol", "left_semi")
    candidates = buy_candidates(unheld_watchlist(participants, positions, wanted, as_of),
                                scores, rules)
    state = allocation_state(participants, account_exposure(accounts, positions),
                             buys_today(accounts, read_table(spark, root, "order_updates"),
                                        as_of))
    allocations = allocate_buys(candidates, state, rules)
    intents = order_intents(exits, allocations)
    return CycleFrames(scores, participants, exits, thematic, liquidity, watchlist, unheld,
                       candidates, allocations, intents)


def write_day(df: DataFrame, path: str, as_of: dt.date) -> DataFrame:
    """Replace one day's rows of a table, also with none; other days stay.

    The returned rows are checkpointed, so they outlive a later rerun of the day.
    """
    kept = df.checkpoint(eager=True)
    kept.write.mode("overwrite").parquet(f"{path}/as_of={as_of.isoformat()}")
    return kept


def default_cycle_time(as_of: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_of, dt.time(14, 0), tzinfo=dt.timezone.utc)


def run_cycle(spark: SparkSession, root: str, out_root: str, as_of: dt.date = DEFAULT_AS_OF,
              cycle_time: dt.datetime | None = None, rules: RiskRules = RISK,
              params: UniverseParams = UNIVERSE,
              cache_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run one cycle and write its outputs below ``out_root``; the day's order intents and log.

    Writes ``order_intents`` and ``decision_log`` (partitioned by as_of,
    replacing only that day) and the universe cache.
    """
    cycle_time = cycle_time or default_cycle_time(as_of)
    frames = build_cycle(spark, root, as_of, rules, params,
                         cache_path=cache_path or f"{out_root}/universe_cache", cut_lineage=True)
    # Exits, the watchlist and the allocations feed both the intents and the
    # log; each is computed once (per-account and per-day sized tables).
    exits = frames.exits.checkpoint(eager=True)
    watchlist = frames.watchlist.checkpoint(eager=True)
    allocations = frames.allocations.checkpoint(eager=True)
    return (write_day(order_intents(exits, allocations), f"{out_root}/order_intents", as_of),
            write_day(decision_log(watchlist, exits, allocations, as_of, cycle_time),
                      f"{out_root}/decision_log", as_of))
