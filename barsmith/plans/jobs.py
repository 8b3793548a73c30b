"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw tables it needs (one Parquet set per table below
``root``), runs with the default parameters of the product and returns a
DataFrame without collecting it.  Jobs that keep state (the bar store, the
streams, the universe cache, the fitted model) keep it below the session's
checkpoint folder, in a sub-folder derived from ``root``, so reruns over the
same inputs resume instead of starting over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barsmith.config import DEFAULT_AS_OF, MODEL, RISK, STUDY, UNIVERSE
from barsmith.schemas import CLEAN_BARS
from barsmith.operators import (audits, factors, features, indicators, model, performance, permutation,
                                portfolio, scorecards, signals, stateful_signals, universe,
                                walk_forward)
from barsmith.operators import fundamental_scores as fundamental_rules
from barsmith.operators import ic_confidence as confidence
from barsmith.operators import portfolio_backtest as backtest
from barsmith.operators import score_portfolios as bucket_portfolios
from barsmith.operators import lookahead, survivorship
from barsmith.operators.block_smoothing import smoothed_in_blocks
from barsmith.operators.ic_history import ICHistory
from barsmith.plans import cycle
from barsmith.session import work_path
from barsmith.sinks.keyed_store import KeyedStore
from barsmith.sources import bars as bar_source
from barsmith.sources import broker, universe_files
from barsmith.sources.fundamentals import latest_profiles
from barsmith.sources.tables import read_table, stream_path, table_path
from barsmith.operators.recurrences import MACD_FAST, MACD_SLOW, recurrence_pass, span_alpha
from barsmith.streaming import bars as bar_streams
from barsmith.streaming import orders as order_streams
from barsmith.streaming import scores as score_streams


def _state(spark: SparkSession, root: str, *parts: str, unique: bool = False) -> str:
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, key, *parts, unique=unique)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.load_clean_bars(spark, root)


def _series(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.load_series(spark, root)


def _range_series(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.load_series(spark, root, require_range=True)


def _profiles(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return latest_profiles(read_table(spark, root, "fundamentals"), as_of)


# Clean bars and their side tables --------------------------------------------

def publish_clean_bars(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean bars (partitioned by month) and the quarantine table; return both.

    A rerun replaces both tables as a whole.  The returned rows are
    checkpointed, so they can still be read after a later rerun.  The write is
    rebalanced by month, and adaptive execution splits a large month over
    several tasks.
    """
    clean = _clean(spark, root).checkpoint(eager=True)
    quarantine = bar_source.quarantined_bars(clean).checkpoint(eager=True)
    (clean.withColumn("month", F.date_format("trade_date", "yyyy-MM")).hint("rebalance", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("month").parquet(f"{out}/clean_bars"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return clean.select(*CLEAN_BARS.fieldNames()), quarantine


def ingest_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean bars (newest delivery per symbol and day) and return them."""
    return publish_clean_bars(spark, root, _state(spark, root, "bars"))[0]


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean bars and the quarantine side table; return the quarantine rows."""
    return publish_clean_bars(spark, root, _state(spark, root, "bars"))[1]


def _input_version(spark: SparkSession, root: str, name: str, *parameters: object) -> str:
    """A short name for a table's present files and the given parameters."""
    files = (spark.read.parquet(table_path(root, name))
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             .distinct().agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())
    return hashlib.sha1(repr((tuple(files), parameters)).encode()).hexdigest()[:12]


def merge_bar_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed to a bars table one received_at year at a time, newest first.

    Finished years are recorded beside the table.  A stopped run goes on with the
    next year; a year that was cut short is merged again, which changes nothing twice.
    """
    raw = read_table(spark, root, "daily_bars")
    path = _state(spark, root, "merged_bars", _input_version(spark, root, "daily_bars"))
    store = bar_streams.bar_store(spark, f"{path}/table")
    finished = KeyedStore(spark, f"{path}/finished", StructType([StructField("year", IntegerType())]),
                          ["year"], None, lambda: F.col("year"))
    done = {row.year for row in finished.read().collect()}
    years = {row[0] for row in raw.select(F.year("received_at")).distinct().collect()}
    for year in sorted(years - done, reverse=True):
        bar_streams.merge_deliveries(store, raw.where(
            (F.col("received_at") >= F.lit(f"{year}-01-01").cast("timestamp"))
            & (F.col("received_at") < F.lit(f"{year + 1}-01-01").cast("timestamp"))))
        finished.merge(spark.createDataFrame([(year,)], finished.schema))
    return store.read()


def stream_bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the delivery stream to the end of the input and return the clean bars table."""
    store_path = _state(spark, root, "stream_bars", "table")
    query = bar_streams.start_bar_ingest(spark, stream_path(root, "daily_bars"), store_path,
                                         _state(spark, root, "stream_bars", "checkpoint"))
    query.awaitTermination()
    return bar_streams.bar_store(spark, store_path).read()


def stream_technical_scores(spark: SparkSession, root: str) -> DataFrame:
    """Run the score stream to the end of the input and return the score of every symbol and day."""
    scores_path = _state(spark, root, "symbol_scores", "table")
    query = score_streams.start_score_stream(spark, stream_path(root, "daily_bars"), scores_path,
                                             _state(spark, root, "symbol_scores", "checkpoint"))
    query.awaitTermination()
    return score_streams.read_scores(spark, scores_path)


def ingest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return _profiles(spark, root)


def parse_universe_files(spark: SparkSession, root: str) -> DataFrame:
    return universe_files.parse_universe_files(read_table(spark, root, "universe_files"))


def select_thematic_universe(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_universe_files(spark, root)
    return universe_files.select_thematic_universe(
        parsed, universe_files.decision_days(spark, [DEFAULT_AS_OF]))


def order_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the order feed into the orders table and return each order's state."""
    orders = order_streams.OrderTable(spark, _state(spark, root, "order_table"))
    orders.merge(broker.order_events(read_table(spark, root, "order_updates")))
    return broker.order_states(orders.read())


# Series views ------------------------------------------------------------------

def bars_lookback(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.bars_lookback(_series(spark, root), DEFAULT_AS_OF, 310)


def bars_range(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.bars_range(_series(spark, root))


def min_history_symbols(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.min_history_symbols(_series(spark, root), STUDY.min_bars)


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    return bar_source.latest_bar(_series(spark, root), DEFAULT_AS_OF)


def restrict_universe(spark: SparkSession, root: str) -> DataFrame:
    """Bars per symbol of the day's fresh thematic list, or of every symbol without one."""
    series = _series(spark, root)
    chosen = select_thematic_universe(spark, root)
    listed = chosen.select(F.explode("symbols").alias("symbol"))
    fresh_days = chosen.where(F.col("symbols").isNotNull()).select("as_of")
    everyone = (series.select("symbol").distinct()
                .withColumn("as_of", F.lit(DEFAULT_AS_OF))
                .join(fresh_days, "as_of", "left_anti")
                .select("symbol"))
    return bar_source.restrict_universe(series, listed.unionByName(everyone))


# Indicators --------------------------------------------------------------------

def trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    return indicators.trailing_returns(_series(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return indicators.moving_averages(_series(spark, root))


def ma_deviation(spark: SparkSession, root: str) -> DataFrame:
    return indicators.ma_deviation(_series(spark, root))


def volume_ratios(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volume_ratios(_series(spark, root))


def volume_surge(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volume_surge(_series(spark, root))


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return indicators.gain_loss(_series(spark, root))


def ewm_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_pass(_series(spark, root), ["ema_12", "ema_26"]).select(
        "symbol", "trade_date", "ema_12", "ema_26")


def ewm_long_series(spark: SparkSession, root: str) -> DataFrame:
    """Running means of close at spans 12 and 26, each year of a symbol in a task of its own."""
    return smoothed_in_blocks(_series(spark, root), F.year("trade_date"), {
        "ema_12": span_alpha(MACD_FAST), "ema_26": span_alpha(MACD_SLOW)})


def rsi_wilder(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_pass(_series(spark, root), ["rsi_wilder"]).select(
        "symbol", "trade_date", F.col("rsi_wilder").alias("rsi"))


def rsi_warm(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_pass(_series(spark, root), ["rsi_6", "rsi_14"]).select(
        "symbol", "trade_date", "rsi_6", "rsi_14")


def macd_cold(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_pass(_series(spark, root), ["dif", "dea"]).select(
        "symbol", "trade_date", "dif", "dea")


def macd_warm(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_pass(_series(spark, root), ["macd", "macd_signal", "macd_diff"]).select(
        "symbol", "trade_date", "macd", "macd_signal", "macd_diff")


def bollinger_pct(spark: SparkSession, root: str) -> DataFrame:
    return indicators.bollinger_pct(_series(spark, root))


def average_true_range(spark: SparkSession, root: str) -> DataFrame:
    return indicators.average_true_range(_range_series(spark, root))


def commodity_channel_index(spark: SparkSession, root: str) -> DataFrame:
    return indicators.commodity_channel_index(_range_series(spark, root))


def forward_returns(spark: SparkSession, root: str) -> DataFrame:
    return indicators.forward_returns(_series(spark, root))


def direction_labels(spark: SparkSession, root: str) -> DataFrame:
    return indicators.direction_labels(_series(spark, root))


def technical_signals(spark: SparkSession, root: str) -> DataFrame:
    return signals.technical_signals(_series(spark, root))


def score_series(spark: SparkSession, root: str) -> DataFrame:
    return signals.score_series(_series(spark, root))


# Signal studies ----------------------------------------------------------------

def factor_samples(spark: SparkSession, root: str) -> DataFrame:
    return factors.factor_samples(_series(spark, root), STUDY.horizon)


def bucket_study(spark: SparkSession, root: str) -> DataFrame:
    return factors.bucket_study(factor_samples(spark, root))


def spread_ttest(spark: SparkSession, root: str) -> DataFrame:
    return factors.spread_ttest(factor_samples(spark, root))


def score_rank_ic(spark: SparkSession, root: str) -> DataFrame:
    return factors.score_rank_ic(factor_samples(spark, root))


def bucket_study_by_year(spark: SparkSession, root: str) -> DataFrame:
    return factors.bucket_study_by_year(factor_samples(spark, root))


def spread_ttest_by_year(spark: SparkSession, root: str) -> DataFrame:
    return factors.spread_ttest_by_year(factor_samples(spark, root))


def score_ic_by_year(spark: SparkSession, root: str) -> DataFrame:
    return factors.score_ic_by_year(factor_samples(spark, root))


def approx_pooled_ic(spark: SparkSession, root: str) -> DataFrame:
    return factors.approx_score_rank_ic(factor_samples(spark, root))


def factor_study(spark: SparkSession, root: str) -> DataFrame:
    return factors.factor_study(_series(spark, root))


def fundamental_factor_study(spark: SparkSession, root: str) -> DataFrame:
    return factors.fundamental_factor_study(_series(spark, root),
                                            read_table(spark, root, "fundamentals"))


def factor_study_by_year(spark: SparkSession, root: str) -> DataFrame:
    return factors.factor_study_by_year(_series(spark, root))


def custom_signal_ic(spark: SparkSession, root: str) -> DataFrame:
    """The built-in four plus 20-row momentum and the 50-row mean gap, at 5/20/60 rows."""
    custom = {
        "momentum_20": lambda: indicators.ret_back(20),
        "ma50_gap": lambda: (F.col("close") - F.col("ma50")) / F.col("ma50"),
    }
    return factors.custom_signal_ic(_series(spark, root), custom, STUDY.ic_horizons)


# Direction model study ------------------------------------------------------------

def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_matrix(_series(spark, root))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return features.time_split(feature_matrix(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root).select("symbol", "trade_date", "split", "row_in_symbol")


def _model_path(spark: SparkSession, root: str) -> str:
    """Where the model of the present bars and parameters is kept."""
    return _state(spark, root, "direction_trees", _input_version(spark, root, "daily_bars", MODEL))


def _fitted(spark: SparkSession, root: str, split: DataFrame | None = None):
    """The study's model: loaded when kept for these inputs, else fitted (from ``split``) and kept."""
    path = _model_path(spark, root)
    try:
        return model.load_model(path)
    except Exception as err:
        if not any(s in str(err) for s in ("PATH_NOT_FOUND", "does not exist", "No such file",
                                           "Input path")):
            raise
    fitted = model.fit_direction_model(
        split if split is not None else _split(spark, root).checkpoint(eager=True), MODEL)
    model.save_model(fitted, path)
    return fitted.model


def train_direction_model(spark: SparkSession, root: str) -> DataFrame:
    split = _split(spark, root).checkpoint(eager=True)
    fitted = model.fit_direction_model(split, MODEL)
    model.save_model(fitted, _model_path(spark, root))
    return model.training_summary(split, fitted)


def predict_direction(spark: SparkSession, root: str) -> DataFrame:
    split = _split(spark, root).checkpoint(eager=True)
    return model.predict_direction(split, _fitted(spark, root, split))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return model.top_features(spark, _fitted(spark, root))


def walk_forward_study(spark: SparkSession, root: str) -> DataFrame:
    """Refit the direction model before each half-year from 2023 on and test it on that half-year."""
    matrix = features.feature_matrix(_series(spark, root), keep=("label_date",))
    return walk_forward.walk_forward_study(matrix.checkpoint(eager=True))


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the trading rules over all bars, store the trade log, and return the daily portfolio."""
    rows = backtest.combined_scores(_series(spark, root), read_table(spark, root, "fundamentals"))
    days, trades = backtest.portfolio_backtest(rows.checkpoint(eager=True))
    trades.write.mode("overwrite").parquet(_state(spark, root, "backtest_trades"))
    return days


def feature_permutation(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy that the direction model loses on test rows when one feature is shuffled."""
    split = _split(spark, root).checkpoint(eager=True)
    return permutation.permutation_importance(split.where("split = 'test'"), _fitted(spark, root, split))


def ic_confidence(spark: SparkSession, root: str) -> DataFrame:
    """The factor study's ICs with bootstrap intervals over calendar quarters."""
    return confidence.ic_confidence(_series(spark, root))


def rank_ic_history(spark: SparkSession, root: str) -> DataFrame:
    """Bring the monthly table of the score's rank IC up to date and return it."""
    return ICHistory(spark, _state(spark, root, "ic_history")).update(_series(spark, root))


def survivorship_bias(spark: SparkSession, root: str) -> DataFrame:
    """The score study on all symbols, today's largest, and the largest of each day."""
    return survivorship.survivorship_bias(_series(spark, root))


def lookahead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days whose score in today's data differs from the one known that evening."""
    return lookahead.lookahead_audit(read_table(spark, root, "daily_bars"))


def score_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Returns after fees of one portfolio for each score bucket."""
    return bucket_portfolios.score_portfolios(_series(spark, root))


def custom_signal_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The technical scorecard with a reversal signal that remembers the last three-day run."""
    return stateful_signals.custom_scorecard(_clean(spark, root))


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    return features.rule_predictions(_split(spark, root))


def direction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return performance.direction_accuracy(_rule_predictions(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return performance.class_report(_rule_predictions(spark, root))


def strategy_ledger(spark: SparkSession, root: str) -> DataFrame:
    preds = _rule_predictions(spark, root).where(F.col("split") == "test")
    return performance.strategy_ledger(preds)


def strategy_performance(spark: SparkSession, root: str) -> DataFrame:
    return performance.strategy_performance(strategy_ledger(spark, root))


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return performance.return_histogram(strategy_ledger(spark, root))


def model_study(spark: SparkSession, root: str) -> DataFrame:
    """Features, split, fit, predict, then per-symbol strategy results of the model's calls.

    One row per symbol with test rows: test accuracy of the model, the
    strategy scorecard against buy-and-hold, and the number of rounds kept.
    """
    split = _split(spark, root).checkpoint(eager=True)
    fitted = model.fit_direction_model(split, MODEL)
    model.save_model(fitted, _model_path(spark, root))
    preds = model.predict_direction(split, fitted.model)
    test = (preds.where(F.col("split") == "test").select("symbol", "trade_date", "prediction")
            .join(split.select("symbol", "trade_date", "close", "label"),
                  ["symbol", "trade_date"]))
    ledger = performance.strategy_ledger(test)
    perf = performance.strategy_performance(ledger)
    acc = test.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"))
    return (acc.join(perf, "symbol")
            .withColumn("rounds", F.lit(fitted.rounds).cast("int")))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each stage of the research data, one row per measure.

    Each stage is read once for all of its counts.  Which rows are samples depends only on
    their positions, so no score is computed for them.
    """
    clean = _clean(spark, root).select(*bar_source.BAR_COLUMNS).checkpoint(eager=True)
    series = bar_source.analysis_series(clean)
    usable = F.col("close").isNotNull() & F.col("volume").isNotNull()
    first, rows = F.col("i") == 0, F.count(F.lit(1))
    stages = [
        read_table(spark, root, "daily_bars").agg(rows.alias("raw_rows")),
        clean.agg(rows.alias("clean_bars"), F.count_if(~usable).alias("quarantined_bars"),
                  F.count_if(usable).alias("analysis_bars")),
        bar_source.with_positions(series).agg(
            F.count_if(first).alias("symbols"),
            F.count_if(first & (F.col("n") >= STUDY.min_bars)).alias("eligible_symbols"),
            F.count_if(factors.sample_mask(STUDY, STUDY.horizon)).alias("bucket_samples"),
            F.count_if(factors.sample_mask(STUDY, max(STUDY.ic_horizons))).alias("ic_samples")),
        features.time_split(features.feature_matrix(series)).agg(
            rows.alias("feature_rows"),
            *[F.count_if(F.col("split") == part).alias(f"{part}_rows")
              for part in ("train", "validation", "test")]),
    ]
    return reduce(DataFrame.unionByName, (
        stage.unpivot([], stage.columns, "measure", "value") for stage in stages))


# Scorecards ---------------------------------------------------------------------

def fundamental_scores(spark: SparkSession, root: str) -> DataFrame:
    return fundamental_rules.fundamental_scores(_profiles(spark, root))


def technical_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.technical_scorecard(_clean(spark, root), DEFAULT_AS_OF)


def dual_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.dual_scorecard(_clean(spark, root), _profiles(spark, root), DEFAULT_AS_OF)


def agent_scores(spark: SparkSession, root: str) -> DataFrame:
    return cycle.cycle_scores(spark, root, DEFAULT_AS_OF, RISK)


def score_explanation(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.score_explanation(_clean(spark, root), _profiles(spark, root),
                                        DEFAULT_AS_OF)


def volatility_gauge(spark: SparkSession, root: str) -> DataFrame:
    return scorecards.volatility_gauge(_clean(spark, root), DEFAULT_AS_OF)


# Universe ---------------------------------------------------------------------------

def eligible_assets(spark: SparkSession, root: str) -> DataFrame:
    return universe.eligible_assets(read_table(spark, root, "assets"))


def snapshot_dollar_volume(spark: SparkSession, root: str) -> DataFrame:
    return universe.snapshot_dollar_volume(read_table(spark, root, "snapshots"),
                                           eligible_assets(spark, root), UNIVERSE)


def daily_liquidity_rank(spark: SparkSession, root: str) -> DataFrame:
    return universe.daily_liquidity_rank(snapshot_dollar_volume(spark, root), UNIVERSE.top_k)


def liquidity_screen(spark: SparkSession, root: str) -> DataFrame:
    return universe.liquidity_screen(spark, daily_liquidity_rank(spark, root),
                                     read_table(spark, root, "snapshots"), DEFAULT_AS_OF,
                                     UNIVERSE, _state(spark, root, "universe_cache"))


def tiered_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """The day's watchlist; also logs which tier it comes from."""
    _, _, watchlist = cycle.watchlist_for(spark, root, DEFAULT_AS_OF, UNIVERSE,
                                          _state(spark, root, "universe_cache"))
    cycle.write_day(portfolio.universe_decision(watchlist, DEFAULT_AS_OF,
                                                cycle.default_cycle_time(DEFAULT_AS_OF)),
                    _state(spark, root, "universe_log"), DEFAULT_AS_OF)
    return watchlist


# Portfolio ---------------------------------------------------------------------------

def account_exposure(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.account_exposure(read_table(spark, root, "accounts"),
                                      read_table(spark, root, "positions"))


def position_status(spark: SparkSession, root: str) -> DataFrame:
    return portfolio.position_status(read_table(spark, root, "accounts"),
                                     read_table(spark, root, "positions"))


def buys_today(spark: SparkSession, root: str) -> DataFrame:
    return broker.buys_today(read_table(spark, root, "accounts"),
                             read_table(spark, root, "order_updates"), DEFAULT_AS_OF)


def stream_daily_buys(spark: SparkSession, root: str) -> DataFrame:
    counts = _state(spark, root, "stream_buys", "counts")
    query = order_streams.start_daily_buys(spark, stream_path(root, "order_updates"),
                                           _state(spark, root, "stream_buys", "set"),
                                           counts,
                                           _state(spark, root, "stream_buys", "checkpoint"))
    query.awaitTermination()
    return order_streams.read_daily_buys(spark, counts)


def _cycle(spark: SparkSession, root: str) -> cycle.CycleFrames:
    return cycle.build_cycle(spark, root, DEFAULT_AS_OF, RISK, UNIVERSE,
                             cache_path=_state(spark, root, "universe_cache"))


def exit_decisions(spark: SparkSession, root: str) -> DataFrame:
    return _cycle(spark, root).exits.drop("error")


def unheld_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return _cycle(spark, root).unheld


def buy_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _cycle(spark, root).candidates


def allocate_buys(spark: SparkSession, root: str) -> DataFrame:
    return _cycle(spark, root).allocations.drop("combined")


def _run_cycle(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return cycle.run_cycle(spark, root, _state(spark, root, "cycle"), DEFAULT_AS_OF,
                           cache_path=_state(spark, root, "universe_cache"))


def order_intents(spark: SparkSession, root: str) -> DataFrame:
    """Run the day's cycle (writing its tables) and return its order intents."""
    return _run_cycle(spark, root)[0]


def decision_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the day's cycle (writing its tables) and return its log rows."""
    return _run_cycle(spark, root)[1]


def rebalance_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The whole cycle: writes intents, the decision log and the universe cache; returns intents."""
    return _run_cycle(spark, root)[0]


# Audits ------------------------------------------------------------------------------

def account_track_record(spark: SparkSession, root: str) -> DataFrame:
    return audits.account_track_record(read_table(spark, root, "order_updates"))


def risk_rule_breaches(spark: SparkSession, root: str) -> DataFrame:
    return audits.risk_rule_breaches(*(read_table(spark, root, name) for name in (
        "accounts", "positions", "order_updates")))


def price_source_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.price_source_check(_clean(spark, root), read_table(spark, root, "snapshots"))


def universe_pick_returns(spark: SparkSession, root: str) -> DataFrame:
    return audits.universe_pick_returns(parse_universe_files(spark, root), _series(spark, root))
