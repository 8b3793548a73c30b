"""Signal studies: does the technical score (or a signal) predict later returns?

Samples are taken per symbol every ``stride`` rows after a warm-up of
``warmup`` rows, leaving out the last ``horizon`` rows, and only for
symbols with at least ``min_bars`` bars.  The studies then pool all
symbols and dates:

* ``bucket_study``: count, mean forward return and win rate per fixed score
  bucket, plus the base rate over all samples;
* ``spread_ttest``: top-minus-bottom bucket spread with a Welch t statistic;
* ``score_rank_ic``: pooled Spearman IC of the score;
* ``bucket_study_by_year``, ``spread_ttest_by_year``, ``score_ic_by_year``
  and ``factor_study_by_year``: the same studies per calendar year of the
  sample date, to show whether the edge is stable over time;
* ``factor_study``: IC of each signal at several horizons;
* ``fundamental_factor_study``: the same matrix for the four fundamental
  rule scores, each sample paired with the profile known before its day;
* ``custom_signal_ic``: the same matrix for caller-supplied signals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.config import STUDY, StudyParams
from barsmith.functions.columns import nan_to_null
from barsmith.functions.ranks import approx_rank_ic, rank_ic, rank_ics
from barsmith.operators import fundamental_scores as fundamental_rules
from barsmith.operators.indicators import ret_ahead
from barsmith.operators.signals import with_backtest_score
from barsmith.sources.bars import with_positions
from barsmith.sources.fundamentals import METRICS

# Score buckets: right-closed bins with these upper edges, lowest first.
BUCKET_EDGES = (-50.0, -20.0, 20.0, 50.0)
BUCKET_LABELS = ("strong_bear", "bear", "neutral", "bull", "strong_bull")


def score_bucket(score: Column) -> Column:
    """1..5 for the bins (-inf,-50], (-50,-20], (-20,20], (20,50], (50,inf)."""
    expr = F.when(score.isNull(), F.lit(None))
    for k, edge in enumerate(BUCKET_EDGES, start=1):
        expr = expr.when(score <= edge, k)
    return expr.otherwise(len(BUCKET_EDGES) + 1).cast("int")


def bucket_label(bucket: Column) -> Column:
    expr = F.when(bucket.isNull(), F.lit(None).cast("string"))
    for k, label in enumerate(BUCKET_LABELS, start=1):
        expr = expr.when(bucket == k, label)
    return expr


def sample_mask(params: StudyParams, horizon: int) -> Column:
    """Every stride-th row from the warm-up on, leaving out the last horizon rows."""
    i, n = F.col("i"), F.col("n")
    return ((n >= params.min_bars) & (i >= params.warmup) & (i < n - horizon)
            & (((i - params.warmup) % params.stride) == 0))


def eligible_series(series: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """Series rows of symbols with enough history, with positions i and n."""
    return with_positions(series).where(F.col("n") >= params.min_bars)


def factor_samples(series: DataFrame, horizon: int = 20, params: StudyParams = STUDY) -> DataFrame:
    """Pooled (symbol, date, score, forward return, bucket) samples."""
    eligible = with_positions(series).where(F.col("n") >= params.min_bars)
    scored = with_backtest_score(eligible, extra={"fwd_ret": ret_ahead(horizon)})
    samples = scored.where(sample_mask(params, horizon))
    return (samples.select("symbol", "trade_date", "score", "fwd_ret")
            .withColumn("bucket", score_bucket(F.col("score")))
            .withColumn("bucket_label", bucket_label(F.col("bucket"))))


def bucket_study(samples: DataFrame) -> DataFrame:
    """Per non-empty bucket and over all samples: n, mean forward return, win rate."""
    stats = (samples.rollup("bucket")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg("fwd_ret").alias("mean_fwd_ret"),
                  F.avg(F.when(F.col("fwd_ret") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
                  F.grouping("bucket").alias("_total")))
    return stats.select(
        F.when(F.col("_total") == 0, F.col("bucket")).cast("int").alias("bucket"),
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(bucket_label(F.col("bucket")))
        .alias("label"),
        "n", "mean_fwd_ret", "win_rate")


def bucket_study_by_year(samples: DataFrame) -> DataFrame:
    """Per calendar year of the sample date: the bucket study and the year's base rate.

    One row per (year, non-empty bucket) and one ``all`` row per year; the
    years are independent, so there is no grand total.
    """
    stats = (samples.withColumn("year", F.year("trade_date"))
             .rollup("year", "bucket")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg("fwd_ret").alias("mean_fwd_ret"),
                  F.avg(F.when(F.col("fwd_ret") > 0, 1.0).otherwise(0.0)).alias("win_rate"),
                  F.grouping("year").alias("_all_years"),
                  F.grouping("bucket").alias("_total")))
    return (stats.where(F.col("_all_years") == 0).select(
        "year",
        F.when(F.col("_total") == 0, F.col("bucket")).cast("int").alias("bucket"),
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(bucket_label(F.col("bucket")))
        .alias("label"),
        "n", "mean_fwd_ret", "win_rate"))


def score_ic_by_year(samples: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """Spearman IC of score against the forward return within each calendar year.

    Ranks are taken inside the year, so each row is the IC a study limited
    to that year would report; ``t_stat`` is ic * sqrt(n).
    """
    ic = rank_ic(samples.withColumn("year", F.year("trade_date")), "score", "fwd_ret", ["year"])
    t = F.col("ic") * F.sqrt(F.col("n"))
    return ic.select("year", "n", "ic", t.alias("t_stat"),
                     F.coalesce(F.abs(t) > params.significance_t, F.lit(False))
                     .alias("significant"))


def _spread_stats(grouped, params: StudyParams, keys: list[str]) -> DataFrame:
    top, bottom = F.col("bucket") == len(BUCKET_LABELS), F.col("bucket") == 1
    r = F.col("fwd_ret")
    agg = grouped.agg(
        F.count(F.when(top, 1)).alias("n_top"), F.count(F.when(bottom, 1)).alias("n_bottom"),
        F.avg(F.when(top, r)).alias("m_top"), F.avg(F.when(bottom, r)).alias("m_bottom"),
        F.var_samp(F.when(top, r)).alias("v_top"), F.var_samp(F.when(bottom, r)).alias("v_bottom"))
    spread = F.col("m_top") - F.col("m_bottom")
    se = F.sqrt(F.col("v_top") / F.col("n_top") + F.col("v_bottom") / F.col("n_bottom"))
    t = F.try_divide(spread, F.when(se != 0, se))
    enough = (F.col("n_top") > params.min_bucket) & (F.col("n_bottom") > params.min_bucket)
    return (agg.where(enough)
            .select(*keys, "n_top", "n_bottom", spread.alias("spread"), t.alias("t_stat"))
            .withColumn("significant", F.coalesce(F.abs("t_stat") > params.significance_t,
                                                  F.lit(False))))


def spread_ttest(samples: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """Top (bucket 5) minus bottom (bucket 1) mean return with Welch's t.

    No row unless both end buckets hold more than ``min_bucket`` samples.
    """
    return _spread_stats(samples, params, [])


def spread_ttest_by_year(samples: DataFrame, params: StudyParams = STUDY) -> DataFrame:
    """The spread t-test within each calendar year of the sample date.

    A year gives a row only when both of its end buckets hold more than
    ``min_bucket`` samples.
    """
    by_year = samples.withColumn("year", F.year("trade_date")).groupBy("year")
    return _spread_stats(by_year, params, ["year"])


def score_rank_ic(samples: DataFrame) -> DataFrame:
    """Pooled Spearman IC of score against the forward return: one row (n, ic)."""
    return rank_ic(samples, "score", "fwd_ret").select("n", "ic")


def approx_score_rank_ic(samples: DataFrame, buckets: int = 2000) -> DataFrame:
    """Pooled IC from quantile-bucket ranks, for sample sets too large to rank exactly."""
    return approx_rank_ic(samples, "score", "fwd_ret", buckets)


SignalBuilder = Callable[[], Column]


def signal_ic_matrix(frame: DataFrame, signals: Sequence[str], horizons: Sequence[int],
                     params: StudyParams = STUDY, by_year: bool = False,
                     complete: Sequence[str] = ()) -> DataFrame:
    """IC of every (signal, horizon) over shared samples of a scored series.

    ``frame`` carries i, n, the signal columns and fwd_<h> for each horizon.
    Samples leave out the last max(horizons) rows for every horizon, so all
    cells share one sample set.  Cells drop pairs with a missing value
    before ranking.  The signals in ``complete`` have no missing values, so each
    horizon's returns are ranked once for all of them.  With ``by_year`` every
    cell is also split by the calendar year of the sample date (ranks taken
    inside the year).
    """
    longest = max(horizons)
    samples = (frame.select("symbol", "trade_date", "i", "n", *signals,
                            *[f"fwd_{h}" for h in horizons])
               .where(sample_mask(params, longest)))
    keys = ["year"] if by_year else []
    if by_year:
        samples = samples.withColumn("year", F.year("trade_date"))
    ranked_together = [list(complete), *[[s] for s in signals if s not in complete]]
    sets = F.array(*[F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("x"))
                               for s in names]) for names in ranked_together if names])
    returns = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"fwd_{h}").alias("y"))
                        for h in horizons])
    rows = (samples.select(*keys, returns.alias("returns"), F.posexplode(sets).alias("set", "signals"))
            .where(~F.exists("signals", lambda s: s["x"].isNull()))
            .select(*keys, "set", "signals", F.inline("returns")).where(F.col("y").isNotNull()))
    ic = rank_ics(rows, [*keys, "set", "horizon"])
    return (ic.withColumn("t_stat", F.col("ic") * F.sqrt(F.col("n")))
            .withColumn("significant", F.coalesce(F.abs("t_stat") > params.significance_t,
                                                  F.lit(False)))
            .select(*keys, "signal", F.col("horizon").cast("int").alias("horizon"), "n", "ic",
                    "t_stat", "significant"))


def factor_study(series: DataFrame, horizons: Sequence[int] | None = None,
                 params: StudyParams = STUDY) -> DataFrame:
    """IC of trend, RSI, MACD and volume signals at each horizon."""
    return custom_signal_ic(series, {}, horizons, True, params)


def factor_study_by_year(series: DataFrame, horizons: Sequence[int] | None = None,
                         params: StudyParams = STUDY) -> DataFrame:
    """The factor study within each calendar year of the sample date."""
    return custom_signal_ic(series, {}, horizons, True, params, by_year=True)


def custom_signal_ic(series: DataFrame, custom: dict[str, SignalBuilder],
                     horizons: Sequence[int] | None = None, include_builtin: bool = True,
                     params: StudyParams = STUDY, by_year: bool = False) -> DataFrame:
    """IC matrix for caller-supplied signals, optionally beside the built-in four.

    A custom signal is a function returning a ``Column`` over the series
    columns (symbol, trade_date, open, high, low, close, volume, i, n) and
    the built-in signal inputs (ma20, ma50, rsi_wilder, dif, dea, surge,
    ret_5d); it may use windows partitioned by symbol and ordered by
    trade_date.
    """
    horizons = list(horizons or params.ic_horizons)
    forward = {f"fwd_{h}": ret_ahead(h) for h in horizons}
    # Custom signals may read the whole bar, so the prices stay in the frame.
    keep = ("open", "high", "low") if custom else ()
    frame = with_backtest_score(eligible_series(series, params), extra=forward, keep=keep)
    columns = {}
    if include_builtin:
        columns = {"trend": F.col("trend"), "rsi": F.col("rsi"), "macd": F.col("macd"),
                   "volume": F.col("volume_sig")}
    for name, build in custom.items():
        columns[name] = build()
    frame = frame.select("symbol", "trade_date", "i", "n", *forward,
                         *[c.alias(f"sig_{name}") for name, c in columns.items()])
    result = signal_ic_matrix(frame, [f"sig_{name}" for name in columns], horizons, params,
                              by_year, [f"sig_{name}" for name in columns if name not in custom])
    return result.withColumn("signal", F.regexp_replace("signal", "^sig_", ""))


def profiles_known_before(samples: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Each sample row with ``profile``: the latest fetch made before the sample day began.

    Only fetches from earlier days count, so no sample sees a profile from
    its own day or later.  Fetches are first collapsed to the last one per
    (symbol, fetch day) with map-side partial aggregation, so the as-of
    window over a symbol holds at most one profile row per calendar day
    plus its samples, however often the symbol was fetched.  A sample with
    no earlier fetch gets a NULL profile.
    """
    profile = F.struct("fetched_at", "quote_type", *[nan_to_null(m).alias(m) for m in METRICS])
    daily = (raw_profiles.groupBy("symbol", F.to_date("fetched_at").alias("fd"))
             .agg(F.max_by(profile, "fetched_at").alias("profile")))
    # A profile fetched on day d is visible from day d + 1; at an equal day
    # the profile row sorts before the samples.  The order starts with trade_date, so
    # later windows over a symbol's days need no other sort.
    marks = daily.select("symbol", F.date_add("fd", 1).alias("trade_date"), F.lit(0).alias("_kind"),
                         "profile")
    rows = samples.withColumn("_kind", F.lit(1))
    w = (Window.partitionBy("symbol").orderBy("trade_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    joined = (rows.unionByName(marks, allowMissingColumns=True)
              .withColumn("profile", F.last("profile", ignorenulls=True).over(w)))
    return joined.where(F.col("_kind") == 1).drop("_kind")


def fundamental_factor_study(series: DataFrame, raw_profiles: DataFrame,
                             horizons: Sequence[int] | None = None,
                             params: StudyParams = STUDY) -> DataFrame:
    """IC of the valuation, profitability, growth and balance scores at each horizon.

    Samples are those of the factor study; each is scored from the profile
    known before its day.  Samples without such a profile have no score and
    drop out of every cell, so ``n`` counts only scored samples.
    """
    horizons = list(horizons or params.ic_horizons)
    forward = {f"fwd_{h}": ret_ahead(h) for h in horizons}
    eligible = with_positions(series).where(F.col("n") >= params.min_bars)
    samples = (eligible.select("symbol", "trade_date", "i", "n",
                               *[c.alias(name) for name, c in forward.items()])
               .where(sample_mask(params, max(horizons))))
    known = profiles_known_before(samples, raw_profiles)

    def p(metric: str) -> Column:
        return F.col(f"profile.{metric}")

    rules = {
        "valuation": fundamental_rules.valuation_score(p("trailing_pe"), p("forward_pe")),
        "profitability": fundamental_rules.profitability_score(p("profit_margins"),
                                                               p("return_on_equity")),
        "growth": fundamental_rules.growth_score(p("revenue_growth")),
        "balance": fundamental_rules.balance_score(p("debt_to_equity"), p("free_cashflow")),
    }
    has_profile = F.col("profile").isNotNull()
    frame = known.select("symbol", "trade_date", "i", "n", *forward,
                         *[F.when(has_profile, rule).alias(f"sig_{name}")
                           for name, rule in rules.items()])
    result = signal_ic_matrix(frame, [f"sig_{name}" for name in rules], horizons, params)
    return result.withColumn("signal", F.regexp_replace("signal", "^sig_", ""))
