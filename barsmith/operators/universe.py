"""Trading universe: eligible common stocks, liquidity ranking and the watchlist.

The watchlist of a decision cycle comes from three tiers: a fresh thematic
universe, else the day's 100 most traded eligible stocks, else a fixed
fallback list.  The liquidity list of a day is cached by date, so a rerun
of the same day reuses it; the fallback list is never cached.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_AS_OF, FUND_NAME_WORDS, UNIVERSE, UniverseParams


def eligible_assets(assets: DataFrame, fund_words: Sequence[str] = FUND_NAME_WORDS) -> DataFrame:
    """Active, tradable, fractionable US equities with plain symbols and no fund words.

    A symbol must be 1 to 5 letters; a name must not contain any fund word
    as a substring of its upper-case form.  A missing name passes.
    """
    name = F.upper(F.coalesce(F.col("name"), F.lit("")))
    has_fund_word = F.lit(False)
    for word in fund_words:
        has_fund_word = has_fund_word | name.contains(word)
    return (assets.where((F.col("status") == "active") & (F.col("asset_class") == "us_equity")
                         & F.col("tradable") & F.col("fractionable")
                         & F.col("symbol").rlike(r"^\p{L}{1,5}$") & ~has_fund_word)
            .select("symbol", "name"))


def snapshot_dollar_volume(snapshots: DataFrame, eligible: DataFrame,
                           params: UniverseParams = UNIVERSE) -> DataFrame:
    """Daily dollar volume per eligible symbol and UTC snapshot date.

    The newest snapshot of the day is used; its current bar, or when that is
    missing its previous bar, taken whole.  Bars without close or volume or
    priced below ``min_price`` are left out.
    """
    snaps = (snapshots.join(eligible.select("symbol"), "symbol", "left_semi")
             .withColumn("snapshot_date", F.to_date("taken_at")))
    newest = F.max_by(F.struct("daily_bar", "previous_daily_bar"), "taken_at")
    day = (snaps.groupBy("symbol", "snapshot_date").agg(newest.alias("s"))
           .select("symbol", "snapshot_date",
                   F.when(F.col("s.daily_bar").isNotNull(), F.col("s.daily_bar"))
                   .otherwise(F.col("s.previous_daily_bar")).alias("bar"),
                   F.when(F.col("s.daily_bar").isNotNull(), "daily")
                   .when(F.col("s.previous_daily_bar").isNotNull(), "previous").alias("source")))
    kept = day.where(F.col("bar").isNotNull() & F.col("bar.close").isNotNull()
                     & F.col("bar.volume").isNotNull() & (F.col("bar.close") >= params.min_price))
    return kept.select("symbol", "snapshot_date", F.col("bar.close").alias("close"),
                       F.col("bar.volume").alias("volume"),
                       (F.col("bar.close") * F.col("bar.volume")).alias("dollar_volume"), "source")


def daily_liquidity_rank(dollar_volume: DataFrame, k: int = 100) -> DataFrame:
    """Per snapshot date with at least k rows: the top k by dollar volume.

    Ties go to the greater symbol.  Dates with fewer than k rows give no rows.
    """
    w = Window.partitionBy("snapshot_date").orderBy(F.desc("dollar_volume"), F.desc("symbol"))
    counts = dollar_volume.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    ranked = (dollar_volume.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    full = counts.where(F.col("_n") >= k).select("snapshot_date")
    return (ranked.join(full, "snapshot_date", "left_semi")
            .select("snapshot_date", F.col("rank").cast("int").alias("rank"), "symbol",
                    "dollar_volume"))


def fallback_frame(spark: SparkSession, as_of: dt.date, symbols: Sequence[str]) -> DataFrame:
    """The fixed list as watchlist rows, repeats removed, positions 1..n."""
    unique = list(dict.fromkeys(symbols))
    return spark.createDataFrame([(as_of, "fixed", i + 1, s) for i, s in enumerate(unique)],
                                 "as_of date, tier string, position int, symbol string")


def liquidity_screen(spark: SparkSession, ranked: DataFrame, snapshots: DataFrame,
                     as_of: dt.date = DEFAULT_AS_OF, params: UniverseParams = UNIVERSE,
                     cache_path: str | None = None) -> DataFrame:
    """The day's liquidity universe, else the fallback list.

    The ranking of the latest snapshot date before ``as_of`` is used when it
    holds k rows.  With ``cache_path`` a non-empty cached list for ``as_of``
    is reused, and a newly computed liquidity list is stored under its date
    (replacing only that date).  The fallback is never stored.
    """
    if cache_path is not None:
        cached = _read_cache(spark, cache_path, as_of)
        if cached is not None:
            return cached
    latest = (snapshots.where(F.to_date("taken_at") < F.lit(as_of))
              .agg(F.max(F.to_date("taken_at")).alias("snapshot_date")))
    top = (ranked.join(latest, "snapshot_date", "left_semi")
           .select(F.lit(as_of).alias("as_of"), F.lit("liquidity").alias("tier"),
                   F.col("rank").alias("position"), "symbol"))
    has_full_list = top.where(F.col("position") == params.top_k).take(1)
    if not has_full_list:
        return fallback_frame(spark, as_of, params.fallback)
    if cache_path is not None:
        (top.withColumn("date", F.col("as_of")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(cache_path))
        return _read_cache(spark, cache_path, as_of)
    return top


def _read_cache(spark: SparkSession, cache_path: str, as_of: dt.date) -> DataFrame | None:
    try:
        cached = spark.read.parquet(cache_path).where(F.col("date") == F.lit(as_of))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    cached = cached.select(F.col("as_of").cast("date"), "tier",
                           F.col("position").cast("int"), "symbol")
    return cached if cached.take(1) else None


def tiered_watchlist(thematic: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Fresh thematic symbols first; else the liquidity screen's rows.

    Symbols listed twice keep their first position and positions are
    renumbered 1..n, so each day has exactly one tier.
    """
    fresh = (thematic.where(F.col("outcome") == "fresh")
             .select("as_of", F.lit("thematic").alias("tier"),
                     F.posexplode("symbols").alias("pos", "symbol"))
             .select("as_of", "tier", (F.col("pos") + 1).alias("position"), "symbol"))
    fallback_days = thematic.where(F.col("outcome") != "fresh").select("as_of")
    screened = liquidity.join(fallback_days, "as_of", "left_semi")
    rows = fresh.unionByName(screened.select("as_of", "tier", "position", "symbol"))
    first = rows.groupBy("as_of", "tier", "symbol").agg(F.min("position").alias("position"))
    w = Window.partitionBy("as_of").orderBy("position")
    return first.select("as_of", "tier", F.row_number().over(w).cast("int").alias("position"),
                        "symbol")


# DuckDB statements of the same results over the raw tables registered as
# views (assets, snapshots).  Tests compare the jobs with them.
_FUND_WORDS_SQL = " OR ".join(f"contains(upper(coalesce(name, '')), '{w}')"
                              for w in FUND_NAME_WORDS)

ELIGIBLE_ASSETS_CTE = f"""
WITH eligible AS (
  SELECT symbol, name FROM assets
  WHERE status = 'active' AND asset_class = 'us_equity' AND tradable AND fractionable
    AND regexp_full_match(symbol, '\\p{{L}}{{1,5}}') AND NOT ({_FUND_WORDS_SQL})
)"""

ELIGIBLE_ASSETS_SQL = ELIGIBLE_ASSETS_CTE + "\nSELECT * FROM eligible"

SNAPSHOT_DOLLAR_VOLUME_CTE = ELIGIBLE_ASSETS_CTE + """
, newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, CAST(timezone('UTC', taken_at) AS DATE) AS snapshot_date,
           row_number() OVER (PARTITION BY s.symbol, CAST(timezone('UTC', taken_at) AS DATE)
                              ORDER BY taken_at DESC) AS rn
    FROM snapshots s SEMI JOIN eligible e ON s.symbol = e.symbol)
  WHERE rn = 1
), chosen AS (
  SELECT symbol, snapshot_date,
         CASE WHEN daily_bar IS NOT NULL THEN daily_bar ELSE previous_daily_bar END AS bar,
         CASE WHEN daily_bar IS NOT NULL THEN 'daily'
              WHEN previous_daily_bar IS NOT NULL THEN 'previous' END AS source
  FROM newest
), dollar_volume AS (
  SELECT symbol, snapshot_date, bar.close AS close, bar.volume AS volume,
         bar.close * bar.volume AS dollar_volume, source
  FROM chosen
  WHERE bar IS NOT NULL AND bar.close IS NOT NULL AND bar.volume IS NOT NULL AND bar.close >= 5
)"""

SNAPSHOT_DOLLAR_VOLUME_SQL = SNAPSHOT_DOLLAR_VOLUME_CTE + "\nSELECT * FROM dollar_volume"

DAILY_LIQUIDITY_RANK_SQL = SNAPSHOT_DOLLAR_VOLUME_CTE + """
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, symbol, dollar_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date
                               ORDER BY dollar_volume DESC, symbol DESC) AS rank,
         count(*) OVER (PARTITION BY snapshot_date) AS n
  FROM dollar_volume)
WHERE n >= 100 AND rank <= 100"""
