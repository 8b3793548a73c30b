"""Daily bars: from raw feed deliveries to the series that analysis reads.

The feed re-delivers rows, corrects earlier bars and delivers late, in
delivery order.  ``clean_bars`` keeps the newest delivery of every
(symbol, trade_date); ``analysis_series`` keeps the bars that have both a
close and a volume.  Bars that fail are listed by ``quarantined_bars``.

Partitioning: the newest-delivery pick aggregates by (symbol, trade_date)
with map-side partial aggregation, so re-deliveries collapse before any
shuffle and a symbol with a huge share of the raw feed is still spread over
many tasks.  After that, a symbol holds at most one row per trading day
(about 252 a year), and the per-symbol windows and the grouped recursive
pass share one hash partitioning by symbol.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_AS_OF, DEFAULT_STUDY_END, DEFAULT_STUDY_START
from barsmith.functions.columns import nan_to_null
from barsmith.sources.tables import read_table

PRICE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("symbol", "trade_date", *PRICE_COLUMNS)


def normalize_deliveries(raw: DataFrame) -> DataFrame:
    """Raw deliveries with NaN prices and volumes turned into NULL."""
    return raw.select(
        "symbol", "trade_date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        "received_at")


def clean_bars(raw: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the delivery with the greatest received_at.

    Exact repeats count once (``deliveries`` is the number of distinct
    deliveries).  A later delivery overrides an earlier one even when it
    carries NULLs.  Input order does not matter.

    Each column is picked with its own ``max_by``, so a job that needs only
    close and volume reads only those columns from storage, and the distinct
    count disappears from plans that do not use it.
    """
    d = normalize_deliveries(raw)
    return (d.groupBy("symbol", "trade_date")
            .agg(*[F.max_by(c, "received_at").alias(c) for c in PRICE_COLUMNS],
                 F.max("received_at").alias("received_at"),
                 F.count_distinct("received_at").cast("int").alias("deliveries")))


def quarantined_bars(clean: DataFrame) -> DataFrame:
    """Newest deliveries that analysis cannot use, one row per failed check."""
    reasons = F.array(F.when(F.col("close").isNull(), F.lit("missing_close")),
                      F.when(F.col("volume").isNull(), F.lit("missing_volume")))
    return (clean.where(F.col("close").isNull() | F.col("volume").isNull())
            .select("symbol", "trade_date", F.explode(F.array_compact(reasons)).alias("reason"),
                    "received_at"))


def analysis_series(clean: DataFrame, require_range: bool = False) -> DataFrame:
    """Bars that analysis reads: close and volume present.

    With ``require_range`` the bar also needs high and low, as the
    range-based indicators (true range, typical price) do.
    """
    cond = F.col("close").isNotNull() & F.col("volume").isNotNull()
    if require_range:
        cond = cond & F.col("high").isNotNull() & F.col("low").isNotNull()
    return clean.where(cond).select(*BAR_COLUMNS)


def with_positions(series: DataFrame) -> DataFrame:
    """Adds i (0-based row position in its symbol) and n (the symbol's row count)."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return (series.withColumn("i", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))


def load_clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(read_table(spark, root, "daily_bars"))


def load_series(spark: SparkSession, root: str, require_range: bool = False) -> DataFrame:
    return analysis_series(load_clean_bars(spark, root), require_range)


def window_by_dates(series: DataFrame, start: dt.date | None = None,
                    end_inclusive: dt.date | None = None,
                    end_exclusive: dt.date | None = None) -> DataFrame:
    """Bars inside a trade-date range; the filter reaches the Parquet scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("trade_date") >= F.lit(start))
    if end_inclusive is not None:
        cond = cond & (F.col("trade_date") <= F.lit(end_inclusive))
    if end_exclusive is not None:
        cond = cond & (F.col("trade_date") < F.lit(end_exclusive))
    return series.where(cond)


def bars_lookback(series: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  period_days: int = 310) -> DataFrame:
    """Bars within ``period_days`` calendar days up to and including ``as_of``."""
    start = as_of - dt.timedelta(days=period_days)
    return window_by_dates(series, start=start, end_inclusive=as_of).select(*BAR_COLUMNS)


def bars_range(series: DataFrame, start: dt.date = DEFAULT_STUDY_START,
               end: dt.date = DEFAULT_STUDY_END,
               symbols: DataFrame | Sequence[str] | None = None) -> DataFrame:
    """Bars with start <= trade_date < end, optionally for listed symbols only.

    ``pct_chg`` is the percent change from the previous bar inside the range.
    """
    bars = window_by_dates(series, start=start, end_exclusive=end)
    if symbols is not None:
        bars = bars.join(symbol_frame(series.sparkSession, symbols), "symbol", "left_semi")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = F.lag("close", 1).over(w)
    return bars.select(*BAR_COLUMNS,
                       (F.lit(100.0) * (F.try_divide(F.col("close"), F.when(prev != 0, prev)) - 1.0))
                       .alias("pct_chg"))


def symbol_frame(spark: SparkSession, symbols: DataFrame | Sequence[str]) -> DataFrame:
    """A one-column (symbol) frame of distinct symbols from a list or a frame."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return spark.createDataFrame([(s,) for s in dict.fromkeys(symbols)], "symbol string")


def min_history_symbols(series: DataFrame, min_bars: int = 300) -> DataFrame:
    """Per symbol: bar count, first and last date, and whether it is long enough."""
    return (series.groupBy("symbol")
            .agg(F.count(F.lit(1)).cast("int").alias("n_bars"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date"))
            .withColumn("eligible", F.col("n_bars") >= min_bars))


def latest_bar(series: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each symbol's newest bar on or before ``as_of``, with the count of bars up to it."""
    bars = window_by_dates(series, end_inclusive=as_of)
    newest = F.max_by(F.struct(*BAR_COLUMNS), "trade_date")
    return (bars.groupBy("symbol")
            .agg(newest.alias("b"), F.count(F.lit(1)).cast("int").alias("bars_before"))
            .select("symbol", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS[1:]],
                    "bars_before"))


def restrict_universe(series: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per listed symbol: its number of bars and whether it was kept or skipped."""
    listed = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    counts = series.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("n_bars"))
    return (listed.join(counts, "symbol", "left")
            .select("symbol", F.coalesce("n_bars", F.lit(0)).alias("n_bars"))
            .withColumn("status", F.when(F.col("n_bars") > 0, "kept").otherwise("skipped")))


# DuckDB statements of the same results, over the raw table registered as a
# view named daily_bars.  Tests compare the jobs with them.

_NAN_FREE = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in PRICE_COLUMNS)

CLEAN_BARS_CTE = f"""
WITH deliveries AS (
  SELECT DISTINCT symbol, trade_date, {_NAN_FREE}, received_at FROM daily_bars
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS deliveries,
         row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn
  FROM deliveries
), clean AS (
  SELECT symbol, trade_date, open, high, low, close, volume, received_at,
         CAST(deliveries AS INTEGER) AS deliveries
  FROM ranked WHERE rn = 1
), series AS (
  SELECT symbol, trade_date, open, high, low, close, volume FROM clean
  WHERE close IS NOT NULL AND volume IS NOT NULL
)"""

CLEAN_BARS_SQL = CLEAN_BARS_CTE + "\nSELECT * FROM clean"

QUARANTINED_BARS_SQL = CLEAN_BARS_CTE + """
SELECT symbol, trade_date, 'missing_close' AS reason, received_at FROM clean WHERE close IS NULL
UNION ALL
SELECT symbol, trade_date, 'missing_volume' AS reason, received_at FROM clean WHERE volume IS NULL"""

BARS_LOOKBACK_SQL = CLEAN_BARS_CTE + """
SELECT * FROM series
WHERE trade_date BETWEEN DATE '2026-01-02' - INTERVAL 310 DAY AND DATE '2026-01-02'"""

BARS_RANGE_SQL = CLEAN_BARS_CTE + """
SELECT *, 100 * (close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1)
       AS pct_chg
FROM series WHERE trade_date >= DATE '2022-01-01' AND trade_date < DATE '2025-01-01'"""

MIN_HISTORY_SQL = CLEAN_BARS_CTE + """
SELECT symbol, CAST(count(*) AS INTEGER) AS n_bars, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(*) >= 300 AS eligible
FROM series GROUP BY symbol"""

LATEST_BAR_SQL = CLEAN_BARS_CTE + """
SELECT symbol, trade_date, open, high, low, close, volume, bars_before FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS bars_before,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rn
  FROM series WHERE trade_date <= DATE '2026-01-02') WHERE rn = 1"""
