"""Window indicators over each symbol's series.

Every window counts rows, not calendar days, and includes the current row.
A rolling value is NULL until its frame is full.  All indicators share one
partitioning (symbol) and one ordering (trade_date), so Spark evaluates
them with a single sort per partition after the bar source's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fractions import Fraction

from barsmith.functions.columns import full_mean, full_sum_units, safe_div, scaled_units, trailing
from barsmith.operators.recurrences import recurrence_pass
from barsmith.sources.bars import CLEAN_BARS_CTE

KEY, ORDER = "symbol", "trade_date"


def _w() -> Window:
    return Window.partitionBy(KEY).orderBy(ORDER)


def ret_back(k: int, price: str = "close") -> Column:
    """close_i / close_(i-k) - 1; NULL when i < k."""
    return safe_div(F.col(price), F.lag(price, k).over(_w())) - F.lit(1.0)


def ret_ahead(h: int, price: str = "close") -> Column:
    """close_(i+h) / close_i - 1; NULL without h later rows."""
    return safe_div(F.lead(price, h).over(_w()), F.col(price)) - F.lit(1.0)


def sma(k: int, x: str = "close") -> Column:
    return full_mean(F.col(x), k, KEY, ORDER)


# Units of the exact comparisons: prices in micro-dollars, volumes in
# thousandths of a share.  Sums of 50 such values stay far inside a long.
PRICE_UNITS, VOLUME_UNITS = 1_000_000, 1_000


def trend_terms() -> tuple[Column, Column, Column]:
    """close, 20-row mean and 50-row mean on one exact integer scale (x 1000 micro-dollars).

    close * 1000 = close * 20 * 50, sum20 * 50 and sum50 * 20 keep the
    order of close, mean20 and mean50 exactly.
    """
    close = scaled_units(F.col("close"), PRICE_UNITS) * 1000
    mean20 = full_sum_units(F.col("close"), 20, PRICE_UNITS, KEY, ORDER) * 50
    mean50 = full_sum_units(F.col("close"), 50, PRICE_UNITS, KEY, ORDER) * 20
    return close, mean20, mean50


def surge_above(threshold: float = 1.2) -> Column:
    """Exactly whether mean volume over 5 rows exceeds threshold x the 20-row mean."""
    frac = Fraction(str(threshold))
    s5 = full_sum_units(F.col("volume"), 5, VOLUME_UNITS, KEY, ORDER)
    s20 = full_sum_units(F.col("volume"), 20, VOLUME_UNITS, KEY, ORDER)
    # s5 / 5 > t * s20 / 20  <=>  20 * den * s5 > 5 * num * s20
    return (s20 > 0) & (s5 * (20 * frac.denominator) > s20 * (5 * frac.numerator))


def trailing_returns(series: DataFrame, periods: Sequence[int] = (1, 3, 5, 10, 20)) -> DataFrame:
    cols = [ret_back(k).alias(f"ret_{k}d") for k in periods]
    return series.select(KEY, ORDER, *cols).withColumn("pct_chg", F.col("ret_1d") * 100.0)


def moving_averages(series: DataFrame, periods: Sequence[int] = (5, 10, 20, 50, 60)) -> DataFrame:
    return series.select(KEY, ORDER, *[sma(k).alias(f"ma_{k}") for k in periods])


def ma_deviation_cols(periods: Sequence[int] = (5, 10, 20, 60)) -> list[Column]:
    return [(safe_div(F.col("close") - sma(k), sma(k))).alias(f"ma_dev_{k}") for k in periods]


def volume_ratio_cols(periods: Sequence[int] = (5, 10, 20)) -> list[Column]:
    return [safe_div(F.col("volume"), sma(k, "volume")).alias(f"vol_ratio_{k}") for k in periods]


def ma_deviation(series: DataFrame, periods: Sequence[int] = (5, 10, 20, 60)) -> DataFrame:
    return series.select(KEY, ORDER, *ma_deviation_cols(periods))


def volume_ratios(series: DataFrame, periods: Sequence[int] = (5, 10, 20)) -> DataFrame:
    return series.select(KEY, ORDER, *volume_ratio_cols(periods))


def surge_col() -> Column:
    """5-row mean volume over 20-row mean volume; NULL before 20 rows or on zero volume."""
    return safe_div(sma(5, "volume"), sma(20, "volume"))


def volume_surge(series: DataFrame) -> DataFrame:
    return series.select(KEY, ORDER, surge_col().alias("surge"), ret_back(5).alias("ret_5d"))


def gain_loss(series: DataFrame) -> DataFrame:
    change = F.col("close") - F.lag("close", 1).over(_w())
    return (series.select(KEY, ORDER, change.alias("change"))
            .withColumn("gain", F.when(F.col("change") > 0, F.col("change"))
                        .when(F.col("change").isNotNull(), F.lit(0.0)))
            .withColumn("loss", F.when(F.col("change") < 0, -F.col("change"))
                        .when(F.col("change").isNotNull(), F.lit(0.0))))


def bollinger_pct_col(k: int = 20, width: float = 2.0) -> Column:
    """(close - lower) / (upper - lower) for bands at +/- width population std."""
    w = trailing(KEY, ORDER, k)
    full = F.count("close").over(w) == k
    mean, sd = F.avg("close").over(w), F.stddev_pop("close").over(w)
    lower, upper = mean - width * sd, mean + width * sd
    return F.when(full & (sd > 0), safe_div(F.col("close") - lower, upper - lower))


def bollinger_pct(series: DataFrame) -> DataFrame:
    return series.select(KEY, ORDER, bollinger_pct_col().alias("bb_pct"))


def cci_col(k: int = 14, constant: float = 0.015) -> Column:
    """Commodity channel index of the typical price.

    The mean absolute deviation is taken about the frame's own mean, so it
    needs the frame's values; the frame holds a fixed k rows.
    """
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    w = trailing(KEY, ORDER, k)
    values = F.collect_list(tp).over(w)
    mean = F.avg(tp).over(w)
    mad = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.abs(v - mean)) / F.size(values)
    # The mean of equal numbers can differ from them in the last bit, so flat frames are told by their ends.
    moved = F.array_min(values) != F.array_max(values)
    return F.when((F.size(values) == k) & moved & (mad != 0), (tp - mean) / (F.lit(constant) * mad))


def commodity_channel_index(series: DataFrame) -> DataFrame:
    return series.select(KEY, ORDER, cci_col().alias("cci_14"))


def forward_returns(series: DataFrame, horizons: Sequence[int] = (1, 5, 20, 60)) -> DataFrame:
    return series.select(KEY, ORDER, *[ret_ahead(h).alias(f"fwd_{h}d") for h in horizons])


def direction_label_col() -> Column:
    """1 when the next close is strictly higher, else 0 (the last row gets 0)."""
    nxt = F.lead("close", 1).over(_w())
    return F.when(nxt > F.col("close"), 1).otherwise(0).cast("int")


def direction_labels(series: DataFrame) -> DataFrame:
    return series.select(KEY, ORDER, direction_label_col().alias("label"))


def average_true_range(range_series: DataFrame) -> DataFrame:
    """14-row ATR and ATR / close over a series whose bars have high and low."""
    out = recurrence_pass(range_series.select(KEY, ORDER, "high", "low", "close"), ["atr_14"])
    return out.select(KEY, ORDER, "atr_14",
                      safe_div(F.col("atr_14"), F.col("close")).alias("atr_pct"))


# DuckDB statements of the same results over the clean series (see
# barsmith.sources.bars.CLEAN_BARS_CTE).  Tests compare the jobs with them.

def _mean_sql(x: str, k: int) -> str:
    w = f"(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({x}) OVER {w} = {k} THEN avg({x}) OVER {w} END"


def _back_sql(k: int) -> str:
    return (f"close / NULLIF(lag(close, {k}) OVER (PARTITION BY symbol ORDER BY trade_date), 0)"
            " - 1")


def _ahead_sql(h: int) -> str:
    return (f"lead(close, {h}) OVER (PARTITION BY symbol ORDER BY trade_date) / NULLIF(close, 0)"
            " - 1")


TRAILING_RETURNS_SELECT = ("SELECT symbol, trade_date, "
                           + ", ".join(f"{_back_sql(k)} AS ret_{k}d" for k in (1, 3, 5, 10, 20))
                           + f", 100 * ({_back_sql(1)}) AS pct_chg FROM series")
MOVING_AVERAGES_SELECT = ("SELECT symbol, trade_date, "
                          + ", ".join(f"{_mean_sql('close', k)} AS ma_{k}"
                                      for k in (5, 10, 20, 50, 60)) + " FROM series")
MA_DEVIATION_SELECT = ("SELECT symbol, trade_date, "
                       + ", ".join(f"(close - ({_mean_sql('close', k)})) / "
                                   f"NULLIF({_mean_sql('close', k)}, 0) AS ma_dev_{k}"
                                   for k in (5, 10, 20, 60)) + " FROM series")
VOLUME_RATIOS_SELECT = ("SELECT symbol, trade_date, "
                        + ", ".join(f"volume / NULLIF({_mean_sql('volume', k)}, 0) AS vol_ratio_{k}"
                                    for k in (5, 10, 20)) + " FROM series")
VOLUME_SURGE_SELECT = (f"SELECT symbol, trade_date, ({_mean_sql('volume', 5)}) / "
                       f"NULLIF({_mean_sql('volume', 20)}, 0) AS surge, {_back_sql(5)} AS ret_5d "
                       "FROM series")
GAIN_LOSS_SELECT = """
SELECT symbol, trade_date, change,
       CASE WHEN change IS NOT NULL THEN greatest(change, 0) END AS gain,
       CASE WHEN change IS NOT NULL THEN greatest(-change, 0) END AS loss FROM (
  SELECT symbol, trade_date,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS change
  FROM series)"""
FORWARD_RETURNS_SELECT = ("SELECT symbol, trade_date, "
                          + ", ".join(f"{_ahead_sql(h)} AS fwd_{h}d" for h in (1, 5, 20, 60))
                          + " FROM series")
DIRECTION_LABELS_SELECT = """
SELECT symbol, trade_date,
       CAST(CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) > close
                 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM series"""
_BB_W = "(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"
BOLLINGER_PCT_SELECT = f"""
SELECT symbol, trade_date,
       CASE WHEN n = 20 AND sd > 0 THEN (close - (m - 2 * sd)) / ((m + 2 * sd) - (m - 2 * sd)) END
       AS bb_pct
FROM (SELECT symbol, trade_date, close, count(close) OVER {_BB_W} AS n,
             avg(close) OVER {_BB_W} AS m, stddev_pop(close) OVER {_BB_W} AS sd FROM series)"""
_CCI_W = "(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"
COMMODITY_CHANNEL_INDEX_SELECT = f"""
SELECT symbol, trade_date,
       CASE WHEN len(tps) = 14 AND list_min(tps) <> list_max(tps) AND mad <> 0 THEN (tp - m) / (0.015 * mad) END AS cci_14
FROM (
  SELECT *, list_sum(list_transform(tps, lambda v: abs(v - m))) / len(tps) AS mad FROM (
    SELECT symbol, trade_date, tp, list(tp) OVER {_CCI_W} AS tps, avg(tp) OVER {_CCI_W} AS m
    FROM (SELECT symbol, trade_date, (high + low + close) / 3 AS tp FROM series
          WHERE high IS NOT NULL AND low IS NOT NULL)))"""

TRAILING_RETURNS_SQL = CLEAN_BARS_CTE + "\n" + TRAILING_RETURNS_SELECT
MOVING_AVERAGES_SQL = CLEAN_BARS_CTE + "\n" + MOVING_AVERAGES_SELECT
MA_DEVIATION_SQL = CLEAN_BARS_CTE + "\n" + MA_DEVIATION_SELECT
VOLUME_RATIOS_SQL = CLEAN_BARS_CTE + "\n" + VOLUME_RATIOS_SELECT
VOLUME_SURGE_SQL = CLEAN_BARS_CTE + "\n" + VOLUME_SURGE_SELECT
GAIN_LOSS_SQL = CLEAN_BARS_CTE + "\n" + GAIN_LOSS_SELECT
FORWARD_RETURNS_SQL = CLEAN_BARS_CTE + "\n" + FORWARD_RETURNS_SELECT
DIRECTION_LABELS_SQL = CLEAN_BARS_CTE + "\n" + DIRECTION_LABELS_SELECT
BOLLINGER_PCT_SQL = CLEAN_BARS_CTE + "\n" + BOLLINGER_PCT_SELECT
COMMODITY_CHANNEL_INDEX_SQL = CLEAN_BARS_CTE + "\n" + COMMODITY_CHANNEL_INDEX_SELECT
