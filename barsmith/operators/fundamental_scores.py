"""Fundamental scoring rules over a symbol's latest profile.

Each rule returns an integer in -2..+2; a missing input scores 0.  The
subtotal is sum(score * weight) / sum(2 * weight) * 100.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.config import FUND_WEIGHTS, FundamentalWeights
from barsmith.operators.signals import weighted_score
from barsmith.sources.fundamentals import LATEST_PROFILES_CTE

FUNDAMENTAL_SIGNALS = ("valuation", "profitability", "growth", "balance")


def valuation_score(trailing_pe: Column, forward_pe: Column) -> Column:
    """Cheap on forward earnings or below 15x trailing: +1; above 40x: -1."""
    return (F.when(trailing_pe.isNull() | (trailing_pe <= 0), 0)
            .when((forward_pe > 0) & (forward_pe < trailing_pe * 0.7), 1)
            .when(trailing_pe < 15, 1)
            .when(trailing_pe > 40, -1)
            .otherwise(0)).cast("int")


def _clamp(x: Column, lo: int = -2, hi: int = 2) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi)).cast("int")


def profitability_score(margin: Column, roe: Column) -> Column:
    """Margin above 15% +1 / below 2% -1, plus ROE above 15% +1 / below 5% -1."""
    m = F.when(margin > 0.15, 1).when(margin < 0.02, -1).otherwise(0)
    r = F.when(roe > 0.15, 1).when(roe < 0.05, -1).otherwise(0)
    return _clamp(m + r)


def growth_score(revenue_growth: Column) -> Column:
    """Revenue growth above 15% +2, above 5% +1, below -5% -2."""
    return (F.when(revenue_growth > 0.15, 2).when(revenue_growth > 0.05, 1)
            .when(revenue_growth < -0.05, -2).otherwise(0)).cast("int")


def balance_score(debt_to_equity: Column, free_cashflow: Column) -> Column:
    """Debt/equity (percent) above 150 -1 / below 50 +1, plus the sign of free cash flow."""
    d = F.when(debt_to_equity > 150, -1).when(debt_to_equity < 50, 1).otherwise(0)
    f = F.when(free_cashflow > 0, 1).when(free_cashflow <= 0, -1).otherwise(0)
    return _clamp(d + f)


def fund_weight_map(w: FundamentalWeights = FUND_WEIGHTS) -> dict[str, float]:
    return {"valuation": w.valuation, "profitability": w.profitability,
            "growth": w.growth, "balance": w.balance}


def fundamental_scores(profiles: DataFrame,
                       weights: FundamentalWeights = FUND_WEIGHTS,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Per symbol: the four rule scores and their weighted subtotal."""
    scored = profiles.select(
        "symbol", *keep,
        valuation_score(F.col("trailing_pe"), F.col("forward_pe")).alias("valuation"),
        profitability_score(F.col("profit_margins"), F.col("return_on_equity"))
        .alias("profitability"),
        growth_score(F.col("revenue_growth")).alias("growth"),
        balance_score(F.col("debt_to_equity"), F.col("free_cashflow")).alias("balance"))
    parts = {name: F.col(name) for name in FUNDAMENTAL_SIGNALS}
    return scored.withColumn("fund_score", weighted_score(parts, fund_weight_map(weights)))


# DuckDB statement of the same result (see barsmith.sources.fundamentals).
FUNDAMENTAL_SCORES_SQL = LATEST_PROFILES_CTE + """
, scored AS (
  SELECT symbol,
    CAST(CASE WHEN trailing_pe IS NULL OR trailing_pe <= 0 THEN 0
              WHEN forward_pe > 0 AND forward_pe < trailing_pe * 0.7 THEN 1
              WHEN trailing_pe < 15 THEN 1 WHEN trailing_pe > 40 THEN -1 ELSE 0 END AS INTEGER)
      AS valuation,
    CAST(least(greatest(
      (CASE WHEN profit_margins > 0.15 THEN 1 WHEN profit_margins < 0.02 THEN -1 ELSE 0 END)
      + (CASE WHEN return_on_equity > 0.15 THEN 1 WHEN return_on_equity < 0.05 THEN -1 ELSE 0 END),
      -2), 2) AS INTEGER) AS profitability,
    CAST(CASE WHEN revenue_growth > 0.15 THEN 2 WHEN revenue_growth > 0.05 THEN 1
              WHEN revenue_growth < -0.05 THEN -2 ELSE 0 END AS INTEGER) AS growth,
    CAST(least(greatest(
      (CASE WHEN debt_to_equity > 150 THEN -1 WHEN debt_to_equity < 50 THEN 1 ELSE 0 END)
      + (CASE WHEN free_cashflow > 0 THEN 1 WHEN free_cashflow <= 0 THEN -1 ELSE 0 END),
      -2), 2) AS INTEGER) AS balance
  FROM profiles)
SELECT *, (valuation * 1.5 + profitability * 1.5 + growth * 1.5 + balance * 1.0) / 11.0 * 100.0
          AS fund_score
FROM scored"""
