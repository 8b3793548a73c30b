"""Parameters of the scoring rules, studies and risk gates.

Every job takes these as arguments with the defaults below, so a study can
be re-run with other settings without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Decision day of the daily cycle and of the scorecards.
DEFAULT_AS_OF = dt.date(2026, 1, 2)

# Model study range: start inclusive, end exclusive.
DEFAULT_STUDY_START = dt.date(2022, 1, 1)
DEFAULT_STUDY_END = dt.date(2025, 1, 1)

# Last-resort watchlist of the decision cycle, in priority order.
FALLBACK_WATCHLIST = ("AAPL", "MSFT", "NVDA", "GOOGL", "AMZN",
                      "META", "JPM", "V", "XOM", "WMT")

# Upper-case substrings that mark an asset name as a fund-like product.
FUND_NAME_WORDS = ("ETF", "ETN", "FUND", "TRUST", "SHARES", "INDEX", "BULL", "BEAR")


@dataclass(frozen=True)
class TechnicalWeights:
    """Weights of the technical signals in the 0-100 technical score."""
    trend: float = 2.0
    rsi: float = 1.0
    macd: float = 1.0
    volume: float = 1.5
    volatility: float = 0.0


@dataclass(frozen=True)
class FundamentalWeights:
    """Weights of the fundamental signals in the 0-100 fundamental score."""
    valuation: float = 1.5
    profitability: float = 1.5
    growth: float = 1.5
    balance: float = 1.0


@dataclass(frozen=True)
class StudyParams:
    """Settings of the factor studies."""
    min_bars: int = 300
    warmup: int = 60
    stride: int = 5
    horizon: int = 20
    ic_horizons: tuple[int, ...] = (5, 20, 60)
    min_bucket: int = 30          # both end buckets need more than this
    significance_t: float = 2.0


@dataclass(frozen=True)
class RiskRules:
    """Risk gates of the decision cycle."""
    buy_threshold: float = 30.0
    sell_threshold: float = 0.0
    stop_loss: float = 0.08
    entry_size: float = 0.10
    max_position: float = 0.15
    max_exposure: float = 0.80
    cash_buffer: float = 0.95
    max_new_buys_a_day: int = 2
    min_order: float = 100.0
    tech_weight: float = 0.4
    fund_weight: float = 0.6


@dataclass(frozen=True)
class UniverseParams:
    """Settings of the universe selection."""
    top_k: int = 100
    min_price: float = 5.0
    max_age_days: int = 21
    lookback_days: int = 310
    fallback: tuple[str, ...] = field(default=FALLBACK_WATCHLIST)


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree direction model settings."""
    max_rounds: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_fraction: float = 0.8
    seed: int = 42
    patience: int = 30
    train_ratio: float = 0.6
    validation_ratio: float = 0.2
    fee_rate: float = 0.001
    periods_per_year: int = 252


TECH_WEIGHTS = TechnicalWeights()
FUND_WEIGHTS = FundamentalWeights()
STUDY = StudyParams()
RISK = RiskRules()
UNIVERSE = UniverseParams()
MODEL = ModelParams()
