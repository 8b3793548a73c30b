"""Company profiles: each symbol's latest fetch as of a decision day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_AS_OF
from barsmith.functions.columns import nan_to_null

METRICS = ("trailing_pe", "forward_pe", "profit_margins", "return_on_equity",
           "revenue_growth", "debt_to_equity", "free_cashflow")
PROFILE_COLUMNS = ("fetched_at", "short_name", "quote_type", *METRICS)


def end_of_day(day: dt.date) -> F.Column:
    """The first instant after ``day`` in UTC."""
    return F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(),
                                     tzinfo=dt.timezone.utc))


def latest_profiles(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per symbol: its fetch with the greatest fetched_at up to the end of as_of.

    Values stay as fetched (a NULL metric is not filled from an older fetch);
    NaN becomes NULL; names keep their case and blanks.  Exact repeats of a
    fetch are copies, so picking by fetched_at is deterministic.
    """
    rows = raw.where(F.col("fetched_at") < end_of_day(as_of)).select(
        "symbol", "fetched_at", "short_name", "quote_type",
        *[nan_to_null(m).alias(m) for m in METRICS])
    newest = F.max_by(F.struct(*PROFILE_COLUMNS), "fetched_at")
    return (rows.groupBy("symbol").agg(newest.alias("p"))
            .select("symbol", *[F.col(f"p.{c}").alias(c) for c in PROFILE_COLUMNS]))


# DuckDB statement of the same result over the raw table registered as a view
# named fundamentals (decision day 2026-01-02).  Tests compare the job with it.
LATEST_PROFILES_CTE = """
WITH fetches AS (
  SELECT DISTINCT symbol, fetched_at, short_name, quote_type,
    """ + ",\n    ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in METRICS) + """
  FROM fundamentals WHERE fetched_at < TIMESTAMPTZ '2026-01-03 00:00:00+00'
), profiles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) AS rn FROM fetches)
  WHERE rn = 1
)"""

LATEST_PROFILES_SQL = LATEST_PROFILES_CTE + "\nSELECT * FROM profiles"
