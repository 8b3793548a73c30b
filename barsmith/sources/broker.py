"""Broker records: accounts, holdings and the order-update feed.

Money arrives as decimal text and is parsed into doubles.  The order feed
re-delivers rows and delivers late, so the current state of an order is
resolved from its events, never from arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.config import DEFAULT_AS_OF
from barsmith.functions.columns import decimal_text

# Order of an order's events at an equal event time: later stages win.
EVENT_STAGE = {"new": 0, "partial_fill": 1, "fill": 2, "canceled": 2, "rejected": 2, "expired": 2}


def parse_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "account_number", "status", "currency",
                           decimal_text("equity").alias("equity"),
                           decimal_text("cash").alias("cash"), "updated_at")


def participating_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts that take part in a decision cycle: active with positive equity."""
    parsed = parse_accounts(accounts)
    return parsed.where((F.col("status") == "ACTIVE") & (F.col("equity") > 0))


def parse_positions(positions: DataFrame) -> DataFrame:
    return positions.select(
        "account_id", "symbol",
        *[decimal_text(c).alias(c) for c in ("qty", "avg_entry_price", "current_price",
                                             "market_value", "cost_basis", "unrealized_pl",
                                             "unrealized_plpc")],
        "side", "asset_class").dropDuplicates(["account_id", "symbol"])


def _stage(event: F.Column) -> F.Column:
    stages = F.create_map(*[F.lit(x) for kv in EVENT_STAGE.items() for x in kv])
    return F.coalesce(F.try_element_at(stages, event), F.lit(-1))


def order_events(updates: DataFrame) -> DataFrame:
    """Each update as an order with a history of one event, without its arrival time."""
    event = F.struct("event_at", _stage(F.col("event")).alias("stage"), "event", "account_id", "symbol",
                     "side", "submitted_at", "status", decimal_text("filled_qty").alias("filled_qty"))
    return updates.select("order_id", F.array(event).alias("history"))


def merged_histories(orders: DataFrame) -> DataFrame:
    """One row per order with its different events, the latest last.

    Latest = greatest event_at, then the later stage.  Repeated events are
    dropped before the shuffle, so replaying rows changes nothing and an order
    repeated across a large share of the feed never lands whole in one task.
    """
    return (orders.select("order_id", F.explode("history").alias("event"))
            .groupBy("order_id").agg(F.sort_array(F.collect_set("event")).alias("history")))


def order_states(orders: DataFrame) -> DataFrame:
    """The state of each order after the last event of its merged history."""
    latest = F.element_at("history", -1)
    return orders.select(
        "order_id", *[latest[c].alias(c) for c in ("account_id", "symbol", "side", "submitted_at",
                                                   "status")],
        latest["event_at"].alias("last_event_at"), F.size("history").alias("events"),
        F.array_max(F.transform("history", lambda e: e["filled_qty"])).alias("filled_qty"))


def order_status_current(updates: DataFrame) -> DataFrame:
    """One row per order of a feed: its state after the latest event."""
    return order_states(merged_histories(order_events(updates)))


def day_bounds(day: dt.date) -> tuple[F.Column, F.Column]:
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    return F.lit(start), F.lit(start + dt.timedelta(days=1))


def buys_today(accounts: DataFrame, updates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account: distinct buy orders submitted on ``as_of`` (UTC), any status."""
    lo, hi = day_bounds(as_of)
    buys = (updates.where((F.col("side") == "buy") & (F.col("submitted_at") >= lo)
                          & (F.col("submitted_at") < hi))
            .select("account_id", "order_id").distinct()
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
    return (accounts.select("account_id").join(buys, "account_id", "left")
            .select("account_id", F.coalesce("n", F.lit(0)).cast("int").alias("buys_today")))


# DuckDB statements of the same results over the raw tables registered as
# views (accounts, order_updates; decision day 2026-01-02).
BUYS_TODAY_SQL = """
SELECT a.account_id, CAST(coalesce(b.n, 0) AS INTEGER) AS buys_today
FROM accounts a LEFT JOIN (
  SELECT account_id, count(DISTINCT order_id) AS n FROM order_updates
  WHERE side = 'buy' AND submitted_at >= TIMESTAMPTZ '2026-01-02 00:00:00+00'
    AND submitted_at < TIMESTAMPTZ '2026-01-03 00:00:00+00'
  GROUP BY account_id) b USING (account_id)"""

ORDER_STATUS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (order_id, event, event_at) *,
    CASE event WHEN 'new' THEN 0 WHEN 'partial_fill' THEN 1
               WHEN 'fill' THEN 2 WHEN 'canceled' THEN 2 WHEN 'rejected' THEN 2
               WHEN 'expired' THEN 2 ELSE -1 END AS stage
  FROM order_updates
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC, stage DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY order_id) AS INTEGER) AS events,
         max(TRY_CAST(trim(filled_qty) AS DOUBLE)) OVER (PARTITION BY order_id) AS max_filled
  FROM events
)
SELECT order_id, account_id, symbol, side, submitted_at, status, event_at AS last_event_at,
       events, max_filled AS filled_qty
FROM ranked WHERE rn = 1"""
