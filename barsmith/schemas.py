"""Declared schemas of the raw input tables.

Inputs are always read with these schemas, never inferred, so a changed
upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType,
                               IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, nullable) for name, typ, nullable in fields])


D, S, T, L, B = DoubleType(), StringType(), TimestampType(), LongType(), BooleanType()

DAILY_BARS = _s(("symbol", S, False), ("trade_date", DateType(), False),
                ("open", D, True), ("high", D, True), ("low", D, True),
                ("close", D, True), ("volume", D, True), ("received_at", T, False))

# The published clean bars table: newest delivery per (symbol, trade_date).
CLEAN_BARS = _s(("symbol", S, False), ("trade_date", DateType(), False),
                ("open", D, True), ("high", D, True), ("low", D, True),
                ("close", D, True), ("volume", D, True), ("received_at", T, False),
                ("deliveries", IntegerType(), False))

FUNDAMENTALS = _s(("symbol", S, False), ("fetched_at", T, False),
                  ("short_name", S, True), ("quote_type", S, True),
                  ("trailing_pe", D, True), ("forward_pe", D, True),
                  ("profit_margins", D, True), ("return_on_equity", D, True),
                  ("revenue_growth", D, True), ("debt_to_equity", D, True),
                  ("free_cashflow", D, True))

ASSETS = _s(("symbol", S, False), ("asset_id", S, False), ("name", S, True),
            ("asset_class", S, False), ("exchange", S, False), ("status", S, False),
            ("tradable", B, False), ("fractionable", B, False), ("shortable", B, False))

SNAPSHOT_BAR = _s(("bar_time", T, True), ("open", D, True), ("high", D, True),
                  ("low", D, True), ("close", D, True), ("volume", D, True))

SNAPSHOTS = _s(("symbol", S, False), ("taken_at", T, False),
               ("daily_bar", SNAPSHOT_BAR, True), ("previous_daily_bar", SNAPSHOT_BAR, True))

ACCOUNTS = _s(("account_id", L, False), ("account_number", S, False), ("status", S, False),
              ("currency", S, False), ("equity", S, True), ("cash", S, True),
              ("buying_power", S, True), ("last_equity", S, True), ("updated_at", T, True))

POSITIONS = _s(("account_id", L, False), ("symbol", S, False), ("qty", S, True),
               ("avg_entry_price", S, True), ("current_price", S, True),
               ("market_value", S, True), ("cost_basis", S, True),
               ("unrealized_pl", S, True), ("unrealized_plpc", S, True),
               ("side", S, True), ("asset_class", S, True))

ORDER_UPDATES = _s(("order_id", L, False), ("client_order_id", S, False),
                   ("account_id", L, False), ("symbol", S, False), ("side", S, False),
                   ("order_type", S, False), ("time_in_force", S, False),
                   ("qty", S, True), ("notional", S, True), ("event", S, False),
                   ("status", S, False), ("filled_qty", S, True),
                   ("filled_avg_price", S, True), ("submitted_at", T, False),
                   ("event_at", T, False), ("received_at", T, False))

UNIVERSE_FILES = _s(("path", S, False), ("source_rank", IntegerType(), False),
                    ("modified_at", T, False), ("content", S, True))

TABLES = {
    "daily_bars": DAILY_BARS,
    "fundamentals": FUNDAMENTALS,
    "assets": ASSETS,
    "snapshots": SNAPSHOTS,
    "accounts": ACCOUNTS,
    "positions": POSITIONS,
    "order_updates": ORDER_UPDATES,
    "universe_files": UNIVERSE_FILES,
}
