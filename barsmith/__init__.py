"""barsmith: equity signal research and portfolio decisions as Spark jobs.

The package turns raw market-data deliveries, company profiles, a broker's
asset list, quote snapshots, accounts, holdings and order updates into
clean tables, technical indicators, explainable scorecards, signal studies,
a direction model with a fee-aware strategy ledger, a liquidity-screened
watchlist and risk-gated portfolio decisions with an audit log.

Every job is a ``DataFrame -> DataFrame`` function that works across all
symbols and accounts at once.  Nothing is collected to the driver and no
orders are sent: the engine reads and writes tables only.
"""

__all__ = ["config", "schemas", "session"]
