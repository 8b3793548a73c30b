"""Universe selection on assets, snapshots and documents built here.

Asset names, symbols and documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from barsmith.config import UniverseParams
from barsmith.operators import universe
from barsmith.schemas import ASSETS, SNAPSHOTS, UNIVERSE_FILES
from barsmith.sources import universe_files

UTC = dt.timezone.utc


def asset(symbol, name, status="active", cls="us_equity", tradable=True, fractionable=True):
    return (symbol, f"id-{symbol}", name, cls, "NASDAQ", status, tradable, fractionable, True)


def test_eligible_assets_rules(spark):
    rows = [asset("ABCD", "Plain Holdings Inc"), asset("ABC.B", "Class B Co"),
            asset("AB1", "Digit Co"), asset("ABCDEF", "Six Letters Co"),
            asset("BTC/USD", None, cls="crypto"), asset("NONAM", None),
            asset("NFLX", "Netflix Inc"),                 # contains 'ETF' as a substring
            asset("SPYX", "sample index fund"), asset("LOWR", "Bullseye Ltd"),
            asset("INAC", "Quiet Co", status="inactive"), asset("NOTR", "Rigid Co", tradable=False),
            asset("NOFR", "Whole Co", fractionable=False), asset("Äbc", "Umlaut Co")]
    got = {r.symbol for r in universe.eligible_assets(spark.createDataFrame(rows, ASSETS)).collect()}
    assert got == {"ABCD", "NONAM", "Äbc"}


def snap(symbol, taken, daily, prev):
    def bar(v):
        if v is None:
            return None
        close, volume = v
        return (taken, close, close, close, close, volume)
    return (symbol, taken, bar(daily), bar(prev))


def test_dollar_volume_falls_back_to_whole_previous_bar(spark):
    day = dt.datetime(2025, 12, 31, 21, tzinfo=UTC)
    later = day + dt.timedelta(hours=1)
    rows = [snap("AAAA", day, (10.0, 100.0), None),
            snap("AAAA", later, None, (20.0, 50.0)),          # newest of the day: previous bar
            snap("BBBB", day, (10.0, None), (30.0, 10.0)),   # today's bar kept whole: no volume
            snap("CCCC", day, (4.99, 1000.0), None),          # penny stock
            snap("DDDD", day, None, None)]
    eligible = spark.createDataFrame([("AAAA", "A"), ("BBBB", "B"), ("CCCC", "C"), ("DDDD", "D")],
                                     "symbol string, name string")
    got = universe.snapshot_dollar_volume(spark.createDataFrame(rows, SNAPSHOTS), eligible).collect()
    assert [(r.symbol, r.dollar_volume, r.source) for r in got] == [("AAAA", 1000.0, "previous")]


def test_liquidity_rank_and_screen_fallback(spark):
    d = dt.date(2025, 12, 31)
    rows = [(f"S{k:03d}", d, 10.0, 1.0, float(1000 - k // 2), "daily") for k in range(6)]
    dv = spark.createDataFrame(rows, "symbol string, snapshot_date date, close double, "
                                     "volume double, dollar_volume double, source string")
    ranked = universe.daily_liquidity_rank(dv, k=4).orderBy("rank").collect()
    assert [r.symbol for r in ranked] == ["S001", "S000", "S003", "S002"]  # ties: greater first
    assert universe.daily_liquidity_rank(dv, k=7).count() == 0
    snaps = spark.createDataFrame([("S000", dt.datetime(2025, 12, 31, 21, tzinfo=UTC), None,
                                    None)], SNAPSHOTS)
    params = UniverseParams(top_k=7, fallback=("MSFT", "AAPL", "MSFT"))
    screen = universe.liquidity_screen(spark, universe.daily_liquidity_rank(dv, k=7), snaps,
                                       dt.date(2026, 1, 2), params).collect()
    assert [(r.tier, r.position, r.symbol) for r in screen] == [("fixed", 1, "MSFT"),
                                                               ("fixed", 2, "AAPL")]


def test_liquidity_cache_reused(spark, tmp_path):
    d = dt.date(2025, 12, 31)
    dv = spark.createDataFrame([(f"S{k}", d, 1.0, 1.0, float(k), "daily") for k in range(3)],
                               "symbol string, snapshot_date date, close double, volume double, "
                               "dollar_volume double, source string")
    snaps = spark.createDataFrame([("S1", dt.datetime(2025, 12, 31, 21, tzinfo=UTC), None, None)],
                                  SNAPSHOTS)
    params = UniverseParams(top_k=3)
    cache = str(tmp_path / "cache")
    first = universe.liquidity_screen(spark, universe.daily_liquidity_rank(dv, 3), snaps,
                                      dt.date(2026, 1, 2), params, cache).collect()
    empty = dv.limit(0)
    again = universe.liquidity_screen(spark, universe.daily_liquidity_rank(empty, 3), snaps,
                                      dt.date(2026, 1, 2), params, cache).collect()
    assert [r.symbol for r in first] == ["S2", "S1", "S0"]
    assert sorted((r.position, r.symbol) for r in again) == [(1, "S2"), (2, "S1"), (3, "S0")]


def doc(path, rank, modified, content):
    return (path, rank, modified, content)


def test_parse_and_select_thematic(spark):
    def t(y, m, d, h=12):
        return dt.datetime(y, m, d, h, tzinfo=UTC)

    good = '{"all_tickers": ["NVDA", "AMD", "NVDA"], "generated_at": "2025-12-20"}'
    files = [
        doc("/o/1.json", 1, t(2025, 12, 30), '{"all_tickers": [], "generated_at": "2025-12-29"}'),
        doc("/o/0.json", 1, t(2025, 12, 1), good),                # older override, not visible
        doc("/l/1.json", 2, t(2025, 12, 31), '{"all_tickers": ["X"], "gene'),   # truncated
        doc("/s/1.json", 3, t(2025, 12, 21), good),
        doc("/s/2.json", 3, t(2026, 1, 3, 0), '{"all_tickers": ["LATE"], '
                                              '"generated_at": "2026-01-03"}'),  # after the day
        doc("/s/3.json", 3, t(2025, 11, 1), '[1, 2]'),
        doc("/s/4.json", 3, t(2025, 11, 2), '{"all_tickers": ["A"], "generated_at": "20251301"}'),
    ]
    parsed = universe_files.parse_universe_files(spark.createDataFrame(files, UNIVERSE_FILES))
    status = {r.path: (r.status, r.ticker_count) for r in parsed.collect()}
    assert status["/o/1.json"] == ("empty", 0)
    assert status["/l/1.json"] == ("corrupt", None)
    assert status["/s/3.json"] == ("corrupt", None)
    assert status["/s/4.json"] == ("corrupt", None)
    assert status["/s/1.json"] == ("ok", 3)
    days = universe_files.decision_days(spark, [dt.date(2026, 1, 2), dt.date(2026, 1, 20),
                                                dt.date(2025, 11, 15)])
    chosen = {r.as_of: r for r in universe_files.select_thematic_universe(parsed, days).collect()}
    fresh = chosen[dt.date(2026, 1, 2)]
    assert (fresh.outcome, fresh.path, fresh.age_days, fresh.symbols) == \
        ("fresh", "/s/1.json", 13, ["NVDA", "AMD"])
    # On Jan 20 the late snapshot is visible and chosen; its date makes it fresh.
    assert chosen[dt.date(2026, 1, 20)].path == "/s/2.json"
    assert chosen[dt.date(2025, 11, 15)].outcome == "none"


def test_tiered_watchlist_keeps_one_tier(spark):
    day = dt.date(2026, 1, 2)
    thematic = spark.createDataFrame([(day, "fresh", ["B", "A", "B", "C"])],
                                     "as_of date, outcome string, symbols array<string>")
    liquidity = spark.createDataFrame([(day, "liquidity", 1, "Z")],
                                      "as_of date, tier string, position int, symbol string")
    got = universe.tiered_watchlist(thematic, liquidity).orderBy("position").collect()
    assert [(r.tier, r.position, r.symbol) for r in got] == [("thematic", 1, "B"),
                                                            ("thematic", 2, "A"),
                                                            ("thematic", 3, "C")]
    stale = spark.createDataFrame([(day, "stale", None)],
                                  "as_of date, outcome string, symbols array<string>")
    got = universe.tiered_watchlist(stale, liquidity).collect()
    assert [(r.tier, r.symbol) for r in got] == [("liquidity", "Z")]


def test_select_thematic_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2025, 12, 1, tzinfo=UTC)
    contents = ['{"all_tickers": ["A%d"], "generated_at": "2025-12-%02d"}',
                '{"all_tickers": [], "generated_at": "2025-12-01"}', "not json"]
    files = []
    for k in range(300):
        # Most files go to one source; several share an instant, some sit on midnight.
        rank = 1 if rng.random() < 0.7 else rng.choice([2, 3])
        minutes = rng.choice([0, 24 * 60]) * rng.randint(0, 40) if k % 9 == 0 \
            else rng.randint(0, 40 * 24 * 60)
        modified = base + dt.timedelta(minutes=minutes)
        kind = rng.random()
        text = (contents[0] % (k, rng.randint(1, 28)) if kind < 0.7
                else contents[1] if kind < 0.85 else contents[2])
        files.append(doc(f"/src{rank}/{k:03d}.json", rank, modified, text))
    parsed = universe_files.parse_universe_files(spark.createDataFrame(files, UNIVERSE_FILES))
    status = {r.path: r.status for r in parsed.collect()}
    days = [dt.date(2025, 11, 30) + dt.timedelta(days=d) for d in range(0, 45, 2)]
    got = {r.as_of: r.path for r in universe_files.select_thematic_universe(
        parsed, universe_files.decision_days(spark, days)).collect()}
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=UTC)
        chosen = None
        for rank in (1, 2, 3):
            seen = [(m, p) for p, r, m, _ in files if r == rank and m < end]
            if seen and status[max(seen)[1]] == "ok":
                chosen = max(seen)[1]
                break
        assert got[day] == chosen, day


def test_restrict_universe_reports_missing_symbols(spark):
    from barsmith.sources import bars
    series = spark.createDataFrame(
        [("AAA", dt.date(2025, 1, d), 1.0, 1.0, 1.0, 1.0, 10.0) for d in range(1, 6)]
        + [("BBB", dt.date(2025, 1, 1), 2.0, 2.0, 2.0, 2.0, 20.0)],
        "symbol string, trade_date date, open double, high double, low double, close double, "
        "volume double")
    listed = spark.createDataFrame([("AAA",), ("CCC",), (None,), ("AAA",)], "symbol string")
    got = {r.symbol: (r.n_bars, r.status) for r in bars.restrict_universe(series, listed).collect()}
    assert got == {"AAA": (5, "kept"), "CCC": (0, "skipped")}


def test_text_around_a_document_makes_it_corrupt(spark):
    good = '{"all_tickers": ["A"], "generated_at": "2025-12-20"}'
    contents = [good, f" {good}\n", f"{good} trailing", f"{good} {good}", f"{good},{good}", f"{good}]", good + "}"]
    files = [doc(str(n), 1, dt.datetime(2025, 1, 1, tzinfo=UTC), c) for n, c in enumerate(contents)]
    parsed = universe_files.parse_universe_files(spark.createDataFrame(files, UNIVERSE_FILES))
    assert [r.status for r in parsed.orderBy("path").collect()] == ["ok"] * 2 + ["corrupt"] * 5
