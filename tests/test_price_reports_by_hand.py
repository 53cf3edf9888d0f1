"""Tests for the quote history reports, using hand-computed expected results."""

import math
from datetime import timedelta
from itertools import accumulate

from tests.builders import bar, day, payload, make_quote_file, make_raw_bar, series
from tickerlake.queries import prices, quote_quality

BENCHMARK = "ZUQVX3.SA"
EARLIER = day("2025-01-01")


def make_watchlist(*symbols, **fields):
    return [{"symbol": symbol, **fields} for symbol in symbols]


def make_alternating_closes(rate, num_returns):
    """Build closing prices whose returns alternate between ``rate`` and ``-rate``."""
    factors = (1 + rate * (-1) ** step for step in range(num_returns))
    return list(
        accumulate(factors, lambda close, factor: close * factor, initial=100.0)
    )


def test_latest_bars(expect):
    # The 101st bar falls on 28 November, the inclusive cutoff date.
    history = series(1, "A", [1.0] * 102, start="2025-08-20")
    history += [
        bar(200, "A", "2025-11-28", None),
        bar(201, "A", "2025-11-28", 5.0, ingest_date=EARLIER),
    ]
    history += [bar(202, None, "2025-11-28", 1.0), bar(203, "A", None, 1.0)]
    expected = [
        ("A", "2025-11-28", 1, None, None, None, None, 100),
        ("A", "2025-08-21", 100, 1.0, 1.0, 1.0, 1.0, 100),
    ]
    expect(
        prices.latest_bars,
        expected,
        "recency NOT BETWEEN 2 AND 99",
        quote_history=history,
    )


def test_quote_revision_history(expect):
    versions = [(2, 1.0), (3, 9.0), (3, 1.0), (4, None), (6, None), (7, 1.0)]
    history = [
        bar(i, "A", "2025-01-01", close, ingest_date=day(f"2025-01-0{ingest_day}"))
        for i, (ingest_day, close) in enumerate(versions)
    ]
    expected = [
        ("A", "2025-01-01", 1, *[1.0] * 4, 100, "2025-01-02", "2025-01-04", 2),
        ("A", "2025-01-01", 2, *[None] * 4, 100, "2025-01-04", "2025-01-07", 2),
        ("A", "2025-01-01", 3, *[1.0] * 4, 100, "2025-01-07", None, 1),
    ]
    expect(quote_quality.quote_revision_history, expected, quote_history=history * 2)


def test_symbol_freshness(expect):
    history = [bar(1, "A", "2025-01-01", 1.0), bar(2, "A", "2025-01-09", None)]
    history += [bar(3, "B", "2025-01-02", None), bar(4, None, "2025-01-10", 1.0)]
    raw_payload = payload(
        "a", {"2025-01-03": make_raw_bar("1"), "2025-01-08": make_raw_bar("1")}
    )
    expected = [
        ("A", True, "2025-01-01", 2, "behind"),
        ("B", True, None, None, "never_quoted"),
        ("a", False, "2025-01-08", 0, "current"),
    ]
    expect(
        quote_quality.symbol_freshness,
        expected,
        quote_history=history,
        quote_files=[make_quote_file("A", "2026-01-05", raw_payload)],
        watchlist=make_watchlist("A", "B"),
    )


def test_missing_trading_days(expect):
    trade_days = {"A": (2, 7, 9), "B": (1, 2, 3, 6, 7, 8, 9, 10), None: (4,)}
    history = [
        bar(0, s, f"2025-01-{d:02}", None)
        for s, days in trade_days.items()
        for d in days
    ]
    expected = [
        ("A", "2025-01-03", "2025-01-06", 2),
        ("A", "2025-01-08", "2025-01-08", 1),
    ]
    expect(quote_quality.missing_trading_days, expected, quote_history=history)


def test_quote_refetch_plan(expect):
    def make_closes_with_gap(gap_index):
        return [0.0 if i == gap_index else 1.0 for i in range(102)]

    # The compact output covers the last 100 of the 102 trading days, starting at the third.
    history = series(0, "A", make_closes_with_gap(None)) + series(
        200, "B", make_closes_with_gap(2)
    )
    history += series(400, "C", make_closes_with_gap(1))
    expected = [
        ("A", 0, None, None, "none"),
        ("B", 1, "2025-01-03", 100, "compact"),
        ("C", 1, "2025-01-02", 101, "full"),
        ("D", None, None, None, "full"),
    ]
    watchlist = make_watchlist(*"ABCD")
    expect(
        quote_quality.quote_refetch_plan,
        expected,
        quote_history=history,
        watchlist=watchlist,
    )


def test_suspect_price_ticks(expect):
    history = series(0, "A", [30.0, 3150.0, 32.0])
    history += series(10, "B", [10.0, 2.0, 10.0, 49.0, 10.0, 900.0])
    expected = [
        ("A", "2025-01-02", 3150.0, 30.0, 32.0, 31.5),
        ("B", "2025-01-02", 2.0, 10.0, 10.0, 20.0),
    ]
    expect(quote_quality.suspect_price_ticks, expected, quote_history=history)


def test_weekly_overcount_report(expect):
    history = [bar(1, "A", "2024-01-02", 1.0), *[bar(2, "A", "2024-01-02", 2.0)] * 2]
    history += [
        bar(3, "A", "2024-12-30", 7.0),
        bar(4, "A", "2025-01-02", None, volume=0),
    ]
    expected = [
        ("A", 2024, 1, 4, 2, 400, 200, 3.0, 4.5, 2.0, True),
        ("A", 2025, 1, 1, 1, 0, 0, None, None, None, False),
    ]
    expect(quote_quality.weekly_overcount_report, expected, quote_history=history)


def test_weekly_candles(expect):
    history = [
        bar(1, "A", "2024-12-29", None, volume=None),
        bar(2, "A", "2024-12-30", 4.0, open=None),
        bar(3, "A", "2025-01-02", 99.0),
        bar(4, "A", "2025-01-02", 2.0, low=0.0),
        bar(5, "A", "2025-01-05", None),
    ]
    expected = [
        ("A", 2024, 52, 1, *[None] * 6),
        ("A", 2025, 1, 3, 2.0, 4.0, 0.0, 2.0, 3.0, 300),
    ]
    expect(prices.weekly_candles, expected, quote_history=history)


def test_rolling_price_stats(expect):
    history = series(0, "A", [0.0, math.inf, *[1.0, 2.0] * 25], start="2024-12-30")
    # Ten returns of 1 and ten of -0.5 each deviate from the mean by 0.75.
    volatility = 0.75 * math.sqrt(20 / 19)
    expected = [
        ("A", "2025-01-01", 1.0, None, None, None, None),
        ("A", "2025-01-19", 1.0, -0.5, None, None, None),
        ("A", "2025-01-20", 2.0, 1.0, 1.5, None, None),
        ("A", "2025-01-21", 1.0, -0.5, 1.5, None, volatility),
        ("A", "2025-02-18", 1.0, -0.5, 1.5, None, volatility),
        ("A", "2025-02-19", 2.0, 1.0, 1.5, 1.5, volatility),
    ]
    where = "dayofyear(trade_date) IN (1, 19, 20, 21, 49, 50, 365, 366)"
    expect(prices.rolling_price_stats, expected, where, quote_history=history)


def test_max_drawdown(expect):
    history = series(0, "A", [10.0, 10.0, 5.0, 0.0, 10.0, 20.0, 10.0])
    history += series(10, "B", [4.0, 3.0]) + series(20, "C", [1.0, 1.0, 2.0])
    expected = [
        ("A", 0.5, "2025-01-02", "2025-01-03", "2025-01-05"),
        ("B", 0.25, "2025-01-01", "2025-01-02", None),
        ("C", 0.0, None, None, None),
    ]
    expect(prices.max_drawdown, expected, quote_history=history)


def test_daily_top_movers(expect):
    closes = {
        **dict.fromkeys("ABCDEFGHIJ", 6.0),
        "K": 6.0 + 1e-10,
        "X": 8.0,
        "Y": 4.0,
        "Z": 1.0,
    }
    history = [
        row
        for symbol, close in closes.items()
        for row in series(0, symbol, [4.0, close])
    ]
    movers = [("gainer", 1, "X", 8.0, 1.0), ("loser", 1, "Z", 1.0, -0.75)]
    movers += [
        ("gainer", rank, symbol, 6.0, 0.5) for rank, symbol in enumerate("ABCDEFGHI", 2)
    ]
    expected = [("2025-01-02", *mover) for mover in movers]
    expect(prices.daily_top_movers, expected, quote_history=history)


def test_market_breadth(expect):
    history = series(0, "A", [2.0, 3.0, 3.0]) + series(10, "B", [2.0, 1.0, 2.0])
    history += [
        bar(20, "C", "2025-01-01", 5.0),
        bar(21, "C", "2025-01-03", 4.0, volume=None),
    ]
    expected = [
        ("2025-01-02", 1, 1, 0, 100, 100, 1, 1),
        ("2025-01-03", 1, 1, 1, 100, 0, 0, 1),
    ]
    expect(prices.market_breadth, expected, quote_history=history)


def test_sector_turnover_rollup(expect):
    history = series(0, "A", [1.0, 2.0]) + [bar(5, "B", "2025-01-31", 3.0, volume=0)]
    history += [
        bar(6, "C", "2025-01-05", 4.0),
        bar(7, "C", "2025-02-05", 4.0, volume=None),
    ]
    watchlist = make_watchlist("A", sector="Bens", industry="Aço") + make_watchlist(
        "B", sector="Bens"
    )
    expected = [
        ("industry", "2025-01-01", "Bens", "Aço", 1, 200, 300.0),
        ("industry", "2025-01-01", "Bens", "unknown", 1, 0, 0.0),
        ("industry", "2025-01-01", "unknown", "unknown", 1, 100, 400.0),
        ("sector", "2025-01-01", "Bens", None, 2, 200, 300.0),
        ("sector", "2025-01-01", "unknown", None, 1, 100, 400.0),
        ("market", "2025-01-01", None, None, 3, 300, 700.0),
    ]
    expect(
        prices.sector_turnover_rollup,
        expected,
        quote_history=history,
        watchlist=watchlist,
    )


def test_benchmark_beta(expect):
    history = series(0, BENCHMARK, make_alternating_closes(0.1, 20)) + series(
        100, "A", make_alternating_closes(-0.2, 25)
    )
    history += series(200, "FLAT", [5.0] * 21) + series(
        300, "SHORT", make_alternating_closes(0.1, 19)
    )
    expected = [
        (BENCHMARK, 2025, 20, 1.0, 1.0),
        ("A", 2025, 20, -2.0, -1.0),
        ("FLAT", 2025, 20, 0.0, None),
    ]
    expect(prices.benchmark_beta, expected, quote_history=history)


def test_peer_correlations(expect):
    history = series(0, "A", make_alternating_closes(0.1, 30)) + series(
        100, "B", make_alternating_closes(-0.3, 30)
    )
    history += series(200, "FLAT", [5.0] * 31) + series(
        300, "ALONE", make_alternating_closes(0.1, 30)
    )
    history += series(
        400, "LATE", make_alternating_closes(0.1, 30), start=str(EARLIER + timedelta(1))
    )
    watchlist = make_watchlist(
        "A", "B", "FLAT", "LATE", industry="Aço"
    ) + make_watchlist("ALONE")
    expected = [
        ("A", "B", "Aço", 30, -1.0),
        ("A", "FLAT", "Aço", 30, None),
        ("B", "FLAT", "Aço", 30, None),
    ]
    expect(
        prices.peer_correlations, expected, quote_history=history, watchlist=watchlist
    )
