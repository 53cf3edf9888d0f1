"""Tests for price analytics SQL cannot express, using reference code and synthetic events."""

import random
import statistics
from collections import defaultdict

import pytest

from tests.builders import day, frame, series
from tests.compare import assert_same_rows, to_records, values
from tickerlake.operators import correlations, recurrences, splits
from tickerlake.queries import prices
from tickerlake.queries.shared_sql import PRICED_BARS_CTE
from tickerlake.sources.inputs import read_input


def group_by_symbol(table):
    groups = defaultdict(list)
    for row in sorted(to_records(table), key=lambda row: row["trade_date"]):
        groups[row["symbol"]].append(row)
    return groups


def test_exponential_indicators(spark, inputs, sql):
    expected = []
    bars = sql(
        inputs,
        f"WITH {PRICED_BARS_CTE} SELECT symbol, trade_date, close FROM priced_bars",
    )
    for rows in group_by_symbol(bars).values():
        fast_ema = slow_ema = prev_close = rows[0]["close"]
        gain = loss = 0.0
        for row_number, row in enumerate(rows, 1):
            change = row["close"] - prev_close
            prev_close = row["close"]
            fast_ema += (row["close"] - fast_ema) * 2 / 13
            slow_ema += (row["close"] - slow_ema) * 2 / 27
            decay = 1 if row_number <= 15 else 13 / 14
            gain = decay * gain + max(change, 0) / 14
            loss = decay * loss + max(-change, 0) / 14
            rsi = (
                100 * gain / (gain + loss) if row_number >= 15 and gain + loss else None
            )
            expected.append(
                {**row, "ema_12": fast_ema, "ema_26": slow_ema, "rsi_14": rsi}
            )
    assert_same_rows(prices.exponential_indicators(spark, inputs), expected)


def test_clipped_volume_baseline(spark, inputs, sql):
    expected = []
    bars = sql(inputs, f"WITH {PRICED_BARS_CTE} FROM current_bars WHERE volume > 0")
    for symbol, rows in group_by_symbol(bars).items():
        volumes, rounds = [row["volume"] for row in rows], 0
        while True:
            mean, stddev = statistics.fmean(volumes), (
                statistics.stdev(volumes) if volumes[1:] else None
            )
            inliers = [
                volume for volume in volumes if abs(volume - mean) <= 3 * (stddev or 0)
            ]
            if inliers == volumes:
                break
            volumes, rounds = inliers, rounds + 1
        counts = {
            "symbol": symbol,
            "days_kept": len(volumes),
            "days_removed": len(rows) - len(volumes),
        }
        expected.append(
            {**counts, "mean_volume": mean, "stddev_volume": stddev, "rounds": rounds}
        )
    assert_same_rows(prices.clipped_volume_baseline(spark, inputs), expected)


def test_sigma_clipping_runs_to_convergence_and_keeps_boundary_values(spark):
    def make_volume_bars(first_id, symbol, volumes):
        bars = series(first_id, symbol, [1.0] * len(volumes))
        return [
            {**row, "volume": volume} for row, volume in zip(bars, volumes, strict=True)
        ]

    rows = make_volume_bars(0, "EDGE", [10] * 17 + [7, 13])
    rows += make_volume_bars(
        100, "LADDER", [1] * 300 + [4**power for power in range(1, 31)]
    )
    baseline = recurrences.compute_clipped_volume_baseline(
        frame(spark, "quote_history", rows)
    )
    assert values(baseline, "symbol", "days_kept", "rounds") == [
        ("EDGE", 19, 0),
        ("LADDER", 300, 15),
    ]


def test_correlations_match_sql_when_industry_spans_multiple_tiles(spark, inputs, sql):
    tables = (
        read_input(spark, inputs, name) for name in ("quote_history", "watchlist")
    )
    tiled = correlations.compute_peer_correlations(*tables, tile_size=2)
    assert_same_rows(tiled, sql(inputs, prices.PEER_CORRELATIONS_SQL))


def test_split_adjustment_reverses_synthetic_splits(spark):
    rng, true_closes = random.Random(1), [20.0]
    for _ in range(99):
        true_closes.append(true_closes[-1] * rng.uniform(0.98, 1.02))
    factors = [3 * 0.1 * 2] * 20 + [0.1 * 2] * 30 + [2] * 25 + [1] * 25
    closes = [
        close * factor for close, factor in zip(true_closes, factors, strict=True)
    ]
    closes[19] = closes[51] = true_closes[19] = true_closes[51] = None
    history = frame(spark, "quote_history", series(1, "A", closes) * 2)
    adjusted = group_by_symbol(splits.adjust_prices_for_splits(history))["A"]
    assert [row["adjusted_close"] for row in adjusted] == pytest.approx(true_closes)
    assert [row["adjusted_volume"] for row in adjusted] == pytest.approx(
        [100 * f for f in factors]
    )
    assert {
        row["trade_date"]: row["split_ratio"] for row in adjusted if row["split_ratio"]
    } == {
        day("2025-01-21"): 3,
        day("2025-02-20"): 0.1,
        day("2025-03-17"): 2,
    }


def test_split_detection_ignores_bad_ticks_crashes_and_unconfirmed_gaps(spark):
    crash = series(100, "CRASH", [10.0] * 5 + [5.0] * 5)
    crash[5]["open"] = 10.0
    rows = crash + series(
        200, "GLITCH", [10.0] * 5 + [100.0] + [10.0] * 5 + [0.0, 10.0]
    )
    rows += series(300, "LATEST", [10.0] * 5 + [5.0])
    adjusted = splits.adjust_prices_for_splits(frame(spark, "quote_history", rows))
    assert values(adjusted, "split_ratio", "adjustment") == [(None, 1.0)] * len(rows)
