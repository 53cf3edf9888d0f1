"""Test API response, bronze file and volume metric reports against hand-computed results."""

import json
from datetime import timedelta

from tests.builders import (
    NOTICE,
    day,
    document,
    make_metric,
    make_news_file,
    payload,
    make_quote_file,
    make_raw_bar,
    make_response,
)
from tickerlake.queries import bronze_quality, ingestion, monitoring

BAR = make_raw_bar("1")
VALID_PAYLOAD = payload("A", {"2026-01-02": BAR, "2026-01-01": None})
# Intentionally truncated JSON.
CORRUPT_PAYLOAD = VALID_PAYLOAD[:-5]
QUOTES, NEWS = "api_acoes", "mongodb_noticias"


def test_ingest_quote_responses(expect):
    series = {
        "2026-01-02": BAR,
        "2026-01-02 17:00:00": BAR,
        "2025-12-30": {},
        "2025-12-01": None,
    }
    responses = [
        *[
            make_response(
                1, "A", "2026-01-05", payload("b", {**series, "2025-02-30": BAR})
            )
        ]
        * 2,
        make_response(2, "A", "2026-01-05", NOTICE),
        make_response(3, "A", "2026-01-05", VALID_PAYLOAD, 400),
        make_response(4, "A", "2026-01-05", "{}"),
    ]
    expected = [
        (1, "A", "2026-01-05", "b", 2, "2025-12-30", "2026-01-02"),
        (2, "A", "2026-01-05", None, 0, None, None),
    ]
    expect(ingestion.ingest_quote_responses, expected, quote_responses=responses)


def test_api_failure_spans(expect):
    responses = [
        make_response(9, "A", "2026-01-05T10:00:00.500", None, None),
        *[make_response(2, "A", "2026-01-05T10:01", NOTICE)] * 2,
        make_response(3, "A", "2026-01-05T10:01", VALID_PAYLOAD),
        make_response(4, "A", "2026-01-05T10:01", VALID_PAYLOAD, 400),
        make_response(5, "a", "2026-01-05T11:00", VALID_PAYLOAD, 399),
    ]
    expected = [
        ("A", 9, "2026-01-05T10:00", "2026-01-05T10:01", 2, "2026-01-05T10:01", 59),
        ("A", 4, "2026-01-05T10:01", "2026-01-05T10:01", 1, None, None),
    ]
    expect(ingestion.api_failure_spans, expected, quote_responses=responses)


def test_snapshots_lost_to_notices(expect):
    responses = [
        make_response(7, "A", "2026-01-05T09:00", payload("A", {})),
        make_response(1, "A", "2026-01-05T10:00", VALID_PAYLOAD),
        make_response(2, "A", "2026-01-05T10:00", NOTICE),
        make_response(3, "A", "2026-01-05T11:00", VALID_PAYLOAD, 500),
        make_response(4, "A", "2026-01-06T10:00", NOTICE),
        make_response(5, "B", "2026-01-05T10:00", NOTICE),
        make_response(6, "B", "2026-01-05T11:00", VALID_PAYLOAD),
    ]
    expected = [
        ("A", "2026-01-05", 2, 1, 2, "restore"),
        ("A", "2026-01-06", 4, None, None, "refetch"),
    ]
    expect(ingestion.snapshots_lost_to_notices, expected, quote_responses=responses)


def test_series_date_coverage(expect):
    files = [
        make_quote_file("A", "2026-01-03", VALID_PAYLOAD),
        make_quote_file("A", "2026-01-04", payload("a", {"2026-01-01": {}})),
        make_quote_file(
            "A", "2026-01-05", payload(None, {"2026-01-01": BAR, "soon": BAR})
        ),
        make_quote_file("A", "2026-01-06", CORRUPT_PAYLOAD),
    ]
    expected = [
        ("2026-01-01", 3, 2, 2, 3),
        ("2026-01-02", 1, 1, 1, 3),
        ("soon", 1, 1, 0, 3),
    ]
    expect(bronze_quality.series_date_coverage, expected, quote_files=files)


def test_number_cleaning_audit(expect):
    series = {
        "a": {
            "1. open": "R$ 1",
            "2. high": 2.5,
            "3. low": "1.2.3",
            **make_raw_bar(None, "9" * 21),
        },
        "b": {
            "1. open": " 1",
            "2. high": "3",
            "3. low": "",
            **make_raw_bar("4", "1.0"),
        },
        "c": None,
    }
    outcomes = [
        ("open", "altered", 2, " 1"),
        ("high", "clean", 2, None),
        ("low", "unreadable", 2, ""),
        ("close", "missing", 1, None),
        ("close", "clean", 1, None),
        ("volume", "unreadable", 1, "9" * 21),
        ("volume", "altered", 1, "1.0"),
    ]
    files = [make_quote_file("A", "2026-01-05", payload("A", series))]
    expected = [("2026-01-05", *outcome) for outcome in outcomes]
    expect(bronze_quality.number_cleaning_audit, expected, quote_files=files)


def test_superseded_snapshots(expect):
    files = [
        make_quote_file(
            "A", "2026-01-03", payload("A", {"2026-01-01": BAR, "2026-01-02": BAR})
        ),
        make_quote_file(
            "A", "2026-01-04", payload("A", {"2026-01-02": BAR, "2026-01-02T1": BAR})
        ),
        make_quote_file("B", "2026-01-04", VALID_PAYLOAD),
        make_quote_file("A", "2026-01-05", payload(None, {"2026-01-01": BAR})),
    ]
    states = [
        (2, 1, "needed"),
        (1, 0, "superseded"),
        (1, 1, "needed"),
        (0, 0, "unusable"),
    ]
    expected = [
        (file["path"], str(file["ingest_date"]), *state)
        for file, state in zip(files, states, strict=True)
    ]
    expect(bronze_quality.superseded_snapshots, expected, quote_files=files)


def test_news_export_changes(expect):
    def make_export(prefix, ingest_date, *news_ids, **fields):
        return make_news_file(
            prefix,
            ingest_date,
            json.dumps([document(n, None, **fields) for n in news_ids]),
        )

    files = [
        make_export("a", "2026-01-01", 1, 2, 2),
        make_export("b", "2026-01-01", 3),
        make_export("a", "2026-01-02", 4, link=None),
        make_export("a", "2026-01-04", 2),
        make_export("a", "2026-01-05", 1, 2),
    ]
    expected = [
        ("Example", "2026-01-01", None, 3, 3, 0, False),
        ("Example", "2026-01-04", "2026-01-01", 1, 0, 2, True),
        ("Example", "2026-01-05", "2026-01-04", 2, 1, 0, False),
    ]
    expect(bronze_quality.news_export_changes, expected, news_files=files)


def test_volume_anomaly_flags(expect):
    def get_sunday(week):
        return str(day("2025-01-05") + timedelta(weeks=week))

    # The baseline counts 9, 9, 9 and 13 have mean 10 and sample standard deviation 2.
    series = {
        "edge": [9, 9, 9, 13, 16],
        "over": [9, 9, 9, 13, 17],
        "long": [500, *[7] * 8, 6],
    }
    rows = [
        make_metric(get_sunday(week), subject, count)
        for subject, counts in series.items()
        for week, count in enumerate(counts)
    ]
    expected = [
        (QUOTES, "edge", get_sunday(3), 13, 3, None, None, "no_baseline"),
        (QUOTES, "edge", get_sunday(4), 16, 4, 10.0, 2.0, "normal"),
        (QUOTES, "over", get_sunday(3), 13, 3, None, None, "no_baseline"),
        (QUOTES, "over", get_sunday(4), 17, 4, 10.0, 2.0, "spike"),
        (QUOTES, "long", get_sunday(9), 6, 8, 7.0, 0.0, "drop"),
    ]
    expect(
        monitoring.volume_anomaly_flags,
        expected,
        where="record_count IN (0, 6, 13, 16, 17)",
        volume_metrics=[*rows, make_metric(get_sunday(4), "edge", 0)],
    )


def test_metric_run_gaps(expect):
    rows = [
        make_metric("2025-01-05", "A", 5),
        make_metric("2025-01-11", "A", 5),
        make_metric("2025-01-12", "A", 6),
    ]
    rows += [make_metric("2025-01-19", "B", 1), make_metric("2025-01-19", "B", 2)]
    expected = [
        (QUOTES, "A", "2025-01-05", 2, "repeated", 5, 5),
        (QUOTES, "A", "2025-01-19", 0, "missing", None, None),
        (QUOTES, "B", "2025-01-19", 2, "conflicting", 1, 2),
    ]
    expect(monitoring.metric_run_gaps, expected, volume_metrics=rows)


def test_reconcile_source_volumes(expect):
    def make_file(symbol, ingest_date, bar_count):
        return make_quote_file(
            f"{symbol}",
            ingest_date,
            payload(symbol, dict.fromkeys(range(bar_count), BAR)),
        )

    files = [
        make_file("A", "2025-12-29", 9),
        make_file("A", "2026-01-04", 2),
        make_file("A", "2026-01-05", 7),
    ]
    files += [
        make_file("B", "2025-12-28", 2),
        make_file("C", "2025-12-29", 1),
        make_file(None, "2026-01-01", 1),
    ]
    metrics = [make_metric("2026-01-04", symbol, 2) for symbol in "ABC"] + [
        make_metric("2026-01-04", "A", 0)
    ]
    metrics += [
        make_metric("2026-01-04", "Example", 1, NEWS),
        make_metric("2026-01-11", "A", 7),
    ]
    export = make_news_file("a", "2026-01-02", json.dumps([document(1, None)] * 2))
    expected = [
        (QUOTES, "A", 2, "2026-01-04", 2, "match"),
        (QUOTES, "B", 2, None, 0, "not_landed"),
        (QUOTES, "C", 2, "2025-12-29", 1, "short"),
        (QUOTES, "unknown", None, "2026-01-01", 1, "unmonitored"),
        (NEWS, "Example", 1, "2026-01-02", 2, "excess"),
    ]
    expect(
        monitoring.reconcile_source_volumes,
        [("2026-01-04", *row) for row in expected],
        volume_metrics=metrics,
        quote_files=files,
        news_files=[export],
    )
