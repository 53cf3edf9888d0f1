"""Tests for strict JSON parsing, using deliberately malformed payloads."""

import json

from tests.builders import (
    document,
    frame,
    make_news_file,
    payload,
    make_quote_file,
    make_raw_bar,
    make_response,
)
from tests.compare import values
from tickerlake.operators.bronze_quality import validate_files, detect_schema_drift
from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.quotes import silver_quotes
from tickerlake.operators.responses import classify_responses

SERIES = {"2026-01-02": make_raw_bar("7")}


def test_trailing_text_and_double_encoded_json(spark):
    double_encoded_metadata = {
        "Meta Data": json.dumps({"2. Symbol": "A"}),
        "Time Series (Daily)": SERIES,
    }
    cases = [
        (payload("A", SERIES) + ", null]} junk", "malformed", None, "corrupt", []),
        (payload("A", json.dumps(SERIES)), "ok", 0, "no_series", []),
        (
            payload("A", {**SERIES, "x": json.dumps(make_raw_bar("8"))}),
            "ok",
            2,
            "ok",
            [7.0, None],
        ),
        (json.dumps(double_encoded_metadata), "ok", 1, "symbol_mismatch", [7.0]),
    ]
    responses = [
        make_response(n, "A", "2026-01-05", case[0]) for n, case in enumerate(cases)
    ]
    statuses = values(
        classify_responses(frame(spark, "quote_responses", responses)),
        "response_id",
        "status",
        "series_days",
    )
    assert statuses == [(n, *case[1:3]) for n, case in enumerate(cases)]

    rows = [
        make_quote_file("A", f"2026-01-0{n}", case[0])
        for n, case in enumerate(cases, 1)
    ]
    files_df = frame(spark, "quote_files", rows)
    verdicts = values(validate_files(files_df, files_df.limit(0)), "path", "verdict")
    assert [verdict for _, verdict in verdicts] == [case[3] for case in cases]
    assert values(silver_quotes(files_df, "path"), "path", "close") == [
        (row["path"], close)
        for row, case in zip(rows, cases, strict=True)
        for close in case[4]
    ]


def test_string_in_export_is_not_parsed_as_document(spark):
    title = '{"s\\"": [é]}'
    export = json.dumps(
        [json.dumps(document(1, None)), document(2, None, titulo=title), 3]
    )
    parsed_df = parse_news_exports(
        frame(spark, "news_files", [make_news_file("a", "2026-01-05", export)])
    )
    assert values(parsed_df, "title") == [(title,), (None,), (None,)]


def test_schema_drift_uses_last_value_for_duplicate_keys(spark):
    series = '{"d": {"close": 1}, "d": {"close": "1", "close": "{}"}, "e": "{\\"hidden\\": 1}"}'
    quote_files = [
        make_quote_file("A", "2026-01-05", f'{{"Time Series (Daily)": {series}}}')
    ]
    export = (
        '[{"a": 1, "a": null, "b": {"c": 1, "c": 2}}, {"a": [], "b": true, "c": -1.5}]'
    )
    news_files = [make_news_file("a", "2026-01-05", export)]
    drift_df = detect_schema_drift(
        frame(spark, "quote_files", quote_files), frame(spark, "news_files", news_files)
    )
    assert values(drift_df, "level", "field", "json_type", "occurrences") == [
        ("bar", "close", "string", 1),
        ("document", "a", "array", 1),
        ("document", "a", "null", 1),
        ("document", "b", "boolean", 1),
        ("document", "b", "object", 1),
        ("document", "c", "number", 1),
        ("payload", "Time Series (Daily)", "object", 1),
    ]
