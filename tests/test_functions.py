"""Test column expressions on hand-picked inputs. The malformed JSON is synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    ORIGIN,
    utc_timestamp,
    day,
    document,
    frame,
    payload,
    make_raw_bar,
)
from tests.compare import to_records
from tickerlake.functions import dates, identifiers, numbers, text, web
from tickerlake.functions.extended_json import decode_documents
from tickerlake.functions.payloads import decode_payload
from tickerlake.functions.tone import tone


@pytest.fixture
def evaluate(spark):
    def apply(function, arguments, data_type="string"):
        df = frame(
            spark, f"argument {data_type}", [{"argument": value} for value in arguments]
        )
        results = to_records(df.select(function(col("argument")).alias("result")))
        return {
            argument: row["result"]
            for argument, row in zip(arguments, results, strict=True)
        }

    return apply


def test_number_cleaning_strips_characters_without_interpreting_them(evaluate):
    cases = {
        "31.5000": (31.5, 315000),
        "1,234.56": (1234.56, 123456),
        "1.234,56": (1.23456, 123456),
        "31,50": (3150.0, 3150),
        "-5.2": (5.2, 52),
        "1e3": (13.0, 13),
        " 7\u00a0": (7.0, 7),
        "7\n": (7.0, 7),
        "1.2.3": (None, 123),
        "N/A": (None, None),
        "Infinity": (None, None),
        "１２": (None, None),
        ".": (None, None),
        "": (None, None),
        "9" * 20: (1e20, None),
        None: (None, None),
    }
    assert evaluate(numbers.clean_price, cases) == {
        raw: pair[0] for raw, pair in cases.items()
    }
    assert evaluate(numbers.clean_volume, cases) == {
        raw: pair[1] for raw, pair in cases.items()
    }


def test_parse_trade_date_requires_complete_valid_date(evaluate):
    cases = {
        "2025-12-30": day("2025-12-30"),
        "2025-12-30 17:00:00": day("2025-12-30"),
        "2025-12-30T17:00": day("2025-12-30"),
        **dict.fromkeys(
            ["2025-02-30", "30/12/2025", "2025", "2025-1-2", "2025-12-301", "", None]
        ),
    }
    assert evaluate(dates.parse_trade_date, cases) == cases


def test_parse_instant_applies_utc_offset(evaluate):
    cases = {
        "2025-10-15T23:59:59.999Z": utc_timestamp("2025-10-15T23:59:59.999"),
        "2025-10-16T00:00:00Z": utc_timestamp("2025-10-16"),
        "2025-10-15T22:00:00-03:00": utc_timestamp("2025-10-16T01:00"),
        **dict.fromkeys(["ontem", "now", "2025", "2025-13-01T00:00:00Z", "", None]),
    }
    assert evaluate(dates.parse_instant, cases) == cases


def test_format_instant_uses_utc_with_millisecond_precision(evaluate):
    cases = {
        utc_timestamp("2026-01-05T04:25:37.390"): "2026-01-05T04:25:37.390Z",
        utc_timestamp("2026-01-05T04:25:37.007999"): "2026-01-05T04:25:37.007Z",
        utc_timestamp("2026-01-05T04:25:37.000999"): "2026-01-05T04:25:37Z",
        utc_timestamp("2025-03-09T02:30:00"): "2025-03-09T02:30:00Z",
        utc_timestamp("1969-12-31T23:59:59.500"): "1969-12-31T23:59:59.500Z",
        None: None,
    }
    assert evaluate(dates.format_instant, cases, "timestamp") == cases
    assert evaluate(dates.utc_day, cases, "timestamp") == {
        t: t and t.date() for t in cases
    }


def test_absolute_link_prepends_origin_without_normalising(evaluate):
    cases = {
        "/a": f"{ORIGIN}:8/a",
        "": f"{ORIGIN}:8",
        "a/b": f"{ORIGIN}:8a/b",
        "//cdn/x": f"{ORIGIN}:8//cdn/x",
        "HTTP://x": f"{ORIGIN}:8HTTP://x",
        "http://other.example/x": "http://other.example/x",
    }
    origin = web.site_origin(lit(f"{ORIGIN}:8?page=/2"))
    assert evaluate(lambda href: web.absolute_link(href, origin), cases) == cases


def test_snapshot_path_encodes_ingest_date(evaluate):
    path = "stock_data/symbol=A3.SA/A3.SA_2026-01-05.json"
    ingest_date = lit(day("2026-01-05"))
    actual = evaluate(
        lambda symbol: identifiers.quote_snapshot_path(symbol, ingest_date), ["A3.SA"]
    )
    assert actual == {"A3.SA": path}
    cases = {path: day("2026-01-05"), "news_data/notes.json": None}
    assert evaluate(identifiers.snapshot_day, cases) == cases


@pytest.mark.parametrize(
    ("decode", "whole"),
    [
        (
            decode_payload,
            payload(
                "A3.SA",
                {"2025-01-02": make_raw_bar("1"), "2025-01-03": make_raw_bar(2)},
            ),
        ),
        (decode_documents, json.dumps([document(1, "x"), document(2, "y")])),
    ],
)
def test_decode_returns_null_for_truncated_json_or_trailing_data(
    evaluate, decode, whole
):
    malformed = [whole[:length] for length in range(len(whole))]
    malformed += [whole + suffix for suffix in ("}", "]", ",", " x", whole, ", null")]
    malformed += [
        whole + suffix
        for suffix in (", null]} junk", ', "a": null}} junk', ', "a": null')
    ]
    decoded = evaluate(decode, [whole, *malformed])
    assert [source for source, result in decoded.items() if result is not None] == [
        whole
    ]


def test_duplicate_date_key_keeps_last_bar(evaluate):
    raw_json = payload(
        "A", {"d": make_raw_bar("1"), "e": None, "f": make_raw_bar("2")}
    ).replace('"f"', '"d"')
    entries = evaluate(lambda body: decode_payload(body)["series"], [raw_json])[
        raw_json
    ]
    closes = sorted((key, bar and bar["4. close"]) for key, bar in entries)
    assert closes == [("d", "2"), ("e", None)]


def test_terms_ignore_case_and_unicode_form_but_not_accents(evaluate):
    cases = {
        "AC\u0327A\u0303O e acao: ação3x de ABCD11": ["ação", "acao", "ação", "abcd"],
        "": [],
        None: None,
    }
    assert evaluate(text.terms, cases) == cases
    whitespace_cases = {" A\u00a0\t b\u2003C\n": "a b c"}
    assert evaluate(text.normalise_title, whitespace_cases) == whitespace_cases


def test_tone_applies_sentiment_weights_and_negation(evaluate):
    cases = {
        "Empresa SOBE 2%": 1.0,
        "Empresa avanc\u0327a e lucra": 1.0,
        "Empresa sobe, mas analistas pedem cautela": 0.75,
        "Empresa cai 2%": -1.0,
        "Empresa não sobe": -1.0,
        "Empresa fecha o ano sem novo prejuízo": 1.0,
        "Empresa reverte  prejuízo": 1.0,
        "Empresa corrige falha": 0.5,
        "Caixa da empresa soberana": 0.0,
        None: 0.0,
    }
    assert evaluate(tone, cases) == cases
