"""Synthetic edge-case rows added to the sample tables. Many are intentionally corrupt."""

import json
import math

from tests.builders import (
    NOTICE,
    ORIGIN,
    bar,
    card,
    day,
    document,
    make_metric,
    news,
    make_news_file,
    make_page,
    payload,
    make_quote_file,
    make_tone_label,
    make_raw_bar,
    make_response,
    series,
)

_VALID_PAYLOAD = payload(
    "ODD3.SA", {"2025-12-30": make_raw_bar("7.5"), "2025-12-31": None}
)
_EDGE_CASE_SERIES = {
    "2025-12-01": make_raw_bar("R$ 36.00", "1,000"),
    "2025-12-01 17:00:00": make_raw_bar("31,50", "1200.0"),
    "2025-12-02": "not a bar",
    "2025-12-03": [1, 2],
    "2025-12-04": {},
    "2025-12-05": None,
    "2025-12-08": make_raw_bar(4.5, 700),
    "2025-12-09": make_raw_bar(True, "9" * 21),
    "2025-02-30": make_raw_bar("1"),
    "2025": make_raw_bar("1"),
    "": make_raw_bar("1"),
}
_LIVE_BLOG = {"link": f"{ORIGIN}/live"}

EDGE_CASE_ROWS = {
    "quote_responses": [
        *[make_response(-1, "ODD3.SA", "2026-01-06T10:00:00", _VALID_PAYLOAD)] * 3,
        make_response(-2, "ODD3.SA", "2026-01-06T10:00:00", NOTICE),
        make_response(-3, "ODD3.SA", "2026-01-06T09:59:58.100", None, status=None),
        make_response(-4, "ODD3.SA", "2026-01-07T10:00:00", _VALID_PAYLOAD, status=503),
        make_response(
            -5, "ODD3.SA", "2026-01-07T10:15:00", _VALID_PAYLOAD + " trailing"
        ),
        make_response(
            -6, "odd3.sa", "2026-01-07T11:00:00", '{"Time Series (Daily)": null}', 302
        ),
        make_response(
            -7, "odd3.sa", "2026-01-07T12:00:00", '{"x": {"Error Message": "nested"}}'
        ),
        make_response(-8, "A/B %+", "2026-01-08T00:00:00", payload("A/B %+", [1, 2])),
        make_response(-9, "", "2026-01-08T00:00:00", "{'Note': 'single quotes'}"),
        make_response(-10, "", "2026-01-09T00:00:00", '"text"'),
        make_response(
            -11, "ESC3.SA", "2026-01-09T00:00:00", r'{"Error\u0020Message": null}'
        ),
        make_response(
            -12, "MIX3.SA", "2026-01-09T00:00:00", payload("MIX3.SA", _EDGE_CASE_SERIES)
        ),
    ],
    "quote_files": [
        make_quote_file("ODD3.SA", "2026-01-02", payload("ODD3.SA", _EDGE_CASE_SERIES)),
        make_quote_file(
            "ODD3.SA",
            "2025-12-20",
            payload("ODD3.SA", {"2025-03-03": make_raw_bar("99")}),
        ),
        make_quote_file("ODD3.SA", "2026-01-03", _VALID_PAYLOAD[:-1]),
        make_quote_file("ODD3.SA", "2026-01-04", _VALID_PAYLOAD + "}"),
        make_quote_file("ODD3.SA", "2026-01-05", f"[{_VALID_PAYLOAD}]"),
        make_quote_file("ODD3.SA", "2026-01-06", ""),
        make_quote_file(
            "ODD4.SA", "2026-01-02", payload(None, {"2025-12-30": make_raw_bar("1")})
        ),
        make_quote_file("ODD4.SA", "2026-01-03", payload("ODD4.SA", "no series")),
        make_quote_file(
            "ODD4.SA",
            "2026-01-04",
            _VALID_PAYLOAD.replace('Data": {', 'Data": 1, "m": {'),
        ),
        make_quote_file("ODD4.SA", "2026-01-05", "null"),
        make_quote_file(
            "1234", "2026-01-05", payload(1234, {"2025-12-30": make_raw_bar("1")})
        ),
    ],
    "quote_history": [
        *[bar(-1, "ODD3.SA", "2025-03-03", 5.0)] * 3,
        bar(-2, "ODD3.SA", "2025-03-03", 6.0),
        bar(-3, "ODD3.SA", "2025-03-03", 5.0, ingest_date=day("2025-03-04")),
        bar(
            -4,
            "ODD3.SA",
            "2025-03-03",
            None,
            ingest_date=day("2025-03-05"),
            volume=None,
        ),
        bar(-5, "ODD3.SA", "2025-03-11", math.nan),
        bar(-6, "ODD3.SA", "2025-03-18", math.inf),
        bar(-7, "ODD3.SA", "2025-03-25", -1.0, volume=-5),
        bar(-8, "ODD3.SA", "2025-10-01", 4.0, ingest_date=day("2025-09-01"), low=9.0),
        bar(-9, "ODD3.SA", "2024-12-30", 3.0, volume=0),
        bar(-10, "ODD3.SA", "2024-01-02", 3.0, volume=0),
        bar(-11, None, None, None, volume=None),
        bar(-12, "", "2025-03-03", 1.0),
        *series(-200, "FLAT3.SA", [10.0] * 70),
        *series(-300, "TICK3.SA", [900.0, 9.0, 9.1, 920.0, 9.3, 0.094, 9.5, 950.0]),
        *series(-400, "GROW3.SA", [2.0**power for power in range(70)]),
    ],
    "listing_pages": [
        *[
            make_page(
                -1,
                "Example",
                "2026-01-06T10:00:00",
                card("ODD3 sobe") + card("ODD3 cai"),
            )
        ]
        * 2,
        make_page(
            -2, "Example", "2026-01-06T10:00:00", card("Earlier at the same time", "/b")
        ),
        make_page(-3, "Example", "2026-01-05T10:00:00", card("ODD3 um dia antes", "")),
        make_page(-4, "Example", "2026-01-05T09:59:59.999", card("ODD3 cedo demais")),
        make_page(
            -5, "Example", "2026-01-07T10:00:00", card("On an error page"), status=500
        ),
        make_page(-6, "Example", "2026-01-08T10:00:00", card("&nbsp;")),
        make_page(-7, "example", "2026-01-08T10:00:00", None),
    ],
    "news_collection": [
        news(1, "", "2026-01-05T04:25:37", category=""),
        news(2, None, None, link=None, category=None, source=None),
        news(
            3, 'Line\nbreak, "quote" \\ 📈', "2026-01-05T00:00:00.007", source="unknown"
        ),
        news(4, "In a skipped local hour", "2025-03-09T02:30:00.120"),
    ],
    "news_files": [
        make_news_file(
            "odd",
            "2026-01-01",
            json.dumps([document(1, "2025-12-31T23:30:00-03:00")] * 2),
        ),
        make_news_file(
            "odd", "2026-01-02", json.dumps([None, 5, "", [], document(2, "", _id=7)])
        ),
        make_news_file(
            "odd", "2026-01-03", json.dumps(document(3, "2026-01-01T00:00:00Z"))
        ),
        make_news_file(
            "odd", "2026-01-04", json.dumps([document(4, "2026-01-01T00:00:00Z")])[:-1]
        ),
        make_news_file(
            "odd2",
            "2026-01-04",
            json.dumps([document(5, None, data_coleta="x", titulo=5)]),
        ),
        make_news_file(
            "odd3", "2026-01-04", json.dumps([document(20, "2025-08-01T00:00:00Z")])
        ),
    ],
    "news_history": [
        *[news(10, "ODD3 e FLAT3, ODD3", "2025-10-01T00:00:00", **_LIVE_BLOG)] * 2,
        news(11, "odd3 e FLAT3x", "2025-10-01T00:00:00", **_LIVE_BLOG),
        news(12, "ODD3 e FLAT3, ODD3", "2025-10-01T06:00:00", **_LIVE_BLOG),
        news(13, "ODD3 de novo", "2025-10-01T12:00:00.001", link=None),
        news(14, "Ac\u0327a\u0303o\u00a0 SOBE ", "2025-10-02T00:00:00", category=""),
        news(15, "ação sobe", None, source=None),
        news(16, " ", "2025-10-02T00:00:00", category=None),
        news(17, "", "2025-10-02T00:00:00", link=""),
        news(18, "NEVER3 estreia", "2025-10-05T23:59:59.999"),
        news(20, None, "2025-10-02T00:00:00"),
    ],
    "volume_metrics": [
        *[make_metric("2025-11-05", "ODD3.SA", 5)] * 2,
        make_metric("2025-11-08", "ODD3.SA", 6),
        make_metric("2026-01-11", "ODD3.SA", 0),
        make_metric("2026-01-11", "Example", 9, "mongodb_noticias"),
    ],
    "tone_labels": [
        make_tone_label(-1, "", 0),
        make_tone_label(-2, None, 1),
        make_tone_label(-3, "ODD3", None, None),
    ],
    "watchlist": [
        {"symbol": "ODD3.SA", "sector": "unknown"},
        {"symbol": "FLAT3.SA", "industry": "Odd"},
        {"symbol": "GROW3.SA", "industry": "Odd"},
        {"symbol": "NEVER3.SA"},
        {"symbol": "de"},
        {"symbol": ".SA"},
    ],
}
