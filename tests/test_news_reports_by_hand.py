"""Tests for the headline and news-related price reports, using hand-computed expected results."""

from tests.builders import bar, day, news
from tickerlake.queries import headlines, mentions

SYMBOL = "AAAA3.SA"
WATCHLIST = [{"symbol": SYMBOL}, {"symbol": "BBBB4.SA"}]


def test_daily_new_articles(expect):
    rows = [
        *[news(1, "x", "2025-10-01T23:59", link="a", category="")] * 2,
        news(2, "x", "2025-10-01T23:59", link="a", category="loses the tie"),
        news(3, "x", "2025-10-08", category=None),
        news(4, "x", None),
        news(5, "x", "2025-10-20", link=None),
    ]
    expected = [(f"2025-10-0{n}", "", int(n == 1), int(n <= 7)) for n in range(1, 9)]
    expected += [(f"2025-10-0{n}", None, int(n == 8), int(n == 8)) for n in range(1, 9)]
    expect(headlines.daily_new_articles, expected, news_history=rows)


def test_trending_headline_terms(expect):
    tied_terms = [f"aa{letter}" for letter in "abcdefghijklmnopqrstu"]
    titles = [("2025-10-05", "ação")] * 2 + [
        ("2025-10-06", "AÇÃO de ação juros soja")
    ] * 4
    titles += [("2025-10-12", "Ação, juros de"), ("2025-10-12", None)]
    titles += [("2025-10-20", " ".join(tied_terms))] * 5
    rows = [
        news(i, title, collected_at) for i, (collected_at, title) in enumerate(titles)
    ]
    expected = [
        ("2025-10-06", 1, "juros", 5, 0, 6.0),
        ("2025-10-06", 2, "ação", 5, 2, 2.0),
    ]
    expected += [
        ("2025-10-20", rank, term, 5, 0, 6.0)
        for rank, term in enumerate(tied_terms[:20], 1)
    ]
    expect(headlines.trending_headline_terms, expected, news_history=rows)


def test_headline_edit_history(expect):
    versions = [
        ("01", "Sobe"),
        ("02", "Sobe"),
        ("03", None),
        ("04", "sobe"),
        ("04", "Sobe"),
    ]
    rows = [
        news(n, title, f"2025-10-{d}", link="a")
        for n, (d, title) in enumerate(versions)
    ]
    other_source_row = news(9, "Cai", "2025-10-05", link="a", source="Other")
    expected = [
        (
            rows[3]["news_id"],
            "Example",
            "a",
            1,
            "Sobe",
            "sobe",
            "2025-10-02T00:00",
            "2025-10-04T00:00",
        ),
        (
            rows[4]["news_id"],
            "Example",
            "a",
            2,
            "sobe",
            "Sobe",
            "2025-10-04T00:00",
            "2025-10-04T00:00",
        ),
    ]
    expect(
        headlines.headline_edit_history,
        expected,
        news_history=[*rows, *rows, other_source_row],
    )


def test_story_clusters(expect):
    articles = [
        ("c", " Ação  sobe", "X"),
        ("b", "AÇÃO SOBE", None),
        ("b", "edited", "X"),
        ("a", "edited", "Y"),
        ("d", " ", "X"),
        ("e", "", None),
        (None, "edited", "Z"),
    ]
    rows = [
        news(0, title, None, link=link, source=source)
        for link, title, source in articles
    ]
    expected = [
        *((link, "a", 3, 2) for link in "abc"),
        ("d", "d", 1, 1),
        ("e", "e", 1, 0),
    ]
    expect(headlines.story_clusters, expected, news_history=rows)


def test_source_originality(expect):
    articles = [
        ("one", "X", 10),
        ("one", "Y", 10),
        ("one", "Z", 12),
        ("one", "Z", 20),
        ("own", "X", 9),
    ]
    articles += [("two", "Y", 10), ("two", "Z", 11)]
    rows = [
        news(i, title, f"2025-10-01T{hour:02}:00", source=source)
        for i, (title, source, hour) in enumerate(articles)
    ]
    expected = [("X", 1, 1, 0, None), ("Y", 0, 2, 0, None), ("Z", 0, 0, 2, 1.5)]
    expect(headlines.source_originality, expected, news_history=rows)


def test_weekly_quotes_with_news(expect):
    history = [bar(1, SYMBOL, "2025-10-06", 9.0), bar(2, SYMBOL, "2025-10-06", 2.0)]
    history += [
        bar(3, SYMBOL, "2025-10-07", None),
        bar(4, "CCCC3.SA", "2025-10-07", 1.0),
    ]
    history += [bar(5, SYMBOL, "2025-10-13", 3.0)]
    rows = [
        news(1, "(AAAA3) e AAAA3", "2025-10-12T23:59"),
        news(2, "AAAA3/BBBB4", "2025-10-06", source=None),
        news(3, "aaaa3 AAAA33 CCCC3", "2025-10-13"),
    ]
    expected = [
        (SYMBOL, "2025-10-06", 2, 2.0, 200, 2, 1),
        (SYMBOL, "2025-10-13", 1, 3.0, 100, 0, 0),
        ("BBBB4.SA", "2025-10-06", 0, None, None, 1, 0),
    ]
    tables = {"quote_history": history, "news_history": rows, "watchlist": WATCHLIST}
    expect(mentions.weekly_quotes_with_news, expected, **tables)


def test_headline_price_reaction(expect):
    closes = {"01-02": 4.0, "10-05": 0.0, "10-06": 99.0, "10-20": 5.0}
    history = [
        bar(1, SYMBOL, f"2025-{month_day}", close)
        for month_day, close in closes.items()
    ]
    rows = [
        news(1, "AAAA3 BBBB4", "2025-10-06T23:00", link="a"),
        news(2, "AAAA3", "2025-10-20", link="b"),
    ]
    expected = [
        ("a", SYMBOL, "2025-10-06", "2025-01-02", 4.0, "2025-10-20", 5.0, 0.25),
        ("a", "BBBB4.SA", "2025-10-06", *[None] * 5),
        ("b", SYMBOL, "2025-10-20", "2025-10-06", 99.0, None, None, None),
    ]
    tables = {"quote_history": history, "news_history": rows, "watchlist": WATCHLIST}
    expect(mentions.headline_price_reaction, expected, **tables)


def test_quote_known_at_headline(expect):
    versions = [
        (1, 5, 1.0),
        (2, 3, 2.0),
        (2, 3, 3.0),
        (2, 6, 4.0),
        (3, 4, None),
        (5, 6, 5.0),
    ]
    history = [
        bar(
            i,
            SYMBOL,
            f"2025-10-0{trade_day}",
            close,
            ingest_date=day(f"2025-10-0{ingest_day}"),
        )
        for i, (trade_day, ingest_day, close) in enumerate(versions)
    ]
    rows = [
        news(1, "AAAA3", "2025-10-06T23:00", link="a"),
        news(2, "AAAA3", "2025-10-03", link="b"),
    ]
    expected = [
        ("a", SYMBOL, "2025-10-06", "2025-10-02", 3.0, "2025-10-03", 4),
        ("b", SYMBOL, "2025-10-03", None, None, None, None),
    ]
    tables = {"quote_history": history, "news_history": rows, "watchlist": WATCHLIST}
    expect(mentions.quote_known_at_headline, expected, **tables)


def test_news_volume_lift(expect):
    volumes = {"10-01": 100, "10-02": 400, "10-03": 600, "10-06": 0, "11-03": 9000}
    history = [
        bar(1, SYMBOL, f"2025-{d}", 1.0, volume=volume) for d, volume in volumes.items()
    ]
    rows = [
        news(1, "AAAA3", "2025-10-03T12:00"),
        news(2, "AAAA3 BBBB4", "2025-10-03T13:00"),
    ]
    tables = {"quote_history": history, "news_history": rows, "watchlist": WATCHLIST}
    expect(mentions.news_volume_lift, [(SYMBOL, 1, 2, 3.0)], **tables)
