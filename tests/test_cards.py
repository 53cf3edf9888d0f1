"""Test the card scanner on synthetic and intentionally malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import card
from tests.tree_scraper import parse_cards
from tickerlake.functions.cards import (
    LATEST_NEWS_LAYOUT,
    CardLayout,
    CardScanner,
    Selector,
)

CARD = card("Oil &amp; gas")
EXPECTED_CARD = ("Oil & gas", "/a", "Mercados")

scan = CardScanner(LATEST_NEWS_LAYOUT).scan


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (CARD, [EXPECTED_CARD]),
        (card("Oil <b>up</b> to<!-- x --> day"), [("Oiluptoday", "/a", "Mercados")]),
        (card("1 < 2&nbsp;", "", ""), [("1 < 2", "", "")]),
        (CARD.replace("h2", "h3"), [(None, None, "Mercados")]),
        (CARD.replace("href=", "name="), [(None, None, "Mercados")]),
        (CARD.replace("<h2>", '<h2><a name="top"></a>'), [EXPECTED_CARD]),
        (CARD.replace("!text", "text"), [("Oil & gas", "/a", None)]),
        (
            CARD.replace(">", '><div class="line-clamp-1"></div>', 1),
            [("Oil & gas", "/a", None)],
        ),
        (CARD.replace("basis-1/4 px-6", "px-6 basis-1/4"), []),
        (CARD.replace("px-0", "px-0 sponsored"), []),
        (CARD.replace("basis-1/4 px-6", " basis-1/4\n  px-6"), [EXPECTED_CARD]),
        (
            CARD.replace("div", "DIV").replace("class", "CLASS").replace('"', "'"),
            [EXPECTED_CARD],
        ),
        (CARD.replace("<h2>", '<h2><img alt="a > </h2>">'), [EXPECTED_CARD]),
        (
            f"<!-- {CARD} --><script>const c = `{CARD}`</script><style>{CARD}</style>",
            [],
        ),
        (f"<!-- never closed {CARD}", []),
        (CARD[: CARD.index("</a>") + 3], [EXPECTED_CARD]),
        (
            f"<main>{CARD.removesuffix('</div>')}</main>{CARD}",
            [EXPECTED_CARD, EXPECTED_CARD],
        ),
        (
            f'<div class="basis-1/4 px-6 md:px-0">{CARD}</div>',
            [EXPECTED_CARD, EXPECTED_CARD],
        ),
        ("", []),
    ],
)
def test_extracts_expected_cards(html, expected):
    assert scan(html) == expected


FRAGMENTS = [
    '<div class="basis-1/4 px-6 md:px-0">',
    '<div class="line-clamp-1">',
    '<div class="line-clamp-1"><div class="md:!text-wl-brand-text">',
    "<div class=md:line-clamp-3><h2>",
    "<DIV class='md:line-clamp-3 line-clamp-1'><H2><a href=/x/>",
    '<a href="/a?b=1&amp;c=2" title="x > y">',
    "<a href>",
    *"<div> <div/> </div> </div> <h2> </h2> <a> </a> <p> </p> <b> </b> <br> </span>".split(),
    "<!-- </div> -->",
    "<script>'</div>'</script>",
    " text ",
    "1 < 2",
    "&nbsp;&eacute;",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40))
def test_matches_tree_parser_on_malformed_html(fragments):
    html = FRAGMENTS[0] + "".join(fragments)
    assert scan(html) == parse_cards(html)


def test_fully_scans_large_page_with_unclosed_tags():
    html = (
        '<div class="basis-1/4 px-6 md:px-0"></span>' * 50_000 + CARD + "<a " * 50_000
    )
    assert scan(html) == [EXPECTED_CARD] * 50_001


def test_supports_custom_site_layout():
    layout = CardLayout(
        card=Selector("article"),
        category_path=(Selector("span", has_class="kicker"),),
        anchor_path=(Selector("a", has_attribute="href"),),
    )
    html = (
        '<article><span class="kicker big">Agro</span><a href="/s">Safra</a></article>'
    )
    assert CardScanner(layout).scan(html) == [("Safra", "/s", "Agro")]
