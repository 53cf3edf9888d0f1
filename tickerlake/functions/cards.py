"""Extract story cards from listing pages.

Parsing nested and unclosed elements requires a stack, which no built-in function provides, so this
step runs as a Python UDF over Arrow batches. Instead of building a tree, it records where matching
elements start and end, and looks up descendants by position.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module by value with the UDF, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""(<(?:(?i:script)(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</(?i:script)\s*>|\Z)
           |(?i:style)(?=[\s/>]){_TAG_BODY}(?<!/)>.*?(?:</(?i:style)\s*>|\Z)
           |/?[a-zA-Z]{_TAG_BODY}>?
           |!--.*?(?:-->|\Z)
           |[!?/][^>]*+>?))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML elements that never enclose other elements.
_LEAF_TAGS = frozenset(
    "area base br col embed hr img input link meta param script source style track wbr".split()
)

_CARD_FIELDS = ("title", "href", "category")
_Card = tuple[str | None, str | None, str | None]


@dataclass(frozen=True)
class Selector:
    """Matches an element by tag name and optional attribute conditions."""

    tag: str
    classes: str | None = None
    has_class: str | None = None
    class_contains: str | None = None
    has_attribute: str | None = None

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        """Check whether an element matches. ``classes`` must equal its class list, in order."""
        if tag != self.tag:
            return False
        class_names = attributes.get("class", "").split()
        return (
            (self.classes is None or class_names == self.classes.split())
            and (self.has_class is None or self.has_class in class_names)
            and (
                self.class_contains is None
                or self.class_contains in " ".join(class_names)
            )
            and (self.has_attribute is None or self.has_attribute in attributes)
        )


@dataclass(frozen=True)
class CardLayout:
    """Selectors for a site's story cards. Each path step selects the first matching descendant."""

    card: Selector
    category_path: tuple[Selector, ...]
    anchor_path: tuple[Selector, ...]


# Selectors for the "latest news" listing pages that are currently scraped.
LATEST_NEWS_LAYOUT = CardLayout(
    card=Selector("div", classes="basis-1/4 px-6 md:px-0"),
    category_path=(
        Selector("div", has_class="line-clamp-1"),
        Selector("div", class_contains="!text-wl-brand-text"),
    ),
    anchor_path=(
        Selector("div", has_class="md:line-clamp-3"),
        Selector("h2"),
        Selector("a", has_attribute="href"),
    ),
)


def find_cards(html: Column, layout: CardLayout = LATEST_NEWS_LAYOUT) -> Column:
    """Return a page's cards in document order, as ``array<struct<title, href, category>>``.

    A field is null if its element is missing. An element's text nodes are stripped and concatenated
    with no separator. Null HTML yields an empty array.
    """
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in _CARD_FIELDS]))
    spark_type = (
        f"array<struct<{', '.join(f'{name}: string' for name in _CARD_FIELDS)}>>"
    )

    def scan_pages(pages: pa.Array) -> pa.Array:
        scanner = CardScanner(layout)
        return pa.array(
            [scanner.scan(page.as_py() or "") for page in pages], arrow_type
        )

    return arrow_udf(scan_pages, spark_type)(html)


class CardScanner:
    """Extracts cards for one layout, caching parsed tags because they repeat across pages."""

    def __init__(self, layout: CardLayout):
        self._selectors = (layout.card, *layout.category_path, *layout.anchor_path)
        self._category_steps = range(1, 1 + len(layout.category_path))
        self._anchor_steps = range(self._category_steps.stop, len(self._selectors))
        # A bound method would form a reference cycle, keeping a finished batch's markup in memory.
        self._read_tag = lru_cache(maxsize=4096)(
            partial(self._parse_tag, self._selectors)
        )

    def scan(self, html: str) -> list[_Card]:
        """Return the title, href and category of every card on a page."""
        tokens = _MARKUP.split(html)
        starts, ends = self._locate_elements(tokens)

        def find_descendant(element: int, steps: range) -> int | None:
            for step in steps:
                candidates = starts[step]
                index = bisect_right(candidates, element)
                if index == len(candidates) or candidates[index] > ends[element]:
                    return None
                element = candidates[index]
            return element

        def get_text(element: int | None) -> str | None:
            if element is None:
                return None
            text_nodes = tokens[element + 1 : ends[element] : 2]
            return "".join(unescape(node).strip() for node in text_nodes)

        cards = []
        for card in starts[0]:
            anchor = find_descendant(card, self._anchor_steps)
            href = None if anchor is None else self._read_tag(tokens[anchor])[-1]
            cards.append(
                (
                    get_text(anchor),
                    href,
                    get_text(find_descendant(card, self._category_steps)),
                )
            )
        return cards

    def _locate_elements(self, tokens: list[str]) -> tuple[list[list[int]], list[int]]:
        """Return element start positions per selector, and end positions indexed by start position.

        ``tokens`` alternates text and markup. An end tag also closes any unclosed descendants of
        its element. Unmatched end tags are ignored.
        """
        starts = [[] for _ in self._selectors]
        ends = [len(tokens)] * len(tokens)
        stack, open_count = [], defaultdict(int)
        for position in range(1, len(tokens), 2):
            tag, is_opening, is_closing, matched_steps, _ = self._read_tag(
                tokens[position]
            )
            if is_opening:
                stack.append((tag, position))
                open_count[tag] += 1
                for step in matched_steps:
                    starts[step].append(position)
            if is_closing and open_count[tag]:
                popped_tag = None
                while popped_tag != tag:
                    popped_tag, start = stack.pop()
                    open_count[popped_tag] -= 1
                    ends[start] = position
        return starts, ends

    @staticmethod
    def _parse_tag(
        selectors: tuple[Selector, ...], markup: str
    ) -> tuple[str, bool, bool, list[int], str | None]:
        """Parse markup into its tag, opening and closing flags, matched selector indices and href."""
        tag_match = _TAG.fullmatch(markup)
        if tag_match is None:
            return "", False, False, [], None
        slash = tag_match[1]
        tag = tag_match[2].lower()
        body = tag_match[3]
        if slash:
            return tag, False, True, [], None
        attributes, attributes_end = {}, 0
        for attribute in _ATTRIBUTE.finditer(body):
            name, *value_groups = attribute.groups(default="")
            attributes[name.lower()] = unescape("".join(value_groups))
            attributes_end = attribute.end()
        self_closing = body.endswith("/", attributes_end)
        matched_steps = [
            step
            for step, selector in enumerate(selectors)
            if selector.matches(tag, attributes)
        ]
        return (
            tag,
            True,
            self_closing or tag in _LEAF_TAGS,
            matched_steps,
            attributes.get("href"),
        )
