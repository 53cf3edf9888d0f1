"""A slow, simple reference scraper that builds a full element tree to verify the production one."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urlsplit

from tests.compare import read_input_records


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def classes(self):
        return self.attributes.get("class", "").split()

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def first(self, tag, predicate=lambda _: True):
        return next(
            (e for e in self.descendants() if e.tag == tag and predicate(e)), None
        )

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta", "link", "hr", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.handle_comment("")
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.open[-1].children.append(Element("!", {}))

    def handle_data(self, data):
        siblings = self.open[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


def parse_cards(html):
    """Return the title, href and category of every card."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    cards = []
    for card in builder.open[0].descendants():
        if card.tag == "div" and card.classes == ["basis-1/4", "px-6", "md:px-0"]:
            label = card.first("div", lambda e: "line-clamp-1" in e.classes)
            label = label and label.first(
                "div", lambda e: "!text-wl-brand-text" in " ".join(e.classes)
            )
            anchor = card.first("div", lambda e: "md:line-clamp-3" in e.classes)
            anchor = anchor and anchor.first("h2")
            anchor = anchor and anchor.first("a", lambda e: "href" in e.attributes)
            href = anchor and anchor.attributes["href"]
            cards.append((anchor and anchor.text(), href, label and label.text()))
    return cards


def scrape_pages(input_dir):
    """Return deduplicated pages in fetch order, each with its ``cards`` and ``headlines``."""
    pages = {
        page["page_id"]: page for page in read_input_records(input_dir, "listing_pages")
    }.values()
    for page in pages:
        page["fetched"] = page["http_status"] is not None and page["http_status"] < 400
        page["cards"] = parse_cards(page["html"] or "") if page["fetched"] else []
        origin = "{0.scheme}://{0.netloc}".format(urlsplit(page["url"]))
        page["headlines"] = [
            {
                "page_id": page["page_id"],
                "position": position,
                "source": page["source"],
                "title": title,
                "category": category,
                "link": href if href.startswith("http") else origin + href,
            }
            for position, (title, href, category) in enumerate(page["cards"], 1)
            if title and category is not None
        ]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
