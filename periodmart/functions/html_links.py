"""Anchor extraction from one HTML page: a small per-page helper run inside Spark tasks."""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin


class _AnchorCollector(HTMLParser):
    """Collects href values of <a> elements in document order.

    The standard parser lower-cases tag and attribute names, decodes character
    references in attribute values, skips comments and treats script and style
    bodies as text, so anchors hidden there are not collected.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        for name, value in attrs:
            if name == "href":
                self.hrefs.append(value if value is not None else "")
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


def resolve(page_url: str, href: str) -> str:
    """The absolute URL of a link, or the link as written where it can't be read as a URL."""
    try:
        return urljoin(page_url, href)
    except ValueError:
        return href


def page_anchors(page_url: str, html: str) -> list[tuple[int, str, str]]:
    """(pos, href, resolved url) for every anchor with an href, pos from 1."""
    parser = _AnchorCollector()
    parser.feed(html or "")
    parser.close()
    return [(i, href, resolve(page_url, href)) for i, href in enumerate(parser.hrefs, start=1)]
