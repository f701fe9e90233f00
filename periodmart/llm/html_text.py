"""The main text of web pages, by tag-path ratios.

Text is collected by block, and totals of text, punctuation and link text by tag path from
the root. Paths are scored by text per block and punctuation; both scores are fused and
smoothed with akin neighbours in page order, and paths far below the page's best hold
menus, teasers, adverts and the like. Elements that never hold article text are left out first.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from periodmart.llm.batches import map_batches

# Comments and declarations, or a tag: its slash, name and attributes. Quotes only count after "=".
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                   r"<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=(?>\s*\"[^\"]*\"|\s*'[^']*')?)*+)>", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden)(?![\w-])"
                       r"(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
             "thead tr ul".split())
# Opening one of these closes an open element of the second kind, up to the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "head", "td", "th", "option"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "head"}
# Whole names such as "sidebar", "site-header" or "share-buttons". A name that merely has such a word in it, as
# "entry-header" or "share-price" do, tells nothing.
BOILERPLATE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|global|top|bottom|left|right|cookie|social|footer|header|sidebar)[_-]?)*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|widget|toolbar)"
    r"(?:[_-]?(?:area|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|menu|posts?|"
    r"right|section|slot|top|unit|wrap|wrapper|\d+))*(?!\S)", re.I)
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
ARTICLE_TAGS = {"article", "main"}
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SPACE = re.compile(r"\s+")
SENTENCE_ENDS = tuple(".!?…。！？")
LEAST_SHARE = 0.1


@dataclass
class Block:
    """Text between two block boundaries."""

    path: str
    in_article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return SPACE.sub(" ", html.unescape("".join(self.parts))).strip()


def is_boilerplate(tag: str, attributes: str) -> bool:
    """Whether an element by its tag, class, id or role holds no article text."""
    if tag in BOILERPLATE_TAGS:
        return True
    for match in ATTRIBUTE.finditer(attributes):
        name, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if (name == "hidden" or name == "aria-hidden" and value == "true"
                or name == "role" and value.lower() in BOILERPLATE_ROLES
                or name in ("class", "id") and tag not in ("html", "body", *ARTICLE_TAGS)
                and BOILERPLATE_NAMES.search(value)):
            return True
    return False


def text_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, without those in boilerplate elements."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, within boilerplate, within an article
    current: Block | None = None
    at = 0

    def add(text: str) -> None:
        nonlocal current
        if not text or stack and stack[-1][1]:
            return
        if current is None:
            if text.isspace():
                return
            tags = [t for t, _, _ in stack if t in BLOCKS]
            current = Block("/".join(tags), bool(stack) and stack[-1][2])
            blocks.append(current)
        current.parts.append(text)
        if any(t == "a" for t, _, _ in stack):
            current.linked += len(text)

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    last = page.rfind(">") + 1
    while match := TOKEN.search(page, at, last):
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            current = None
        if match[1]:
            close({tag}, {"table"} if tag not in ("table", "html", "body") and tag in BLOCKS else set())
            continue
        if tag in RAW_TEXT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page) if tag in ("script", "style", "textarea", "title") else at
            continue
        if tag == "br":
            add(" ")
        if tag in VOID or match[3].endswith("/") and tag not in BLOCKS:
            continue
        if tag in ENDS_PARAGRAPH:
            close({"p"}, {"table", "button", "object"} | BLOCKS - {"p"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag == "body" and stack and any(t == "head" for t, _, _ in stack):
            close({"head"}, set())
        above = stack[-1] if stack else ("", False, False)
        stack.append((tag, above[1] or is_boilerplate(tag, match[3]) and not (tag == "header" and above[2]),
                      above[2] or tag in ARTICLE_TAGS))
    add(CUT_TAG.split(page[at:], maxsplit=1)[0])
    return blocks


def holder(path: str) -> str:
    """The path of the element around a block; articles hold their own text."""
    above, _, tag = path.rpartition("/")
    return path if tag in ARTICLE_TAGS else above


def akin(path: str, other: str, articles: set[str]) -> bool:
    """Whether two paths may belong to one text: both in articles, or both outside and one within the other's element."""
    if path in articles or other in articles:
        return path in articles and other in articles
    return any(holder(a).rpartition("/")[2] not in ("", "html", "body") and b.startswith(holder(a) + "/")
               for a, b in ((path, other), (other, path)))


def content_paths(blocks: list[Block], texts: list[str]) -> set[str]:
    """Tag paths whose text per block and punctuation are like those of the page's main text."""
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block, text in zip(blocks, texts, strict=True):
        for i, n in enumerate((max(0, len(text) - block.linked), len(PUNCTUATION.findall(text)), 1)):
            totals[block.path][i] += n
    paths, articles = list(totals), {b.path for b in blocks if b.in_article}
    fused = []
    for path in paths:
        length, marks, n = totals[path]
        fused.append((length / n) * (1 + marks / n) * length ** 0.5)
    smooth = []
    for i, path in enumerate(paths):
        # Other neighbours don't count, so that main text doesn't lift the teasers that follow it.
        near = [fused[k] for k in (i - 1, i + 1) if 0 <= k < len(paths) and akin(path, paths[k], articles)]
        smooth.append((2 * fused[i] + sum(near)) / (2 + len(near)))
    best = max(smooth, default=0.0)
    return {path for path, score in zip(paths, smooth, strict=True) if score >= LEAST_SHARE * best}


def main_text(page: str | None) -> str:
    """The page's article, one line for each block; empty if it has none.

    The tag paths' scores choose the text. A chosen path brings the blocks beside it, such as
    short headings, and in an ``article`` or ``main`` element all that lies beside or below
    them, such as lists. Elsewhere blocks that are mostly links are left out, unless they are sentences.
    """
    blocks = text_blocks(page or "")
    texts = [b.text for b in blocks]
    kept = content_paths(blocks, texts)
    around = {holder(path) for path in kept}
    within = tuple({f"{holder(b.path)}/" for b in blocks if b.in_article and b.path in kept})

    def belongs(block: Block, text: str) -> bool:
        if block.in_article:
            return block.path in kept or f"{block.path}/".startswith(within)
        return (block.linked < len(text) / 2 or text.endswith(SENTENCE_ENDS)) and (block.path in kept or holder(block.path) in around)

    return "\n".join(t for b, t in zip(blocks, texts, strict=True) if t and belongs(b, t))


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the page's source, and ``n_chars``, its code points.

    A null or empty page gives an empty text. Broken markup is read as far as it goes: no
    input fails. Columns named ``text`` and ``n_chars`` are replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batch: dict[str, list]) -> dict[str, list]:
        texts = [main_text(page) for page in batch.pop("page_source")]
        return batch | {"text": texts, "n_chars": list(map(len, texts))}

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    rows = pages.select(*kept, pages[html_column].alias("page_source"))
    return map_batches(rows, extract, f"{schema}, text string, n_chars long")
