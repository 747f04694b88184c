"""The main text of web pages, found by the text that the tag paths of a page hold.

A block of text belongs to the path of tags from the root down to it. Paths of an article hold long
texts with punctuation, paths of menus and lists of links do not. Element and class names that always
mean a menu, an advert or the like (`FURNITURE`) rule out what ratios cannot tell from an article, such as
reader comments.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A path is content from this share of the page's mean score on.
LEAST_SCORE = 0.5
#: The smallest element with this share of the content found is the article.
ARTICLE_SHARE = 0.8
#: A block with a greater share of its letters in links is a list of links.
MOST_LINKS = 0.5
#: Elements nested deeper, as browsers have it, lie beside each other.
MOST_DEEP = 512

#: Elements, and words of class, id and role attributes, for what surrounds an article.
FURNITURE = frozenset(
    "nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar skip header masthead topbar "
    "footer aside sidebar widget widgets complementary contentinfo related recommended share sharing social "
    "notice notices cookie cookies consent gdpr alert dialog alertdialog popup modal overlay newsletter subscribe "
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner "
    "form search login signup comment comments disqus respond reply replies".split()
)
#: In the name of a page's article, or of a part of it.
_ARTICLE = frozenset("article main entry post story content".split())
_UNSEEN = frozenset("script style template noscript textarea title iframe noembed noframes xmp svg math select button object canvas audio video datalist".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup td th time tt u var wbr".split()
)
#: Elements that end an open one of the same group, inside the nearest of the elements named last.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: As in `with-sidebar`, which names an element beside a sidebar.
_BESIDE = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+", re.I)
_PUNCTUATION = re.compile(r"[,.;:!?،؛؟।、。！，：；？]")


class _Element:
    """An open element: its tag, its path, what it lies in and whether its name is one of FURNITURE."""

    __slots__ = ("above", "depth", "furniture", "link", "path", "tag", "titled", "unseen")

    def __init__(self, tag: str, attributes: str, above: _Element | None) -> None:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        words = {w.lower() for w in _WORD.findall(_BESIDE.sub("", names))}
        inside = above is not None and (above.tag in ("article", "main") or "/article" in above.path or "/main" in above.path)
        if inside or words & _ARTICLE:
            words.discard("header")
        self.furniture = tag not in ("html", "body", "main") and bool(
            words & FURNITURE or (tag in FURNITURE and not (tag == "header" and inside)) or (attributes and _HIDDEN.search(attributes))
        )
        self.tag, self.above, self.titled = tag, above, False
        self.depth = above.depth + 1 if above else 0
        self.unseen = tag in _UNSEEN or bool(above and above.unseen)
        self.link = tag == "a" or bool(above and above.link)
        self.path = f"{above.path if above else ''}/{tag}" + (f".{re.sub(r'[0-9]+', '', names)}" if names else "")

    def chain(self):
        """The element and those around it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.above


def text_blocks(html: str) -> list[tuple[_Element, str, float]]:
    """(element, text, share of its letters in links) of every block of a page, in page order."""
    blocks, parts, linked = [], [], 0
    at = link = 0
    open_ = _Element("html", "", None)

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            element = next(e for e in open_.chain() if e.tag not in _INLINE or e.above is None)
            blocks.append((element, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        """Ends the innermost open element among `tags`, unless one of `within` comes first."""
        nonlocal open_
        for element in open_.chain():
            if element.tag in tags and element.above is not None:
                open_ = element.above
                return
            if element.tag in within:
                return

    while at <= len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and not open_.unseen:
            text = unescape(text)
            parts.append(text)
            linked += len(text.strip()) if open_.link else 0
        if tag is None:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name or name == "html":
            continue
        if name not in _INLINE:
            end_block()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        if tag[1]:
            blocking = {"table", "td", "th"} if name not in _INLINE or name in ("td", "th") else {e.tag for e in open_.chain() if e.tag not in _INLINE}
            close({name}, blocking - {name})
            continue
        if name in _RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            closing = html.find(">", at)
            at = closing + 1 if end and closing >= 0 else len(html)
            continue
        if name not in _INLINE:
            close({"p"}, {"table", "td", "th", "button"})
        if name in _CLOSES:
            close(*_CLOSES[name])
        if name in ("h1", "main", "article"):
            for element in open_.chain():
                element.titled = True
        if name not in _VOID and not tag[3].endswith("/") and open_.depth < MOST_DEEP:
            open_ = _Element(name, tag[3], open_)
    end_block()
    return blocks


def _smoothed(values: list[float]) -> list[float]:
    """Each value with half its weight, and a quarter from either neighbour."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _content_paths(blocks: list[tuple[_Element, str, float]]) -> set[str]:
    """The paths whose ratios of text and of punctuation to blocks, smoothed and multiplied, stand out."""
    count, letters, marks = Counter(), Counter(), Counter()
    for element, text, links in blocks:
        count[element.path] += 1
        letters[element.path] += len(text) * (1 - links)
        marks[element.path] += len(_PUNCTUATION.findall(text)) * (1 - links)
    paths = [element.path for element, _, _ in blocks]
    texts = _smoothed([letters[p] / count[p] for p in paths])
    points = _smoothed([marks[p] / count[p] for p in paths])
    scores = defaultdict(float)
    for path, text, point in zip(paths, texts, points):
        scores[path] += (text * (1 + point)) ** 0.5 / count[path]
    mean = sum(scores[p] * letters[p] for p in count) / max(1.0, sum(letters.values()))
    return {p for p in count if letters[p] and scores[p] >= LEAST_SCORE * mean}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, separated by an empty line."""
    blocks = text_blocks(html or "")
    size, total = Counter(), sum(len(text) for _, text, _ in blocks)
    for element, text, _ in blocks:
        for around in element.chain():
            size[around] += len(text)

    def is_furniture(element: _Element) -> bool:
        # A layout element around the whole article may be named for a part of it.
        return any(e.furniture and not (e.titled and 2 * size[e] > total) for e in element.chain())

    blocks = [b for b in blocks if not is_furniture(b[0])]
    if not blocks:
        return ""
    paths, found = _content_paths(blocks), Counter()
    for element, text, _ in blocks:
        if element.path in paths:
            for around in element.chain():
                found[around] += len(text)
    if not found:
        return ""
    held = max(found.values())
    article = max((e for e in found if found[e] >= ARTICLE_SHARE * held), key=lambda e: e.depth)
    if article.tag in ("p", "li", "h1", "h2", "h3", "blockquote", "pre") and article.above:
        article = article.above
    whole = article.tag not in ("html", "body")
    return "\n\n".join(
        text
        for element, text, links in blocks
        if article in element.chain() and (element.path in paths or (links <= MOST_LINKS and (whole or element.tag[0] == "h")))
    )


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_text(html: Column) -> Column:
    """The main text of the page in `html`; empty for null, for a page without text and for links alone."""
    return _main_texts(F.coalesce(html, F.lit("")))


def extract_pages(pages: DataFrame, html: str = "html", kept: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns `kept` of every page, its main text and n_chars, the text's code points.

    The text is the article without what surrounds it, each block on its own with white space turned
    into single blanks. Pages of any length are read whole and cut-off pages as far as they go; null and
    repeated rows are ordinary ones, no rows give no rows, and other columns are not carried.
    """
    read = pages.select(*kept, page_text(F.col(html)).alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
