"""Main text of web pages, selected by tag-path ratios.

A page is cut into blocks of text, each with the path of block elements from the root to it.  Menus, page headers,
footers, sidebars, notices, adverts, forms and reader comments that say what they are, by element, role, class or
id, are left out first.  For the rest, text length outside links and punctuation are aggregated per tag path and
divided by the path's number of blocks; both ratios are smoothed over neighbouring blocks and fused to one score
per path.  Paths above a threshold hold the content.  An article also has short paragraphs and headings, so every
block inside the innermost element that holds most of the selected text belongs to it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import text_blocks

# Elements without text of their own page, whatever they hold.
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video map".split())
# Elements that are not part of an article.
FURNITURE = frozenset("nav footer aside form menu dialog button select textarea fieldset datalist search".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu menubar toolbar".split())
# Words in class names and ids that mark what is not part of an article.
MARKS = frozenset("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice overlay pagination popup
    promo promotion related replies respond share sharing sidebar signup skyscraper social sponsor sponsored subscribe
    toolbar widget""".split())
# Such a word does not mark an element that only says it has one, like "with-sidebar".
WITH = frozenset("has is no with without".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp small span
    strike strong sub sup time tt u var""".split())
# A start tag closes an open element of the first set, unless one of the second set was opened since.
LISTS, TABLES = ("ul", "ol", "menu"), ("table",)
CLOSES = {"li": (("li",), LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), TABLES),
          "td": (("td", "th"), TABLES), "th": (("td", "th"), TABLES), "option": (("option",), ("select",))}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?、。！，：；？؟।]")

SMOOTHING = np.array([0.06, 0.24, 0.4, 0.24, 0.06])  # Gaussian weights of two neighbours to each side
THRESHOLD = 0.3  # share of the highest score that a path needs
REGION_SHARE = 0.8  # share of the selected text that the article's element holds


def is_furniture(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element says that it is not part of an article; an article's own header is."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "h1"):
        return False
    for name, value in attributes:
        if name == "role" and (value or "").lower() in ROLES:
            return True
        if name in ("class", "id"):
            for word in (value or "").split():
                parts = [p.lower() for p in NAME_PARTS.findall(word)]
                if parts and parts[0] not in WITH and not MARKS.isdisjoint(parts) and not (
                        in_article and "header" in parts and MARKS.isdisjoint(set(parts) - {"header"})):
                    return True
    return False


class Blocks(HTMLParser):
    """Cuts a page into blocks of text.  Elements are numbered in page order; 0 is the root."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parent, self.path, self.out, self.article, self.tags = [0], [0], [False], [False], [""]
        self.paths: dict[tuple[int, str], int] = {}
        self.stack: list[tuple[str, int]] = [("", 0)]
        self.open: dict[str, list[int]] = defaultdict(list)  # places in the stack of open elements by tag
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters outside links
        self.text: list[str] = []
        self.linked, self.link = 0, False

    def flush(self) -> None:
        """End the current block."""
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                element = self.stack[-1][1]
                while self.tags[element] in INLINE:
                    element = self.parent[element]
                self.blocks.append((element, text, max(0, len(text) - self.linked)))
            self.text = []
        self.linked, self.link = 0, False

    def close_from(self, place: int) -> None:
        """Close the open elements from a place of the stack on; all but inline ones end a block."""
        if any(tag not in INLINE for tag, _ in self.stack[place:]):
            self.flush()
        while len(self.stack) > place:
            self.open[self.stack.pop()[0]].pop()

    def add(self, tag: str, out: bool) -> None:
        above = self.stack[-1][1]
        self.open[tag].append(len(self.stack))
        self.stack.append((tag, len(self.parent)))
        self.parent.append(above)
        self.tags.append(tag)
        self.path.append(self.paths.setdefault((self.path[above], tag), len(self.paths) + 1))
        self.article.append(self.article[above] or tag in ("article", "main"))
        self.out.append(self.out[above] or out)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        in_article = self.article[self.stack[-1][1]]
        if self.open["head"] and tag not in IN_HEAD:
            self.close_from(self.open["head"][-1])
        if tag == "br":
            self.text.append(" ")
        elif tag in INLINE:  # no block of its own; noted only if its text is left out
            self.link |= tag == "a"
            if attributes and tag != "a" and is_furniture(tag, attributes, in_article):
                self.add(tag, True)
        elif tag == "hr" or tag not in VOID:
            self.flush()
            if self.open["p"]:  # a block ends the paragraph before it
                self.close_from(self.open["p"][-1])
            closed, within = CLOSES.get(tag, ((), ()))
            last = max((self.open[t][-1] for t in closed if self.open[t]), default=0)
            if last > max((self.open[t][-1] for t in within if self.open[t]), default=0):
                self.close_from(last)
            if tag != "hr":
                self.add(tag, tag in HIDDEN or is_furniture(tag, attributes, in_article))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # as browsers do, "<div/>" opens an element

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if self.open.get(tag):
            self.close_from(self.open[tag][-1])
        elif tag not in INLINE and tag != "br":
            self.flush()

    def handle_data(self, data: str) -> None:
        if not self.out[self.stack[-1][1]]:
            self.text.append(data)
            if self.link:
                self.linked += len(data)


def path_scores(path: np.ndarray, length: np.ndarray, linked: np.ndarray, punctuation: np.ndarray) -> np.ndarray:
    """Score of each block's path: text and punctuation per block of the path, smoothed over the page and fused.

    The share of the path's text that is not linked counts as a weight, as links next to an article are not in it.
    """
    count = np.bincount(path)
    smooth = []
    for measure in (length, punctuation):
        ratio = (np.bincount(path, measure) / np.maximum(count, 1))[path]
        padded = np.pad(ratio, 2, mode="edge")
        smooth.append(sum(w * padded[i:i + len(ratio)] for i, w in enumerate(SMOOTHING)))
    fused = np.sqrt(smooth[0] * (1 + smooth[1]))
    plain = np.bincount(path, length) / np.maximum(np.bincount(path, length + linked), 1)
    return (plain * np.bincount(path, fused) / np.maximum(count, 1))[path]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by empty lines; empty if there is none.

    Character references are decoded, and white space inside a block becomes one space.
    """
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    if not parser.blocks:
        return ""
    element, texts, length = zip(*parser.blocks)
    element, length = np.array(element), np.array(length, float)
    in_article = np.array(parser.article)[element]
    chosen = np.ones(len(texts), bool)
    if 2 * length[in_article].sum() >= length.sum() and in_article.any():
        chosen = in_article  # the page says where its article is
    linked = np.array(list(map(len, texts)), float) - length
    punctuation = np.array([len(PUNCTUATION.findall(t)) for t in texts], float)
    score = np.zeros(len(texts))
    score[chosen] = path_scores(np.array(parser.path)[element[chosen]], length[chosen], linked[chosen],
                                punctuation[chosen])
    selected = chosen & (score >= THRESHOLD * score.max())
    # Text of each element with all it contains; elements that hold most of the text lie inside each other.
    held = np.bincount(element[selected], length[selected], len(parser.parent)).tolist()
    for i in range(len(held) - 1, 0, -1):
        held[parser.parent[i]] += held[i]
    region = max(i for i, n in enumerate(held) if n >= REGION_SHARE * held[0]) if held[0] else 0
    inside = [False] * len(held)
    for i in range(region, len(held)):
        inside[i] = i == region or inside[parser.parent[i]]
    # The whole page or its body is no article: there, only the selected paths count.
    whole = parser.tags[region] in ("", "html", "body")
    keep = selected if whole else selected | chosen & np.array(inside)[element]
    return "\n\n".join(t for t, k in zip(texts, keep) if k)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page, one row per input row, from its whole html.

    Null and empty html give an empty text; null ids and urls and repeated rows are kept.  ``n_chars`` counts code
    points.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(h) for h in block.column("html").to_pylist()]
            yield pa.record_batch([block.column("page_id"), block.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.selectExpr("page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        run, f"page_id {key}, url string, text string, n_chars long")
