"""Main text of web pages, by text-to-tag ratio.

Each page is read once by the standard library's event parser into lines: the
text between two block-level tags, with the number of tags it took.  The ratio
of text to tags is high in prose and low in menus and link lists.  The ratios
are smoothed with a Gaussian, so that a short paragraph among long ones is
kept, and lines that reach the standard deviation of the ratios and are not mostly
links form clusters, with the short lines next to them.  The content region is the
smallest container that holds all clusters, and all of its lines are returned.

Some text never counts: menus, forms, adverts and the like, told by their tags,
and containers named so, if they are not what most of the clustered text is in.
Lists of links before or after all clusters are left out, except in an article or main
element.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SIGMA = 1.5
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK = HEADING | frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead title tr ul".split()
)
SPACED = frozenset("br td th".split())
NEVER = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
CLOSED_BY = {"p": BLOCK, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
SCOPE = frozenset("article aside body div footer form header main nav section table td th ul ol".split())
CONTENT = frozenset(["article", "main"])
CONTAINER = frozenset("article body div main section table td".split())
# Words in class, id or role that mark a container as something other than content,
# if the name ends in one; words for mere layout may follow.
NAMED = frozenset("article div ol section span table ul".split())
MARKS = frozenset(
    "ad ads adbox advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr masthead menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
LAYOUT = frozenset("area bar block bottom box button buttons container content form group inner item items left list outer panel right section top wrap wrapper".split())


class _Element:
    """An open or closed element; ``last`` is the number of the last one inside it, ``box`` its container."""

    __slots__ = ("tag", "parent", "number", "last", "skipped", "named", "content", "linked", "box", "prose", "out")

    def __init__(self, tag: str, parent: _Element | None, number: int, skipped: bool = False, named: bool = False):
        self.tag, self.parent, self.number, self.last, self.skipped, self.named = tag, parent, number, number, skipped, named
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.content = tag in CONTENT or (parent is not None and parent.content)
        self.box = self if parent is None or tag in CONTAINER else parent.box
        self.prose, self.out = 0.0, False

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


def _is_named(tag: str, marks: dict[str, str]) -> bool:
    """Whether a container's class, id or role names something other than content."""
    if tag not in NAMED:
        return False
    for name in " ".join(marks.get(k, "") for k in ("class", "id", "role")).split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        while len(words) > 1 and words[-1] in LAYOUT:
            words.pop()
        if words and words[-1] in MARKS:
            return True
    return False


class _Lines(HTMLParser):
    """Collects ``(text, tags, element, linked)`` lines from parser events.

    ``linked`` tells whether most of the text stands in links.  Where each tag was
    last opened is at hand, so that unclosed tags cost no search.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None, 0)]
        self.open = [self.elements[0]]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.scopes = [0]
        self.lines: list[tuple[str, int, _Element, bool]] = []
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1], 2 * self.linked > len(text)))
            self.tags = 0
        self.linked = 0
        self.text.clear()

    def leave(self, tag: str, anywhere: bool = False) -> None:
        """Close the nearest open ``tag`` and what is open inside it, by default only in the same scope."""
        if not self.places[tag] or not (anywhere or self.places[tag][-1] >= self.scopes[-1]):
            return
        at = self.places[tag][-1]
        while len(self.open) > at:
            closed = self.open.pop()
            self.places[closed.tag].pop()
            if closed.tag in SCOPE:
                self.scopes.pop()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK:
            self.end_line()
        elif tag in SPACED:
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        for open_tag, closers in CLOSED_BY.items():
            if tag in closers:
                self.leave(open_tag)
        marks = {k: v or "" for k, v in attrs}
        here = self.open[-1]
        element = _Element(tag, here, len(self.elements), here.skipped or self.never(tag, marks), _is_named(tag, marks))
        self.elements.append(element)
        self.places[tag].append(len(self.open))
        if tag in SCOPE:
            self.scopes.append(len(self.open))
        self.open.append(element)

    def never(self, tag: str, marks: dict[str, str]) -> bool:
        if tag in NEVER or (tag == "header" and not self.open[-1].content):
            return True
        if tag in ("html", "body"):
            return False
        return "hidden" in marks or marks.get("aria-hidden") == "true" or "display:none" in marks.get("style", "").replace(" ", "")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.end_line()
        self.tags += 1
        self.leave(tag, tag in SCOPE)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.text.append(data)
            self.linked += len("".join(data.split())) if self.open[-1].linked else 0


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; beyond the ends the outermost values repeat."""
    reach = int(3 * sigma) + 1
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def _prose(lines: list[tuple[str, int, _Element, bool]]) -> np.ndarray:
    """Which lines are prose by their smoothed text-to-tag ratio."""
    ratio = smooth(np.array([len(t) / max(1, n) for t, n, *_ in lines]))
    return (ratio >= ratio.std()) & ~np.array([linked for *_, linked in lines])


def _without_named(lines: list[tuple[str, int, _Element, bool]], elements: list[_Element]) -> list[tuple[str, int, _Element, bool]]:
    """``lines`` without those in containers named as something other than content.

    A name does not count against a container that is or holds the article or main
    element with the most prose or, in a page without one, half of all prose.
    """
    for (text, _, element, _), prose in zip(lines, _prose(lines)):
        element.prose += len(text) * prose
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
    best = max((e for e in elements if e.tag in CONTENT and not e.skipped), key=lambda e: e.prose, default=None)
    for element in elements[1:]:
        kept = element.holds(best) if best and best.prose else 2 * element.prose > elements[0].prose
        element.out = element.parent.out or (element.named and not kept)
    return [line for line in lines if not line[2].out]


def _with_neighbours(prose: np.ndarray, lines: list[tuple[str, int, _Element, bool]]) -> np.ndarray:
    """Prose lines and the short ones next to them, up to the next link line.

    Outside the container of its neighbour only a heading belongs to it, or a line of
    a container around it.
    """
    chosen, boxes = prose.copy(), [element.box for _, _, element, _ in lines]
    for order in (range(1, len(lines)), range(len(lines) - 2, -1, -1)):
        for i in order:
            near = i - order.step
            if chosen[near] and not chosen[i] and not lines[i][3]:
                chosen[i] = boxes[i].holds(boxes[near]) or lines[i][2].tag in HEADING
    return chosen


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in order, separated by an empty line.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page, or one without content, gives "".
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    for element in reversed(parser.elements[1:]):
        element.parent.last = max(element.parent.last, element.last)
    lines = _without_named(parser.lines, parser.elements) if parser.lines else []
    if not lines:
        return ""
    chosen = _with_neighbours(_prose(lines), lines)
    if not chosen.any():
        chosen[:] = True
    held = [e for (_, _, e, _), c in zip(lines, chosen) if c]
    ends = min(held, key=lambda e: e.number), max(held, key=lambda e: e.number)
    region = ends[0].box
    while not region.holds(ends[1]):
        region = region.parent.box
    first, last = np.flatnonzero(chosen)[[0, -1]]
    inside = [(text, region.content or first <= i <= last or not linked) for i, (text, _, e, linked) in enumerate(lines) if region.holds(e)]
    return "\n\n".join(text for text, kept in inside if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every row of ``pages``.

    Pages are independent, so this is one pass without a shuffle.  Repeated
    rows come back as often as they are given.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": text, "n_chars": [len(t) for t in text]})

    rows = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].cast("string").alias("url"), pages[html_col].alias("html"))
    out = rows.mapInPandas(extract, "id long, url string, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
