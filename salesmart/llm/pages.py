"""Extract the main text of web pages by comparing each page with its nearest neighbour.

Pages of a host are sorted by URL path, so a page's nearest page is the one before or
after it.  The text lines of both are aligned by their longest common subsequence, and
lines that both have belong to the site, not to the page.  Two rules follow this.  Lines
inside the element that the page marks as its article always stay, since articles may
quote each other.  Menus, adverts and other boxes that the markup names always go, since
their text may differ from page to page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.windows import neighbour_value

# If a page marks no article and this share of its text is in its neighbour too, both are one page at two addresses.
COPY_PERCENT = 80

ARTICLE, OPEN, BOX = range(3)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
_UNSEEN = frozenset("title script style template noscript iframe object svg canvas audio video".split())
_BOXES = frozenset("nav footer aside form dialog menu button select textarea".split())
_BOX_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
_BOX_WORDS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
                       "notice popup modal newsletter subscribe subscription signup sidebar menu nav navbar navigation breadcrumb breadcrumbs "
                       "comment comments disqus related recommended share sharing social widget toolbar pagination footer masthead".split())
_NAME_PART = re.compile(r"[a-z]+")
# Names such as "with-sidebar" tell what stands beside an element, not what it is.
_BESIDE = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+")


class _Blocks(HTMLParser):
    """Collects the blocks of text that a reader sees, each with where it stands."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int]] = []
        self.part: list[str] = []
        self.open: list[tuple[str, int | None]] = []
        self.names: Counter[str] = Counter()
        self.inside: Counter[int | None] = Counter()

    def end_block(self) -> None:
        text = " ".join("".join(self.part).split())
        if text:
            place = BOX if self.inside[BOX] else ARTICLE if self.inside[ARTICLE] else OPEN
            self.found.append((text, place))
        self.part = []

    def place_of(self, tag: str, attributes: list[tuple[str, str | None]]) -> int | None:
        if tag in _UNSEEN:
            return -1
        named = {key: (value or "").lower() for key, value in attributes if key in ("class", "id", "role", "hidden")}
        if tag in ("html", "body"):
            return None
        names = set(_NAME_PART.findall(_BESIDE.sub("", named.get("class", "") + " " + named.get("id", ""))))
        top = not self.inside[ARTICLE] and (tag == "header" or "header" in names)
        if tag in _BOXES or named.get("role") in _BOX_ROLES or "hidden" in named or top or names & _BOX_WORDS:
            return BOX
        return ARTICLE if tag in ("article", "main") or named.get("role") in ("article", "main") else None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            self.leave("p")
        elif tag == "br":
            self.part.append(" ")
        if tag not in _VOID:
            place = self.place_of(tag, attributes)
            if place is not None and tag in _INLINE:
                self.end_block()
            self.open.append((tag, place))
            self.names[tag] += 1
            self.inside[place] += 1

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that was left open in it; ignore a tag that isn't open."""
        while self.names[tag]:
            name, place = self.open.pop()
            if place is not None:
                self.end_block()
            self.names[name] -= 1
            self.inside[place] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.inside[-1]:
            self.part.append(data)


def blocks(html: str | None) -> list[tuple[str, int]]:
    """The page's blocks of text, in order, each with ``ARTICLE``, ``OPEN`` or ``BOX``."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def _common(own: list, other: list) -> np.ndarray:
    """Length of the longest common subsequence of ``own`` with each beginning of ``other``."""
    places: dict = {}
    for i, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << i
    every = rest = (1 << len(other)) - 1
    for line in own:
        hit = rest & places.get(line, 0)
        rest = ((rest + hit) | (rest - hit)) & every
    bits = np.frombuffer(rest.to_bytes(len(other) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(1 - np.unpackbits(bits, bitorder="little")[:len(other)].astype(np.int64)))


def shared_lines(own: list, other: list, offset: int = 0) -> list[int]:
    """Places in ``own`` that a longest common subsequence with ``other`` takes."""
    if not own or not other:
        return []
    if len(own) == 1:
        return [offset] if own[0] in other else []
    half = len(own) // 2
    before, after = _common(own[:half], other), _common(own[half:][::-1], other[::-1])[::-1]
    cut = int(np.argmax(before + after))
    return shared_lines(own[:half], other[:cut], offset) + shared_lines(own[half:], other[cut:], offset + half)


def template_lines(lines: list[tuple[int, int]], neighbours: list[list[tuple[int, int]]]) -> list[int]:
    """Places of the lines shared with the first neighbour that is another page.

    Lines are pairs of a hash and a size, which is 0 for lines that don't tell pages apart.
    """
    total = sum(size for _, size in lines)
    for other in neighbours:
        found = shared_lines([line for line, _ in lines], [line for line, _ in other])
        shared = sum(lines[i][1] for i in found)
        if not shared or 100 * shared < COPY_PERCENT * total:
            return found
    return []


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` in a struct ``page``, with the main ``text``, ``n_chars`` and ``n_shared``.

    ``n_shared`` is the number of text lines outside the article that the nearest page has
    too.  Character references are decoded, white space in a block becomes one space, and
    blocks are joined by line feeds.  A null or empty page has an empty text.  A page
    without a host, or alone on it, is judged by its markup only.  Rows that repeat id,
    URL and HTML are one page.  Needs the columns ``page_id``, ``url`` and ``html``.
    """
    @F.pandas_udf("array<struct<line:long,size:int>>")
    def outer_lines(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for page in map(blocks, batch):
                marked = any(place == ARTICLE for _, place in page)
                found.append([(text, 0 if marked or place == BOX else len(text)) for text, place in page if place != ARTICLE])
            hashes = iter(pd.util.hash_array(np.array([text for page in found for text, _ in page], dtype=object), categorize=False).view(np.int64).tolist())
            yield pd.Series([[{"line": next(hashes), "size": size} for _, size in page] for page in found], dtype=object)

    @F.pandas_udf("array<int>")
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        def pairs(lines: np.ndarray | None) -> list[tuple[int, int]]:
            return [] if lines is None else [(line["line"], line["size"]) for line in lines]

        for batch in batches:
            found = []
            for path, own, *sides in zip(*batch, strict=True):
                near = sorted(zip(sides[::2], sides[1::2], strict=True), key=lambda side: -len(commonprefix([path, side[0] or ""])))
                found.append(template_lines(pairs(own), [pairs(lines) for _, lines in near]))
            yield pd.Series(found, dtype=object)

    @F.pandas_udf("text string, n_chars long, n_shared long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html, shared in zip(*batch, strict=True):
                shared = set() if shared is None else set(shared)
                kept, outer = [], 0
                for text, place in blocks(html):
                    if place == ARTICLE or (place == OPEN and outer not in shared):
                        kept.append(text)
                    outer += place != ARTICLE
                text = "\n".join(kept)
                rows.append((text, len(text), len(shared)))
            yield pd.DataFrame(rows, columns=["text", "n_chars", "n_shared"])

    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    key = F.xxhash64("page_id", "url", "html")
    hosted = pages.where(F.regexp_extract("url", address, 1) != "").select(
        key.alias("key"), F.lower(F.regexp_extract("url", address, 1)).alias("host"), F.regexp_extract("url", address, 2).alias("path"), outer_lines("html").alias("lines"))
    hosted = hosted.dropDuplicates(["key"])
    order = [F.col("path").asc(), F.col("key").asc()]
    for name, step in (("before", -1), ("after", 1)):
        hosted = neighbour_value(hosted, ["host"], order, F.struct("path", "lines"), name, step)

    shared = hosted.select(F.col("key").alias("_key"), compare("path", "lines", "before.path", "before.lines", "after.path", "after.lines").alias("_shared")).where(F.size("_shared") > 0)
    joined = pages.select(F.struct("*").alias("page"), "html", key.alias("_key")).join(shared, "_key", "left")
    return joined.select("page", cut("html", "_shared").alias("cut")).select("page", "cut.*")
